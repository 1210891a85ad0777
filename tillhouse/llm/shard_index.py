"""A per-shard inverted index, searched with block-max WAND (Broder et al., 2003; Ding and Suel, 2011).

WAND scores a document only if the upper bounds of the posting lists that may contain it reach the current k-th best
score. Block-max WAND tightens those bounds to the maxima of the document's block. Advancing cursors one at a time is
far too slow in Python, so each step is vectorized over all of a shard's blocks:

- Posting lists of rare terms ("leading" lists) are read in full, analogous to WAND always advancing the rarest term.
- The long posting lists of common terms ("lagging" lists) contribute only their upper bounds. Which terms are common
  depends on the language, so this is decided per zone, a cluster of documents with similar vocabulary. Zones that
  have little overlap with a query use list maxima; the others use block maxima.
- Candidate blocks are scored in rounds, by descending upper bound, and the rising threshold prunes the rest.

Blocks are variable-sized (Mallia et al., 2017): documents that tend to score higher go into smaller blocks.
Zones and blocks affect only pruning efficiency, never the results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.columns import lengths_to_offsets

MAX_BLOCK_SIZE = 8
# Budget for a block's total document weight, as a fraction of the zone's 99th-percentile document weight.
BLOCK_WEIGHT = 0.65
# A posting list is lagging in a zone if it contains at least one in this many of the zone's documents.
LAGGING_SHARE = 24
# Memory limits: a zone's excess lists are treated as leading, and remaining documents go to the nearest zone.
MOST_LAGGING, MOST_ZONES = 2048, 8
# Clustering uses the ZONE_TERMS most common terms. Seeding a zone takes at least 1 / ZONE_SHARE of the documents.
ZONE_TERMS, ZONE_SHARE = 128, 50
# Centroids with at least this cosine similarity are treated as the same zone.
ZONE_SIMILARITY_THRESHOLD = 0.7
# A zone uses list maxima if their sum is below this fraction of the sum in the query's nearest zone.
FAR_SHARE = 0.15
# Scores are quantized to multiples of this, so sums are exact and ties don't depend on summation order or sharding.
SCORE_UNIT = 2.0**-32
# Approximate number of elements in the matrix products that sum the block maxima for a batch of queries.
CELLS_PER_STEP = 6_000_000
BLOCKS_PER_ROUND = 1024
_POSTING = np.dtype([("block", np.int32), ("score", np.float32)])

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, including the mean document length across all shards."""

    k1: float
    b: float
    mean_length: float


class Segment:
    """Postings for a batch of documents, sorted by term: posting list ``sizes``, ``documents`` and term ``counts``."""

    def __init__(self, ids: pa.Array, terms: pa.ListArray):
        encoded = terms.flatten().dictionary_encode()
        self.ids = ids
        self.lengths = terms.value_lengths().to_numpy()
        self.vocabulary = encoded.dictionary
        keys = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
            np.arange(len(ids)), self.lengths
        )
        keys, counts = np.unique(keys, return_counts=True)
        self.sizes, self.documents, self.counts = (
            a.astype(np.int32) for a in (np.bincount(keys >> 32), keys, counts)
        )


def merge_vocabularies(
    segments: list[Segment],
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return the merged vocabulary, its document frequencies, and each segment's local-to-merged term id mapping."""
    encoded = pa.concat_arrays(
        [segment.vocabulary for segment in segments]
    ).dictionary_encode()
    term_maps = np.split(
        encoded.indices.to_numpy(),
        lengths_to_offsets([len(seg.sizes) for seg in segments])[1:-1],
    )
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    for segment, terms in zip(segments, term_maps):
        doc_freqs[terms] += segment.sizes
    return encoded.dictionary, doc_freqs, term_maps


class Zone:
    """A cluster of documents with similar vocabulary, with its block ``members`` and the maxima of its lagging lists.

    ``blocks`` is the zone's slice of the shard's blocks, and ``alone`` is its prefix of single-document blocks.
    Unused slots in a block are padded with -1.
    """

    def __init__(
        self,
        documents: np.ndarray,
        weights: np.ndarray,
        doc_freqs: np.ndarray,
        first: int,
    ):
        sizes = np.clip(
            BLOCK_WEIGHT * np.quantile(weights, 0.99) // weights, 1, MAX_BLOCK_SIZE
        ).astype(int)
        buckets = []
        for size in np.unique(sizes):
            bucket = documents[sizes == size]
            bucket = np.pad(
                bucket, (0, -len(bucket) % size), constant_values=-1
            ).reshape(-1, size)
            buckets.append(
                np.pad(bucket, [(0, 0), (0, MAX_BLOCK_SIZE - size)], constant_values=-1)
            )
        self.members = np.concatenate(buckets)
        self.blocks = slice(first, first + len(self.members))
        self.alone = slice(first, first + (sizes == 1).sum())
        top_terms = np.argsort(-doc_freqs)[:MOST_LAGGING]
        self.lagging = top_terms[doc_freqs[top_terms] * LAGGING_SHARE >= len(documents)]
        self._row = np.full(len(doc_freqs) + 1, -1)
        self._row[self.lagging] = np.arange(len(self.lagging))
        self.block_max = np.zeros((len(self.lagging), len(self.members)), np.float32)
        self.list_max = np.zeros(len(self.lagging), np.float32)

    def add(
        self, terms: np.ndarray, blocks: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Update the block and list maxima from a batch of postings, and return a mask of those in lagging lists."""
        rows = self._row.take(terms, mode="clip")
        is_lagging = rows >= 0
        flat_indices = (
            rows[is_lagging] * len(self.members)
            + blocks[is_lagging]
            - self.blocks.start
        )
        np.maximum.at(self.block_max.ravel(), flat_indices, scores[is_lagging])
        np.maximum.at(self.list_max, rows[is_lagging], scores[is_lagging])
        return is_lagging

    def asked(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking which lagging terms each query contains."""
        mask = np.zeros((len(offsets) - 1, len(self.lagging) + 1), bool)
        mask[
            np.repeat(np.arange(len(mask)), np.diff(offsets)),
            self._row.take(terms, mode="clip"),
        ] = True
        return mask[:, :-1]


class ShardIndex:
    """Leading posting lists and zones for score upper bounds, plus a forward index of exact per-term BM25 scores.

    ``load_idf`` returns the global IDF weights of the shard's terms. Terms with zero weight are not searchable.
    """

    def __init__(
        self,
        segments: list[Segment],
        bm25: Bm25,
        load_idf: Callable[[pa.Array], np.ndarray],
    ):
        self.vocabulary, idf, list_sizes, term_maps = _select_searchable_terms(
            segments, load_idf
        )
        # Arrow would otherwise retain the memory of its hash tables, which NumPy can't reuse.
        pa.default_memory_pool().release_unused()
        self._ids = np.concatenate([segment.ids for segment in segments])
        lengths = np.concatenate([segment.lengths for segment in segments])
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * lengths / bm25.mean_length)
        doc_to_zone, zone_doc_freqs = _zones(
            partial(_iter_postings, segments, term_maps), list_sizes, len(lengths)
        )

        self._zones = []
        doc_to_block = np.zeros(len(lengths) + 1, np.int32)
        next_block = 0
        for zone_id, doc_freqs in enumerate(zone_doc_freqs):
            documents = np.flatnonzero(doc_to_zone == zone_id)
            zone = Zone(
                documents,
                (lengths / (1 + length_norm))[documents],
                doc_freqs,
                next_block,
            )
            doc_to_block[zone.members], next_block = (
                np.arange(next_block, zone.blocks.stop)[:, None],
                zone.blocks.stop,
            )
            list_sizes[zone.lagging] -= doc_freqs[zone.lagging]
            self._zones.append(zone)
        self._members = np.concatenate(
            [
                np.empty((0, MAX_BLOCK_SIZE), int),
                *(zone.members for zone in self._zones),
            ]
        )

        offsets = lengths_to_offsets(list_sizes)
        self._terms = {}
        self._scores = {}
        leading = np.empty(offsets[-1], _POSTING)
        write_offsets = offsets[:-1].copy()
        for terms, documents, term_freqs in _iter_postings(segments, term_maps):
            saturation = (
                term_freqs * (bm25.k1 + 1) / (term_freqs + length_norm[documents])
            )
            scores = np.maximum(
                np.rint(idf[terms] * saturation / SCORE_UNIT), 1
            ).astype(np.int64)
            self._keep(terms, documents, scores)
            postings = np.empty(len(terms), _POSTING)
            is_leading = np.empty(len(terms), bool)
            postings["block"], postings["score"], zone_ids = (
                doc_to_block[documents],
                scores,
                doc_to_zone[documents],
            )
            for zone_id, zone in enumerate(self._zones):
                indices = np.flatnonzero(zone_ids == zone_id)
                is_leading[indices] = ~zone.add(
                    terms[indices],
                    postings["block"][indices],
                    postings["score"][indices],
                )
            leading[_allocate_posting_slots(terms[is_leading], write_offsets)] = (
                postings[is_leading]
            )
        buffers = [
            None,
            pa.py_buffer(offsets * _POSTING.itemsize),
            pa.py_buffer(leading.view(np.uint8)),
        ]
        self._leading = pa.Array.from_buffers(
            pa.large_binary(), len(list_sizes), buffers
        )
        self._wanted = np.zeros(len(list_sizes), bool)
        self.fully_scored = self.postings_read = 0

    def search(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top-k ids and scores for each query (a slice of distinct term ids), breaking ties by lowest id.

        ``min_scores`` are per-query scores that k documents reach in other shards; hits below them may be pruned.
        """
        results = [(np.empty(0, np.int64), np.empty(0))] * (len(offsets) - 1)
        min_scores = np.zeros(len(results)) if min_scores is None else min_scores
        # Bounds are summed in single precision, so allow for twice the worst-case rounding error.
        margins = np.maximum(1 - (np.diff(offsets) + 2) * 2.0**-23, 0)
        thresholds = np.maximum(min_scores / SCORE_UNIT * margins, 1).tolist()
        term_ids = pa.array(terms)
        query_offsets = offsets.tolist()
        for query, nearest, bounds in self._lagging_bounds(terms, offsets):
            start, end = query_offsets[query : query + 2]
            posting_lists = pc.array_take(
                self._leading, term_ids.slice(start, end - start)
            )
            postings = np.frombuffer(posting_lists.buffers()[2], _POSTING)
            self.postings_read += len(postings)
            np.add.at(bounds, postings["block"].astype(np.intp), postings["score"])
            if len(candidates := (bounds >= thresholds[query]).nonzero()[0]):
                results[query] = self._best(
                    terms[start:end],
                    bounds,
                    candidates,
                    nearest,
                    float(margins[query]),
                    k,
                )
        return results

    def _keep(
        self, terms: np.ndarray, documents: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add postings to the forward index, keyed by document index. Each document's postings must be complete."""
        order = np.sort(documents << 32 | np.arange(len(documents)))
        documents = order >> 32
        order = order.astype(np.int32)
        starts = np.flatnonzero(np.diff(documents, prepend=-1))
        for store, values in (self._terms, terms), (self._scores, scores):
            store.update(
                zip(
                    documents[starts].tolist(),
                    map(np.ndarray.tobytes, np.split(values[order], starts[1:])),
                )
            )

    def _lagging_bounds(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, Zone, np.ndarray]]:
        """Yield each non-empty query's index, its nearest zone, and the per-block upper bounds of its lagging lists."""
        if not len(terms):
            return
        masks = [zone.asked(terms, offsets) for zone in self._zones]
        list_bounds = np.array(
            [
                np.einsum("qt,t", mask, zone.list_max)
                for zone, mask in zip(self._zones, masks)
            ]
        )
        nearest = list_bounds.argmax(axis=0)
        near_masks = list_bounds > FAR_SHARE * list_bounds.max(axis=0)
        order = np.argsort(nearest, kind="stable")
        order = order[np.diff(offsets)[order] > 0]
        bounds = np.empty(len(self._members), np.float32)
        for batch in np.array_split(
            order, 1 + len(order) * (len(bounds) + MOST_LAGGING) // CELLS_PER_STEP
        ):
            block_bounds = [
                iter(mask[batch[is_near[batch]]].astype(np.float32) @ zone.block_max)
                for zone, mask, is_near in zip(self._zones, masks, near_masks)
            ]
            for query in batch.tolist():
                for zone, is_near, per_block, per_zone in zip(
                    self._zones, near_masks, block_bounds, list_bounds
                ):
                    bounds[zone.blocks] = (
                        next(per_block) if is_near[query] else per_zone[query]
                    )
                yield query, self._zones[nearest[query]], bounds

    def _best(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        candidates: np.ndarray,
        nearest: Zone,
        margin: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one query's top-k hits from ``candidates``, the blocks whose upper bounds reach its minimum score."""
        batch_size = 3 * k
        if len(candidates) > k:
            # In the nearest zone, a single-document block's bound equals the document's score, up to rounding error.
            candidates = candidates[
                bounds.take(candidates)
                >= _pruning_threshold(bounds[nearest.alone], k, margin**2)
            ]
            candidates = candidates[(-bounds[candidates]).argsort()]
        ids = scores = np.empty(0, np.int64)
        while len(candidates):
            documents = self._members[candidates[:batch_size]]
            candidates = candidates[batch_size:]
            documents = documents[documents >= 0]
            ids = np.concatenate([ids, self._ids[documents]])
            scores = np.concatenate([scores, self._scored(documents.tolist(), terms)])
            top_k = np.lexsort([ids, -scores])[: min(k, np.count_nonzero(scores))]
            ids, scores = ids[top_k], scores[top_k]
            if len(candidates):
                candidates = candidates[
                    bounds[candidates] >= _pruning_threshold(scores, k, margin)
                ]
                batch_size = min(2 * batch_size, BLOCKS_PER_ROUND)
        return ids, scores * SCORE_UNIT

    def _scored(self, documents: list[int], terms: np.ndarray) -> np.ndarray:
        self.fully_scored += len(documents)
        term_buffers = [self._terms[document] for document in documents]
        scores = np.frombuffer(
            bytearray().join([self._scores[document] for document in documents]),
            np.int64,
        )
        self._wanted[terms] = True
        scores *= self._wanted.take(np.frombuffer(b"".join(term_buffers), np.int32))
        self._wanted[terms] = False
        return np.add.reduceat(
            scores,
            [
                offset // 4
                for offset in accumulate(map(len, term_buffers[:-1]), initial=0)
            ],
        )


def _select_searchable_terms(
    segments: list[Segment], load_idf: Callable[[pa.Array], np.ndarray]
) -> tuple[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Select the terms with positive IDF, most common first.

    Returns the terms, their IDF weights, their document frequencies and per-segment term id mappings (-1 if excluded).
    """
    vocabulary, doc_freqs, term_maps = merge_vocabularies(segments)
    idf = load_idf(vocabulary)
    selected = np.flatnonzero(idf > 0)
    selected = selected[np.argsort(-doc_freqs[selected])]
    new_ids = np.full(len(doc_freqs), -1, np.int32)
    new_ids[selected] = np.arange(len(selected))
    return (
        vocabulary.take(selected),
        idf[selected],
        doc_freqs[selected],
        [new_ids[terms] for terms in term_maps],
    )


def _iter_postings(
    segments: list[Segment], places: list[np.ndarray], below: float = np.inf
) -> Iterator[Postings]:
    """Yield each segment's postings as (term ids, document indices, term frequencies), for term ids < ``below``."""
    for segment, terms, base in zip(
        segments, places, lengths_to_offsets([len(segment.ids) for segment in segments])
    ):
        in_range = (terms >= 0) & (terms < below)
        mask = np.repeat(in_range, segment.sizes)
        yield np.repeat(
            terms[in_range], segment.sizes[in_range]
        ), base + segment.documents[mask], segment.counts[mask]


def _zones(
    postings: Callable[..., Iterator[Postings]], doc_freqs: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's zone (-1 if unsearchable) and per-zone document frequencies of potential lagging terms.

    Documents with the same most frequent term seed a zone, unless their centroid is similar to that of a larger one.
    Every document is then assigned to the zone with the most similar centroid.
    """
    features = np.zeros((num_docs, ZONE_TERMS), np.uint8)
    is_searchable = np.zeros(num_docs, bool)
    for terms, documents, term_freqs in postings():
        is_searchable[documents], indices = True, np.flatnonzero(terms < ZONE_TERMS)
        features[documents[indices], terms[indices]] = np.minimum(
            term_freqs[indices], 255
        )
    dominant_terms = features.argmax(axis=1)
    centroids = []
    seed_counts = np.bincount(dominant_terms[features.any(axis=1)])
    for term in np.argsort(-seed_counts)[
        : np.count_nonzero(seed_counts * ZONE_SHARE >= num_docs)
    ]:
        centroid = features[dominant_terms == term].mean(axis=0)
        centroid /= np.linalg.norm(centroid)
        if len(centroids) < MOST_ZONES and all(
            centroid @ other < ZONE_SIMILARITY_THRESHOLD for other in centroids
        ):
            centroids.append(centroid)
    nearest = np.argmax(
        [np.einsum("dt,t", features, centroid) for centroid in centroids]
        or [is_searchable],
        axis=0,
    )
    doc_to_zone = np.full(num_docs, -1)
    zones, doc_to_zone[is_searchable] = np.unique(
        nearest[is_searchable], return_inverse=True
    )
    num_common_terms = np.count_nonzero(
        doc_freqs * LAGGING_SHARE * ZONE_SHARE >= num_docs
    )
    zone_doc_freqs = np.zeros((len(zones), num_common_terms), np.int64)
    for terms, documents, _ in postings(num_common_terms):
        np.add.at(
            zone_doc_freqs.ravel(), doc_to_zone[documents] * num_common_terms + terms, 1
        )
    return doc_to_zone, zone_doc_freqs


def _allocate_posting_slots(terms: np.ndarray, write_offsets: np.ndarray) -> np.ndarray:
    """Allocate posting list slots for postings grouped by term, advancing ``write_offsets`` in place."""
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    run_lengths = np.diff(starts, append=len(terms))
    slots = np.repeat(write_offsets[terms[starts]] - starts, run_lengths) + np.arange(
        len(terms)
    )
    write_offsets[terms[starts]] += run_lengths
    return slots


def _pruning_threshold(scores: np.ndarray, k: int, margin: float) -> float:
    """Return the bound below which blocks are pruned: the k-th best score times ``margin``, and at least 1."""
    return max(
        float(np.partition(scores, -k)[-k]) * margin if len(scores) >= k else 0, 1
    )
