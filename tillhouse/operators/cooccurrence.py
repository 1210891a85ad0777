"""Exact item co-occurrence counts. A basket is a row whose ``items`` column holds its distinct item codes.

The counts are the product of the sparse basket-by-item matrix with its transpose. Each task computes the
product for its own baskets and emits one sparse vector per item; the vectors are then summed by item.
Pairs are never exploded into rows, and an item that appears in every basket does not skew the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.operators.skew import get_shuffle_partitions

# Number of basket entries that a task processes per block.
ENTRIES_PER_BLOCK = 1_000_000
# Number of counters that a task buffers before flushing: 128 MB, enough for all pairs of 4,096 items.
COUNTERS_PER_TASK = 2**24


def count_cooccurrences(
    baskets: DataFrame,
    at_least: int = 1,
    top: int | None = None,
    common: Sequence[str] = (),
) -> DataFrame:
    """Return ``item``, ``other``, the number of ``baskets`` containing both, and the pair's ``position`` per item.

    Pairs are ranked by descending count, then by code. ``at_least`` and ``top`` filter the final counts.
    The ``common`` items are dictionary-encoded as small integers for the shuffle; this does not affect the result.
    """
    common_items = pa.array(common, pa.string())

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (item,), other_totals, common_totals = (
            key,
            [],
            np.zeros(len(common_items), "int64"),
        )
        for batch in batches:
            for deltas, common_counts in zip(batch["gaps"], batch["listed_baskets"]):
                common_totals[
                    deltas.values.to_numpy().cumsum()
                ] += common_counts.values.to_numpy()
            other_counts = pa.table(
                {name: batch[name].flatten() for name in ("other", "baskets")}
            )
            grouped = pa.concat_tables([*other_totals, other_counts]).group_by(
                "other", use_threads=False
            )
            other_totals = [
                grouped.aggregate([("baskets", "sum")]).rename_columns(
                    ["other", "baskets"]
                )
            ]
        indices = np.flatnonzero(common_totals > 0)
        if top and len(indices) > top:
            # Decode only the top counts and their ties; keep one extra, as one may be the item paired with itself.
            indices = indices[
                common_totals[indices] >= np.sort(common_totals[indices])[-top - 1]
            ]
        pairs = pa.concat_tables(
            [
                *other_totals,
                pa.table(
                    [common_items.take(indices), common_totals[indices]],
                    schema=other_totals[0].schema,
                ),
            ]
        )
        pairs = pairs.filter(
            pc.and_(
                pc.not_equal(pairs["other"], item),
                pc.greater_equal(pairs["baskets"], at_least),
            )
        )
        pairs = (
            pairs.combine_chunks()
            .sort_by([("baskets", "descending"), ("other", "ascending")])
            .slice(0, top)
        )
        columns = [
            pa.repeat(item, len(pairs)),
            *pairs.columns,
            np.arange(1, len(pairs) + 1, dtype="int32"),
        ]
        yield from pa.table(
            columns, ["item", "other", "baskets", "position"]
        ).to_batches()

    partial_counts = _count_partial_cooccurrences(baskets, common_items).repartition(
        get_shuffle_partitions(baskets.sparkSession), "item"
    )
    return partial_counts.groupBy("item").applyInArrow(
        merge_partial_counts, "item string, other string, baskets bigint, position int"
    )


def _count_partial_cooccurrences(
    baskets: DataFrame, common_items: pa.Array
) -> DataFrame:
    """Compute per-partition co-occurrence counts for each ``item``, including its count with itself.

    Indices into ``common_items`` are delta-encoded in ``gaps``, as the deltas are mostly small and compress well,
    with their counts in ``listed_baskets``. Remaining items are stored by code in ``other``, with counts in ``baskets``.
    """

    def iter_blocks(batches):
        block, num_entries = [], 0
        for batch in batches:
            block.append(batch["items"])
            num_entries += len(batch["items"].flatten())
            if num_entries >= ENTRIES_PER_BLOCK:
                yield pa.concat_arrays(block)
                block, num_entries = [], 0
        if block:
            yield pa.concat_arrays(block)

    def iter_cooccurring_items(item_ids, basket_sizes):
        """Pair each item in a block with the concatenated contents of all baskets that contain it."""
        encoded_baskets = pa.ListArray.from_arrays(
            np.r_[0, basket_sizes.cumsum()], item_ids
        )
        sort_order = item_ids.argsort(kind="stable")
        unique_ids, offsets = np.unique(item_ids[sort_order], return_index=True)
        basket_indices = np.split(
            np.arange(len(basket_sizes)).repeat(basket_sizes)[sort_order], offsets[1:]
        )
        return (
            (item_id, encoded_baskets.take(indices).flatten().to_numpy())
            for item_id, indices in zip(unique_ids, basket_indices)
        )

    def encode_sparse_vector(counts, common_indices):
        nonzero_ids = np.flatnonzero(counts > 0)
        is_common = common_indices[nonzero_ids] >= 0
        common_ids = nonzero_ids[is_common]
        other_ids = nonzero_ids[~is_common]
        common_ids = common_ids[common_indices[common_ids].argsort()]
        return (
            np.diff(common_indices[common_ids], prepend=np.int32(0)),
            counts[common_ids].astype("int32"),
            other_ids,
            counts[other_ids],
        )

    def to_list_array(arrays):
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays)
        )

    def build_record_batch(counters, dictionary):
        common_indices = pc.index_in(dictionary, common_items).fill_null(-1).to_numpy()
        vectors = [
            encode_sparse_vector(counts, common_indices) for counts in counters.values()
        ]
        deltas, common_counts, other_ids, other_counts = map(
            to_list_array, zip(*vectors)
        )
        other_codes = pa.ListArray.from_arrays(
            other_ids.offsets, dictionary.take(other_ids.values)
        )
        columns = [
            dictionary.take(list(counters)),
            deltas,
            common_counts,
            other_codes,
            other_counts,
        ]
        return pa.record_batch(
            columns, ["item", "gaps", "listed_baskets", "other", "baskets"]
        )

    def count_partition(batches):
        dictionary, counters = None, {}
        for block in iter_blocks(batches):
            # Prepend the existing dictionary so that item ids stay stable across blocks.
            known_codes = block.flatten()[:0] if dictionary is None else dictionary
            encoded = pa.concat_arrays(
                [known_codes, block.flatten()]
            ).dictionary_encode()
            dictionary = encoded.dictionary
            item_ids = encoded.indices.to_numpy()[len(known_codes) :]
            for item_id, cooccurring_ids in iter_cooccurring_items(
                item_ids, block.value_lengths().to_numpy()
            ):
                counts = np.bincount(cooccurring_ids, minlength=len(dictionary))
                if item_id in counters:
                    counts[: len(counters[item_id])] += counters[item_id]
                counters[item_id] = counts
                if len(counters) * len(dictionary) > COUNTERS_PER_TASK:
                    yield build_record_batch(counters, dictionary)
                    counters = {}
        if counters:
            yield build_record_batch(counters, dictionary)

    schema = "item string, gaps array<int>, listed_baskets array<int>, other array<string>, baskets array<bigint>"
    return baskets.select("items").mapInArrow(count_partition, schema)
