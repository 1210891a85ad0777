"""Test SimHash and the pigeonhole-based Hamming search against brute-force references."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, stored, table
from tests.support import sort_rows, collect_rows
from tillhouse.llm import jobs, pigeonhole, simhash
from tillhouse.llm.hamming import find_spanning_edges

ALL_BITS = 2**64 - 1


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the minimum node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_simhash_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "One two three four five",
        prose(1),
        prose(2, 70_000),
        "again " * 70_000,
    ]:
        assert simhash.compute_simhash((text or "").encode()) == signed(
            reference_simhash(text)
        )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "max_distance, block_size", [(0, 256), (1, 256), (4, 256), (4, 5), (7, 40)]
)
def test_spanning_edges_match_brute_force_components(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    centres = [0] * 20 + [ALL_BITS] * 5 + [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(900)
    )
    perturbed = (rng.choice(centres) ^ mask for mask in flip_masks)
    fingerprints = set(map(signed, perturbed))
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_distance
    ]
    edges = collect_rows(
        find_spanning_edges(
            table(spark, zip(fingerprints), "fingerprint long"),
            max_distance,
            block_size,
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs
    )


def test_finds_all_pairs_at_max_distance_and_none_beyond(spark):
    rng = random.Random(5)

    def make_pair(distance):
        base = rng.getrandbits(64)
        return tuple(
            sorted(
                map(
                    signed,
                    [
                        base,
                        base ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
                    ],
                )
            )
        )

    near_pairs = [make_pair(4) for _ in range(2000)]
    far_pairs = [make_pair(5) for _ in range(2000)]
    fingerprints_df = table(
        spark,
        [(value,) for pair in near_pairs + far_pairs for value in pair],
        "fingerprint long",
    )
    assert set(
        collect_rows(find_spanning_edges(fingerprints_df, 4).select("parent", "node"))
    ) == set(near_pairs)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster_rows = [(signed(1 << i | 1 << j),) for i, j in combinations(range(64), 2)]
    edges = collect_rows(
        find_spanning_edges(table(spark, cluster_rows, "fingerprint long"), 4)
    )
    assert (
        len(
            set(
                reference_components(
                    [value for (value,) in cluster_rows], edges
                ).values()
            )
        )
        == 1
    )
    assert len(edges) < len(cluster_rows) ** 2 / 40


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    rng = random.Random(6)
    for _ in range(50):
        costs = [sorted(rng.sample(range(1000), 5)) for _ in range(3)]
        feasible = [
            choice for choice in product(range(-1, 5), repeat=3) if sum(choice) + 3 == 5
        ]
        total_costs = {
            choice: sum(row[t] for row, t in zip(costs, choice) if t >= 0)
            for choice in feasible
        }
        cost, thresholds = pigeonhole.allocate_thresholds(costs, 4)
        assert cost == total_costs[thresholds] == min(total_costs.values())


def test_chosen_partitions_exclude_correlated_bits(spark):
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    values = np.random.default_rng(7).integers(-(2**63), 2**63, 100_000)
    values = np.where(values & 1, values | correlated_mask, values & ~correlated_mask)
    partitions = pigeonhole.choose_partitions(
        table(spark, zip(values.tolist()), "fingerprint long"), 4
    )
    assert not any(partition.mask & correlated_mask for partition in partitions)
    assert sorted(partition.threshold for partition in partitions) == [1, 2]


def test_near_duplicate_job_matches_brute_force_on_sample_corpus(spark, typical_tables):
    corpus = stored(typical_tables, "documents")
    hashes = {
        row["doc_id"]: simhash.compute_simhash(row["text"].encode()) & ALL_BITS
        for row in corpus
    }
    component_ids = reference_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ],
    )
    assert len(set(component_ids.values())) < len(hashes)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert (
        sorted(collect_rows(jobs.near_duplicate_groups(spark, typical_tables)))
        == expected
    )


@pytest.fixture
def awkward(spark):
    long_text = prose(1, 3000)
    rows = [
        (7, long_text),
        (4, long_text + " end"),
        (None, long_text),
        (9, None),
        (8, " "),
        (2, "a b"),
        (2, "a b"),
        (None, "alone"),
    ]
    rows += [(1000 + n, prose(2)) for n in range(500)]
    schema = "doc_id long, text string, fingerprint string, group string, _copy string"
    return table(spark, [(*row, "x", "y", "z") for row in rows], schema)


@pytest.mark.usefixtures("without_broadcasts")
def test_find_near_duplicates_handles_nulls_duplicate_rows_and_skew(awkward):
    expected = [(7, 4), (4, 4), (None, 4), (9, 8), (8, 8), (2, 2), (2, 2), (None, None)]
    expected += [(1000 + n, 1000) for n in range(500)]
    assert collect_rows(
        simhash.find_near_duplicates(awkward).drop("fingerprint")
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(awkward):
    deduplicated_df = simhash.drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert collect_rows(deduplicated_df.drop("text")) == sort_rows(
        (doc_id, "x", "y", "z") for doc_id in (4, 8, 2, None, 1000)
    )


def test_empty_input_has_no_components(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
