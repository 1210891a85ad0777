"""Partition the bits of 64-bit fingerprints for Hamming distance search, using the generalised pigeonhole principle.

Assign a threshold to each of several disjoint bit groups, such that the sum of (threshold + 1) exceeds the maximum
distance. Two fingerprints within that distance are then within the threshold of at least one group (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018). Any such partitioning finds every pair; the statistics computed
here, over all fingerprints, are only used to choose a low-cost one.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import distribute_package

FINGERPRINT_BITS = 64
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 50

Bits = tuple[int, ...]


@dataclass(frozen=True)
class BitPartition:
    """A group of bits and the maximum Hamming distance on those bits for two fingerprints to be a candidate pair."""

    bits: Bits
    threshold: int

    @property
    def mask(self) -> int:
        return _to_signed_mask(self.bits)

    @property
    def flips(self) -> list[int]:
        """All XOR masks that flip up to ``threshold`` of the bits, starting with the zero mask."""
        return [
            _to_signed_mask(bits)
            for size in range(self.threshold + 1)
            for bits in combinations(self.bits, size)
        ]


def choose_partitions(
    fingerprints_df: DataFrame, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions with the lowest estimated cost for the ``fingerprint`` column.

    Tries at most half as many partitions as the basic pigeonhole principle requires. They are twice as wide, which
    squares the fraction of the corpus that a key matches by chance.
    """
    agreement = _aggregate_bit_stats(
        fingerprints_df, _bit_agreement, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    num_fingerprints = agreement[0, 0]
    max_groups = max_distance // 2 + 1
    groupings = [
        group_correlated_bits(agreement, num_groups)
        for num_groups in range(1, max_groups + 1)
    ]
    octets = sorted(
        {
            octet
            for groups in groupings
            for group in groups
            for octet in batched(group, 8)
        }
    )
    histograms = dict(
        zip(
            octets,
            _aggregate_bit_stats(
                fingerprints_df, partial(_octet_histograms, octets), 256 * len(octets)
            ).reshape(-1, 256),
        )
    )

    def plan_partitions(groups: list[Bits]) -> tuple[float, list[BitPartition]]:
        cost, thresholds = allocate_thresholds(
            [
                _estimate_costs(group, histograms, num_fingerprints, max_distance)
                for group in groups
            ],
            max_distance,
        )
        return cost, [
            BitPartition(*allocation)
            for allocation in zip(groups, thresholds)
            if allocation[1] >= 0
        ]

    return min(map(plan_partitions, groupings), key=lambda plan: plan[0])[1]


def group_correlated_bits(agreement: np.ndarray, num_groups: int) -> list[Bits]:
    """Split the bits into equal-sized groups, greedily adding the bit with the highest absolute correlation.

    Concentrating correlated and skewed bits in a few groups keeps the other groups as selective as possible.
    """
    abs_agreement = np.abs(agreement)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    int(
                        abs_agreement[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, where ``costs[i][t]`` is the cost of threshold t on group i.

    Uses dynamic programming over the groups and the allocated part of the ``max_distance + 1`` budget. A threshold
    of -1 excludes a group.
    """
    best_by_budget = {0: (0.0, ())}
    for group_costs in costs:
        allocation_costs = [0.0, *group_costs]
        best_by_budget = {
            budget: min(
                (
                    cost + allocation_costs[budget - prev_budget],
                    (*thresholds, budget - prev_budget - 1),
                )
                for prev_budget, (cost, thresholds) in best_by_budget.items()
                if prev_budget <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best_by_budget[max_distance + 1]


def _estimate_costs(
    group: Bits,
    histograms: dict[Bits, np.ndarray],
    num_fingerprints: float,
    max_distance: int,
) -> list[float]:
    """Estimate the candidate and probe cost per fingerprint for each threshold, assuming independent octets."""
    distance_probs = reduce(
        np.convolve,
        (_distance_distribution(histograms[octet]) for octet in batched(group, 8)),
    )
    return [
        num_fingerprints * distance_probs[: threshold + 1].sum()
        + PROBE_COST * sum(comb(len(group), n) for n in range(threshold + 1))
        for threshold in range(max_distance + 1)
    ]


def _distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the distribution of pairwise Hamming distances for an octet, given its value histogram."""
    probs = histogram / max(histogram.sum(), 1)
    values = np.arange(256)
    return np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(),
        np.outer(probs, probs).ravel(),
    )


def _bit_agreement(bits: np.ndarray) -> np.ndarray:
    signs = 2.0 * bits - 1
    return (signs.T @ signs).ravel()


def _octet_histograms(octets: list[Bits], bits: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(np.packbits(bits[:, octet], axis=1).ravel(), minlength=256)
            for octet in octets
        ]
    )


def _aggregate_bit_stats(
    fingerprints_df: DataFrame,
    stats_fn: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    """Apply ``stats_fn`` to the bit matrix of each batch of fingerprints and sum the fixed-size results."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (stats_fn(bit_matrix(batch[0].to_numpy())) for batch in batches),
            np.zeros(num_cells),
        )
        yield pa.record_batch({"cell": np.arange(num_cells), "value": sums})

    distribute_package(fingerprints_df.sparkSession)
    partial_sums_df = fingerprints_df.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    total = np.zeros(num_cells)
    for cell, value in partial_sums_df.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return total


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _to_signed_mask(bits: Bits) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
