"""Matches 64-bit fingerprints by Hamming distance: generate candidates per bit partition, then verify them."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import slice_by_size
from tillhouse.llm.pigeonhole import FINGERPRINT_BITS, BitPartition, choose_partitions
from tillhouse.operators.components import EDGE_SCHEMA, compute_star_edges
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize

# Number of candidate pairs that a task compares at a time.
PAIRS_PER_STEP = 2**20


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = 256
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have distinct ``fingerprint`` values and is read several times. Fingerprints that match on
    a bit partition form a bucket. Buckets larger than ``block_size`` are split into blocks that run in different
    tasks, without losing any candidates. Verified pairs are reduced to star graphs within each task, so a dense
    cluster of near-duplicates never emits all of its pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    partitions = choose_partitions(fingerprints_df, max_distance)
    keys = F.array(
        *[F.col("fingerprint").bitwiseAND(partition.mask) for partition in partitions]
    )
    entries_df = fingerprints_df.select(
        "fingerprint", F.posexplode(keys).alias("part", "key")
    )
    entries_df = entries_df.withColumn("bucket", F.xxhash64("part", "key"))
    block_counts_df = entries_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hot_buckets_df = materialize(block_counts_df.filter(F.col("blocks") > 1))

    blocks_df = (
        skew_join(entries_df, hot_buckets_df, "bucket", "left")
        .withColumn(
            "block", F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
        )
        .groupBy("part", "key", "block")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    targets_df = blocks_df.select(
        F.xxhash64("part", "key").alias("bucket"), "block", "members"
    )
    candidates_df = _build_probes(blocks_df, hot_buckets_df, partitions).join(
        targets_df, ["bucket", "block"]
    )
    return candidates_df.select("visitors", "members").mapInArrow(
        partial(_verify_candidates, max_distance), EDGE_SCHEMA
    )


def _build_probes(
    blocks_df: DataFrame, hot_buckets_df: DataFrame, partitions: list[BitPartition]
) -> DataFrame:
    """Emit each block's members as probes (``visitors``) for the blocks within its threshold, once per block pair."""
    flip_masks = F.from_json(
        F.lit(str([partition.flips for partition in partitions])), "array<array<long>>"
    )
    probes_df = blocks_df.withColumn("flip", F.explode(flip_masks[F.col("part")]))
    target_key = F.col("key").bitwiseXOR(F.col("flip"))
    is_same_bucket = F.col("flip") == 0
    may_have_pairs = (F.size("members") > 1) | (F.col("block") > 0)
    probes_df = probes_df.filter(
        (target_key < F.col("key")) | (is_same_bucket & may_have_pairs)
    ).select(
        F.xxhash64("part", target_key).alias("bucket"),
        F.when(is_same_bucket, F.col("block")).alias("own_block"),
        F.col("members").alias("visitors"),
    )
    last_block = F.coalesce("own_block", F.col("blocks") - 1, F.lit(0))
    probes_df = skew_join(probes_df, hot_buckets_df, "bucket", "left")
    return probes_df.select(
        "bucket", F.explode(F.sequence(F.lit(0), last_block)).alias("block"), "visitors"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes, members = batch.columns
        probe_counts, member_counts = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for row_slice in slice_by_size(probe_counts * member_counts, PAIRS_PER_STEP):
            row_indices = np.repeat(
                np.arange(row_slice.start, row_slice.stop), probe_counts[row_slice]
            )
            left = np.repeat(
                probes[row_slice].flatten().to_numpy(), member_counts[row_indices]
            )
            right = members.take(row_indices).flatten().to_numpy()
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield compute_star_edges(left[is_match], right[is_match])
