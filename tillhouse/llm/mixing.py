"""Mix sources to target weights, interleaving them with the proportionate-fair schedule from ``pfair``.

Each source is shuffled and ranked by hash range. A document's rank determines its block, and the block determines its
schedule segment (the ``stretch`` column), a contiguous range of slots. Each segment runs as one task, which assigns
slots by earliest deadline first and sorts its documents. Only a few numbers per source and task are collected and
broadcast, regardless of the number of documents.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from math import ceil, gcd, lcm
from operator import gt
from statistics import median_high

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.columns import lengths_to_offsets, row_hash, with_arrow_columns
from tillhouse.llm.pfair import PfairWindows
from tillhouse.operators.skew import get_shuffle_partitions

# Weights are collected into a dictionary, so ``damped_weights`` rejects input with more distinct sources than this.
MAX_SOURCES = 100_000
# Target number of hash ranges per shuffle partition. Larger sources are split into more ranges.
RANGES_PER_TASK = 8

Weights = Mapping[str | None, float]


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 1,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the longest mixture of documents that satisfies the ``weights`` per ``source``, in training order.

    Each source is shuffled by a hash of ``doc_id``, split into blocks of ``block_size`` documents and used for up to
    ``max_epochs`` epochs. The mixture ends at the first block that its source can't fill. Remaining documents from the
    other sources are dropped, as are sources without a weight. Weights are applied exactly, however small. Use None
    as the key for the null source. Duplicate rows and null ids are treated as ordinary documents, and deadline ties
    go to the source listed first. Text is not inspected, and empty input produces empty output.

    Adds ``target_weight`` and the zero-based columns ``epoch``, ``block`` (its index within the source), the block's
    ``release``, ``deadline`` and ``slot``, and the document's ``position``. Existing columns with these names are
    replaced. Partitions, and the rows within them, are ordered by position.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be positive")
    spark = documents.sparkSession
    shares = to_integer_weights(weights)
    ranked_df, sizes = _rank_within_source(documents, list(shares), seed)
    windows = PfairWindows(shares.values())
    segments = _Stretches.plan(
        spark, windows, [size * max_epochs // block_size for size in sizes]
    )

    samples_df = (
        ranked_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("draw", F.col("epoch") * _lookup_by_source(sizes) + F.col("rank"))
        .withColumn("block", _div(F.col("draw"), F.lit(block_size)))
    )
    ordered_df = (
        segments.with_slots(samples_df)
        .withColumn("position", F.col("slot") * block_size + F.col("draw") % block_size)
        .withColumn(
            "target_weight",
            _lookup_by_source(
                (share / windows.period for share in windows.shares), "double"
            ),
        )
        .sortWithinPartitions("position")
    )
    added_cols = [
        "target_weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
    ]
    return ordered_df.select(
        *[
            F.col("document")[name].alias(name)
            for name in documents.drop(*added_cols).columns
        ],
        *added_cols,
    )


def damped_weights(
    documents: DataFrame, exponent: float = 0.5
) -> dict[str | None, int]:
    """Compute weights that stop large sources from dominating the mixture, without repeating documents.

    Up to the median source size, a source's weight equals its document count. Above the median, the weight grows in
    proportion to the size raised to ``exponent``.
    """
    sizes = dict(
        documents.groupBy("source")
        .count()
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    median_size = median_high(sizes.values() or [0])
    return {
        source: min(size, int(median_size * (size / median_size) ** exponent))
        for source, size in sizes.items()
    }


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Scale the positive weights, read as exact decimals, to the smallest integers with the same ratio."""
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("weights can't be negative")
    scale = lcm(*(weight.denominator for weight in exact_weights.values()))
    divisor = gcd(*(int(weight * scale) for weight in exact_weights.values()))
    return {
        source: int(weight * scale) // divisor
        for source, weight in exact_weights.items()
    }


@dataclass
class _Stretches:
    """A schedule split into segments that can be computed independently.

    ``bounds`` holds the segment boundaries, ``placed`` the number of blocks scheduled per source before each boundary,
    and ``supply`` the number of blocks available per source.
    """

    windows: PfairWindows
    supply: list[int]
    bounds: list[int]
    placed: list[list[int]]
    _filled: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def plan(
        cls, spark: SparkSession, windows: PfairWindows, available_blocks: list[int]
    ) -> "_Stretches":
        """Plan one segment per shuffle partition, ending with the first segment in which a source is exhausted."""
        max_slots = min(
            (
                windows.deadline(source, num_blocks) - 1
                for source, num_blocks in enumerate(available_blocks)
            ),
            default=0,
        )
        num_tasks = max(min(get_shuffle_partitions(spark), max_slots), 1)
        bounds = [task * max_slots // num_tasks for task in range(num_tasks + 1)]

        def compute_local_backlogs(slot_ranges: pa.Array) -> tuple[list[list[int]]]:
            return (
                [
                    windows.own_backlog(start, stop)
                    for start, stop in slot_ranges.to_pylist()
                ],
            )

        tasks_df = spark.range(
            0, num_tasks, 1, min(num_tasks, spark.sparkContext.defaultParallelism)
        )
        slot_range = F.array(
            *[
                _div((F.col("id") + offset) * max_slots, F.lit(num_tasks))
                for offset in (0, 1)
            ]
        )
        backlogs = sorted(
            with_arrow_columns(
                tasks_df, slot_range, "backlog array<int>", compute_local_backlogs
            ).collect()
        )
        scheduled_counts = windows.placed_before(
            bounds, [row.backlog for row in backlogs]
        )
        num_feasible = sum(
            not any(map(gt, counts, available_blocks)) for counts in scheduled_counts
        )
        return cls(
            windows,
            available_blocks,
            bounds[: num_feasible + 1],
            scheduled_counts[: num_feasible + 1],
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``number`` and ``block`` are in the mixture and add their slots, partitioned by segment."""
        num_segments = len(self.bounds) - 1
        block = F.col("block")
        block_ranges = [
            (source_id, segment, first, end - 1)
            for segment, counts in enumerate(pairwise(self.placed))
            for source_id, (first, end) in enumerate(zip(*counts))
            if first < end
        ]
        # Binned range join: a source's block ranges are similar in length, so a bin of that size overlaps only a few.
        bin_size = _lookup_by_source(
            num_blocks // num_segments + 1 for num_blocks in self.placed[-1]
        )
        bins = F.sequence(_div(F.col("first"), bin_size), _div(F.col("last"), bin_size))
        block_ranges = _create_dataframe(
            df.sparkSession,
            block_ranges,
            "number long, stretch int, first long, last long",
        )
        partitioned_df = (
            df.withColumn("bin", _div(block, bin_size))
            .join(
                F.broadcast(block_ranges.withColumn("bin", F.explode(bins))),
                ["number", "bin"],
            )
            .filter(block.between(F.col("first"), F.col("last")))
            .select(*df.columns, "stretch")
            .repartitionById(num_segments, "stretch")
        )
        block_key = F.array("stretch", "number", "block")
        return with_arrow_columns(
            partitioned_df,
            block_key,
            "release long, deadline long, slot long",
            self._slots,
        ).filter("slot >= 0")

    def _slots(self, block_keys: pa.Array) -> tuple[list[int], list[int], np.ndarray]:
        """Return the release, deadline and slot for each (segment, source, block). Slot -1 is past the mixture's end."""
        segments, sources, blocks = block_keys.flatten().to_numpy().reshape(-1, 3).T
        slots = np.empty(len(blocks), np.int64)
        for segment in np.unique(segments):
            in_segment, (first, end) = segments == segment, np.array(
                self.placed[segment : segment + 2]
            )
            if segment not in self._filled:
                self._filled = {segment: self._slots_by_source(segment)}
            slots[in_segment] = self._filled[segment][
                (lengths_to_offsets(end - first)[:-1] - first)[sources[in_segment]]
                + blocks[in_segment]
            ]
        sources = sources.tolist()
        blocks = blocks.tolist()
        return (
            [*map(self.windows.release, sources, blocks)],
            [*map(self.windows.deadline, sources, blocks)],
            slots,
        )

    def _slots_by_source(self, segment: int) -> np.ndarray:
        """Return a segment's slots, grouped by source."""
        (start, stop), (first, end) = self.bounds[segment : segment + 2], np.array(
            self.placed[segment : segment + 2]
        )
        slot_sources = np.fromiter(
            self.windows.fill(start, stop, self.placed[segment]), np.int32, stop - start
        )
        slots = start + np.argsort(slot_sources, kind="stable")
        unfilled_indices = (lengths_to_offsets(end - first)[:-1] + self.supply - first)[
            end > self.supply
        ]
        slots[slots >= slots[unfilled_indices].min(initial=stop)] = -1
        return slots


def _rank_within_source(
    documents: DataFrame, sources: list[str | None], seed: int
) -> tuple[DataFrame, list[int]]:
    """Return each ``document`` with its source ``number`` and ``rank`` in the shuffled source, plus the source sizes.

    To avoid sorting a whole source in one task, each source is split into hash ranges. Ranks within a range are
    offset by the cumulative row count of the preceding ranges.
    """
    spark = documents.sparkSession
    source_ids_df = F.broadcast(
        _create_dataframe(spark, list(enumerate(sources)), "number long, name string")
    )
    df = documents.select(
        F.struct("*").alias("document"),
        "source",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32).alias("hash"),
    ).join(source_ids_df, F.col("source").eqNullSafe(F.col("name")))
    counts = dict(df.groupBy("number").count().collect())
    sizes = [counts.get(source_id, 0) for source_id in range(len(sources))]
    range_size = max(sum(sizes) / (RANGES_PER_TASK * get_shuffle_partitions(spark)), 1)
    num_ranges = _lookup_by_source(ceil(size / range_size) for size in sizes)
    df = df.withColumn("range", F.shiftright(F.col("hash") * num_ranges, 32))

    range_offsets, cumulative_counts = [], Counter()
    for source_id, hash_range, count in sorted(
        df.groupBy("number", "range").count().collect()
    ):
        range_offsets.append((source_id, hash_range, cumulative_counts[source_id]))
        cumulative_counts[source_id] += count
    content_hash = row_hash([F.col("document")[name] for name in documents.columns])
    rank_in_range = (
        F.row_number().over(
            Window.partitionBy("number", "range").orderBy("hash", content_hash)
        )
        - 1
    )
    df = df.join(
        F.broadcast(
            _create_dataframe(
                spark, range_offsets, "number long, range long, start long"
            )
        ),
        ["number", "range"],
    )
    return (
        df.select("document", "number", (F.col("start") + rank_in_range).alias("rank")),
        sizes,
    )


def _create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(fields.names)
    }
    return spark.createDataFrame(pa.table(columns), fields)


def _lookup_by_source(values: Iterable[float], data_type: str = "long") -> Column:
    """Return a column that indexes ``values`` by the row's source ``number``."""
    return F.from_json(F.lit(str(list(values))), f"array<{data_type}>")[F.col("number")]


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
