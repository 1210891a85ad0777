"""Tests for proportionate-fair (Pfair) mixing: the lag bound on every prefix and parity with a sequential scheduler."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise
from math import ceil, floor

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests import support
from tests.llm.support import prose, stored, table
from tillhouse.llm import jobs, mixing
from tillhouse.llm.pfair import PfairWindows

SOURCE_SCHEMA = "doc_id long, source string"


def make_corpus(spark, sizes):
    return table(spark, enumerate(Counter(sizes).elements()), SOURCE_SCHEMA)


def max_lag(sources, weights):
    """Return the largest absolute difference between any source's count and its weighted share over all prefixes."""
    total_weight = sum(weights.values())
    counts = Counter()
    peak_lag = 0
    for length, source in enumerate(sources, 1):
        counts[source] += 1
        peak_lag = max(
            peak_lag,
            *[
                abs(counts[name] - Fraction(weight * length, total_weight))
                for name, weight in weights.items()
            ],
        )
    return peak_lag


def reference_schedule(weights, block_counts):
    """Yield (source, release, deadline) for each slot, stopping when the selected source has no blocks left."""
    periods = {
        name: Fraction(sum(weights.values()), weight)
        for name, weight in weights.items()
    }
    scheduled = Counter()
    while True:
        windows = {
            name: (
                floor(scheduled[name] * period),
                ceil((scheduled[name] + 1) * period),
            )
            for name, period in periods.items()
        }
        source = min(
            (name for name in periods if windows[name][0] <= scheduled.total()),
            key=lambda name: windows[name][1],
        )
        if scheduled[source] == block_counts[source]:
            return
        scheduled[source] += 1
        yield source, *windows[source]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(1, 60), min_size=1, max_size=12))
def test_lag_stays_below_one_block(weights):
    schedule = list(PfairWindows(weights).fill(0, 2 * sum(weights), [0] * len(weights)))
    assert (
        len(schedule) == 2 * sum(weights)
        and max_lag(schedule, dict(enumerate(weights))) < 1
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    strategies.lists(
        strategies.integers(1, 9) | strategies.integers(1, 500), min_size=1, max_size=12
    ),
    strategies.lists(strategies.integers(0, 600), max_size=30),
)
def test_independently_scheduled_ranges_match_full_schedule(weights, split_points):
    windows = PfairWindows(weights)
    bounds = sorted([0, *split_points, 600])
    start_counts = windows.placed_before(
        bounds, [windows.own_backlog(*span) for span in pairwise(bounds)]
    )
    combined = [
        source
        for span, counts in zip(pairwise(bounds), start_counts)
        for source in windows.fill(*span, counts)
    ]
    assert combined == list(windows.fill(0, 600, [0] * len(weights)))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("block_size, max_epochs", [(1, 1), (8, 1), (3, 4)])
def test_mixture_order_matches_reference_schedule(spark, block_size, max_epochs):
    sizes = {"web": 3000, "books": 400, None: 101, "unwanted": 50}
    weights = {"web": 7, "books": 4, None: 2}
    mixed = mixing.mix_documents(
        make_corpus(spark, sizes), weights, block_size, max_epochs
    ).collect()
    slots = reference_schedule(
        weights, {name: size * max_epochs // block_size for name, size in sizes.items()}
    )
    assert [(row.source, row.release, row.deadline) for row in mixed] == [
        s for s in slots for _ in range(block_size)
    ]
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    assert max_lag([row.source for row in mixed], weights) < block_size
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert max(row.epoch for row in mixed) == max_epochs - 1


def test_high_precision_weights_match_reference_schedule(spark):
    sizes = {"a": 900, "b": 700, "c": 2, "d": 5}
    weights = {"a": 2**0.5, "b": 1, "c": 0.01 / 3, "d": 1e-30}
    mixed = mixing.mix_documents(make_corpus(spark, sizes), weights).collect()
    expected = reference_schedule(
        {name: Fraction(str(weight)) for name, weight in weights.items()}, sizes
    )
    assert [(row.source, row.release, row.deadline) for row in mixed] == list(expected)


def test_single_document_source_is_scheduled_in_large_corpus(spark):
    source_col = (
        F.when(F.col("id") == 0, "rare")
        .when(F.col("id") % 3 == 0, "books")
        .otherwise("web")
    )
    docs_df = spark.range(300_001).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    sizes = {"web": 200_000, "books": 100_000, "rare": 1}
    mixed = mixing.mix_documents(docs_df, sizes).toPandas()
    assert (
        mixed.position.tolist() == list(range(300_001))
        and Counter(mixed.source) == sizes
    )
    for name, size in sizes.items():
        assert (
            (mixed.source == name).cumsum() * len(mixed) - size * (mixed.position + 1)
        ).abs().max() < len(mixed)


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 300, "b": 100})
    weights = {"a": 0.75, "b": 0.25}
    baseline = mixing.mix_documents(docs_df, weights).collect()
    with support.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            mixing.mix_documents(docs_df.repartition(5), weights).collect() == baseline
        )
    reseeded_ids = [
        row.doc_id for row in mixing.mix_documents(docs_df, weights, seed=1).collect()
    ]
    assert sorted(reseeded_ids) == list(range(400)) and reseeded_ids != [
        row.doc_id for row in baseline
    ]


def test_single_source_is_evenly_distributed_across_partitions(spark):
    with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mixed_df = mixing.mix_documents(make_corpus(spark, {"hot": 4000}), {"hot": 1})
        assert [
            size
            for _, size in mixed_df.groupBy(F.spark_partition_id()).count().collect()
        ] == [500] * 8


def test_converts_weights_to_integers():
    assert mixing.to_integer_weights({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert mixing.to_integer_weights({"a": 1 / 3, "b": 2 / 3}) == {"a": 1, "b": 2}
    assert mixing.to_integer_weights({"a": 2**0.5, "b": 1}) == {
        "a": 14142135623730951,
        "b": 10**16,
    }
    with pytest.raises(ValueError, match="negative"):
        mixing.to_integer_weights({"a": -1, "b": 2})


def test_damping_downsamples_only_sources_above_median_size(spark):
    docs_df = make_corpus(spark, {"hot": 1600, "usual": 100, None: 1})
    weights = mixing.damped_weights(docs_df)
    assert weights == {"hot": 400, "usual": 100, None: 1}
    sources = [row.source for row in mixing.mix_documents(docs_df, weights).collect()]
    assert Counter(sources[:501]) == weights and max_lag(sources, weights) < 1


def test_preserves_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    input_rows = [
        (None, None, None, "n", "p"),
        *[(1, "a", "", "n", "p")] * 2,
        (1, "a", prose(1, 200_000), "n", "p"),
    ]
    docs_df = table(
        spark,
        input_rows,
        f"{SOURCE_SCHEMA}, text string, number string, Position string",
    )
    mixed_df = mixing.mix_documents(docs_df, mixing.damped_weights(docs_df))
    assert support.collect_rows(
        mixed_df.select("doc_id", "source", "text", "number")
    ) == support.collect_rows(docs_df.drop("position"))
    assert [row.position for row in mixed_df.collect()] == [0, 1, 2, 3]


def test_mixture_is_empty_for_empty_input_or_missing_weighted_source(spark):
    assert (
        mixing.mix_documents(
            make_corpus(spark, {}), mixing.damped_weights(make_corpus(spark, {}))
        ).collect()
        == []
    )
    assert (
        mixing.mix_documents(
            make_corpus(spark, {"a": 5}), {"missing": 2, "a": 1}
        ).collect()
        == []
    )


def test_job_interleaves_all_documents_of_balanced_corpus(spark, typical_tables):
    sizes = Counter(row["source"] for row in stored(typical_tables, "documents"))
    mixed = jobs.source_mixture(spark, typical_tables).collect()
    assert sorted(row.doc_id for row in mixed) == list(range(sizes.total()))
    assert max_lag([row.source for row in mixed], sizes) < 1
