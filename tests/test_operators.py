"""Check the generic operators against brute-force results, with broadcast joins disabled to mimic large tables."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.samples import make_invoice_row, write_tables
from tests.support import assert_matches_sql, sort_rows, collect_rows, settings
from tillhouse.operators import baskets, components, cooccurrence, pruning
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.ordering import with_exclusive_prefix_sums, with_lag_and_lead
from tillhouse.operators.sketches import estimate_rolling_distinct
from tillhouse.operators.skew import fits_broadcast, find_hot_keys, skew_join
from tillhouse.plans import products, products_sql
from tillhouse.sources.scratch import materialize


@pytest.fixture(autouse=True)
def many_partitions(spark, without_broadcasts):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_include_null(spark):
    keys_df = spark.range(900).select(
        F.expr("CASE WHEN id < 300 THEN 5 WHEN id >= 600 THEN id END").alias("key")
    )
    assert set(find_hot_keys(keys_df, "key")) == {5, None}
    assert find_hot_keys(keys_df.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    keys = [1] * 200 + [None] * 100 + [2] * 100 + list(range(3, 60))
    facts_df = spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key int, value int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (4, "d"), (99, "e")], "key int, name string"
    )
    assert collect_rows(skew_join(facts_df, lookup_df, "key", how)) == collect_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_identical_rows_across_partitions(spark):
    facts_df = spark.range(0, 64_000, 1, 64).select(
        F.expr("if(id % 2 = 0, 0, id)").alias("id")
    )
    lookup_df = spark.range(64_000).withColumn("name", F.col("id").cast("string"))
    assert max_partition_size(facts_df.join(lookup_df, "id", "left")) > 32_000
    assert max_partition_size(skew_join(facts_df, lookup_df, "id", "left")) < 20_000


@pytest.mark.parametrize(
    ("listed_values", "kept"),
    [(5, [2, 5]), (1, [2, 3, 4, 5])],
    ids=["listed", "as a range"],
)
@pytest.mark.parametrize("nulls", [[], [None]], ids=["without null", "with null"])
def test_pruning_predicate_matches_all_batch_values(
    spark, monkeypatch, listed_values, kept, nulls
):
    monkeypatch.setattr(pruning, "MAX_LISTED_VALUES", listed_values)
    target_df, batch_df = (
        spark.createDataFrame(values, "int")
        for values in ([*range(9), None], [2, 5, 5, *nulls])
    )
    assert [
        value
        for (value,) in collect_rows(
            target_df.filter(pruning.build_pruning_predicate("value", batch_df))
        )
    ] == kept + nulls


def test_exclusive_prefix_sums_span_partitions_and_exclude_ties(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(40)]), rng.randint(-5, 9)) for _ in range(400)]

    def sort_key(key):
        return -1 if key is None else key

    df = spark.createDataFrame(rows, "key int, value int")
    result_df = with_exclusive_prefix_sums(df, ["key"], total=F.col("value"))
    expected = [
        (key, value, sum(v for k, v in rows if sort_key(k) < sort_key(key)))
        for key, value in rows
    ]
    assert collect_rows(result_df) == sort_rows(expected)
    assert max_partition_size(result_df) < 100
    assert [row.key for row in result_df.collect()] == sorted(
        (key for key, _ in rows), key=sort_key
    )


@pytest.mark.parametrize("hot", [[], [1], [1, 2]])
def test_lag_and_lead_cross_day_boundaries_for_hot_keys(spark, hot):
    hours = random.Random(4).sample(range(3000), 600)
    events = [
        (1 if hour % 4 else 2, datetime(2022, 1, 1) + timedelta(hours=hour), hour)
        for hour in hours
    ]
    expected = []
    for key in (1, 2):
        key_events = sorted(event for event in events if event[0] == key)
        padded_values = [None, *[event[2:] for event in key_events], None]
        expected += [
            (*event, n + 1, padded_values[n], padded_values[n + 2])
            for n, event in enumerate(key_events)
        ]
    df = spark.createDataFrame(events, "key int, time timestamp_ntz, hour int")
    result_df = with_lag_and_lead(df, "key", ["time"], ["hour"], hot)
    assert collect_rows(result_df) == sort_rows(expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    node_ids = random.Random(6).sample(range(-(2**61), 2**61), 900)
    groups = [node_ids[:300], node_ids[300:800], node_ids[800:890]]
    edges = [*pairwise(groups[0]), *[(max(groups[1]), node) for node in groups[1]]]
    edges += [
        *pairwise([*groups[2], groups[2][0]]),
        *edges[:50],
        (node_ids[-1], node_ids[-1]),
    ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_rows(
        find_connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ) == sort_rows(expected)


@pytest.fixture
def shopping():
    rng = random.Random(8)
    codes = ["", "A", "A ", "B", "C", "a", "É", "\U0001f600", "～", "rare"]
    return [
        sorted(rng.sample(codes[:-1], rng.choice([0, 1, 2, 3, 6]))) for _ in range(120)
    ] + [sorted(codes)]


def make_baskets(spark, transactions):
    return spark.createDataFrame(
        [(items,) for items in transactions], "items array<string>"
    )


def reference_co_purchase_ranks(transactions) -> list[tuple]:
    ranked_pairs = []
    for item in set().union(*transactions):
        counts = Counter(
            other
            for items in transactions
            if item in items
            for other in items
            if other != item
        )
        ranked_items = sorted(counts, key=lambda other: (-counts[other], other))
        ranked_pairs += [
            (item, other, counts[other], rank)
            for rank, other in enumerate(ranked_items, 1)
        ]
    return ranked_pairs


@pytest.mark.parametrize(
    "counters", [25, 1000], ids=["handed on early", "held to the end"]
)
def test_cooccurrence_counts_are_summed_across_blocks(
    spark, shopping, monkeypatch, counters
):
    monkeypatch.setattr(cooccurrence, "ENTRIES_PER_BLOCK", 10)
    monkeypatch.setattr(cooccurrence, "COUNTERS_PER_TASK", counters)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_rows(
            cooccurrence.count_cooccurrences(make_baskets(spark, shopping))
        )
    assert actual == sort_rows(reference_co_purchase_ranks(shopping))


def test_cooccurrence_filters_apply_to_final_counts(spark, shopping):
    expected = [
        row
        for row in reference_co_purchase_ranks(shopping)
        if row[2] >= 14 and row[3] <= 4
    ]
    assert 0 < len(expected) < 36
    assert collect_rows(
        cooccurrence.count_cooccurrences(
            make_baskets(spark, shopping), at_least=14, top=4
        )
    ) == sort_rows(expected)


def test_cooccurrence_counts_are_independent_of_common_item_list(
    spark, shopping, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "ENTRIES_PER_BLOCK", 10)
    monkeypatch.setattr(cooccurrence, "COUNTERS_PER_TASK", 60)
    common_items = ["rare", "in no basket", "É", "", "A", "É"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_rows(
            cooccurrence.count_cooccurrences(
                make_baskets(spark, shopping), common=common_items
            )
        )
    assert actual == sort_rows(reference_co_purchase_ranks(shopping))


@pytest.mark.parametrize("top", [1, 4])
def test_top_n_breaks_ties_by_code_regardless_of_common_item_list(spark, shopping, top):
    common_items = ["～", "rare", "É", "a", "C", "A ", ""]
    result_df = cooccurrence.count_cooccurrences(
        make_baskets(spark, shopping), top=top, common=common_items
    )
    assert collect_rows(result_df) == sort_rows(
        row for row in reference_co_purchase_ranks(shopping) if row[3] <= top
    )


def test_only_items_outside_capped_common_list_are_shuffled_as_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "MAX_LISTED_ITEMS", 2)
    baskets_df = make_baskets(spark, [["A", "B", "C"], ["B", "C"], ["C"]])
    common_items = baskets.get_most_frequent_items(baskets.count_items(baskets_df))
    assert common_items == ["C", "B"]
    partial_counts_df = cooccurrence._count_partial_cooccurrences(
        baskets_df, pa.array(common_items)
    )
    assert collect_rows(partial_counts_df.select(F.explode("other")).distinct()) == [
        ("A",)
    ]


@pytest.mark.parametrize("listed_items", [1, 100])
def test_product_pairs_handle_nulls_duplicates_and_single_line_invoices(
    spark, tmp_path, monkeypatch, listed_items
):
    monkeypatch.setattr(baskets, "MAX_LISTED_ITEMS", listed_items)
    invoices = {
        1: ["A", "A", "", None],
        2: ["A", "", "B"],
        3: ["alone"],
        4: [None],
        None: ["A", "B"],
    }
    invoice_rows = [
        make_invoice_row(invoiceno=invoice_no, stockcode=code)
        for invoice_no, codes in invoices.items()
        for code in codes
    ]
    data_dir = write_tables(tmp_path, invoices_raw=invoice_rows)
    result_df = products.products_bought_together(spark, data_dir)
    assert assert_matches_sql(result_df, products_sql.BOUGHT_TOGETHER, data_dir) == 6


@pytest.mark.parametrize("listed_items", [0, 100])
def test_finds_frequent_itemsets_of_every_size(
    spark, shopping, monkeypatch, listed_items
):
    monkeypatch.setattr(baskets, "MAX_LISTED_ITEMS", listed_items)
    counts = Counter(
        itemset
        for items in shopping
        for size in range(2, 11)
        for itemset in combinations(items, size)
    )
    expected = [(itemset, count) for itemset, count in counts.items() if count >= 6]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert collect_rows(
        baskets.find_frequent_itemsets(make_baskets(spark, shopping), 6)
    ) == sort_rows(expected)


def test_rolling_distinct_counts_are_exact_at_low_cardinality(spark):
    rng, start = random.Random(9), date(2021, 12, 20)
    visits = [
        (rng.choice([*range(20), *range(45, 70)]), rng.randrange(60))
        for _ in range(200)
    ] + [(0, 1), (70, 1)]
    expected = [
        (
            window,
            start + timedelta(day),
            len(
                {user for visit_day, user in visits if day - window < visit_day <= day}
            ),
        )
        for window in (1, 7, 365)
        for day in range(71)
    ]
    df = spark.createDataFrame(
        [(start + timedelta(day), user) for day, user in visits], "day date, who bigint"
    )
    assert collect_rows(
        estimate_rolling_distinct(df, "day", "who", [1, 7, 365])
    ) == sort_rows(expected)


def test_connected_components_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 40)
    chain_df = spark.range(200).selectExpr("id", "id + 1")
    assert collect_rows(find_connected_components(chain_df)) == sort_rows(
        (node, 0) for node in range(1, 201)
    )


def test_fits_broadcast_requires_file_backed_data_within_threshold(spark):
    materialized_df = materialize(spark.range(10_000))
    for threshold, expected in [("10MB", True), ("2k", False), ("-1", False)]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(materialized_df) == expected
    assert not fits_broadcast(spark.range(10**12))
