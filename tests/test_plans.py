"""Check query plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import make_invoice_row, version, write_tables
from tests.support import assert_matches_sql, collect_rows, settings
from tillhouse.layers import gold
from tillhouse.layers.silver_customers import ATTRIBUTES, CUSTOMER_DIMENSION
from tillhouse.operators import skew
from tillhouse.plans import (
    buyers,
    dimension,
    invoices,
    marts,
    marts_sql,
    products,
    sales,
)
from tillhouse.plans.inputs import Inputs
from tillhouse.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_gold_pushes_down_filters_prunes_columns_and_aggregates_before_join(
    spark, small_tables, plan_of
):
    inputs = Inputs(spark, small_tables)
    plan = plan_of(gold.build_sales(inputs.lines, inputs.versions))
    lines_scan, versions_scan = re.findall(r"FileScan .*", plan)
    assert (
        "GreaterThan(quantity,0)" in lines_scan
        and "EqualTo(is_current,true)" in versions_scan
    )
    assert not re.search(
        "description|stockcode|rescued_data|load_time", lines_scan + versions_scan
    )
    assert plan.index("Join") < plan.index("partial_sum") < plan.index("FileScan")


@pytest.mark.parametrize(
    "job",
    [
        buyers.customer_rfm_scores,
        buyers.customer_sales_concentration,
        buyers.top_customers_by_country,
        dimension.scd2_change_detection,
        dimension.scd2_integrity_audit,
        invoices.invoice_redeliveries,
        marts.invoices_with_customers,
        products.product_preference_by_gender,
        products.products_bought_together,
        sales.sales_daily_moving_totals,
    ],
)
def test_no_cross_join_forced_broadcast_python_udf_or_single_partition_sort(
    spark, small_tables, plan_of, job
):
    plan = plan_of(job(spark, small_tables))
    assert not re.search(
        r"Cartesian|Broadcast|BatchEvalPython|(Sort|Window) .*\n.*Exchange SinglePartition",
        plan,
    )


def test_customer_join_distributes_skewed_key_across_partitions(spark, typical_tables):
    inputs = Inputs(spark, typical_tables)
    skewed_id = F.when(F.pmod(F.hash("invoice_no"), F.lit(3)) == 0, 1).otherwise(
        F.col("customer_id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = gold.join_current_customers(
            inputs.lines.withColumn("customer_id", skewed_id), inputs.versions
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_customer_join_uses_shuffled_hash_join_with_small_build_partitions(
    spark, awkward_tables, plan_of, monkeypatch
):
    plan = plan_of(marts.invoices_with_customers(spark, awkward_tables))
    assert re.search("ShuffledHashJoin .* LeftOuter, BuildRight", plan)
    assert "Sort" not in plan and plan.count("Exchange") == 2

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    joined_df = marts.invoices_with_customers(spark, awkward_tables)
    customer_count = Inputs(spark, awkward_tables).versions.filter("is_current").count()
    assert (
        joined_df.rdd.getNumPartitions()
        >= customer_count
        > skew.get_shuffle_partitions(spark)
    )
    assert_matches_sql(joined_df, marts_sql.LINES_WITH_CUSTOMERS, awkward_tables)


def test_shuffle_keeps_invoice_level_columns_adjacent(spark, awkward_tables, capsys):
    marts.invoices_with_customers(spark, awkward_tables).explain("formatted")
    exchange_input = re.search(
        r"\) Exchange\nInput .*invoice_no.*", capsys.readouterr().out
    ).group()
    columns = [
        name for name in re.findall(r"(\w+)#", exchange_input) if name != "_salt"
    ]
    assert columns[-4:] == ["stock_code", "quantity", "unit_price", "description"]


def test_customer_join_preserves_columns_null_keys_and_duplicates(spark, tmp_path):
    invoice_rows = [
        make_invoice_row(),
        make_invoice_row(),
        make_invoice_row(customerid=None, description=""),
        make_invoice_row(customerid=2, country=None),
        make_invoice_row(customerid=3),
    ]
    customer_versions = [
        version(1, "Al"),
        version(1, "Al"),
        version(2, "Bo", expiration="2021-06-01 00:00:00"),
    ]
    data_dir = write_tables(
        tmp_path, invoices_raw=invoice_rows, customer_versions=customer_versions
    )
    assert (
        assert_matches_sql(
            marts.invoices_with_customers(spark, data_dir),
            marts_sql.LINES_WITH_CUSTOMERS,
            data_dir,
        )
        == 7
    )

    inputs = Inputs(spark, data_dir)
    lines_df = inputs.lines.select(
        F.lit("web").alias("channel"), "quantity", "customer_id"
    )
    joined_df = gold.join_current_customers(lines_df, inputs.versions)
    assert joined_df.columns == [*lines_df.columns, *ATTRIBUTES]
    assert (
        collect_rows(joined_df.filter("customer_name = 'Al'").select(lines_df.columns))
        == [("web", 1, 1)] * 4
    )


def test_keyed_table_read_uses_single_join_and_pushes_down_filters(
    spark, warehouse, plan_of
):
    table = warehouse.keyed_table("gold_sales", "ids", ["id"])
    for batch_size in (9, 3, 2, 1):
        table.upsert(spark.range(batch_size, numPartitions=1))
    for df in (table.read(), spark.table(table.name)):
        plan = plan_of(df.filter("id = 7"))
        assert plan.count("Join") == 1
        assert "EqualTo(id,7)" in re.search(r"FileScan .*", plan).group()


def test_refreshed_gold_read_uses_partition_pruning_without_join(
    spark, warehouse, small_tables, plan_of
):
    marts.gold_incremental_refresh(spark, small_tables, warehouse)
    table = warehouse.open("gold_sales", "sales_refreshed")
    for df in (table.read(), spark.table(table.name), table.read([(202207, 0)])):
        plan = plan_of(df)
        assert not re.search("Join|Exchange", plan)
        assert re.search(r"PartitionFilters: \[.*month", plan)


def test_small_batch_change_detection_does_not_sort_or_shuffle_dimension(
    spark, large_tables, plan_of
):
    inputs = Inputs(spark, large_tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = plan_of(
            CUSTOMER_DIMENSION.changes(
                materialize(inputs.latest_records.limit(5)), inputs.versions
            )
        )
    assert "SortAggregate" not in plan
    assert (
        "Exchange"
        not in plan[plan.rindex("BroadcastHashJoin") : plan.index("customer_versions")]
    )
