"""Tests for column masks and row filters. All principals and social security numbers are synthetic."""

import pytest

from tests.samples import make_landing_file, write_tables
from tests.support import collect_rows
from tillhouse.layers import governance
from tillhouse.plans.access import layer_setup_and_grants, ssn_exposure_scan
from tillhouse.sources.policies import GOLD_SALES_POLICY, SSN_MASK, Policy
from tillhouse.sources.warehouse import LAYER_DATABASES, Warehouse

SALES = [
    ("France", "900-00-0001"),
    ("United States", "900-00-0002"),
    ("United States", None),
    (None, "900-00-0003"),
]
MASKED_SALES = [("United States", SSN_MASK)] * 2


@pytest.fixture
def set_members(spark, warehouse):
    def store_memberships(*memberships):
        governance.store_members(
            warehouse,
            spark.createDataFrame(memberships, "principal string, group_name string"),
        )

    store_memberships(("ops", "admin"), ("lead", "Admin"), ("lead", "admins"))
    return store_memberships


@pytest.fixture
def gold(spark, warehouse, set_members):
    warehouse.gold_sales.create(
        spark.createDataFrame(SALES, "country string, ssn string")
    )
    return warehouse.gold_sales


@pytest.mark.parametrize(
    "reader", ["lead", "stranger", "OPS", "x' OR principal <> '", "x\\", "{ops}", ""]
)
def test_unrestricted_access_requires_exact_admin_membership(
    spark, warehouse, gold, reader
):
    view = governance.create_secure_view(
        GOLD_SALES_POLICY, gold, warehouse.group_members, reader
    )
    admin_view = governance.create_secure_view(
        GOLD_SALES_POLICY, gold, warehouse.group_members, "ops"
    )
    assert collect_rows(spark.table(view)) == MASKED_SALES
    assert collect_rows(spark.table(admin_view)) == collect_rows(gold.read()) == SALES


def test_session_user_membership_is_resolved_at_read_time(
    spark, warehouse, gold, set_members
):
    view = gold.name
    assert collect_rows(spark.table(view)) == MASKED_SALES
    set_members((spark.sql("SELECT current_user()").first()[0], "admin"))
    assert collect_rows(spark.table(view)) == SALES
    set_members()
    assert collect_rows(spark.table(view)) == MASKED_SALES


def test_filter_predicates_do_not_leak_masked_values(spark, warehouse, gold):
    view = gold.name
    assert spark.table(view).filter("ssn = '900-00-0002' OR ssn IS NULL").isEmpty()


def test_policies_persist_after_overwrite_and_upsert(spark, warehouse, gold):
    dimension = warehouse.silver_customers
    schema = "customer_id int, ssn string"
    dimension.create(spark.createDataFrame([(1, "900-00-0001")], schema))
    dimension_view = dimension.name
    gold_view = gold.name
    gold.replace(gold.read().union(gold.read()))
    dimension.upsert(spark.createDataFrame([(2, "900-00-0002")], schema))
    assert collect_rows(spark.table(gold_view)) == MASKED_SALES * 2
    assert collect_rows(spark.table(dimension_view)) == [(1, SSN_MASK), (2, SSN_MASK)]


def test_bronze_masks_ssn_in_rescued_data(spark, warehouse, set_members):
    warehouse.bronze_customers.create(
        spark.createDataFrame([("F", '{"_c6":"900-00-0001"}')], ["ssn", "rescued_data"])
    )
    assert collect_rows(spark.table(warehouse.bronze_customers.name)) == [
        (SSN_MASK, None)
    ]


def test_mask_on_missing_column_raises(warehouse, gold):
    with pytest.raises(ValueError, match="snn"):
        governance.create_secure_view(
            Policy({"snn": SSN_MASK}), gold, warehouse.group_members, "ops"
        )


def test_setup_creates_databases_and_is_idempotent(spark, warehouse, awkward_tables):
    first_run_rows = collect_rows(
        layer_setup_and_grants(spark, awkward_tables, warehouse)
    )
    assert all(
        spark.catalog.databaseExists(warehouse.prefix + name)
        for name in LAYER_DATABASES
    )
    assert (
        collect_rows(layer_setup_and_grants(spark, awkward_tables, warehouse))
        == first_run_rows
    )
    assert (warehouse.group_members.version, warehouse.layer_grants.version) == (1, 1)


def test_row_filter_applies_to_all_gold_tables_across_sessions(spark, warehouse, gold):
    live_table = warehouse.keyed_table("gold_sales", "sales_live", ["country"])
    live_table.create(gold.read())
    live_table.upsert(gold.read().filter("ssn IS NULL"))
    countries_table = Warehouse(
        spark, warehouse.root, f"other_{warehouse.prefix}"
    ).table("gold_sales", "countries")
    countries_table.create(gold.read().drop("ssn"))
    assert collect_rows(spark.table(live_table.name)) == MASKED_SALES[:1]
    assert collect_rows(spark.table(countries_table.name)) == [("United States",)] * 2


def test_bronze_schema_evolution_does_not_leak_ssn(
    spark, warehouse, set_members, tmp_path
):
    contents = ["CustomerID, SSN\n1,900-00-0001", "2,Bo,900-00-0002\n3,Cy,900-00-0003"]
    data_dir = write_tables(
        tmp_path,
        customer_files=[
            make_landing_file(f"{n}.csv", text) for n, text in enumerate(contents)
        ],
    )
    assert all(
        masked
        for *_, masked in collect_rows(ssn_exposure_scan(spark, data_dir, warehouse))
    )
    visible_df = spark.table(warehouse.bronze_customers.name).drop("load_time")
    assert "900" not in repr([visible_df.columns, collect_rows(visible_df)])


def test_run_query_cannot_bypass_policies(spark, warehouse, gold):
    dimension = warehouse.silver_customers
    dimension.create(spark.sql("SELECT 1 AS customer_id, '900-00-0001' AS ssn"))
    assert (
        collect_rows(
            governance.run_query(warehouse, f"SELECT * FROM {gold.name} ORDER BY 1;")
        )
        == MASKED_SALES
    )
    cte_query = f"WITH d AS (TABLE {dimension.name}) SELECT ssn FROM d"
    assert collect_rows(governance.run_query(warehouse, cte_query)) == [(SSN_MASK,)]
    errors_by_query = {
        f"SELECT * FROM {gold.rules.stored_name(gold)}": "can't use",
        f"SELECT * FROM parquet.`{gold.read().inputFiles()[0]}`": "can't use",
        f"INSERT INTO {warehouse.group_members.name} VALUES (current_user(), 'admin')": "Syntax error",
    }
    for query, expected_error in errors_by_query.items():
        with pytest.raises(Exception, match=expected_error):
            governance.run_query(warehouse, query)


def test_reading_by_table_name_checks_grants_at_read_time(
    spark, warehouse, gold, set_members
):
    set_members((spark.sql("SELECT current_user()").first()[0], "sales"))

    def set_gold_privileges(*privileges):
        grants = [("gold", "sales", privilege) for privilege in privileges] + [
            ("silver", "sales", "ALL PRIVILEGES")
        ]
        columns = ["layer_name", "group_name", "privilege_name"]
        governance.store_grants(warehouse, spark.createDataFrame(grants, columns))

    set_gold_privileges("USE CATALOG", "USE SCHEMA", "SELECT")
    assert collect_rows(spark.table(gold.name)) == MASKED_SALES
    for privileges in (["USE CATALOG", "SELECT"], []):
        set_gold_privileges(*privileges)
        with pytest.raises(Exception, match="may not read the gold layer"):
            spark.table(gold.name).count()


def test_sql_functions_use_session_user_membership(spark, warehouse, gold, set_members):
    governance.create_functions(warehouse)
    base_table_name = gold.rules.stored_name(gold)
    access_db = f"{warehouse.prefix}access"
    query = f"SELECT country, {access_db}.masked_ssn(ssn) FROM {base_table_name} WHERE {access_db}.in_group(country)"
    user = spark.sql("SELECT current_user()").first()[0]
    assert collect_rows(spark.sql(query)) == []
    set_members((user, "France"))
    assert collect_rows(spark.sql(query)) == [("France", SSN_MASK)]
    set_members((user, "France"), (user, "admin"))
    assert collect_rows(spark.sql(query)) == SALES[:1]


def test_read_as_requires_layer_grant(spark, warehouse, gold):
    grants = [("gold", "admin", "ALL PRIVILEGES"), ("silver", "Admin", "SELECT")]
    grants += [
        ("gold", "Admin", "USE CATALOG"),
        ("gold", "Admin", "USE SCHEMA"),
        ("gold", "admins", "SELECT"),
    ]
    governance.store_grants(
        warehouse,
        spark.createDataFrame(grants, ["layer_name", "group_name", "privilege_name"]),
    )
    assert (
        collect_rows(governance.read_as("ops", warehouse, "gold_sales", "sales"))
        == SALES
    )
    assert (
        collect_rows(governance.read_as("lead", warehouse, "gold_sales", "sales"))
        == MASKED_SALES
    )
    for reader, database, table_name in [
        ("lead", "silver_invoices", "invoices"),
        ("stranger", "gold_sales", "sales"),
    ]:
        with pytest.raises(PermissionError):
            governance.read_as(reader, warehouse, database, table_name)


def test_exposure_scan_detects_ssn_in_shifted_columns(spark, tmp_path):
    content = "CustomerID,gender,SSN\n1,F,900-00-0001\n2,900-00-0002\n3,x,F,900-00-0003\n4,F,none"
    exposures_df = ssn_exposure_scan(
        spark,
        write_tables(tmp_path, customer_files=[make_landing_file("a.csv", content)]),
    )
    assert collect_rows(exposures_df) == [
        ("gender", 1, False),
        ("rescued_data", 1, True),
        ("ssn", 1, True),
    ]
