"""Access control: grants, column masks and row filters.

Once group memberships are stored, each layer table's public name is a view that enforces its policy. The view resolves
the current user at query time and is recreated on every write, so it reflects membership and grant changes and
survives table rewrites. Jobs read and write the underlying tables. Views do not protect against direct access to the
table's files or the ``ungoverned`` database; restrict those with storage and metastore permissions.
"""

import re
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count
from tillhouse.functions.money import round_to_cents, sales_total
from tillhouse.sources.policies import (
    ADMIN_GROUP,
    ALL_PRIVILEGES,
    GOLD_SALES_POLICY,
    READ_PRIVILEGES,
    SSN_MASK,
    Policy,
    build_groups_sql,
)
from tillhouse.sources.table import Table, create_or_replace_view
from tillhouse.sources.warehouse import LAYER_DATABASES, UNGOVERNED_DATABASE, Warehouse

SSN_PATTERN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
# Matches SQL that could reference underlying tables, files or another principal's view, or call into the JVM.
_BYPASS_PATTERN = re.compile(
    rf"{UNGOVERNED_DATABASE}|(?:parquet|binaryfile|text|csv|json|xml)`?\s*(?:\.|/\*|--)|_governed_|identifier|\$\{{"
    r"|reflect|java_method",
    re.IGNORECASE,
)


def store_members(warehouse: Warehouse, members: DataFrame) -> None:
    """Store group memberships (principal, group_name). This enables column masks and row filters."""
    _write_if_changed(warehouse, warehouse.group_members, members)


def store_grants(warehouse: Warehouse, grants: DataFrame) -> None:
    """Store group grants (layer_name, group_name, privilege_name). Subsequent reads require a grant."""
    _write_if_changed(warehouse, warehouse.layer_grants, grants)


def create_secure_view(
    policy: Policy, table: Table, members: Table, principal: str
) -> str:
    """Create a view that masks and filters a table for one principal, and return its name.

    Intended for tools that connect through a shared account. The view checks no grants, so sharing it grants access.
    """
    view_name = f"{table.name}_governed{_view_suffix(principal)}"
    groups_sql = build_groups_sql(principal, members.name)
    table_policy = policy.fitted_to([*table.schema.names, *policy.masks])
    create_or_replace_view(
        table.spark,
        view_name,
        table_policy.query(
            table.rules.stored_name(table), table.schema.names, groups_sql
        ),
    )
    return view_name


def create_functions(warehouse: Warehouse) -> None:
    """Create the SQL functions ``in_group(name)`` and ``masked_ssn(ssn)`` for custom views, if memberships are stored."""
    if not warehouse.group_members.exists():
        return
    database = warehouse.group_members.name.partition(".")[0]
    groups_sql = f"SELECT collect_set(group_name) FROM {warehouse.group_members.name} WHERE principal = current_user()"
    definitions = {
        "in_group(name STRING)": f"array_contains(({groups_sql}), name)",
        "masked_ssn(ssn STRING)": f"if({database}.in_group('{ADMIN_GROUP}'), ssn, '{SSN_MASK}')",
    }
    for signature, body in definitions.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE FUNCTION {database}.{signature} RETURN {body}"
        )


def run_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run SQL as the session user. A governed warehouse allows only queries that use public table names."""
    warehouse.register_tables()
    if not warehouse.group_members.exists():
        return warehouse.spark.sql(statement)
    if bypass := _BYPASS_PATTERN.search(statement):
        raise PermissionError(
            f"a query of a governed warehouse can't use '{bypass[0]}'"
        )
    create_functions(warehouse)
    # Wrap the statement in parentheses so that anything other than a query fails to parse.
    return warehouse.spark.sql(f"({statement.rstrip().rstrip(';')}\n)")


def read_as(
    principal: str, warehouse: Warehouse, database: str, table_name: str
) -> DataFrame:
    """Read a table as the given principal. Raises ``PermissionError`` if their groups lack read access to its layer."""
    layer = database.partition("_")[0]
    privileges = effective_privileges(
        warehouse.group_members.read(), warehouse.layer_grants.read()
    ).filter("can_read")
    if privileges.filter(
        (F.col("principal") == principal) & (F.col("layer_name") == layer)
    ).isEmpty():
        raise PermissionError(f"{principal} may not read the {layer} layer")
    warehouse.create_database(database)
    table = warehouse.open(database, table_name)
    table.register()
    return _read_with_policy(table, principal)


def access_report(warehouse: Warehouse) -> DataFrame:
    """Report read access and counts of visible rows, masked rows and unmasked SSNs per principal and layer table.

    Visibility depends only on admin status, so each table is read as one authorized admin and one authorized non-admin.
    """
    members = warehouse.group_members.read()
    privileges = effective_privileges(members, warehouse.layer_grants.read()).filter(
        "can_read"
    )
    sample_principals = (
        privileges.groupBy("layer_name", "is_admin").agg(F.min("principal")).collect()
    )

    def compute_access_metrics(
        database: str, table: Table, is_admin: bool, principal: str
    ) -> DataFrame:
        visible_rows = _read_with_policy(table, principal)
        ssn = (
            F.col("ssn")
            if "ssn" in visible_rows.columns
            else F.lit(None).cast("string")
        )
        counts = [
            F.count("*"),
            F.count_if(ssn == SSN_MASK),
            F.count_distinct(F.nullif(ssn, F.lit(SSN_MASK))),
        ]
        return visible_rows.agg(F.lit(database), F.lit(is_admin), F.lit(True), *counts)

    key_schema = "table_name string, is_admin boolean, allowed boolean"
    empty_metrics = warehouse.spark.createDataFrame(
        [], f"{key_schema}, row_count bigint, masked_rows bigint, clear_ssns bigint"
    )
    table_metrics = [
        compute_access_metrics(database, table, is_admin, principal)
        for database, table in zip(LAYER_DATABASES, warehouse.layer_tables)
        for layer, is_admin, principal in sample_principals
        if database.partition("_")[0] == layer
    ]
    return (
        _principals_with_admin_flag(members)
        .withColumn("table_name", F.explode(F.lit(list(LAYER_DATABASES))))
        .withColumn("layer_name", F.substring_index("table_name", "_", 1))
        .join(privileges.drop("is_admin"), ["principal", "layer_name"], "left")
        .withColumn("allowed", F.col("can_read").isNotNull())
        .join(
            reduce(DataFrame.union, table_metrics, empty_metrics.limit(0)),
            ["table_name", "is_admin", "allowed"],
            "left",
        )
        .select(
            "principal",
            "table_name",
            "allowed",
            "row_count",
            "masked_rows",
            "clear_ssns",
        )
    )


def scan_ssn_exposure(df: DataFrame, policy: Policy) -> DataFrame:
    """Report each string column containing SSN-like values, with its ``ssn_rows`` count and whether it is ``masked``.

    Masks apply to columns, not values, so a misaligned field can leak an SSN into an unmasked column.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    matching_columns = F.array_compact(
        F.array(
            *[F.when(F.col(name).rlike(SSN_PATTERN), name) for name in string_columns]
        )
    )
    return (
        df.select(F.explode(matching_columns).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("ssn_rows"))
        .withColumn(
            "masked",
            F.col("column_name").isin(list(policy.fitted_to(df.columns).masks)),
        )
    )


def effective_privileges(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each principal's combined group privileges per layer, and whether they grant read access."""
    layers = grants.agg(F.collect_set("layer_name")).scalar()
    granted = members.join(grants.distinct(), "group_name").groupBy(
        "principal", "layer_name"
    )
    granted = granted.agg(
        F.sort_array(F.collect_set("privilege_name")).alias("privileges")
    )
    privileges = F.coalesce("privileges", F.array())
    missing_privileges = F.array_except(F.lit(READ_PRIVILEGES), privileges)
    can_read = F.array_contains(privileges, ALL_PRIVILEGES) | (
        F.size(missing_privileges) == 0
    )
    principal_layers = (
        _principals_with_admin_flag(members)
        .withColumn("layers", layers)
        .withColumn("layer_name", F.explode("layers"))
    )
    return principal_layers.join(granted, ["principal", "layer_name"], "left").select(
        "principal",
        "layer_name",
        privileges.alias("privileges"),
        can_read.alias("can_read"),
        "is_admin",
    )


def yearly_sales_by_reader(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Compute yearly sales metrics over the lines visible to each principal under the gold row filter.

    Visibility depends only on admin status, so the metrics are computed twice rather than once per principal.
    """
    totals = lines.groupBy("invoice_year", "country", "customer_id").agg(
        line_count(), sales_total().alias("amount")
    )
    yearly_metrics = (
        totals.withColumn(
            "is_admin", F.explode(_visible_to_admin_flags(GOLD_SALES_POLICY))
        )
        .groupBy("is_admin", "invoice_year")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("customer_id").alias("customers"),
            round_to_cents(F.sum("amount")).cast("double").alias("amount"),
        )
    )
    return (
        _principals_with_admin_flag(members)
        .join(yearly_metrics, "is_admin")
        .drop("is_admin")
    )


def _visible_to_admin_flags(policy: Policy) -> Column:
    return F.when(F.expr(policy.visible_rows), F.lit([True, False])).otherwise(
        F.lit([True])
    )


def _principals_with_admin_flag(members: DataFrame) -> DataFrame:
    return members.groupBy("principal").agg(
        F.bool_or(F.col("group_name") == ADMIN_GROUP).alias("is_admin")
    )


def _read_with_policy(table: Table, principal: str) -> DataFrame:
    return table.spark.sql(table.rules.query(table, principal))


def _write_if_changed(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    if not table.exists():
        table.create(df.distinct())
        warehouse.register_tables()
    elif df.subtract(table.read()).union(table.read().subtract(df)).isEmpty():
        table.register()
    else:
        table.replace(df.distinct())


def _view_suffix(principal: str) -> str:
    """Return a view name suffix unique to the principal. A hash is needed since view names lose case and punctuation."""
    return f"_{re.sub(r'[^a-z0-9]+', '_', principal.lower())}_{sha256(principal.encode()).hexdigest()[:12]}"
