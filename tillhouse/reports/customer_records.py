"""Customer feed reports: attribute changes, record hashes and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower
from tillhouse.functions.times import to_utc_date
from tillhouse.layers.silver_customers import ATTRIBUTES, CUSTOMER_DIMENSION
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize

PLACEHOLDER_SSN = "000-00-0000"


def fingerprints(records: DataFrame) -> DataFrame:
    """Return each distinct record with XXH64 hashes of its key and of the full row.

    The hash skips nulls, so moving a value into an adjacent null column leaves the row hash unchanged.
    Such collisions are flagged as ``ambiguous``: hash-based change detection would miss them.
    """
    hashed = records.select("customer_id", *ATTRIBUTES).distinct()
    hashed = hashed.withColumns(
        {"key_hash": F.xxhash64("customer_id"), "row_hash": F.xxhash64(*hashed.columns)}
    )
    return hashed.withColumn(
        "ambiguous",
        F.count("*").over(Window.partitionBy("customer_id", "row_hash")) > 1,
    )


def attribute_changes(records: DataFrame) -> DataFrame:
    """Count filled, cleared and replaced values, and the customers affected, per load month and attribute."""
    change_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("previous")[name].alias("old"),
            F.col(name).alias("new"),
        )
        for name in ATTRIBUTES
    ]
    load_month = F.trunc(to_utc_date("load_time"), "month")
    old, new = F.col("old"), F.col("new")
    return (
        CUSTOMER_DIMENSION.load_by_load(records)
        .filter(F.col("previous").isNotNull())
        .select(
            "customer_id",
            load_month.alias("load_month"),
            F.inline(F.array(*change_structs)),
        )
        .filter(~old.eqNullSafe(new))
        .groupBy("load_month", "attribute")
        .agg(
            F.count_if(old.isNull()).alias("filled"),
            F.count_if(new.isNull()).alias("cleared"),
            F.count_if(old != new).alias("replaced"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def identity_groups(records: DataFrame) -> DataFrame:
    """Assign each customer a ``group_id`` and ``group_size``, grouping IDs that ever shared an SSN or email."""
    linked_ids = _resolve_linked_ids(records)
    grouped = (
        records.select("customer_id").distinct().join(linked_ids, "customer_id", "left")
    )
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    with_counts = skew_join(
        grouped,
        linked_ids.groupBy("group_id").agg(F.count("*").alias("others")),
        "group_id",
        "left",
    )
    return with_counts.select(
        "customer_id",
        "group_id",
        (F.coalesce("others", F.lit(0)) + 1).alias("group_size"),
    )


def golden_records(records: DataFrame) -> DataFrame:
    """Build one record per identity group from the latest populated value of each attribute across its IDs."""

    def get_latest_populated(name: str) -> Column:
        is_populated = ~F.col(name).isin("", PLACEHOLDER_SSN)
        return F.max(
            F.when(is_populated, F.struct("load_time", F.col(name).alias("value")))
        ).alias(name)

    latest_by_id = records.groupBy("customer_id").agg(
        *map(get_latest_populated, ATTRIBUTES), F.max("load_time").alias("load_time")
    )
    return (
        latest_by_id.join(_resolve_linked_ids(records), "customer_id", "left")
        .groupBy(F.coalesce("group_id", "customer_id").alias("group_id"))
        .agg(
            F.count("*").alias("group_size"),
            *[F.max(name)["value"].alias(name) for name in ATTRIBUTES],
            F.max("load_time").alias("load_time"),
        )
    )


def _resolve_linked_ids(records: DataFrame) -> DataFrame:
    """Map each ``customer_id`` linked to a smaller ID to its ``group_id``, the minimum ID in its component.

    Customers that share a match key are linked only to the minimum ID with that key, so the number
    of edges stays linear rather than quadratic, even for a key shared by millions.
    """
    email = ascii_lower(F.trim("email"))
    identifiers = F.posexplode(
        F.array(F.nullif("ssn", F.lit(PLACEHOLDER_SSN)), email)
    ).alias("kind", "value")
    match_keys = records.select("customer_id", identifiers).filter(F.col("value") != "")
    match_keys = match_keys.select(
        "customer_id", F.concat_ws(":", "kind", "value").alias("mark")
    )
    id_bounds = match_keys.groupBy("mark").agg(
        F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
    )
    shared_keys = materialize(
        id_bounds.filter(F.col("least") < F.col("greatest")).drop("greatest")
    )
    edges = skew_join(match_keys, shared_keys, "mark").select("customer_id", "least")
    return find_connected_components(edges).toDF("customer_id", "group_id")
