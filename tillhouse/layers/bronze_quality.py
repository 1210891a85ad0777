"""Data quality checks for landing files and bronze tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv
from tillhouse.functions.rescued import parse_rescued_data
from tillhouse.layers.feeds import Feed
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize


def audit_files(feed: Feed, files_df: DataFrame) -> DataFrame:
    """Report line counts, header drift and duplicate content for each file (file_name, modified_at, content)."""
    expected_header = F.lit(list(feed.columns))
    header = F.col("header")
    lines = csv.lines(F.col("content"))
    parsed_df = files_df.select(
        "file_name",
        "modified_at",
        F.sha2("content", 256).alias("digest"),
        lines.alias("lines"),
    )
    parsed_df = parsed_df.withColumn(
        "header", F.coalesce(csv.header_names(F.get("lines", 0)), F.array())
    )
    ragged_lines = F.filter(
        "lines", lambda line: F.size(csv.fields(line)) != F.size(header)
    )
    audit_df = materialize(
        parsed_df.select(
            "file_name",
            F.greatest(F.size("lines") - 1, F.lit(0))
            .cast("bigint")
            .alias("data_lines"),
            F.size(ragged_lines).cast("bigint").alias("ragged_lines"),
            F.sort_array(F.array_except(expected_header, header)).alias(
                "missing_columns"
            ),
            F.sort_array(F.array_except(header, expected_header)).alias(
                "extra_columns"
            ),
            (
                F.array_intersect(header, expected_header)
                != F.array_intersect(expected_header, header)
            ).alias("reordered"),
            "modified_at",
            "digest",
        )
    )
    originals_df = (
        audit_df.filter(F.col("data_lines") > 0)
        .groupBy("digest")
        .agg(
            F.min_by("file_name", F.struct("modified_at", "file_name")).alias(
                "duplicate_of"
            )
        )
    )
    joined_df = skew_join(audit_df, originals_df, "digest", "left")
    return joined_df.withColumn(
        "duplicate_of", F.nullif("duplicate_of", "file_name")
    ).drop("modified_at", "digest")


def profile_columns(bronze_df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile each column: row, null, distinct and rescued counts, top value frequency and maximum string length.

    Grouping sets count the values of every column in a single scan; all statistics derive from those counts.
    """
    grouping_cols = [*columns, "rescued_data"]
    column_name = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in grouping_cols]
    )
    value_counts_df = bronze_df.groupingSets(
        [[name] for name in grouping_cols], *grouping_cols
    ).agg(column_name.alias("column_name"), F.count("*").alias("rows"))
    row_count = F.col("rows")
    types = dict(bronze_df.dtypes)

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    def build_column_stats(name: str) -> Column:
        is_target_column = F.col("column_name") == name
        is_not_null = F.col(name).isNotNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            count_rows_where(is_target_column).alias("row_count"),
            count_rows_where(is_target_column & ~is_not_null).alias("null_rows"),
            F.count(name).alias("distinct_values"),
            F.coalesce(F.max(F.when(is_not_null, row_count)), F.lit(0)).alias(
                "top_rows"
            ),
            (
                F.max(F.length(name))
                if types[name] == "string"
                else F.lit(None).cast("int")
            ).alias("max_length"),
            count_rows_where(F.array_contains("rescued_keys", name.lower())).alias(
                "rescued_rows"
            ),
        )

    with_rescued_keys_df = value_counts_df.withColumn(
        "rescued_keys", parse_rescued_data(F.col("rescued_data"))["column_name"]
    )
    return with_rescued_keys_df.agg(
        F.array(*map(build_column_stats, columns)).alias("columns")
    ).select(F.inline("columns"))
