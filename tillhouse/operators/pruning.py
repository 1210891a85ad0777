"""Prune a large stored table to the rows that a small batch could match, before joining the two."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import null_safe_isin

# Maximum number of values in an IN filter. Above this, a min/max range filter is used instead.
MAX_LISTED_VALUES = 500


def build_pruning_predicate(column: str, batch: DataFrame) -> Column:
    """Build a predicate that matches every value of ``column`` in the batch, including null.

    The predicate uses only literals, so it is pushed down to the Parquet scan and pruned rows are
    neither read nor shuffled. A join on the column can't do that unless the batch is broadcast.
    """
    values = [
        row[column]
        for row in batch.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) <= MAX_LISTED_VALUES:
        return null_safe_isin(column, values)
    min_value, max_value, null_count = batch.agg(
        F.min(column), F.max(column), F.count_if(F.isnull(column))
    ).first()
    in_range = F.col(column).between(min_value, max_value)
    return in_range | F.isnull(column) if null_count else in_range
