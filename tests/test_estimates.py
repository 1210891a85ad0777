"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_rows, run_sql
from tillhouse.plans import estimates, estimates_sql


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "statement", "exact_columns"),
    [
        (estimates.approx_active_customers, estimates_sql.ACTIVE_CUSTOMERS, 4),
        (
            estimates.approx_rolling_active_customers,
            estimates_sql.ROLLING_ACTIVE_CUSTOMERS,
            1,
        ),
    ],
    ids=["by country and month", "rolling"],
)
def test_distinct_counts_are_within_five_percent(
    spark, tables, job, statement, exact_columns
):
    for estimated, exact in zip(
        collect_rows(job(spark, tables)),
        collect_rows(run_sql(statement, tables)),
        strict=True,
    ):
        assert estimated[:exact_columns] == exact[:exact_columns]
        assert estimated[exact_columns:] == pytest.approx(
            exact[exact_columns:], rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_error(spark, tables):
    estimated = collect_rows(estimates.approx_invoice_value_quantiles(spark, tables))
    exact = collect_rows(run_sql(estimates_sql.INVOICE_VALUES, tables))
    for (country, year, count, *quantiles), (*group_key, values) in zip(
        estimated, exact, strict=True
    ):
        assert (country, year, count) == (*group_key, len(values))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.001) * count
            assert bisect_right(values, quantile) >= (probability - 0.001) * count
