"""Check that the models outperform simple baselines on held-out sales and handle minimal input."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from tests.samples import make_invoice_row, write_tables
from tests.support import collect_rows, run_sql
from tillhouse.models.recommendations import recommend
from tillhouse.plans import predictions
from tillhouse.plans.buyers_sql import RFM_SCORES
from tillhouse.plans.inputs import Inputs
from tillhouse.plans.inputs_sql import DATED_LINES, PURCHASES, SOLD_AT
from tillhouse.plans.predictions import QUARTER_START, SEASON_START


@pytest.fixture(params=["typical_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_segments_are_compact_and_ordered_by_spend(spark, tables):
    result_df = predictions.customer_segments(spark, tables)
    expected_rfm = run_sql(
        f"SELECT customer_id, recency_days, invoices, amount FROM ({RFM_SCORES})",
        tables,
    )
    assert collect_rows(result_df.drop("segment")) == collect_rows(expected_rfm)

    customers_pdf = (
        result_df.toArrow().to_pandas().sort_values(["amount", "customer_id"])
    )
    features = np.log1p(
        customers_pdf[["recency_days", "invoices", "amount"]].clip(lower=0).to_numpy()
    )
    features, segments = (features - features.mean(0)) / features.std(
        0
    ), customers_pdf.segment.to_numpy()

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(0) for label in range(5)])

    def compute_inertia(labels):
        return ((features - compute_centroids(labels)[labels]) ** 2).sum()

    nearest_segments = (
        ((features[:, None] - compute_centroids(segments)) ** 2).sum(2).argmin(1)
    )
    assert set(segments) == set(range(5))
    assert (nearest_segments == segments).mean() >= 0.97
    assert compute_inertia(segments) < compute_inertia(
        np.arange(len(features)) * 5 // len(features)
    )
    assert compute_centroids(segments)[:, 2].argmax() == 4


def purchases_by_customer(data_dir, date_filter):
    purchases = defaultdict(set)
    query = f"SELECT DISTINCT customer_id, stock_code FROM {PURCHASES} WHERE stock_code IS NOT NULL AND {date_filter}"
    for customer, code in collect_rows(run_sql(query, data_dir)):
        purchases[customer].add(code)
    return purchases


def test_recommends_full_list_of_unpurchased_products_per_customer(spark, tables):
    past_purchases = purchases_by_customer(tables, f"invoice_date < '{QUARTER_START}'")
    catalog = set().union(*past_purchases.values())
    recs_by_customer = {customer: [] for customer in past_purchases}
    for customer, *rec in sorted(
        collect_rows(predictions.product_recommendations(spark, tables))
    ):
        recs_by_customer[customer].append(rec)
    for customer, recs in recs_by_customer.items():
        ranks, codes, scores = ([rec[n] for rec in recs] for n in range(3))
        assert ranks == list(
            range(1, min(10, len(catalog - past_purchases[customer])) + 1)
        )
        assert len(set(codes) & (catalog - past_purchases[customer])) == len(codes)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(spark, typical_tables):
    past_purchases = purchases_by_customer(
        typical_tables, f"invoice_date < '{QUARTER_START}'"
    )
    holdout_purchases = purchases_by_customer(
        typical_tables, f"invoice_date >= '{QUARTER_START}'"
    )
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    bestsellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline_hits = sum(
        len(
            holdout_purchases[customer].intersection(
                islice((code for code in bestsellers if code not in codes), 10)
            )
        )
        for customer, codes in past_purchases.items()
    )
    recs = collect_rows(predictions.product_recommendations(spark, typical_tables))
    assert (
        sum(code in holdout_purchases[customer] for customer, _, code, _ in recs)
        > 1.3 * baseline_hits
    )


def test_tiled_scoring_covers_all_candidates(spark, awkward_tables):
    past_purchases = purchases_by_customer(
        awkward_tables, f"invoice_date < '{QUARTER_START}'"
    )
    catalog = set().union(*past_purchases.values())
    recs_df = recommend(
        Inputs(spark, awkward_tables).lines,
        QUARTER_START,
        size=len(catalog),
        tile_side=5,
    )
    expected = [
        (customer, code)
        for customer, codes in past_purchases.items()
        for code in catalog - codes
    ]
    assert sorted(collect_rows(recs_df.select("customer_id", "stock_code"))) == sorted(
        expected
    )


def scored_outcomes(spark, data_dir):
    query = f"""
    SELECT customer_id, (DATE '{QUARTER_START}' - max(invoice_date) FILTER (known))::INT AS recency_days,
           count(DISTINCT invoice_no) FILTER (known) AS invoices, bool_or(NOT known) AS returned
    FROM (SELECT *, invoice_date < '{QUARTER_START}' AS known FROM {PURCHASES})
    GROUP BY customer_id HAVING bool_or(known)"""
    scores = predictions.repeat_purchase_scores(spark, data_dir).toArrow()
    outcomes = run_sql(query, data_dir)
    return scores.to_pandas().merge(
        outcomes.to_pandas(), "outer", ["customer_id", "recency_days", "invoices"]
    )


def test_every_past_buyer_gets_a_probability(spark, tables):
    scored = scored_outcomes(spark, tables)
    assert scored.notna().all(axis=None) and scored.customer_id.is_unique
    assert scored.probability.between(0, 1).all()


def test_repeat_purchase_scores_outperform_recency_and_constant_baselines(
    spark, typical_tables
):
    scored = scored_outcomes(spark, typical_tables)
    assert (
        scored.probability.rank()[scored.returned].mean()
        > (-scored.recency_days).rank()[scored.returned].mean()
    )
    assert (
        (scored.probability - scored.returned) ** 2
    ).mean() < 0.8 * scored.returned.var(ddof=0)


@pytest.mark.parametrize(
    ("size", "error_ratio"), [("typical_tables", 1.0), ("large_tables", 0.75)]
)
def test_forecast_outperforms_trailing_mean_baseline(spark, request, size, error_ratio):
    data_dir = request.getfixturevalue(size)
    query = f"""SELECT country, date_trunc('week', invoice_date)::DATE, coalesce(sum(line_amount), 0)::DOUBLE
        FROM {DATED_LINES} WHERE country IS NOT NULL GROUP BY ALL"""
    weekly_sales = {
        (country, week): amount
        for country, week, amount in collect_rows(run_sql(query, data_dir))
    }
    weeks = {n: SEASON_START + timedelta(weeks=n) for n in range(-8, 8)}
    countries = {country for country, week in weekly_sales if week < SEASON_START}

    forecasts = collect_rows(predictions.sales_forecast_by_country(spark, data_dir))
    assert sorted(row[:2] for row in forecasts) == sorted(
        (name, weeks[n]) for name in countries for n in range(8)
    )
    absolute_errors = np.zeros(2)
    for country, week, baseline, forecast in forecasts:
        assert baseline == pytest.approx(
            sum(weekly_sales.get((country, weeks[n]), 0) for n in range(-8, 0)) / 8
        )
        assert forecast >= 0
        absolute_errors += np.abs(
            np.array([forecast, baseline]) - weekly_sales.get((country, week), 0)
        )
    assert absolute_errors[0] < error_ratio * absolute_errors[1]


@pytest.mark.parametrize(
    ("job", "today"),
    [
        (predictions.product_recommendations, QUARTER_START),
        (predictions.repeat_purchase_scores, QUARTER_START),
        (predictions.sales_forecast_by_country, SEASON_START),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, small_tables, tmp_path, job, today
):
    history = run_sql(
        f"FROM invoices_raw WHERE {SOLD_AT} < '{today}' ORDER BY stockcode",
        small_tables,
    ).to_pylist()
    history_only_predictions = collect_rows(
        job(spark, write_tables(tmp_path, invoices_raw=history))
    )
    assert history_only_predictions == collect_rows(job(spark, small_tables))


@pytest.mark.parametrize(
    ("job", "rows_for_one_sale"),
    [
        (predictions.customer_segments, 1),
        (predictions.product_recommendations, 0),
        (predictions.repeat_purchase_scores, 1),
        (predictions.sales_forecast_by_country, 8),
    ],
)
def test_handles_empty_and_single_sale_inputs(
    spark, empty_tables, tmp_path, job, rows_for_one_sale
):
    empty_df = job(spark, empty_tables)
    single_sale_df = job(
        spark, write_tables(tmp_path, invoices_raw=[make_invoice_row(unitprice=None)])
    )
    assert (collect_rows(empty_df), empty_df.dtypes) == ([], single_sale_df.dtypes)
    assert len(collect_rows(single_sale_df.dropna())) == rows_for_one_sale
