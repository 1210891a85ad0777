"""Verify that each job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.support import NON_UTC_CONF, NO_BROADCAST_CONF, assert_matches_sql
from tillhouse.plans import (
    access,
    access_sql,
    buyers,
    buyers_sql,
    dimension,
    dimension_sql,
    estimates,
    estimates_sql,
    ingestion,
    ingestion_sql,
    invoices,
    invoices_sql,
    marts,
    marts_sql,
    products,
    products_sql,
    removal,
    removal_sql,
    sales,
    sales_sql,
    streams,
    streams_sql,
    workflow,
    workflow_sql,
)

SQL_BY_JOB = {
    ingestion.bronze_customers_ingest: ingestion_sql.BRONZE_CUSTOMERS,
    ingestion.bronze_invoices_ingest: ingestion_sql.BRONZE_INVOICES,
    ingestion.bronze_feeds_incremental_runs: ingestion_sql.ROWS_ADDED_PER_RUN,
    ingestion.bronze_schema_inference: ingestion_sql.INFERRED_TYPES,
    ingestion.bronze_schema_hints: ingestion_sql.BRONZE_INVOICES_WITH_TEXT_IDS,
    ingestion.bronze_schema_evolution: ingestion_sql.EVOLVED_COLUMNS,
    ingestion.bronze_rescued_values: ingestion_sql.RESCUED_VALUES,
    ingestion.landing_file_audit: ingestion_sql.FILE_AUDIT,
    ingestion.bronze_column_profile: ingestion_sql.COLUMN_PROFILE,
    dimension.customers_source_rows: dimension_sql.SOURCE_ROWS,
    dimension.silver_customers_initial_load: dimension_sql.INITIAL_DIMENSION,
    dimension.silver_customers_merge: dimension_sql.MERGED_DIMENSION,
    dimension.silver_customers_successive_runs: dimension_sql.DIMENSION_AFTER_THREE_RUNS,
    dimension.scd2_change_detection: dimension_sql.CHANGED_CUSTOMERS,
    dimension.scd2_staged_changes: dimension_sql.MERGE_SOURCE,
    dimension.scd2_history_replay: dimension_sql.REPLAYED_DIMENSION,
    dimension.scd2_catch_up: dimension_sql.BACKFILLED_DIMENSION,
    dimension.scd2_full_sync: dimension_sql.SYNCHRONIZED_DIMENSION,
    dimension.scd2_inferred_members: dimension_sql.DIMENSION_WITH_PLACEHOLDERS,
    dimension.scd2_snapshot_as_of: dimension_sql.SNAPSHOTS,
    dimension.scd2_integrity_audit: dimension_sql.INTEGRITY_VIOLATIONS,
    dimension.scd2_repair: dimension_sql.REPAIRED_DIMENSION,
    dimension.customer_attribute_changes: dimension_sql.ATTRIBUTE_CHANGES,
    dimension.customer_identity_groups: dimension_sql.IDENTITY_GROUPS,
    dimension.customer_golden_records: dimension_sql.GOLDEN_RECORDS,
    invoices.silver_invoices_load: invoices_sql.SILVER_INVOICES,
    invoices.invoices_quarantine: invoices_sql.QUARANTINED_LINES,
    invoices.invoice_totals: invoices_sql.INVOICE_TOTALS,
    invoices.invoice_redeliveries: invoices_sql.REDELIVERIES,
    invoices.invoice_late_arrivals: invoices_sql.LATE_ARRIVALS,
    invoices.invoice_load_monitor: invoices_sql.LOAD_CHECKS,
    invoices.invoices_rescued_repair: invoices_sql.REPAIR_LOG,
    invoices.invoices_date_recovery: invoices_sql.DATE_IMPUTATION_LOG,
    invoices.country_spellings: invoices_sql.COUNTRY_SPELLINGS,
    marts.gold_sales: marts_sql.GOLD_SALES,
    marts.invoices_with_customers: marts_sql.LINES_WITH_CUSTOMERS,
    marts.gold_sales_sorted_export: marts_sql.RANKED_DAILY_SALES,
    marts.gold_sales_as_of: marts_sql.GOLD_SALES_AS_OF,
    marts.gold_sales_corrected: marts_sql.CORRECTED_GOLD,
    marts.gold_incremental_refresh: marts_sql.REFRESHED_GOLD,
    marts.customer_sales_mismatches: marts_sql.CUSTOMER_MISMATCHES,
    marts.layer_reconciliation: marts_sql.LOAD_RECONCILIATION,
    marts.gold_restatements: marts_sql.RESTATEMENTS,
    access.layer_setup_and_grants: access_sql.EFFECTIVE_PRIVILEGES,
    access.governed_bronze_customers: access_sql.MASKED_BRONZE_CUSTOMERS,
    access.governed_silver_customers: access_sql.MASKED_DIMENSION,
    access.governed_gold_sales: access_sql.MASKED_AND_FILTERED_GOLD,
    access.governed_sales_by_reader: access_sql.YEARLY_SALES_BY_READER,
    access.ssn_exposure_scan: access_sql.SSN_EXPOSURE,
    access.warehouse_access_enforcement: access_sql.ACCESS_BY_PRINCIPAL,
    removal.customer_erasure: removal_sql.LAYERS_AFTER_ERASURE,
    removal.faulty_loads_rollback: removal_sql.GOLD_AFTER_ROLLBACK,
    workflow.landing_to_gold: workflow_sql.GOLD_FROM_FILES,
    workflow.inferred_schema_to_gold: workflow_sql.GOLD_WITH_TEXT_IDS,
    workflow.landing_to_customer_dimension: workflow_sql.DIMENSION_FROM_FILES,
    workflow.workflow_restart_after_stop: workflow_sql.TABLE_SIZES,
    workflow.full_refresh: workflow_sql.GOLD_BY_MONTH,
    streams.stream_silver_invoices: streams_sql.ROUTED_LINES,
    streams.stream_invoice_dedup: streams_sql.UNIQUE_LINES,
    streams.stream_customers_upsert: streams_sql.CURRENT_CUSTOMERS,
    streams.stream_scd2_customers: streams_sql.CUSTOMER_HISTORY,
    streams.stream_gold_sales: streams_sql.GOLD_WITH_LATEST_RECORDS,
    streams.stream_sales_by_segment: streams_sql.MONTHLY_SALES_BY_SEGMENT,
    streams.stream_hourly_country_sales: streams_sql.HOURLY_SALES_BY_COUNTRY,
    sales.sales_by_country_month: sales_sql.SALES_BY_COUNTRY_MONTH,
    sales.sales_demographics_cube: sales_sql.DEMOGRAPHICS_CUBE,
    sales.country_ranking: sales_sql.COUNTRY_RANKING,
    sales.sales_growth_by_segment: sales_sql.GROWTH_BY_SEGMENT,
    sales.sales_trend_by_segment: sales_sql.TREND_BY_SEGMENT,
    sales.sales_daily_moving_totals: sales_sql.DAILY_MOVING_TOTALS,
    sales.sales_change_breakdown: sales_sql.CHANGE_BREAKDOWN,
    buyers.top_customers_by_country: buyers_sql.TOP_CUSTOMERS,
    buyers.customer_rfm_scores: buyers_sql.RFM_SCORES,
    buyers.customer_sales_concentration: buyers_sql.SALES_CONCENTRATION,
    buyers.cohort_retention: buyers_sql.COHORT_RETENTION,
    buyers.sales_by_customer_status: buyers_sql.SALES_BY_STATUS,
    products.top_products_by_segment: products_sql.TOP_PRODUCTS,
    products.product_preference_by_gender: products_sql.PREFERENCE_BY_GENDER,
    products.returns_by_product: products_sql.RETURNS_BY_PRODUCT,
    products.returns_matched_to_sales: products_sql.RETURNS_WITH_SALES,
    products.products_bought_together: products_sql.BOUGHT_TOGETHER,
    products.frequent_product_sets: products_sql.FREQUENT_SETS,
    products.silver_products_load: products_sql.PRODUCT_CATALOG,
    products.product_price_history: products_sql.PRICE_VERSIONS,
    estimates.approx_heavy_keys: estimates_sql.HEAVY_KEYS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def matching_rows(request, spark):
    """Yield a function that asserts a job's output matches its reference SQL and returns the row count.

    A single small job leaves most cores idle, so the first call for a test function submits all of its
    selected jobs to a thread pool.
    """

    def run_and_compare(job, data_dir, session_conf):
        session = spark.newSession()
        for key, value in session_conf.items():
            session.conf.set(key, value)
        return assert_matches_sql(job(session, data_dir), SQL_BY_JOB[job], data_dir)

    @cache
    def submit_jobs(test_func, data_dir, **session_conf):
        jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            job: pool.submit(run_and_compare, job, data_dir, session_conf)
            for job in jobs
        }

    pool = ThreadPoolExecutor(4)
    yield lambda test_func, job, data_dir, **session_conf: submit_jobs(
        test_func, data_dir, **session_conf
    )[job].result()
    pool.shutdown(cancel_futures=True)


@parametrize_jobs
def test_on_typical_tables(matching_rows, job, typical_tables):
    assert matching_rows(test_on_typical_tables, job, typical_tables) > 0


@parametrize_jobs
def test_on_awkward_tables(matching_rows, job, awkward_tables):
    assert (
        matching_rows(
            test_on_awkward_tables,
            job,
            awkward_tables,
            **NO_BROADCAST_CONF,
            **NON_UTC_CONF
        )
        > 0
    )


@parametrize_jobs
def test_on_empty_tables(matching_rows, job, empty_tables):
    matching_rows(test_on_empty_tables, job, empty_tables)
