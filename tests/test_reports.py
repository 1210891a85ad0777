"""Tests for reports and product tables against hand-calculated results. All sales data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tests.samples import DEFAULT_LOAD_TIME, make_invoice_row, write_tables
from tests.support import collect_rows
from tillhouse.plans import invoices, marts, products, sales


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, lines: job(spark, write_tables(tmp_path, invoices_raw=lines))


def test_load_monitor_alerts_on_low_row_count_and_missing_prices(report):
    load_times = [DEFAULT_LOAD_TIME + timedelta(weeks=n) for n in range(4)]
    baseline_lines = [
        make_invoice_row(load_time=load_time)
        for load_time in load_times[:3]
        for _ in range(5)
    ]
    checks_df = report(
        invoices.invoice_load_monitor,
        [*baseline_lines, make_invoice_row(load_time=load_times[3], unitprice=None)],
    )
    assert collect_rows(checks_df.filter("alert").drop("alert")) == [
        (load_times[3], "rows", 1, 5),
        (load_times[3], "unpriced", 1, 0),
    ]


def test_lines_loaded_after_month_end_close_restate_the_month(report):
    at_close = datetime(2022, 8, 3, 23)
    after_close = datetime(2022, 8, 4)
    lines = [
        make_invoice_row(load_time=at_close),
        make_invoice_row(load_time=after_close, quantity=2),
        make_invoice_row(load_time=after_close, customerid=2),
    ]
    assert collect_rows(report(marts.gold_restatements, lines)) == [
        ("France", date(2022, 7, 1), 1.0, 4.0, 3.0, 1, 1)
    ]


def test_sales_change_splits_into_volume_price_and_assortment_effects(report):
    prior_year = {"invoicedate": "1-7-2021 9.30"}
    lines = [
        make_invoice_row(quantity=10, unitprice=2.0, **prior_year),
        make_invoice_row(quantity=15, unitprice=3.0),
    ]
    lines += [
        make_invoice_row(stockcode="gone", unitprice=4.0, **prior_year),
        make_invoice_row(stockcode="new", unitprice=7.0),
        make_invoice_row(country="Peru"),
    ]
    assert collect_rows(report(sales.sales_change_breakdown, lines)) == [
        ("France", 2022, 24.0, 52.0, 10.0, 15.0, 7.0, -4.0)
    ]


def test_return_is_matched_to_latest_prior_sale(report):
    lines = [
        make_invoice_row(invoicedate=f"{day}-7-2022 9.30", quantity=day)
        for day in (1, 5, 20)
    ]
    lines += [
        make_invoice_row(
            invoiceno=None,
            invoicedate="12-7-2022 9.30",
            quantity=-2,
            customerid=customer_id,
        )
        for customer_id in (1, 2)
    ]
    sold_at = datetime(2022, 7, 5, 9, 30)
    returned_at = datetime(2022, 7, 12, 9, 30)
    assert collect_rows(report(products.returns_matched_to_sales, lines)) == [
        (1, "A", returned_at, 2, 2.0, sold_at, 5, 7, "matched"),
        (2, "A", returned_at, 2, 2.0, None, None, None, "no_earlier_sale"),
    ]


def test_all_returns_are_reported_with_match_status(report):
    quantity_by_time = {"9.00": -5, "17.00": 7, "18.00": -4, "19.00": -6}
    lines = [
        make_invoice_row(invoicedate=f"1-7-2022 {time_of_day}", quantity=quantity)
        for time_of_day, quantity in quantity_by_time.items()
    ]
    lines += [
        make_invoice_row(quantity=-1, customerid=None),
        make_invoice_row(quantity=-2, stockcode=None),
        make_invoice_row(quantity=-3, invoicedate="?"),
    ]
    assert collect_rows(
        report(products.returns_matched_to_sales, lines).select(
            "returned_quantity", "finding"
        )
    ) == [
        (1, "no_customer"),
        (2, "no_product"),
        (3, "undated"),
        (4, "matched"),
        (5, "no_earlier_sale"),
        (6, "exceeds_sale"),
    ]


def test_product_uses_most_frequent_description_and_price(report):
    lines = [
        make_invoice_row(description="CUP"),
        make_invoice_row(stockcode="a ", description="CUP "),
        make_invoice_row(description="broken", unitprice=0),
    ]
    products_df = report(products.silver_products_load, lines)
    assert collect_rows(
        products_df.select("stock_code", "lines", "description", "usual_price")
    ) == [("A", 3, "CUP", 1.0)]


def test_price_history_adds_version_only_when_usual_price_changes(report):
    prices_by_month = {1: [2.0], 2: [2.0, 2.0, 1.5], 5: [3.0]}
    lines = [
        make_invoice_row(invoicedate=f"9-{month}-2022 9.30", unitprice=price)
        for month in prices_by_month
        for price in prices_by_month[month]
    ]
    history_df = report(products.product_price_history, lines)
    assert collect_rows(
        history_df.select("effective_date", "usual_price", "is_current")
    ) == [
        ("2022-01-01 00:00:00.000", 2.0, False),
        ("2022-05-01 00:00:00.000", 3.0, True),
    ]
