"""Tests for the sales reports against hand-calculated results for a small synthetic dataset.

Ana (1, F) spends 10 on 30 January, 20 on 1 February and, in Peru, 5 on 1 March. Bo (2, M) spends 6 on 30 January
and 30 on 1 March (a late-arriving record), and returns one unit. A customer with a null ID spends 4.
"""

from datetime import date, datetime

import pytest

from tests.samples import make_invoice_row, make_customer_row, version, write_tables
from tests.support import assert_same_rows, collect_rows
from tillhouse.plans import buyers, invoices, marts, products, sales

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))
LOADS = [
    datetime(2022, 1, 31),
    datetime(2022, 2, 2),
    datetime(2022, 3, 2),
    datetime(2022, 3, 11),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    def make_line(
        invoice_no,
        customer_id,
        day_month,
        stock_code,
        quantity,
        unit_price,
        load_index,
        country="France",
    ):
        line_fields = {
            "invoicedate": f"{day_month}-2022 9.30",
            "stockcode": stock_code,
            "quantity": quantity,
            "unitprice": unit_price,
        }
        return make_invoice_row(
            invoiceno=invoice_no,
            customerid=customer_id,
            country=country,
            load_time=LOADS[load_index],
            **line_fields,
        )

    lines = [
        make_line(1, 1, "30-1", "A", 2, 2.0, 0),
        make_line(1, 1, "30-1", "B", 2, 3.0, 0),
        make_line(2, 2, "30-1", "A", 3, 2.0, 0),
        make_line(3, 1, "1-2", "A", 10, 2.0, 1),
        make_line(3, None, "1-2", "A", 2, 2.0, 1),
        make_line(4, 1, "1-3", "B", 1, 5.0, 2, "Peru"),
        make_line(5, 2, "1-3", "A", 15, 2.0, 3),
        make_line(6, 2, "9-3", "A", -1, 2.0, 3),
        make_line(None, 2, "9-3", "B", 7, 1.0, 3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        invoices_raw=lines,
        customers_raw=[
            make_customer_row(1, "Ana", gender="F"),
            make_customer_row(2, "Bo", gender="M"),
        ],
        customer_versions=[
            version(1, "Ana"),
            version(1, "Ana"),
            version(2, "Bo", is_current=False),
            version(3, "Cy"),
        ],
    )


CASES = {
    (sales.sales_by_country_month, "true"): [
        ("France", 2022, 1, 2, 2, 7, 16.0, 1.0),
        ("France", 2022, 2, 1, 1, 12, 24.0, 1.0),
        ("France", 2022, 3, 1, 1, 15, 30.0, 30 / 35),
        ("Peru", 2022, 3, 1, 1, 1, 5.0, 5 / 35),
    ],
    (sales.sales_demographics_cube, "level IN (3, 5, 7)"): [
        (3, "France", None, None, 6, 2, 34, 70.0),
        (3, "Peru", None, None, 1, 1, 1, 5.0),
        (5, None, "F", None, 4, 1, 15, 35.0),
        (5, None, "M", None, 2, 1, 18, 36.0),
        (5, None, None, None, 1, 0, 2, 4.0),
        (7, None, None, None, 7, 2, 35, 75.0),
    ],
    (sales.sales_growth_by_segment, "country = 'France' AND month(month_start) > 1"): [
        ("France", "F", FEBRUARY, 20.0, 10.0, None, 2.0, None),
        ("France", "M", MARCH, 30.0, None, None, None, None),
        ("France", None, FEBRUARY, 4.0, None, None, None, None),
    ],
    # Monthly sales per segment are (10, 20, 0), (6, 0, 30), (0, 4, 0) and (0, 0, 5).
    (sales.sales_trend_by_segment, "true"): [
        ("France", "F", 2, 10.0, -5.0, 50 / 200),
        ("France", "M", 2, 12.0, 12.0, 288 / 504),
        ("France", None, 1, 4 / 3, 0.0, 0.0),
        ("Peru", "F", 1, 5 / 3, 2.5, 0.75),
    ],
    (
        sales.sales_daily_moving_totals,
        "country = 'France' AND day(invoice_date) IN (31, 1, 6, 27)",
    ): [
        ("France", date(2022, 1, 31), 0.0, 16.0, 16.0, 16.0),
        ("France", FEBRUARY, 24.0, 40.0, 40.0, 40.0),
        ("France", date(2022, 2, 6), 0.0, 24.0, 40.0, 40.0),
        ("France", date(2022, 2, 27), 0.0, 0.0, 24.0, 40.0),
        ("France", MARCH, 30.0, 30.0, 30.0, 70.0),
    ],
    (buyers.customer_rfm_scores, "true"): [
        (1, 0, 3, 35.0, 1, 3, 1),
        (2, 0, 2, 36.0, 1, 1, 3),
    ],
    (buyers.cohort_retention, "true"): [
        (JANUARY, 0, 2, 2, 1.0, 16.0),
        (JANUARY, 1, 2, 1, 0.5, 20.0),
        (JANUARY, 2, 2, 2, 1.0, 35.0),
    ],
    (buyers.sales_by_customer_status, "true"): [
        ("France", JANUARY, "new", 2, 7, 16.0),
        ("France", FEBRUARY, "continuing", 1, 10, 20.0),
        ("France", FEBRUARY, "anonymous", 0, 2, 4.0),
        ("France", MARCH, "returning", 1, 15, 30.0),
        ("Peru", MARCH, "continuing", 1, 1, 5.0),
    ],
    (invoices.invoice_totals, "invoice_no IN (1, 3, 6)"): [
        (1, 1, "France", date(2022, 1, 30), 2, 2, 4, 10.0, True),
        (3, 1, "France", FEBRUARY, 2, 1, 12, 24.0, False),
    ],
    (invoices.invoice_late_arrivals, "true"): [
        (2022, 1, 3, 0, 1, 1, 0.0, LOADS[0]),
        (2022, 2, 2, 0, 1, 1, 0.0, LOADS[1]),
        (2022, 3, 2, 1, 10, 10, 30.0, LOADS[3]),
    ],
    (marts.layer_reconciliation, "true"): [
        (LOADS[0], 3, 0, 0, 3, 1, 2, 7, 11, False),
        (LOADS[1], 2, 0, 0, 2, 1, 1, 12, 22, False),
        (LOADS[2], 1, 0, 0, 1, 0, 1, 1, 2, False),
        (LOADS[3], 3, 1, 1, 1, 1, 0, 15, 15, True),
    ],
    (marts.customer_sales_mismatches, "true"): [
        (None, "no_id", 1, 4.0, FEBRUARY),
        (2, "closed", 2, 36.0, MARCH),
        (3, "no_sales", 0, None, None),
    ],
    (products.product_preference_by_gender, "true"): [
        ("A", "F", 1, 1.0, 1.0),
        ("A", "M", 1, 1.0, 1.0),
        ("B", "F", 1, 1.0, 2.0),
    ],
    (products.returns_by_product, "true"): [
        ("A", 32, 1, 64.0, 62.0, 1 / 32),
        ("B", 3, 0, 11.0, 11.0, 0.0),
    ],
}


@pytest.mark.parametrize(
    "job, condition", CASES, ids=[job.__name__ for job, _ in CASES]
)
def test_report_matches_expected_rows(spark, shop, job, condition):
    assert_same_rows(
        collect_rows(job(spark, shop).filter(condition)), CASES[job, condition]
    )
