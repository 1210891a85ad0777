"""Tests for data quality corrections to the invoice feed. All sales and malformed values are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.samples import make_invoice_row, write_tables
from tests.support import sort_rows, collect_rows
from tillhouse.functions.times import sale_date
from tillhouse.layers import corrections
from tillhouse.plans import invoices, marts
from tillhouse.plans.inputs import Inputs


def test_restores_only_rescued_values_with_known_formats(spark, tmp_path):
    sales = [
        make_invoice_row(quantity=None, rescued_data='{"Quantity":"6 pcs"}'),
        make_invoice_row(quantity=None, rescued_data='{"Quantity":"six"}'),
        make_invoice_row(quantity=2, rescued_data='{"Quantity":"9 pcs"}'),
        make_invoice_row(
            invoiceno=None, quantity=-1, rescued_data='{"InvoiceNo":"C77"}'
        ),
    ]
    log_df = invoices.invoices_rescued_repair(
        spark, write_tables(tmp_path, invoices_raw=sales)
    )
    assert collect_rows(
        log_df.select("invoiceno", "quantity", "repaired_columns", "recovered_sale")
    ) == [
        (1, 6, ("quantity",), True),
        (77, -1, ("invoiceno",), False),
    ]


def test_parses_alternate_date_formats_only_when_plausible(spark, tmp_path):
    valid_dates = [
        "2022-06-09 10:00:00",
        "9/6/2022 10.00",
        "09-06-22 10.00",
        "09-06-2022",
        "09-06-2022 25.10",
    ]
    invalid_dates = [
        "31-02-2022 1.1",
        "09-06-23 10.00",
        "09-06-0022 1.1",
        "pending",
        None,
    ]
    folder = write_tables(
        tmp_path,
        invoices_raw=[
            make_invoice_row(),
            *[
                make_invoice_row(invoicedate=text)
                for text in valid_dates + invalid_dates
            ],
        ],
    )
    expected = [(text, date(2022, 6, 9), "text") for text in valid_dates]
    expected += [(text, date(2022, 7, 3), "load") for text in invalid_dates]
    log_df = invoices.invoices_date_recovery(spark, folder)
    assert collect_rows(
        log_df.select("invoicedate", "likely_date", "evidence")
    ) == sort_rows(expected)


def test_accepts_date_long_before_load_unless_max_lag_is_set(spark, tmp_path):
    folder = write_tables(
        tmp_path, invoices_raw=[make_invoice_row(invoicedate="2019-06-09")]
    )
    for max_lag_days, expected_date in [
        (None, date(2019, 6, 9)),
        (365, date(2022, 7, 3)),
    ]:
        assert collect_rows(
            invoices.invoices_date_recovery(spark, folder, max_lag_days).select(
                "likely_date"
            )
        ) == [(expected_date,)]


def test_load_time_imputation_recovers_most_masked_dates(spark, typical_tables):
    masked_columns = {
        "description": sale_date(F.col("invoicedate")),
        "invoicedate": F.lit("pending"),
    }
    imputed_df = corrections.date_imputation_log(
        Inputs(spark, typical_tables).bronze_invoices.withColumns(masked_columns)
    )
    assert (
        imputed_df.agg(
            F.avg((F.col("likely_date") == F.col("description")).cast("int"))
        ).first()[0]
        > 0.85
    )


def test_normalizes_country_to_spelling_with_highest_quantity(spark, tmp_path):
    quantity_by_country = {
        "United States": 5,
        "USA": 1,
        " united  states": 2,
        "Unknown": 9,
        "Peru": 1,
    }
    folder = write_tables(
        tmp_path,
        invoices_raw=[
            make_invoice_row(country=name, quantity=quantity)
            for name, quantity in quantity_by_country.items()
        ],
    )
    canonical_names = dict(
        invoices.country_spellings(spark, folder).drop("quantity").collect()
    )
    assert [canonical_names[name] for name in quantity_by_country] == [
        "United States"
    ] * 3 + [None, "Peru"]


def test_corrected_gold_deduplicates_across_loads_but_not_within_a_load(
    spark, tmp_path
):
    sales = [
        make_invoice_row(),
        make_invoice_row(),
        make_invoice_row(load_time=datetime(2022, 8, 1)),
    ]
    sales += [
        make_invoice_row(country="FRANCE", invoicedate="1/7/22"),
        make_invoice_row(quantity=None, rescued_data='{"Quantity":"10 pcs"}'),
    ]
    gold_df = marts.gold_sales_corrected(
        spark, write_tables(tmp_path, invoices_raw=sales)
    )
    assert collect_rows(
        gold_df.select("country", "invoice_date", "TotalQuantity", "TotalAmount")
    ) == [("France", date(2022, 7, 1), 13, 13.0)]
