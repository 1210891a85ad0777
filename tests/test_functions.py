"""Tests for the timestamp, money and CSV column functions. All malformed values are synthetic."""

import csv as python_csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tillhouse.functions import csv, times
from tillhouse.functions.money import round_to_cents, sales_total

pytestmark = pytest.mark.usefixtures("far_from_utc")


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parses_sale_timestamps_with_minute_precision(spark):
    expected = {
        "07-03-2022 9.05": datetime(2022, 3, 7, 9, 5),
        "7-3-2022 9.5": datetime(2022, 3, 7, 9, 5),
        "29-02-2000 23.59": datetime(2000, 2, 29, 23, 59),
        "1-1-1900 0.0": datetime(1900, 1, 1),
        "13-3-2022 2.30": datetime(2022, 3, 13, 2, 30),
    }
    assert apply_to_texts(spark, times.sale_clock, expected) == expected
    assert apply_to_texts(spark, times.sale_date, expected) == {
        text: ts.date() for text, ts in expected.items()
    }


@pytest.mark.parametrize("read", [times.sale_clock, times.sale_date])
def test_invalid_sale_timestamps_parse_to_null(spark, read):
    out_of_range = [
        "31-02-2022 1.1",
        "29-2-1900 1.1",
        "0-1-2022 1.1",
        "1-13-2022 1.1",
        "1-1-2022 24.0",
        "1-1-2022 1.60",
    ]
    malformed = [
        "1-1-22 1.1",
        "1-1-1899 1.1",
        "1-1-2022  1.1",
        "1-1-2022 1.1\n",
        "١-1-2022 1.1",
        "pending",
        "",
        None,
    ]
    assert set(apply_to_texts(spark, read, out_of_range + malformed).values()) == {None}


def test_normalizes_validity_timestamps_to_milliseconds(spark):
    expected = {
        "2022-03-13 02:30:00": "2022-03-13 02:30:00.000",
        "2022-01-01 00:00:00.5": "2022-01-01 00:00:00.500",
        "9999-12-31 23:59:59.999999": "9999-12-31 23:59:59.999",
        **dict.fromkeys(
            [
                "2022-01-01",
                "2022-01-01 00:00:00.1234567",
                "2022-02-30 00:00:00",
                "2022-01-01 24:00:00",
            ]
        ),
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: times.format_timestamp_millis(
                times.parse_validity_timestamp(text)
            ),
            expected,
        )
        == expected
    )


def test_utc_conversion_ignores_session_time_zone(spark):
    instant = times.timestamp_literal(
        datetime(2022, 1, 1, 2, 0, tzinfo=timezone(timedelta(hours=1)))
    )
    utc_ntz = times.to_utc_ntz(instant)
    result = (
        spark.range(1)
        .select(utc_ntz, F.to_date(utc_ntz), times.from_utc_ntz(utc_ntz) == instant)
        .first()
    )
    assert tuple(result) == (datetime(2022, 1, 1, 1, 0), date(2022, 1, 1), True)


def compute_sales_total(spark, lines, partitions=1):
    df = spark.createDataFrame(lines, "quantity int, unit_price double").repartition(
        partitions
    )
    return df.agg(round_to_cents(sales_total())).first()[0]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([(1, 1.005)], "1.01"),
        ([(-1, 1.005)], "-1.01"),
        ([(1, 0.004), (1, 0.001)], "0.01"),
        ([(3, 0.1), (5, None)], "0.30"),
        ([(2**31 - 1, 9999.995)], "21474825732581.77"),
    ],
)
def test_rounds_half_away_from_zero_after_summing(spark, lines, expected):
    assert compute_sales_total(spark, lines) == Decimal(expected)


@pytest.mark.parametrize("price", [None, float("nan"), float("inf"), 1e300])
def test_total_is_null_without_valid_prices(spark, price):
    assert compute_sales_total(spark, [(1, price)]) is None


def test_totals_match_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(3)
    lines = [
        (rng.randint(-50, 2400), Decimal(rng.randint(-(10**7), 10**9)) / 10**5)
        for _ in range(5000)
    ]
    expected = sum(quantity * price for quantity, price in lines).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    float_lines = [(quantity, float(price)) for quantity, price in lines]
    assert (
        compute_sales_total(spark, float_lines, 1)
        == compute_sales_total(spark, float_lines, 7)
        == expected
    )


def test_fields_round_trip_through_csv_writer(spark):
    rng, fields_by_line = random.Random(5), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a ,"\\#é\t', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([python_csv.QUOTE_ALL, python_csv.QUOTE_MINIMAL])
        python_csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    assert apply_to_texts(spark, csv.fields, fields_by_line) == fields_by_line


def test_lowercases_unicode_header_names(spark):
    line = 'InvoiceNo,"GRÖSSE, NET",ЦЕНА'
    assert apply_to_texts(spark, csv.header_names, [line]) == {
        line: ["invoiceno", "grösse, net", "цена"]
    }


def test_parses_large_quoted_field_without_truncation(spark):
    line = '1,"' + 'a "", ' * 200_000 + '",2'
    assert apply_to_texts(spark, csv.fields, [line]) == {
        line: ["1", 'a ", ' * 200_000, "2"]
    }


def test_strict_cast_and_type_inference_accept_only_plain_numeric_formats(spark):
    def cast_and_infer_type(text):
        values = [
            csv.try_cast_strict(text, data_type)
            for data_type in (IntegerType(), LongType(), DoubleType())
        ]
        return F.struct(
            *values,
            F.get(F.lit(list(csv.TYPE_WIDENING_ORDER)), csv.narrowest_type_rank(text)),
        )

    expected = {
        "+007": (7, 7, 7.0, "int"),
        "-2147483648": (-(2**31), -(2**31), -(2.0**31), "int"),
        "2147483648": (None, 2**31, 2.0**31, "bigint"),
        "9223372036854775808": (None, None, 2.0**63, "double"),
        "7.0": (None, None, 7.0, "double"),
        "-.5E+1": (None, None, -5.0, "double"),
        **dict.fromkeys(
            [" 7", "7\n", "NaN", "Infinity", "1d", "0x1F", "1e", ".", "-"],
            (None, None, None, "string"),
        ),
    }
    assert apply_to_texts(spark, cast_and_infer_type, expected) == expected
