"""Builders for test input tables. All people, numbers and malformed values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.layers.feeds import CUSTOMERS_FEED
from tillhouse.sources.dataset import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DEFAULT_LOAD_TIME = datetime(2022, 7, 4, 1, 0)
OPEN_END = "9999-12-31 23:59:59"


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty and omitted column values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_invoice_row(**overrides) -> dict:
    """Build a valid bronze invoice row."""
    defaults = {
        "invoiceno": 1,
        "stockcode": "A",
        "quantity": 1,
        "invoicedate": "1-7-2022 9.30",
        "unitprice": 1.0,
    }
    return (
        defaults
        | {"customerid": 1, "country": "France", "load_time": DEFAULT_LOAD_TIME}
        | overrides
    )


def make_customer_row(
    customerid, customername, load_time=DEFAULT_LOAD_TIME, **overrides
) -> dict:
    """Build a bronze customer row."""
    return {
        "customerid": customerid,
        "customername": customername,
        "load_time": load_time,
    } | overrides


def version(
    customer_id,
    customer_name,
    effective="2021-01-01 00:00:00",
    expiration=OPEN_END,
    **overrides,
) -> dict:
    """Build an SCD Type 2 row for the existing customer dimension, marked current if it is open-ended."""
    validity = {
        "effective_date": effective,
        "expiration_date": expiration,
        "is_current": expiration == OPEN_END,
    }
    return (
        {
            "customer_id": customer_id,
            "customer_name": customer_name,
            "load_time": DEFAULT_LOAD_TIME,
        }
        | validity
        | overrides
    )


def make_landing_file(file_name, content, modified_at=datetime(2023, 1, 1)) -> dict:
    """Build a row representing an archived landing file."""
    return {"file_name": file_name, "modified_at": modified_at, "content": content}


# Covers DST transitions in Los Angeles: 02:30 on 13 March 2022 does not exist, and 01:30 on 6 November is ambiguous.
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "pending",
        "31-02-2022 10.00",
        "29-2-2021 1.1",
        "1-1-22 8.26",
        "1-1-1899 8.26",
        "1-13-2022 1.1",
    ],
    *[
        "0-1-2022 1.1",
        "1-1-2022 24.00",
        "1-1-2022 8.60",
        " 1-1-2022 8.26",
        "1-1-2022 8.26\n",
        "1-1-2022",
    ],
    *[
        "29-2-2020 0.0",
        "13-3-2022 2.30",
        "6-11-2022 1.30",
        "31-12-2022 23.59",
        "01-01-2022 00.00",
        "1-7-2021 12.0",
    ],
]
LOAD_TIMES = [
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 3, 20, 2, 30),
    datetime(2022, 7, 4, 1, 12, 14, 992001),
    datetime(2022, 7, 4, 1, 12, 14, 992002),
    datetime(2022, 9, 1),
    datetime(2022, 10, 1, 3),
    datetime(2022, 11, 6, 8, 30),
    datetime(2022, 11, 6, 9, 30),
    datetime(2022, 12, 1),
    datetime(2023, 1, 9, 1, 2, 3, 450000),
]
VALIDITY_TIMESTAMPS = [
    *[
        "2020-12-28 01:10:30.230",
        "2021-03-01 00:00:00",
        "2021-07-01 00:00:00",
        "2021-07-01 00:00:00.000001",
    ],
    *[
        "2021-07-01 12:00:00.0",
        "2021-07-01 12:00:00",
        "2022-01-01 00:00:00.000",
        "2022-03-13 02:30:00",
    ],
    *[
        "2022-03-13 02:30:00.5",
        "2022-06-06 06:06:06.99999",
        "2022-02-30 00:00:00",
        "2022-01-01",
        "2022-01-01T00:00:00",
    ],
]
COUNTRIES = (
    ["United Kingdom"] * 4
    + ["United States"] * 2
    + ["United States ", "Korea, Rep.", "Türkiye", "", None]
)
PRICES = [
    1.005,
    0.125,
    2.675,
    0.0,
    -0.0,
    -1.115,
    19.99,
    3.0,
    0.001,
    73.24,
    12345.678,
    None,
]
QUANTITIES = [1, 1, 1, 2, 3, 7, 12, 2400, 0, -5, None]
NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Zoë",
    "Zoë",
    'Bo "B" Lee, Jr.',
    "\U0001f600",
    "～",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    *["", " 7", "7 ", "+7", "007", "-0", "7.0", "1e3", ".5", "5."],
    *["NaN", "1d", "0x1F", "2147483648", "9" * 20, "٣"],
]
RESCUED_JSON = [
    '{"Quantity":"6 pcs"}',
    '{"CUSTOMERID":"K-1","_c9":"x"}',
    '{"a":{"ssn":1}}',
    '{"ssn":null,"ssn":2}',
]
INVALID_JSON_OBJECTS = [
    '["ssn"]',
    "ssn",
    "{'ssn':1}",
    '{"ssn":1} x',
    '{"ssn":1',
    '[{"ssn":1}]',
    "",
]
GROUPS = {
    "ops_admin": ["admin", "Dev"],
    "analyst_01": ["Admin", "Dev", "sales"],
    "guest": ["visitors"],
}
PRIVILEGES = ["ALL PRIVILEGES", *["USE CATALOG", "USE SCHEMA", "SELECT", "BROWSE"] * 3]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many ties, duplicates, nulls and malformed values, and one hot key per key type."""
    rng = random.Random(seed)

    def generate_customer_id():
        return rng.choice(
            [7, 7, 7, None, -3, 2**62, *[rng.randrange(60) for _ in range(5)]]
        )

    def generate_attributes():
        address = f"p{rng.randrange(90)}@mail.example"
        email = rng.choice([None, None, "", " ", "Ana", address, f" {address.upper()}"])
        ssn = rng.choice(
            [None, None, "", "000-00-0000", f"900-00-{rng.randrange(150):04d}"]
        )
        attributes = [
            rng.choice(NAMES),
            email,
            rng.choice([None, "192.0.2.1"]),
            rng.choice(["F", "M", "f", None]),
            ssn,
        ]
        return rng.choice([attributes, [None] * 5, ["Ana", None, None, "F", None]])

    def generate_invoice():
        ts = datetime(2021, 1, 1) + timedelta(minutes=rng.randrange(730 * 1440))
        invoice_date = rng.choice(
            [
                f"{ts:%d-%m-%Y %H.%M}",
                f"{ts.day}-{ts.month}-{ts.year} {ts.hour}.{ts.minute}",
            ]
        )
        return {
            "invoiceno": rng.choice(
                [5, 5, None, *[rng.randrange(90) for _ in range(5)]]
            ),
            "stockcode": rng.choice([*"AAABBCCDEFGHa", "A ", "É", "", None]),
            "description": rng.choice(
                ['9" PLATE, RED', "CUP", "cup", "back\\slash", "long " * 500, None]
            ),
            "quantity": rng.choice(QUANTITIES),
            "invoicedate": rng.choice(
                [invoice_date, invoice_date, rng.choice(EDGE_CASE_DATES)]
            ),
            "unitprice": rng.choice(PRICES),
            "customerid": rng.choice([generate_customer_id()] * 9 + [99]),
            "country": rng.choice(COUNTRIES),
        }

    def generate_customer():
        return dict(
            zip(
                CUSTOMERS_FEED.columns, [generate_customer_id(), *generate_attributes()]
            )
        )

    def add_load_metadata(row):
        rescued_values = [None] * 20 + RESCUED_JSON + INVALID_JSON_OBJECTS
        return row | {
            "rescued_data": rng.choice(rescued_values),
            "load_time": rng.choice(LOAD_TIMES),
        }

    def generate_customer_version():
        row = dict(
            zip(
                ["customer_name", "email", "ip_address", "gender", "ssn"],
                generate_attributes(),
            )
        )
        effective, expiration = rng.choices(VALIDITY_TIMESTAMPS, k=2)
        validity = {
            "effective_date": effective,
            "expiration_date": rng.choice([OPEN_END, expiration]),
        }
        key = {
            "customer_id": generate_customer_id() or rng.randrange(60, 70),
            "is_current": rng.random() < 0.5,
        }
        return row | validity | key | {"load_time": rng.choice(LOAD_TIMES[:2])}

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    return {
        "invoices_raw": add_duplicates(
            [
                add_load_metadata(row)
                for row in add_duplicates([generate_invoice() for _ in range(1200)])
            ]
        ),
        "customers_raw": add_duplicates(
            [add_load_metadata(generate_customer()) for _ in range(300)]
        ),
        "customer_versions": add_duplicates(
            [generate_customer_version() for _ in range(200)]
        ),
        "invoice_files": _generate_edge_case_files(rng, generate_invoice),
        "customer_files": _generate_edge_case_files(rng, generate_customer),
        "erasure_requests": [
            {"customer_id": key, "requested_at": DEFAULT_LOAD_TIME}
            for key in (7, 7, None, 3, 61, 99, 1000)
        ],
        "group_members": [
            {"principal": principal, "group_name": group}
            for principal, groups in GROUPS.items()
            for group in groups
        ],
        "layer_grants": [
            {"layer_name": layer, "group_name": group, "privilege_name": privilege}
            for layer in ("bronze", "silver", "gold")
            for group in ("admin", "Dev", "sales", "nobody")
            for privilege in rng.choices(PRIVILEGES, k=3)
        ],
    }


def _generate_edge_case_files(rng: random.Random, row_factory) -> list[dict]:
    def to_csv_line(fields):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        return buffer.getvalue()

    def generate_csv():
        header = [name for name in row_factory() if rng.random() < 0.95]
        header += rng.sample(
            ["Channel", "load_time", "unit price", "a.b", "Größe"],
            k=rng.choice([0, 0, 1, 2]),
        )
        if rng.random() < 0.3:
            rng.shuffle(header)
        mixed_case_header = [
            name.upper() if name.isascii() and rng.random() < 0.5 else name
            for name in header
        ]
        lines = [*rng.choice([[], [], ["", "  "]]), to_csv_line(mixed_case_header)]
        for _ in range(rng.choice([0, 5, 20, 40])):
            row = row_factory()
            fields = [
                (
                    rng.choice(EDGE_CASE_NUMBERS)
                    if rng.random() < 0.05
                    else row.get(name, 3)
                )
                for name in header
            ]
            fields = [
                "" if field is None else str(field).strip("\n") for field in fields
            ]
            ragged_rows = [
                fields[:-2],
                [*fields, ""],
                [*fields, "", "stray, value"],
                ["x", *fields],
            ]
            fields = rng.choice([fields] * 7 + ragged_rows)
            lines.append(
                rng.choice(
                    [to_csv_line(fields)] * 20
                    + ["", " ", ",,,", "#note", to_csv_line(header)]
                )
            )
        return rng.choice(["\n", "\r\n"]).join([*lines, *rng.choice([[], [""]])])

    edge_case_names = [
        "_hidden",
        ".dot.csv",
        "a b+c%20.csv",
        "x:y*[1].csv.gz",
        "ü/ö@1@.csv",
    ]
    file_names = [f"feed_{n}.csv" for n in range(14)] + edge_case_names
    contents = ["", "\r\n \n", *[generate_csv() for _ in file_names[4:]]]
    contents += [max(contents, key=len)] * 2
    modified_times = [
        datetime(2023, month, day) for month in (1, 2, 3) for day in (1, 20)
    ]
    modified_times.append(datetime(2023, 2, 20, microsecond=1))
    return [
        make_landing_file(name, content, rng.choice(modified_times))
        for name, content in zip(file_names, contents)
    ]
