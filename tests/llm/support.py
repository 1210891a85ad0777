"""DataFrame helpers and edge-case texts for the text operator tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "one two",
        "one two",
        "  two  spaces \n\n and  more ",
        "\x00\x1c\x85\xa0",
    ],
    *[
        "It's  they'LL we've",
        "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ",
        "é Å Å 각",
        "你好，世界 ١٢٣ ½ 42",
    ],
    *[
        "👩‍👧 🇫🇷 ﻿�",
        "a<|endoftext|> b <|startoftext|><|ENDOFTEXT|><|endoftext|",
        "x</w> y</w>",
    ],
    *["a࢏b \U00011de0 \U0010ffff \U000323b0x", "a" * 1000, "=" * 333 + "ab" * 200],
]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def collect_by_id(df, column, key="doc_id"):
    """Collect a column's values, sorted by ``key``."""
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()


def stored(sf_dir, table_name):
    """Read a sample Parquet table as a list of dicts, sorted by its first column."""
    arrow_table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def prose(seed, words=60):
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)

    def make_word():
        pseudo_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "tus", "ba", "el"], k=rng.randint(1, 4)
            )
        )
        return (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.35
            else pseudo_word
        )

    lengths = [min(10, words - start) for start in range(0, words, 10)]
    return " ".join(
        " ".join(make_word() for _ in range(length)).capitalize() + "."
        for length in lengths
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
