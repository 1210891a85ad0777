"""Helpers for bronze ``rescued_data``: a JSON object of source values that didn't match the schema, by column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import lower

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_rescued_data(rescued_json: Column) -> Column:
    """Parse a JSON object into an array of (lowercase ``column_name``, ``raw_value``); null for any other input."""
    # Wrap the input in an array, because Spark's parser otherwise ignores content after the first value.
    objects = F.from_json(
        F.concat(F.lit("["), rescued_json, F.lit("]")),
        "array<map<string,string>>",
        STRICT_JSON_OPTIONS,
    )
    entries = F.transform(
        F.map_entries(F.get(objects, 0)),
        lambda entry: F.struct(
            lower(entry["key"]).alias("column_name"), entry["value"].alias("raw_value")
        ),
    )
    return F.when(F.size(objects) == 1, entries)


def get_rescued_value(entries: Column, column_name: str) -> Column:
    """Return a column's raw value from the output of ``parse_rescued_data``, or null if absent."""
    return F.get(
        F.filter(entries, lambda entry: entry["column_name"] == column_name), 0
    )["raw_value"]
