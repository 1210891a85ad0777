"""Definitions of the CSV feeds that arrive in the landing zone."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tillhouse.functions import csv

# Columns that a schema hint can make strings in every layer, because they are never used in calculations.
ID_COLUMNS = ("invoiceno", "customerid")


@dataclass(frozen=True)
class Feed:
    """A feed's name and declared schema: lowercase column names, in standard order, mapped to their types.

    If no columns are declared, the schema is inferred from the feed's first files.
    """

    name: str
    columns: dict[str, str] = field(default_factory=dict)

    def conformed(self, bronze_df: DataFrame) -> DataFrame:
        """Cast the declared columns to the types silver expects, regardless of the types inferred in bronze.

        Missing columns and values that fail the cast become null. Hinted types are preserved, except for
        string hints on non-ID columns.
        """
        stored_types = dict(bronze_df.dtypes)

        def has_compatible_type(name: str) -> bool:
            is_hinted = name in stored_types and bronze_df.schema[name].metadata.get(
                "hinted"
            )
            if is_hinted and (name in ID_COLUMNS or stored_types[name] != "string"):
                return True
            return stored_types.get(name) == self.columns[name]

        def cast_to_declared_type(name: str) -> Column:
            value = F.col(name) if name in stored_types else F.lit(None)
            data_type = DataType.fromDDL(self.columns[name])
            if stored_types.get(name) == "double" and isinstance(
                data_type, IntegralType
            ):
                value = F.when(value == F.rint(value), value)
            return (
                csv.try_cast_strict(value, data_type)
                if stored_types.get(name) == "string"
                else value.try_cast(data_type)
            )

        return bronze_df.withColumns(
            {
                name: cast_to_declared_type(name)
                for name in self.columns
                if not has_compatible_type(name)
            }
        )


CUSTOMERS_FEED = Feed(
    "customers",
    {
        "customerid": "bigint",
        "customername": "string",
        "email": "string",
        "ip_address": "string",
        "gender": "string",
        "ssn": "string",
    },
)

INVOICES_FEED = Feed(
    "invoices",
    {
        "invoiceno": "bigint",
        "stockcode": "string",
        "description": "string",
        "quantity": "int",
        "invoicedate": "string",
        "unitprice": "double",
        "customerid": "bigint",
        "country": "string",
    },
)

FEEDS = (CUSTOMERS_FEED, INVOICES_FEED)
