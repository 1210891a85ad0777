"""Column expressions for lowercasing names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def lower(text: Column) -> Column:
    """Lowercase text, using Spark's ``lower`` only for non-ASCII input as its case tables take seconds to load."""
    return F.when(F.length(text) == F.octet_length(text), ascii_lower(text)).otherwise(
        F.lower(text)
    )
