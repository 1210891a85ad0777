"""Column expressions for CSV parsing, strict casting and type inference.

Spark's CSV reader maps fields by position and drops those that don't match the schema. Landing files vary
in column order and contain malformed values that must be preserved, so lines are parsed into plain arrays here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tillhouse.functions.text import lower

BYTE_ORDER_MARK = "\ufeff"
# Matches one field and its leading comma: either quoted, with inner quotes doubled, or unquoted.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Candidate types for schema inference, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_lines(text: Column) -> Column:
    """Split text on CRLF or LF. A lone CR is not a line terminator and is preserved."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def lines(text: Column) -> Column:
    """Return a file's non-blank lines, stripped of line terminators and any leading byte order mark."""
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.filter(split_lines(without_bom), lambda line: ~is_blank(line))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Empty fields are returned as ''."""
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN)), _unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def header_names(line: Column) -> Column:
    """Parse a header line into lowercase names, since column names are case-insensitive."""
    return F.transform(fields(line), lower)


def try_cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast a field, returning null on failure. Unlike a plain cast, this rejects ' 7' and 'NaN' as numbers."""
    if isinstance(data_type, IntegralType):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(value.rlike(NUMBER_PATTERN), value.try_cast(data_type))
    return value.try_cast(data_type)


def narrowest_type_rank(value: Column) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that can represent a field."""
    integer_rank = F.when(value.try_cast("int").isNotNull(), 0).when(
        value.try_cast("bigint").isNotNull(), 1
    )
    return (
        F.when(value.rlike(INTEGER_PATTERN), integer_rank.otherwise(2))
        .when(value.rlike(NUMBER_PATTERN), 2)
        .otherwise(3)
    )
