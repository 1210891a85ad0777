"""Column masking and row-level security through SQL views, and PII redaction for erased customers."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join

ADMIN_GROUP = "admin"
SSN_MASK = "***-**-****"
ALL_PRIVILEGES = "ALL PRIVILEGES"
READ_PRIVILEGES = ["USE CATALOG", "USE SCHEMA", "SELECT"]
# Customer attributes under their bronze and silver names. Misaligned fields can leak any of them into rescued_data.
PII_COLUMNS = {
    "customername",
    "customer_name",
    "email",
    "ip_address",
    "gender",
    "ssn",
    "rescued_data",
}

_BRONZE_METADATA_COLUMNS = ["file_name", "modified_at", "load_time"]
# The first record of a headerless file is parsed as the header, so column names can contain an SSN.
_SSN_IN_NAME_PATTERN = re.compile(r"[0-9]{3}_?[0-9]{2}_?[0-9]{4}")


@dataclass(frozen=True)
class Policy:
    """Column masks and row filters that apply to non-admin users.

    If the ``open_columns`` allowlist is set, any additional column introduced by a source file is null for them.
    """

    masks: Mapping[str, str | None] = field(default_factory=dict)
    only_rows_with: Mapping[str, str] = field(default_factory=dict)
    open_columns: Collection[str] | None = None

    @property
    def visible_rows(self) -> str:
        return (
            " AND ".join(
                f"{name} = {to_sql_literal(value)}"
                for name, value in self.only_rows_with.items()
            )
            or "true"
        )

    def fitted_to(self, columns: Sequence[str]) -> "Policy":
        """Adapt the policy to a table's columns: mask those outside the allowlist and drop rules for missing ones."""
        restricted = [
            name
            for name in columns
            if self.open_columns is not None and name not in self.open_columns
        ]
        masks = dict.fromkeys(restricted) | {
            name: mask for name, mask in self.masks.items() if name in columns
        }
        row_filters = {
            name: value
            for name, value in self.only_rows_with.items()
            if name in columns
        }
        return replace(self, masks=masks, only_rows_with=row_filters)

    def query(
        self,
        table: str,
        columns: Sequence[str],
        groups_sql: str,
        access_check_sql: str = "true",
    ) -> str:
        """Build the SQL that applies this policy to a table. The ``groups_sql`` subquery returns the user's groups."""
        if missing_columns := set(self.masks) - set(columns):
            raise ValueError(
                f"{table} has no column {', '.join(sorted(missing_columns))} to mask"
            )
        is_admin = f"(SELECT count(*) > 0 FROM ({groups_sql}) WHERE group_name = '{ADMIN_GROUP}')"

        def build_select_expr(index: int, name: str) -> str:
            alias = f"_column_{index}" if _SSN_IN_NAME_PATTERN.search(name) else name
            if name in self.masks:
                return f"if(_is_admin, `{name}`, {to_sql_literal(self.masks[name])}) AS `{alias}`"
            return f"`{name}`"

        return f"""SELECT {", ".join(build_select_expr(*column) for column in enumerate(columns))}
            FROM (SELECT *, {is_admin} AS _is_admin FROM {table}
                  WHERE {access_check_sql} AND ({is_admin} OR ({self.visible_rows})))"""


BRONZE_CUSTOMERS_POLICY = Policy(
    {"ssn": SSN_MASK},
    open_columns=[
        "customerid",
        "customername",
        "email",
        "ip_address",
        "gender",
        *_BRONZE_METADATA_COLUMNS,
    ],
)
BRONZE_INVOICES_POLICY = Policy(
    open_columns=[
        *[
            "invoiceno",
            "stockcode",
            "description",
            "quantity",
            "invoicedate",
            "unitprice",
            "customerid",
            "country",
        ],
        *["rescued_data", *_BRONZE_METADATA_COLUMNS],
    ]
)
SILVER_CUSTOMERS_POLICY = Policy({"ssn": SSN_MASK})
GOLD_SALES_POLICY = Policy({"ssn": SSN_MASK}, {"country": "United States"})
POLICIES = {
    "bronze_customers": BRONZE_CUSTOMERS_POLICY,
    "bronze_invoices": BRONZE_INVOICES_POLICY,
    "silver_customers": SILVER_CUSTOMERS_POLICY,
    "silver_invoices": Policy(),
    "gold_sales": GOLD_SALES_POLICY,
}


def build_groups_sql(principal: str | None, members_table: str) -> str:
    """Build a query for a principal's group names, defaulting to the current user."""
    principal_sql = "current_user()" if principal is None else to_sql_literal(principal)
    return f"SELECT group_name FROM {members_table} WHERE principal = {principal_sql}"


def build_access_check_sql(layer: str, groups_sql: str, grants_table: str) -> str:
    """Build a SQL predicate that is true if the groups' combined grants allow reading a layer, and raises otherwise."""
    has_read_privileges = " AND ".join(
        f"bool_or(privilege_name = '{privilege}')" for privilege in READ_PRIVILEGES
    )
    return f"""(
        SELECT if(bool_or(privilege_name = '{ALL_PRIVILEGES}') OR ({has_read_privileges}), true,
                  raise_error('you may not read the {layer} layer'))
        FROM {grants_table} WHERE layer_name = '{layer}' AND group_name IN ({groups_sql}))"""


def find_customer_id_column(columns: Collection[str]) -> str | None:
    """Return the customer ID column of a PII table (one with an ``ssn`` column), or None for any other table."""
    return next(
        (
            key
            for key in ("customer_id", "customerid")
            if key in columns and "ssn" in columns
        ),
        None,
    )


def hash_email(email: Column | str) -> Column:
    """Return the SHA-256 hash that the erasure list stores instead of the email address."""
    return F.sha2(email, 256)


def redact_erased_customers(df: DataFrame, erasures: DataFrame) -> DataFrame:
    """Set the PII of erased customers to null, including any columns that source files added to bronze.

    ``erasures`` contains ``customer_id`` and ``email_digest``. Rows without an ID are matched on the email hash.
    """
    id_column = find_customer_id_column(df.columns)
    email_hash = hash_email("email") if "email" in df.columns else F.lit(None)
    keys_df = erasures.select(
        F.coalesce(F.col("customer_id").cast("string"), "email_digest").alias("_mark")
    ).distinct()
    flagged = df.withColumn(
        "_mark", F.coalesce(F.col(id_column).cast("string"), email_hash)
    )
    flagged = skew_join(
        flagged, keys_df.withColumn("_erased", F.lit(True)), "_mark", "left"
    )
    added_columns = {
        column.name for column in df.schema if "header" in column.metadata
    } - {id_column}
    pii_columns = (PII_COLUMNS | added_columns) & set(df.columns)
    redacted = {name: F.when(F.isnull("_erased"), F.col(name)) for name in pii_columns}
    return flagged.select(
        [
            redacted.get(c.name, F.col(c.name)).alias(c.name, metadata=c.metadata)
            for c in df.schema
        ]
    )


def to_sql_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
