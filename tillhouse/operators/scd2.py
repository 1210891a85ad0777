"""Type 2 slowly changing dimensions (SCD2): one row per version of a key, with its validity interval.

*Records* are source rows: the key, the attributes and ``load_time``. *Versions* add
``effective_date`` (inclusive), ``expiration_date`` (exclusive), both UTC strings, and ``is_current``.
Attributes are compared column by column with null-safe equality, never by hash, which would miss a
value that shifts into an adjacent empty column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    format_timestamp_millis,
    timestamp_literal,
    format_timestamp_seconds,
    to_utc_ntz,
    parse_validity_timestamp,
)
from tillhouse.operators.ordering import max_row_per_key, with_lag_and_lead
from tillhouse.operators.skew import find_hot_keys, skew_join
from tillhouse.sources.scratch import materialize

# Sentinel expiration dates for current versions, as written by a merge and by a full build respectively.
OPEN_END = "9999-12-31 23:59:59"
OPEN_END_MILLIS = "9999-12-31 23:59:59.000"


def with_validity(versions: DataFrame) -> DataFrame:
    """Parse the validity dates into ``valid_from`` and ``valid_until`` timestamps, null where unparseable."""
    return versions.withColumns(
        {
            "valid_from": parse_validity_timestamp(F.col("effective_date")),
            "valid_until": parse_validity_timestamp(F.col("expiration_date")),
        }
    )


def format_validity_as_seconds(versions: DataFrame) -> DataFrame:
    """Format the validity dates as 'yyyy-MM-dd HH:mm:ss', regardless of their stored format."""
    validity_cols = ("effective_date", "expiration_date")
    return versions.withColumns(
        {
            name: format_timestamp_seconds(parse_validity_timestamp(F.col(name)))
            for name in validity_cols
        }
    )


@dataclass(frozen=True)
class Type2Dimension:
    """SCD2 operations for a dimension defined by its business key and tracked attributes."""

    key: str
    attributes: tuple[str, ...]

    @property
    def record_columns(self) -> list[str]:
        return [self.key, *self.attributes, "load_time"]

    @property
    def version_columns(self) -> list[str]:
        return [*self.record_columns, "effective_date", "expiration_date", "is_current"]

    def latest(self, records: DataFrame, by: str = "load_time") -> DataFrame:
        """Return the latest record for each key, breaking ties by the greatest attribute values."""
        order_by = dict.fromkeys([by, *self.attributes, "load_time"])
        return max_row_per_key(records, [self.key], list(order_by)).select(
            self.record_columns
        )

    def one_per_load(self, records: DataFrame) -> DataFrame:
        """Deduplicate to one record per key and load, keeping the one with the greatest attribute values."""
        return max_row_per_key(records, [self.key, "load_time"], self.attributes)

    def load_by_load(self, records: DataFrame) -> DataFrame:
        """Return one record per key and load, with the attributes from the key's prior load as ``previous``.

        Deduplication runs first, so each window partition has at most one row per load.
        """
        return with_lag_and_lead(
            self.one_per_load(records), self.key, ["load_time"], self.attributes
        )

    def first_versions(self, source: DataFrame, run_time: datetime) -> DataFrame:
        """Build the initial dimension from a source with one record per key."""
        return self._opened(
            source,
            format_timestamp_millis(to_utc_ntz(timestamp_literal(run_time))),
            OPEN_END_MILLIS,
        )

    def placeholders(
        self, facts: DataFrame, event_time_col: str, versions: DataFrame
    ) -> DataFrame:
        """Build inferred members, with null attributes, for fact keys that are unknown or expired by the event time.

        Each is valid from the first such fact until the real record is merged. An expired key with no facts
        since its expiration stays expired.
        """
        key_status = with_validity(versions).groupBy(self.key)
        key_status = key_status.agg(
            F.bool_or("is_current").alias("is_open"),
            F.max("valid_until").alias("ended"),
        )
        fact_keys = (
            facts.filter(F.col(self.key).isNotNull())
            .groupBy(self.key, event_time_col)
            .agg(F.min("load_time").alias("load_time"))
        )
        is_covered = F.col("is_open") | (F.col(event_time_col) < F.col("ended"))
        orphans = skew_join(
            materialize(fact_keys), key_status, self.key, "left"
        ).filter(~F.coalesce(is_covered, F.lit(False)))
        inferred = orphans.groupBy(self.key).agg(
            F.min(event_time_col).alias(event_time_col),
            F.min("load_time").alias("load_time"),
        )
        null_attributes = {
            name: F.lit(None).cast(versions.schema[name].dataType)
            for name in self.attributes
        }
        return self._opened(
            inferred.withColumns(null_attributes),
            format_timestamp_millis(F.col(event_time_col)),
            OPEN_END,
        )

    def changes(self, source: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the source records (one per key) that are new or differ from a current version."""
        compared = self._compared(source, source, versions).filter(
            self._departs_from_current()
        )
        change_type = F.when(F.col("current_rows") == 0, "new").otherwise("changed")
        return compared.select(
            *self.record_columns,
            change_type.alias("change_type"),
            "changed_columns",
            "current_rows",
        )

    def merge_source(self, changes: DataFrame) -> DataFrame:
        """Stage the changes for a single SQL MERGE on ``merge_key``.

        A changed key appears twice: with its key, to match and expire the current version, and with a
        null key, which matches nothing and is inserted.
        """
        is_new = F.col("change_type") == "new"
        actions = F.when(is_new, F.lit(["insert"])).otherwise(
            F.lit(["close", "insert"])
        )
        merge_key = F.when(is_new | (F.col("action") == "close"), F.col(self.key))
        staged = changes.withColumn("action", F.explode(actions))
        return staged.select(
            merge_key.alias("merge_key"), "action", *self.record_columns
        )

    def next_versions(
        self, source: DataFrame, versions: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Return the versions to insert at ``run_time`` when merging a source with one record per key."""
        new_versions = self._opened(
            self.changes(source, versions),
            to_utc_ntz(timestamp_literal(run_time)).cast("string"),
            OPEN_END,
        )
        return new_versions.withColumn("version_no", F.lit(1))

    def backlog_versions(self, records: DataFrame, versions: DataFrame) -> DataFrame:
        """Compute, in one pass, the versions that merging each load in sequence would insert.

        After any merge, a key's current rows match its latest record, so only its first load needs
        comparing with the dimension. Each later load is compared with the previous one.
        """
        loads = self.load_by_load(records)
        loads = self._compared(loads, loads.filter(F.col("ordinal") == 1), versions)
        is_changed = F.when(
            F.col("ordinal") == 1, self._departs_from_current()
        ).otherwise(self._departs_from_previous())
        changes = loads.filter(is_changed).withColumn(
            "valid_from", to_utc_ntz(F.col("load_time"))
        )
        return self._chained(changes, OPEN_END)

    def continued(self, versions: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Return all rows for keys with new versions: history, newly expired rows and the new versions.

        ``new_versions`` comes from ``next_versions`` or ``backlog_versions``, which number them from 1 per key.
        """
        expirations = new_versions.filter(F.col("version_no") == 1).select(
            self.key, F.col("effective_date").alias("closed_at")
        )
        return self._closed(versions, expirations).unionByName(
            new_versions.drop("version_no")
        )

    def rewritten(
        self, versions: DataFrame, rollback_condition: Column, records: DataFrame
    ) -> DataFrame:
        """Roll back the versions matching ``rollback_condition``, then apply ``records`` in load order."""
        rollback_points = (
            versions.filter(rollback_condition)
            .groupBy(self.key)
            .agg(F.min("effective_date").alias("closed_at"))
        )
        should_reopen = F.col("expiration_date").eqNullSafe(F.col("closed_at"))
        restored = skew_join(
            versions.filter(~rollback_condition), rollback_points, self.key, "left"
        ).withColumns(
            {
                "expiration_date": F.when(should_reopen, OPEN_END).otherwise(
                    F.col("expiration_date")
                ),
                "is_current": should_reopen | F.col("is_current"),
            }
        )
        restored = materialize(restored.select(self.version_columns))
        new_versions = materialize(self.backlog_versions(records, restored))
        return restored.join(new_versions, self.key, "left_anti").unionByName(
            self.continued(restored, new_versions)
        )

    def retired(
        self, versions: DataFrame, source: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Expire current keys missing from a full source snapshot at ``run_time``, and return all their rows."""
        missing_keys = (
            versions.filter("is_current")
            .select(self.key)
            .distinct()
            .join(source, self.key, "left_anti")
        )
        return self._closed(
            versions,
            missing_keys.withColumn(
                "closed_at", to_utc_ntz(timestamp_literal(run_time)).cast("string")
            ),
        )

    def replay(self, records: DataFrame) -> DataFrame:
        """Rebuild the dimension from the full record history; each version is effective from its load time."""
        changes = self.load_by_load(records).filter(self._departs_from_previous())
        return self._chained(
            changes.withColumn("valid_from", to_utc_ntz(F.col("load_time"))),
            OPEN_END_MILLIS,
        )

    def repair(self, versions: DataFrame) -> DataFrame:
        """Rebuild a contiguous history per key, trusting only the effective dates and attributes of the input."""
        hot_keys = find_hot_keys(versions, self.key)
        parsed = with_validity(versions).filter(F.col("valid_from").isNotNull())
        deduplicated = max_row_per_key(
            parsed, [self.key, "valid_from"], ["load_time", *self.attributes]
        )
        windowed = with_lag_and_lead(
            deduplicated, self.key, ["valid_from"], self.attributes, hot_keys
        )
        return self._chained(
            windowed.filter(self._departs_from_previous()), OPEN_END_MILLIS, hot_keys
        )

    def snapshots(self, versions: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
        """Return a point-in-time snapshot at the start of each date, plus the current versions, in one scan."""

        def build_label(as_of_date: date) -> Column:
            midnight = F.lit(as_of_date.isoformat()).cast("timestamp_ntz")
            return F.when(
                (F.col("valid_from") <= midnight) & (midnight < F.col("valid_until")),
                as_of_date.isoformat(),
            )

        labels = F.array_compact(
            F.array(
                *map(build_label, as_of_dates), F.when(F.col("is_current"), "current")
            )
        )
        return with_validity(versions).select(
            F.explode(labels).alias("snapshot"),
            self.key,
            *self.attributes,
            format_timestamp_millis(F.col("valid_from")).alias("effective_date"),
            format_timestamp_millis(F.col("valid_until")).alias("expiration_date"),
        )

    def audit(self, versions: DataFrame) -> DataFrame:
        """Return the keys that fail the SCD2 integrity checks, with a count for each type of violation."""
        parsed = with_validity(versions)
        is_valid_interval = F.coalesce(
            F.col("valid_from") < F.col("valid_until"), F.lit(False)
        )
        counts = parsed.groupBy(self.key).agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(~is_valid_interval).alias("bad_intervals"),
        )
        violations = self._breaks(
            parsed.filter(is_valid_interval), find_hot_keys(versions, self.key)
        )
        report = counts.join(violations, self.key, "left").fillna(
            0, ["gaps", "overlaps", "unchanged"]
        )
        max_violations = F.greatest("bad_intervals", "gaps", "overlaps", "unchanged")
        return report.filter((F.col("current_rows") != 1) | (max_violations > 0))

    def _breaks(self, versions: DataFrame, hot_keys: Sequence) -> DataFrame:
        """Count gaps, overlaps and unchanged attributes between consecutive versions of each key.

        Rows sharing an interval are aggregated rather than sorted: all but the first count as overlaps,
        and all but one per distinct set of attributes count as unchanged.
        """
        interval_cols = [self.key, "valid_from", "valid_until"]
        variants = versions.groupBy(*interval_cols, *self.attributes).count()
        intervals = variants.groupBy(*interval_cols).agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("variants"),
            F.min(F.struct(*self.attributes)).alias("first"),
            F.max(F.struct(*self.attributes)).alias("last"),
        )
        windowed = with_lag_and_lead(
            intervals,
            self.key,
            ["valid_from", "valid_until"],
            ["valid_until", "last"],
            hot_keys,
        )
        start = F.col("valid_from")
        previous_end = F.col("previous.valid_until")
        row_count = F.col("rows")
        return windowed.groupBy(self.key).agg(
            F.count_if(start > previous_end).alias("gaps"),
            (F.count_if(start < previous_end) + F.sum(row_count - 1)).alias("overlaps"),
            (
                F.count_if(F.col("first") == F.col("previous.last"))
                + F.sum(row_count - F.col("variants"))
            ).alias("unchanged"),
        )

    def _compared(
        self, records: DataFrame, incoming: DataFrame, versions: DataFrame
    ) -> DataFrame:
        """Add the ``current_rows`` count and the ``changed_columns`` where any current row differs from ``incoming``.

        Current rows are joined to the incoming records first, so a small batch never shuffles the dimension.
        """
        incoming_attributes = incoming.select(
            self.key, F.struct(*self.attributes).alias("offered")
        )
        joined = skew_join(
            versions.filter("is_current").select(self.key, *self.attributes),
            incoming_attributes,
            self.key,
        )
        is_unchanged = {
            name: F.bool_and(F.col(name).eqNullSafe(F.col("offered")[name]))
            for name in self.attributes
        }
        changed_cols = F.array(
            [F.when(~is_unchanged[name], name) for name in self.attributes]
        )
        diffs = joined.groupBy(self.key).agg(
            F.count("*").alias("current_rows"), changed_cols.alias("differing")
        )
        return records.join(diffs, self.key, "left").withColumns(
            {
                "changed_columns": F.array_compact(F.coalesce("differing", F.array())),
                "current_rows": F.coalesce("current_rows", F.lit(0)),
            }
        )

    def _departs_from_current(self) -> Column:
        return (F.col("current_rows") == 0) | (F.size("changed_columns") > 0)

    def _departs_from_previous(self) -> Column:
        return ~F.struct(*self.attributes).eqNullSafe(F.col("previous"))

    def _closed(self, versions: DataFrame, expirations: DataFrame) -> DataFrame:
        """Return all rows for the keys in ``expirations``, with their current versions expired at ``closed_at``."""
        expiration_date = F.when(F.col("is_current"), F.col("closed_at")).otherwise(
            F.col("expiration_date")
        )
        updates = {"expiration_date": expiration_date, "is_current": F.lit(False)}
        return (
            skew_join(versions, expirations, self.key)
            .withColumns(updates)
            .select(self.version_columns)
        )

    def _opened(
        self, records: DataFrame, effective_date: Column, open_end: str
    ) -> DataFrame:
        validity = {
            "effective_date": effective_date,
            "expiration_date": F.lit(open_end),
            "is_current": F.lit(True),
        }
        return records.withColumns(validity).select(self.version_columns)

    def _chained(
        self, changes: DataFrame, open_end: str, hot_keys: Sequence = ()
    ) -> DataFrame:
        """Convert records with a ``valid_from`` into numbered versions, each expiring when the next takes effect."""
        changes = changes.select(*self.record_columns, "valid_from")
        windowed = with_lag_and_lead(
            changes, self.key, ["valid_from"], ["valid_from"], hot_keys
        )
        return windowed.select(
            *self.record_columns,
            format_timestamp_millis(F.col("valid_from")).alias("effective_date"),
            F.coalesce(
                format_timestamp_millis(F.col("following.valid_from")), F.lit(open_end)
            ).alias("expiration_date"),
            F.col("following").isNull().alias("is_current"),
            F.col("ordinal").cast("int").alias("version_no"),
        )
