"""Feature views: schema definitions and snapshots for timestamped feature sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.functions.time import moment
from featureline.operators.asof import latest_row_struct
from featureline.operators.reshape import drop_null_rows
from featureline.sources.tables import conform_to_schema, require_columns


def between(
    rows: DataFrame, time: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter rows to an inclusive time range. Both bounds are optional; null timestamps are always dropped."""
    rows = drop_null_rows(rows, time)
    if start is not None:
        rows = rows.filter(F.col(time) >= moment(start))
    return rows if end is None else rows.filter(F.col(time) <= moment(end))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return the latest full row per key. Partial aggregation deduplicates within each task before the shuffle."""
    latest_row = F.max(
        latest_row_struct(
            time, tiebreak, [name for name in rows.columns if name not in keys]
        )
    )
    return (
        rows.groupBy(*keys)
        .agg(latest_row.alias("_newest"))
        .select(*keys, "_newest.*")
        .select(*rows.columns)
    )


@dataclass(frozen=True)
class FeatureView:
    """The schema of a timestamped feature source.

    `keys`, `fields` and `tiebreak` map column names to types. `tiebreak` orders rows with equal timestamps.
    """

    name: str
    keys: Mapping[str, str]
    time: str
    fields: Mapping[str, str]
    tiebreak: Mapping[str, str] | None = None

    @property
    def types(self) -> dict[str, str]:
        """The data type of every column in the view, by name."""
        return {
            **self.keys,
            **(self.tiebreak or {}),
            self.time: "timestamp_ntz",
            **self.fields,
        }

    @property
    def precedence(self) -> list[str]:
        """The sort columns that determine the latest row per key, in priority order."""
        return [self.time, *(self.tiebreak or {}), *self.fields]

    def scan(
        self,
        source: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return all source rows in a time range, conformed to the view's schema."""
        return conform_to_schema(self._dated(source, start, end), self.types, self.name)

    def latest(
        self,
        source: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the latest row per non-null key in a time range, selected before any narrowing cast."""
        rows = drop_null_rows(self._dated(source, start, end), *self.keys)
        return conform_to_schema(
            latest_per_key(rows, list(self.keys), self.time, self.precedence),
            self.types,
            self.name,
        )

    def changes(
        self, source: DataFrame, old_time: datetime, new_time: datetime
    ) -> DataFrame:
        """Diff the snapshots at two timestamps, returning one row per key and changed field.

        `change_type` is 'added' for every field of a key missing from the old snapshot, otherwise 'changed'.
        Both snapshots are computed in one aggregation to avoid a join.
        """
        if old_time > new_time:
            raise ValueError("the old snapshot must not be later than the new one")
        row = F.struct(*self.precedence)
        old, new = F.col("old"), F.col("new")
        field_diffs = [
            F.struct(
                F.lit(name).alias("feature"),
                F.when(old.isNull(), "added")
                .when(~old[name].eqNullSafe(new[name]), "changed")
                .alias("change_type"),
                old[name].cast("double").alias("old_value"),
                new[name].cast("double").alias("new_value"),
            )
            for name in self.fields
        ]
        return (
            drop_null_rows(self.scan(source, end=new_time), *self.keys)
            .groupBy(*self.keys)
            .agg(
                F.max(F.when(F.col(self.time) <= moment(old_time), row)).alias("old"),
                F.max(row).alias("new"),
            )
            .select(*self.keys, F.inline(F.array(*field_diffs)))
            .filter("change_type IS NOT NULL")
        )

    def _dated(
        self, source: DataFrame, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        require_columns(source, self.types, f"the source of view {self.name}")
        return between(source.select(*self.types), self.time, start, end)
