"""Online table for a feature view, holding the latest feature row per entity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.errors import WriteConflictError
from featureline.functions.time import moment
from featureline.operators.views import FeatureView
from featureline.scratch import materialize
from featureline.sources.files import join_path
from featureline.sources.versioned import KeyedTable, Snapshot


class OnlineTable(KeyedTable):
    """A feature view's online table, stored in a subdirectory of `store_dir` named after the view."""

    def __init__(self, spark: SparkSession, store_dir: str, view: FeatureView):
        super().__init__(spark, join_path(store_dir, view.name), view.latest)
        self.view = view

    def loaded_until(self) -> datetime | None:
        """Return the watermark: the end time of the last completed load."""
        return _load_watermark(self.snapshot())

    def load(self, source_df: DataFrame, end: datetime) -> None:
        """Upsert source rows with timestamps between the current watermark and `end`, inclusive.

        The initial load has no lower bound. The rows and the new watermark are committed atomically, so a
        failed load changes neither. This is a no-op if `end` is before the current watermark.
        """
        base_snapshot = self.snapshot()
        start = _load_watermark(base_snapshot)
        if start is None or start <= end:
            self.upsert(
                self.view.latest(source_df, start, end),
                {"loaded_until": end.isoformat()},
                base_snapshot,
            )

    def check_export(self, as_of: datetime) -> None:
        """Raise `WriteConflictError` if the export is older than rows already being served."""
        watermark = self.loaded_until()
        if (
            watermark
            and as_of < watermark
            and not self.read().filter(F.col(self.view.time) > moment(as_of)).isEmpty()
        ):
            raise WriteConflictError(
                f"{self.path} already holds rows from after {as_of}"
            )

    def load_export(self, source_df: DataFrame, as_of: datetime, end: datetime) -> None:
        """Load an export whose rows all have the timestamp `as_of`.

        If the watermark has already reached `as_of`, the export is treated as a correction and replaces all
        existing rows with that timestamp.
        """
        watermark = self.loaded_until()
        if watermark is None or watermark < as_of:
            self.load(source_df, end)
        else:
            retained_df = self.read().filter(F.col(self.view.time) != moment(as_of))
            corrected_df = self.view.latest(
                retained_df.unionByName(self.view.latest(source_df))
            )
            self.replace(
                corrected_df, {"loaded_until": max(watermark, end).isoformat()}
            )

    def backfill(self, source_df: DataFrame, end: datetime) -> DataFrame:
        """Upsert late-arriving rows with timestamps up to `end`, and return the changes.

        The result contains the keys, the previous row as `old` (null for inserts) and the upserted row as `new`.
        """
        keys = list(self.view.keys)
        row_struct = F.struct(*self.view.precedence)
        existing_df = self.read().select(*keys, row_struct.alias("old"))
        incoming_df = self.view.latest(source_df, end=end).select(
            *keys, row_struct.alias("new")
        )
        changes_df = materialize(
            incoming_df.join(existing_df, keys, "left").filter(
                "old IS NULL OR new > old"
            )
        )
        self.upsert(changes_df.select(*keys, "new.*"))
        return changes_df


def _load_watermark(snapshot: Snapshot) -> datetime | None:
    watermark = snapshot.notes.get("loaded_until")
    return datetime.fromisoformat(watermark) if watermark else None
