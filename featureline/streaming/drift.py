"""Drift monitoring that compares hourly means of streaming features with a model's training statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.functions.time import hour_start
from featureline.ml.network import Model
from featureline.operators.reshape import unpivot_finite_features
from featureline.sources.files import join_path
from featureline.streaming.sinks import UpsertResultTable, start_foreach_batch

_KEYS = ("hour_start", "feature")


class DriftMonitor:
    """Monitors feature drift, storing hourly results and the checkpoint under `path`.

    An alert fires when an hour has at least `min_observed` values and their mean differs from the training
    mean by more than `max_shift` times the model's scale. State is one row per hour and feature regardless
    of traffic, so no watermark is needed and a late entry always updates its event-time hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        min_observed: int,
        max_shift: float,
    ):
        self.model = model
        self.min_observed = min_observed
        self.max_shift = max_shift
        (self._hours,) = self.tables(spark, path)
        self._checkpoint = join_path(path, "checkpoint")

    @staticmethod
    def tables(spark: SparkSession, path: str) -> tuple[UpsertResultTable]:
        """Return the hourly results table."""
        return (UpsertResultTable(spark, join_path(path, "hours"), _KEYS),)

    def start(
        self, log_entries: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream of log entries, upserting each hour's results whenever they change."""
        with_hour_df = log_entries.withColumn(
            "hour_start", hour_start(F.col("logged_at"))
        )
        values_df = unpivot_finite_features(
            with_hour_df, sorted(self.model.features), ["hour_start"]
        )
        means_df = values_df.groupBy(*_KEYS).agg(
            F.count("*").alias("observed"), F.avg("value").alias("mean_value")
        )
        hourly_df = self._with_alerts(means_df)
        self._hours.prepare(hourly_df.schema)
        return start_foreach_batch(
            hourly_df, self._hours.revise, self._checkpoint, interval, "update"
        )

    def results(self) -> DataFrame:
        """Return all hourly results, with shifts and alerts recomputed from this monitor's model and thresholds."""
        return self._with_alerts(self._hours.latest())

    def _with_alerts(self, hourly_df: DataFrame) -> DataFrame:
        feature_index = (
            F.array_position(F.lit(list(self.model.features)), F.col("feature")).cast(
                "int"
            )
            - 1
        )
        mean, scale = (
            F.get(F.lit(values.tolist()), feature_index)
            for values in (self.model.mean, self.model.scale)
        )
        shift = (F.col("mean_value") - mean) / scale
        alert = (F.col("observed") >= self.min_observed) & (
            F.abs(shift) > self.max_shift
        )
        return hourly_df.withColumns({"shift": shift, "alert": alert})
