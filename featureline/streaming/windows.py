"""Streaming trailing-window aggregation with support for arbitrarily late data.

A watermark would drop late rows, and without one Spark's window state would grow unbounded. Instead, input
rows are stored in a table partitioned by hour. Each micro-batch reads only the partitions it needs and
recomputes the affected time buckets with the same function as the batch job, so both give identical results.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.functions.time import epoch_micros, floor_to, to_micros
from featureline.operators.joins import null_safe_join
from featureline.sources.files import join_path
from featureline.sources.tables import create_small_dataframe
from featureline.sources.versioned import VersionedTable
from featureline.streaming.sinks import (
    UpsertResultTable,
    append_once,
    start_foreach_batch,
)

_STRETCH, _HOUR = "_stretch", "hour"
_WINDOWS_PER_TIME_BUCKET = 4


class IncrementalWindowAggregator:
    """Maintains trailing-window aggregates, storing input rows, results and the checkpoint under `path`.

    `aggregate_fn(df, keys)` returns one row per key and `step_ts`, aggregating the key's rows whose `ts` falls in
    the `window` ending at `step_ts`. Its input may contain duplicate rows, which it must deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        window: timedelta,
        aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    ):
        self.keys = list(keys)
        self._compute = aggregate_fn
        self._window = to_micros(window)
        self._stretch = _WINDOWS_PER_TIME_BUCKET * self._window
        self._rows, self._results = self.tables(spark, path, keys)
        self._checkpoint = join_path(path, "checkpoint")

    @staticmethod
    def tables(
        spark: SparkSession, path: str, keys: Sequence[str]
    ) -> tuple[VersionedTable, UpsertResultTable]:
        """Return the input table and the results table."""
        input_table = VersionedTable(
            spark, join_path(path, "rows"), partition_by=[_HOUR]
        )
        return input_table, UpsertResultTable(
            spark, join_path(path, "results"), [*keys, "step_ts"]
        )

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream that has the key columns and a `ts` column."""
        empty_df = create_small_dataframe(stream.sparkSession, [], dict(stream.dtypes))
        self._results.prepare(self._compute(empty_df, self.keys).schema)
        return start_foreach_batch(stream, self._revise, self._checkpoint, interval)

    def results(self) -> DataFrame:
        """Return the latest result for each window."""
        return self._results.latest()

    def rows_near(self, batch_df: DataFrame) -> DataFrame:
        """Read the hourly partitions needed to recompute the time buckets affected by `batch_df`."""
        margin = self._stretch + self._window
        t = epoch_micros(F.col("ts"))
        hours = (
            batch_df.select(
                F.explode(F.sequence(_epoch_hour(t - margin), _epoch_hour(t + margin)))
            )
            .distinct()
            .collect()
        )
        return (
            self._rows.read()
            .filter(F.col(_HOUR).isin([hour for (hour,) in hours]))
            .drop(_HOUR)
        )

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            self._rows,
            batch_df.withColumn(_HOUR, _epoch_hour(epoch_micros(F.col("ts")))),
            batch_id,
        )
        is_first_batch = self._rows.current_version() == 1
        self._results.revise(
            (
                self._compute(batch_df, self.keys)
                if is_first_batch
                else self._recompute(batch_df)
            ),
            batch_id,
        )

    def _recompute(self, batch_df: DataFrame) -> DataFrame:
        """For each key, recompute all windows that end in a time bucket affected by its rows in `batch_df`."""
        group_keys = [*self.keys, _STRETCH]
        affected_buckets_df = self._by_stretch(batch_df).select(*group_keys).distinct()
        history_df = self._by_stretch(self.rows_near(batch_df))
        windows_df = self._compute(
            null_safe_join(history_df, affected_buckets_df, group_keys, "left_semi"),
            group_keys,
        )
        return windows_df.filter(
            floor_to(epoch_micros(F.col("step_ts")), self._stretch) == F.col(_STRETCH)
        ).drop(_STRETCH)

    def _by_stretch(self, df: DataFrame) -> DataFrame:
        t = epoch_micros(F.col("ts"))
        bucket_starts = F.array(
            floor_to(t, self._stretch), floor_to(t + self._window, self._stretch)
        )
        return df.withColumn(_STRETCH, F.explode(F.array_distinct(bucket_starts)))


def _epoch_hour(t: Column) -> Column:
    """Convert epoch microseconds to whole hours since the Unix epoch."""
    return F.call_function("div", t, F.lit(to_micros(timedelta(hours=1))))
