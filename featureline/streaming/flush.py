"""Assign a stream of deliveries to each log worker's flush batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from featureline.operators.batching import (
    OPEN_BATCH_TYPES,
    assign_batches,
    get_open_batches,
)
from featureline.operators.joins import salted_join
from featureline.operators.messages import filter_parseable_messages
from featureline.scratch import cached, materialize
from featureline.sources.files import join_path
from featureline.sources.tables import to_ddl
from featureline.streaming.sinks import UpsertResultTable, start_foreach_batch

_ARRIVAL_ORDER = ("arrived_at", "delivery_id")
_LABEL_TYPES = {
    "delivery_id": "bigint",
    "worker": "string",
    "batch_number": "bigint",
    "batch_pos": "int",
    "closed_by": "string",
    "clock": "bigint",
    "arrived_at": "timestamp_ntz",
}
_OPEN_BATCH_STATE_TYPES = {
    "worker": "string",
    **OPEN_BATCH_TYPES,
    "last": "struct<arrived_at: timestamp_ntz, delivery_id: bigint>",
}


class FlushBatcher:
    """Assigns flush batches, storing the labels, each worker's open batch and the checkpoint under `path`.

    Open batches are stored in a table because keyed streaming state would send all of a busy worker's deliveries
    through one task. Deliveries may be out of order. A late delivery causes its worker's subsequent deliveries
    to be relabelled, which is the only case in which stored labels are read.
    """

    def __init__(self, spark: SparkSession, path: str, size: int, max_age: timedelta):
        self.size = size
        self.max_age = max_age
        self._labels, self._open = self.tables(spark, path)
        self._checkpoint = join_path(path, "checkpoint")

    @staticmethod
    def tables(
        spark: SparkSession, path: str
    ) -> tuple[UpsertResultTable, UpsertResultTable]:
        """Return the labels table and the open-batch state table."""
        labels_table = UpsertResultTable(
            spark, join_path(path, "labels"), ["worker", "delivery_id"]
        )
        return labels_table, UpsertResultTable(
            spark, join_path(path, "open"), ["worker"]
        )

    def start(
        self, deliveries: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start labelling deliveries that have a valid JSON body. Other deliveries neither join nor close a batch."""
        self._labels.prepare(StructType.fromDDL(to_ddl(_LABEL_TYPES)))
        self._open.prepare(StructType.fromDDL(to_ddl(_OPEN_BATCH_STATE_TYPES)))
        arrivals_df = filter_parseable_messages(deliveries).select(
            "delivery_id", "worker", "arrived_at"
        )
        return start_foreach_batch(arrivals_df, self._label, self._checkpoint, interval)

    def labels(self) -> DataFrame:
        """Return all labelled deliveries, including those in batches that are still open."""
        return self._labels.latest().drop("clock", "arrived_at")

    def _label(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            arrivals_df, state_df = self._with_overtaken(batch_df)
            labelled_df = materialize(
                assign_batches(
                    arrivals_df,
                    "worker",
                    _ARRIVAL_ORDER,
                    self.size,
                    self.max_age,
                    state_df,
                )
            )
        last_arrivals_df = labelled_df.groupBy("worker").agg(
            F.max(F.struct(*_ARRIVAL_ORDER)).alias("last")
        )
        # If the job stops between these writes, the replay computes the same labels and writes only the open batches.
        self._labels.revise(labelled_df, batch_id)
        self._open.revise(
            get_open_batches(labelled_df, "worker").join(last_arrivals_df, "worker"),
            batch_id,
        )

    def _with_overtaken(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the micro-batch plus any later deliveries to relabel, and the open-batch state preceding them."""
        arrival_key = F.struct(*_ARRIVAL_ORDER)
        state_df = self._open.latest()
        first_arrivals_df = batch_df.groupBy("worker").agg(
            F.min(arrival_key).alias("first")
        )
        late_workers_df = materialize(
            first_arrivals_df.join(state_df, "worker")
            .filter("first < last")
            .select("worker", "first")
        )
        if late_workers_df.isEmpty():
            return batch_df, state_df.drop("last")
        history_df = salted_join(
            materialize(self._labels.latest()), [late_workers_df], ["worker"]
        )
        relabel_df = history_df.filter(arrival_key >= F.col("first")).select(
            *batch_df.columns
        )
        rebuilt_state_df = get_open_batches(
            history_df.filter(arrival_key < F.col("first")), "worker"
        )
        unchanged_state_df = state_df.drop("last").join(
            late_workers_df, "worker", "left_anti"
        )
        return materialize(batch_df.union(relabel_df).distinct()), materialize(
            unchanged_state_df.unionByName(rebuilt_state_df)
        )
