"""Streaming sinks that provide exactly-once output across restarts.

With an `interval`, a query keeps running on a processing-time trigger. Without one, it processes all
available input and stops; restarting it with the same checkpoint picks up any new input.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from featureline.operators.views import latest_per_key
from featureline.sources.files import Folder, join_path
from featureline.sources.tables import to_ddl, file_stream
from featureline.sources.versioned import KeyedTable, VersionedTable

_QUERY_ID = "sql.streaming.queryId"


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: timedelta | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream to a Parquet table. Spark readers of `path` see only committed micro-batches."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start(writer, checkpoint, interval)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. The same micro-batch is replayed after a failure."""
    return _start(
        stream.writeStream.outputMode(output_mode).foreachBatch(handler),
        checkpoint,
        interval,
    )


def _start(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    ).start()


def run_producer_consumer(
    producer: StreamingQuery,
    start_consumer: Callable[[], StreamingQuery],
    interval: timedelta | None,
) -> None:
    """Start a consumer of the output of `producer` and wait for both queries to terminate.

    Without an `interval`, the consumer starts once the producer has processed all available input. With one,
    they run concurrently, and the producer keeps running if the consumer stops or fails.
    """
    if interval is None:
        producer.awaitTermination()
    consumer = start_consumer()
    producer.awaitTermination()
    consumer.awaitTermination()


def append_once(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch to a table. Call this from a `start_foreach_batch` handler.

    The batch ID is committed with the data, keyed by the query ID stored in the checkpoint. This lets
    multiple queries write to one table, and a query with a new checkpoint is not mistaken for a replay.
    """
    last_batch_key = (
        f"last_batch:{table.spark.sparkContext.getLocalProperty(_QUERY_ID)}"
    )
    base = table.snapshot()
    if batch_id > base.notes.get(last_batch_key, -1):
        table.append(batch_df, {last_batch_key: batch_id}, base=base)
    else:
        # A stateful query commits its state only when the micro-batch is fully consumed.
        batch_df.write.format("noop").mode("append").save()


class UpsertResultTable(KeyedTable):
    """A table of streaming results that keeps the row from the latest micro-batch for each key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(
            spark, path, partial(latest_per_key, keys=keys, time="revision")
        )

    def prepare(self, schema: StructType) -> None:
        """Create the table if needed so that it is readable before the first micro-batch."""
        self.create(StructType([*schema, StructField("revision", LongType())]))

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's results, which must contain at most one row per key."""
        append_once(
            self,
            batch_df.withColumn("revision", F.lit(self.current_version()).cast("long")),
            batch_id,
        )

    def latest(self) -> DataFrame:
        """Return the latest result for each key."""
        return self.read().drop("revision")


class MicroBatchTable:
    """An append-only table with one directory per micro-batch, also readable as a stream.

    Each micro-batch is written to a hidden staging directory, which is renamed once the write completes.
    """

    def __init__(self, spark: SparkSession, path: str, types: Mapping[str, str]):
        self.spark = spark
        self.types = types
        self._folder = Folder(spark, path)
        self._folder.create()

    def has(self, batch_id: int) -> bool:
        return self._folder.exists(_batch_name(batch_id))

    def append_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        if not self.has(batch_id):
            staging_dir = self._folder.draft_name()
            batch_df.select(*self.types).write.parquet(
                join_path(self._folder.path, staging_dir)
            )
            self._folder.publish(staging_dir, _batch_name(batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single micro-batch if `batch_id` is given."""
        path = (
            self._folder.path
            if batch_id is None
            else join_path(self._folder.path, _batch_name(batch_id))
        )
        return (
            self.spark.read.schema(to_ddl(self.types))
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def read_stream(self) -> DataFrame:
        """Read existing and newly appended micro-batches as a stream."""
        return (
            file_stream(self.spark, self.types)
            .option("recursiveFileLookup", True)
            .parquet(self._folder.path)
        )


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
