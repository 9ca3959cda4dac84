"""Deduplicate at-least-once deliveries into a durable stream that contains each message exactly once.

Redeliveries can be arbitrarily late, so no watermark could bound a state store of seen IDs. The relay stores
them in a table partitioned by ID range instead, and each micro-batch reads only the partitions it needs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.errors import ArrivalOrderError
from featureline.operators.messages import deduplicate_deliveries
from featureline.scratch import cached
from featureline.sources.files import join_path
from featureline.sources.versioned import VersionedTable
from featureline.streaming.sinks import (
    MicroBatchTable,
    append_once,
    start_foreach_batch,
)

MESSAGE_TYPES = {
    "message_id": "bigint",
    "delivery_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "body": "string",
}

_ARRIVAL_ORDER = ("arrived_at", "delivery_id")
# ID ranges map to partitions round-robin, which caps the directory count even for sparse IDs.
_IDS_PER_RANGE_BITS, _PARTITIONS = 22, 1024


class MessageRelay:
    """Deduplicates deliveries, storing the output messages, seen IDs and the checkpoint under `path`.

    If a message's earliest delivery is read after a later one has been forwarded, the stream fails with
    `ArrivalOrderError`. With `accept_disorder`, it continues and keeps the delivery that was read first.
    """

    def __init__(self, spark: SparkSession, path: str, accept_disorder: bool = False):
        self._accept_disorder = accept_disorder
        self._messages = MicroBatchTable(
            spark, join_path(path, "messages"), MESSAGE_TYPES
        )
        (self._seen,) = self.tables(spark, path)
        self._checkpoint = join_path(path, "checkpoint")

    @staticmethod
    def tables(spark: SparkSession, path: str) -> tuple[VersionedTable]:
        """Return the table of seen message IDs."""
        return (
            VersionedTable(spark, join_path(path, "seen"), partition_by=["id_range"]),
        )

    def start(
        self, deliveries: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start forwarding the first delivery of each message, with its body unchanged."""
        return start_foreach_batch(
            deliveries.select(*MESSAGE_TYPES), self._pass_on, self._checkpoint, interval
        )

    def subscribe(self) -> DataFrame:
        """Return the deduplicated messages as a stream. Each consumer uses its own checkpoint."""
        return self._messages.read_stream()

    def seen_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the IDs and arrival details of already forwarded messages in the batch's ID range partitions."""
        id_ranges = [
            id_range
            for (id_range,) in batch_df.select(_id_range()).distinct().collect()
        ]
        return (
            self._seen.read().filter(F.col("id_range").isin(id_ranges)).drop("id_range")
        )

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_deliveries(
            batch_df, ["message_id"], _ARRIVAL_ORDER
        )
        if self._seen.current_version():
            with cached(
                deduplicated_df.join(self.seen_near(batch_df), "message_id", "left")
            ) as joined_df:
                self._check_order(joined_df)
                self._messages.append_once(joined_df.filter("passed IS NULL"), batch_id)
        else:
            self._messages.append_once(deduplicated_df, batch_id)
        # Derive the IDs from the stored messages so that a replay recovers from a failure between the two writes.
        seen_df = self._messages.read(batch_id).select(
            "message_id", F.struct(*_ARRIVAL_ORDER).alias("passed"), _id_range()
        )
        append_once(self._seen, seen_df, batch_id)

    def _check_order(self, joined_df: DataFrame) -> None:
        if not self._accept_disorder and (
            late_row := joined_df.filter(
                F.struct(*_ARRIVAL_ORDER) < F.col("passed")
            ).first()
        ):
            raise ArrivalOrderError(
                f"message {late_row.message_id} was passed on with delivery {late_row.passed.delivery_id}, but delivery "
                f"{late_row.delivery_id} arrived before it; restart with accept_disorder to let that stand"
            )


def _id_range() -> Column:
    return F.pmod(
        F.shiftright("message_id", _IDS_PER_RANGE_BITS), F.lit(_PARTITIONS)
    ).alias("id_range")
