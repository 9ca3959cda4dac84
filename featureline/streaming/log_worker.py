"""Ingest log message deliveries into a date-partitioned prediction log, quarantining invalid ones.

Both outputs are partitions of one Parquet table, `outcome=landed` and `outcome=quarantined`, subpartitioned by
`year=YYYY/month=MM/day=DD`. Each delivery is therefore parsed once and committed to exactly one output.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.operators.messages import validate_messages, entry_columns
from featureline.sources.files import join_path
from featureline.sources.log_table import DATE_PARTITION_WIDTHS, date_partition_columns
from featureline.sources.tables import to_ddl
from featureline.streaming.sinks import start_file_sink

_LANDED, _QUARANTINED = "landed", "quarantined"
_DELIVERY_TYPES = {
    "delivery_id": "bigint",
    "message_id": "bigint",
    "arrived_at": "timestamp_ntz",
}


class LogWorker:
    """Ingests log messages, storing the output table and the checkpoint under `path`."""

    def __init__(self, spark: SparkSession, path: str, fields: Mapping[str, str]):
        self.spark = spark
        self.fields = fields
        self._table = join_path(path, "table")
        self._checkpoint = join_path(path, "checkpoint")
        self._types = {
            **_DELIVERY_TYPES,
            "pos": "int",
            "logged_at": "timestamp_ntz",
            "model_name": "string",
            "model_version": "bigint",
            "request_id": "bigint",
            "prediction_prob": "double",
            **dict.fromkeys(fields, "double"),
            "extra_inputs": "map<string, string>",
            "reason": "string",
            "body": "string",
            "outcome": "string",
            **dict.fromkeys(DATE_PARTITION_WIDTHS, "int"),
        }

    def start(
        self, deliveries: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start ingesting deliveries. Entries are partitioned by event time, rejected deliveries by arrival time.

        Each micro-batch is rebalanced by day, so a day gets a single file unless its size requires more.
        """
        is_valid = F.col("reason").isNull()
        partition_cols = ["outcome", *DATE_PARTITION_WIDTHS]
        output_df = (
            validate_messages(deliveries)
            .select(
                *_DELIVERY_TYPES,
                "reason",
                F.when(~is_valid, F.col("body")).alias("body"),
                "entries"
            )
            .select(
                "*",
                F.posexplode_outer(F.when(is_valid, F.col("entries"))).alias(
                    "pos", "_entry"
                ),
            )
            .filter(~is_valid | F.col("pos").isNotNull())
            .withColumns(entry_columns(F.col("_entry"), self.fields))
            .withColumn("outcome", F.when(is_valid, _LANDED).otherwise(_QUARANTINED))
            .withColumns(date_partition_columns(F.coalesce("logged_at", "arrived_at")))
            .select(*self._types)
        )
        return start_file_sink(
            output_df.hint("rebalance", *partition_cols),
            self._table,
            self._checkpoint,
            interval,
            partition_cols,
        )

    def log(self) -> DataFrame:
        """Return one row per ingested log entry."""
        return self._read(_LANDED).drop("reason", "body")

    def quarantine(self) -> DataFrame:
        """Return one row per rejected delivery, with the rejection reason and the original body."""
        return self._read(_QUARANTINED).select(*_DELIVERY_TYPES, "reason", "body")

    def _read(self, outcome: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self._types)).parquet(self._table)
        return df.filter(F.col("outcome") == outcome).drop("outcome")
