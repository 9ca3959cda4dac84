"""Streaming upserts into a keyed table, with support for arbitrarily late data.

The table is the only state. Each micro-batch is reduced to one row per key and appended, so its cost does
not grow with the table size, and executors hold no state between micro-batches.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from featureline.sources.tables import create_small_dataframe
from featureline.sources.versioned import KeyedTable
from featureline.streaming.sinks import append_once, start_foreach_batch


def start_upserts(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changes into `table` exactly once. The table is readable before the first batch."""
    table.create(
        compute_changes(
            create_small_dataframe(stream.sparkSession, [], dict(stream.dtypes))
        ).schema
    )
    return start_foreach_batch(
        stream,
        lambda batch_df, batch_id: append_once(
            table, compute_changes(batch_df), batch_id
        ),
        checkpoint,
        interval,
    )
