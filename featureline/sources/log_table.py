"""Prediction log storage: Parquet files partitioned as `year=YYYY/month=MM/day=DD` by `logged_at`."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.sources.versioned import VersionedTable

# Partition columns and their zero-padded widths.
DATE_PARTITION_WIDTHS = {"year": 4, "month": 2, "day": 2}
ROWS_PER_FILE = 2_000_000


def date_partition_columns(time: Column) -> dict[str, Column]:
    """Derive zero-padded year, month and day partition columns from a timestamp."""
    day = time.cast("date")
    parts = {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    return {
        name: F.lpad(parts[name].cast("string"), width, "0")
        for name, width in DATE_PARTITION_WIDTHS.items()
    }


def partition_date() -> Column:
    """Build a date from the partition columns, so that filters on it allow partition pruning."""
    return F.make_date(*DATE_PARTITION_WIDTHS)


def filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter `df` by partition date. Both bounds are inclusive and optional."""
    day = partition_date()
    if start_date is not None:
        df = df.filter(day >= start_date)
    return df if end_date is None else df.filter(day <= end_date)


def compact_changed_days(
    landed_df: DataFrame, table: VersionedTable, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Run `compact_days` on the landed log's date partitions that have grown since their last compaction.

    The log is append-only, so row counts are enough to detect changes. They come from Parquet metadata,
    without reading any column data.
    """
    day = partition_date().cast("string")
    prev_counts = table.snapshot().notes.get("landed_rows", {})
    changed = {
        dt: count
        for dt, count in landed_df.groupBy(day).count().collect()
        if prev_counts.get(dt) != count
    }
    if changed or not table.current_version():
        compact_days(
            landed_df.filter(day.isin(list(changed))),
            table,
            rows_per_file,
            {"landed_rows": prev_counts | changed},
        )


def compact_days(
    df: DataFrame,
    table: VersionedTable,
    rows_per_file: int = ROWS_PER_FILE,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Deduplicate `df` and overwrite its date partitions in `table` with a few large files.

    Within a day, only rows from the first delivery of each message are kept. The partitions are replaced
    atomically, other partitions are unchanged, and `df` may be read from `table` itself. A large partition
    is written by multiple tasks.
    """
    window = Window.partitionBy(F.col("logged_at").cast("date"), "message_id").orderBy(
        "arrived_at", "delivery_id"
    )
    # Spark also applies the rank limit before the shuffle, so a heavily redelivered message does not cause skew.
    deduped_df = (
        df.withColumn("_rank", F.rank().over(window)).filter("_rank = 1").drop("_rank")
    )
    table.replace_partitions(
        deduped_df,
        date_partition_columns(F.col("logged_at")),
        metadata,
        rows_per_file=rows_per_file,
    )
