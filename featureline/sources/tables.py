"""Readers for input tables stored as `<name>.parquet` or `<name>.csv`, either a single file or a directory."""

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from featureline.errors import NotFoundError, SchemaError
from featureline.sources.csv import read_csv
from featureline.sources.files import Folder, join_path

# Typical Parquet row group size, and the minimum compressed input size that justifies a separate task.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise `SchemaError` if `df` is missing a required column. Matching is case-insensitive, as in Spark."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{source_name} lacks columns", missing_cols)


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source_name: str
) -> DataFrame:
    """Select only the columns in `schema`, matching its column order, casing and types."""
    require_columns(df, schema, source_name)
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )


def open_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: Mapping[str, str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read all columns of a table, preferring Parquet over CSV. `schema` and `line_breaks` apply only to CSV."""
    source = Folder(spark, folder)
    if source.exists(f"{name}.parquet"):
        # Reading a Delta table as plain Parquet would also return rows from its earlier versions.
        is_delta = source.exists(f"{name}.parquet/_delta_log")
        return spark.read.format("delta" if is_delta else "parquet").load(
            join_path(folder, f"{name}.parquet")
        )
    if source.exists(f"{name}.csv"):
        return read_csv(
            spark, join_path(folder, f"{name}.csv"), schema, line_breaks=line_breaks
        )
    raise NotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: Mapping[str, str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read a table and conform it to `schema`, raising `SchemaError` if a column is missing."""
    return conform_to_schema(
        open_table(spark, folder, name, schema, line_breaks), schema, name
    )


def file_stream(spark: SparkSession, schema: Mapping[str, str]) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of age.

    By default, Spark skips files that are more than a week older than the latest one.
    """
    return spark.readStream.schema(to_ddl(schema)).option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet table's files, oldest first, including files added later.

    Raises `SchemaError` if a column in `schema` is missing at startup, since it would otherwise be read as null.
    """
    source = Folder(spark, folder)
    rel_path = f"{name}.parquet"
    reader = file_stream(spark, schema)
    if source.file_sizes(rel_path, limit=1):
        require_columns(spark.read.parquet(join_path(folder, rel_path)), schema, name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and glob patterns, so a single file is passed as a glob.
    return reader.parquet(
        join_path(folder, f"{{{rel_path}}}" if source.is_file(rel_path) else rel_path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as metrics or weights. Reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_if_few_files(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Repartition `df` if its source table has too few input splits to use the available cores.

    Intended for expensive per-row work. Parquet files split only at row group boundaries, so a table with a few
    small files is read by few tasks. A table with at least one file or row group per core is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = Folder(df.sparkSession, folder).file_sizes(
        f"{name}.parquet", limit=cores
    )
    estimated_splits = sum(math.ceil(size / _ROW_GROUP_BYTES) for size in file_sizes)
    target_partitions = min(cores, sum(file_sizes) // _MIN_TASK_BYTES)
    return (
        df.repartition(target_partitions)
        if target_partitions > estimated_splits
        else df
    )
