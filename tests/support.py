"""Test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureline.sources.tables import create_small_dataframe

START = datetime(2018, 1, 22)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def sample_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(
        spark,
        rows,
        {f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)},
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of the block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def files_read(df: DataFrame) -> list[str]:
    """Return the distinct input files that contribute rows to a simple file scan."""
    return [path for (path,) in df.selectExpr("input_file_name()").distinct().collect()]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def as_rows(data: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    if isinstance(data, pa.Table):
        return list(zip(*[column.to_pylist() for column in data.columns]))
    return [tuple(row) for row in data]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match, ignoring order. Floats may differ by a relative `tolerance`, and NaN equals NaN."""
    actual, expected = (
        sorted(as_rows(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    # Use a looser tolerance for float32: a sum can round to either adjacent value depending on summation order.
    assert_same_rows(
        actual, expected, 2e-7 if pa.float32() in actual.schema.types else 1e-9
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _equal(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
