"""Read and write UTF-8 CSV exports with a header row and RFC 4180 quoting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A(?:[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity|Inf|inf)|NaN|nan)\z"
# Candidate types for schema inference, ordered from narrowest to widest.
_INFERRED_TYPES = ("bigint", "double", "string")


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory. Nulls become empty fields, and strings are preserved exactly."""
    df.write.options(**_DIALECT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    *,
    line_breaks: bool = True
) -> DataFrame:
    """Read a CSV export of one or more files, taking the column names from the header.

    `schema` maps column names (case-insensitive) to types; unlisted columns remain strings. If it is omitted,
    a full scan infers each column as bigint, double or string. Empty fields are read as null.

    Files with multiline values are not splittable, so each is read by a single task. Pass
    `line_breaks=False` for exports known to have none, so that large files can be split.
    """
    raw_df = spark.read.options(
        **_DIALECT, multiLine=line_breaks, enforceSchema=False
    ).csv(path)
    target_types = {
        name.lower(): dtype
        for name, dtype in (infer_types(raw_df) if schema is None else schema).items()
    }
    return raw_df.select(
        *[
            _quoted_column(name)
            .cast(target_types.get(name.lower(), "string"))
            .alias(name)
            for name in raw_df.columns
        ]
    )


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits every value of each string column.

    Spark's built-in inference would also convert strings such as '1d', 'true' or '2018-01' to other types.
    """

    def infer_type_index(value: Column) -> Column:
        return (
            F.when(value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull(), 0)
            .when(value.rlike(_NUMBER), 1)
            .when(value.isNotNull(), 2)
        )

    type_indices = raw_df.agg(
        *[F.max(infer_type_index(_quoted_column(name))) for name in raw_df.columns]
    ).first()
    return {
        name: "string" if i is None else _INFERRED_TYPES[i]
        for name, i in zip(raw_df.columns, type_indices)
    }


def _quoted_column(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))
