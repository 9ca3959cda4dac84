"""Row-level reshaping transformations. None of them shuffles, and all support streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.numeric import is_finite

_POSITION = "feature_position"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this keeps NaN and allows predicate pushdown."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns, preserving their types."""
    return df.fillna(0, subset=list(columns))


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing feature values with 0, cast to double and tag each feature with its model input position.

    The position is column metadata, so it survives reordering and Parquet round trips; `feature_order` reads it.
    """
    filled_df = fill_missing(df, features)
    feature_cols = {
        f: F.col(f).cast("double").alias(f, metadata={_POSITION: i})
        for i, f in enumerate(features)
    }
    return filled_df.select(*[feature_cols.get(name, name) for name in df.columns])


def feature_order(df: DataFrame) -> list[str]:
    """Return the feature names of an assembled dataset in model input order."""
    positions = {
        field.name: field.metadata[_POSITION]
        for field in df.schema
        if _POSITION in field.metadata
    }
    return sorted(positions, key=positions.get)


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: `id_cols`, `feature` and its `value` as a double."""
    cast_df = df.selectExpr(
        *[f"`{name}`" for name in id_cols],
        *[f"double(`{f}`) AS `{f}`" for f in features],
    )
    return cast_df.unpivot(list(id_cols), list(features), "feature", "value")


def unpivot_finite_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply `unpivot_features` and drop null, NaN and infinite values."""
    return unpivot_features(df, features, id_cols).filter(is_finite(F.col("value")))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    The optimizer inlines a regular column's expression into every filter it pushes below the projection.
    It cannot do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
