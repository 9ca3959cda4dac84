"""Data quality checks for key integrity in raw tables and missing values in features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.numeric import is_missing
from featureline.operators.reshape import unpivot_features, union_by_name


def audit_keys(
    tables: Mapping[str, DataFrame],
    key: str,
    reference_tables: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Report each table's null keys, duplicate rows, key skew and keys found in none of its reference tables.

    All tables are aggregated together to one row per key, so keys are matched without a join.
    """
    row_counts_df = union_by_name(
        *[
            df.groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
            .select(key, "_copies")
            .withColumn("_table", F.lit(name))
            for name, df in tables.items()
        ]
    )

    def count_rows(name: str) -> Column:
        in_table = F.col("_table") == name
        row_count = F.sum(F.when(in_table, F.col("_copies")).otherwise(0))
        return F.struct(
            row_count.alias("rows"), F.count_if(in_table).alias("different")
        ).alias(name)

    def summarize_table(name: str) -> Column:
        row_count = F.col(name)["rows"]
        has_key = F.col(key).isNotNull()
        reference_count = sum(
            (F.col(reference)["rows"] for reference in reference_tables[name]), F.lit(0)
        )
        metrics = {
            "row_count": F.sum(row_count),
            "null_key_rows": F.sum(F.when(~has_key, row_count)),
            "distinct_keys": F.count_if(has_key & (row_count > 0)),
            "repeated_rows": F.sum(row_count - F.col(name)["different"]),
            "max_rows_per_key": F.max(F.when(has_key, row_count)),
            "unmatched_keys": F.count_if(
                has_key & (row_count > 0) & (reference_count == 0)
            ),
        }
        metric_cols = [
            F.coalesce(value, F.lit(0)).alias(metric)
            for metric, value in metrics.items()
        ]
        return F.struct(F.lit(name).alias("table_name"), *metric_cols)

    key_counts_df = row_counts_df.groupBy(key).agg(*map(count_rows, tables))
    return key_counts_df.agg(
        F.array(*map(summarize_table, tables)).alias("summaries")
    ).select(F.inline_outer("summaries"))


def profile_features(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row, missing and zero counts per feature and group, plus the min, max and mean of non-missing values."""
    valid_value = F.when(~is_missing(F.col("value")), F.col("value"))
    return (
        unpivot_features(df, features, group_cols)
        .groupBy("feature", *group_cols)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(valid_value.isNull()).alias("missing"),
            F.count_if(valid_value == 0).alias("zeros"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            F.avg(valid_value).alias("mean_value"),
        )
    )
