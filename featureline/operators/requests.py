"""Validate and parse the JSON bodies of scoring requests. Supports both batch and streaming DataFrames.

Requests have a `route` and a `body`. `fields` maps each feature to its exact JSON field name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.json import (
    allow_repeated_names,
    coerce_to_finite_number,
    parse_document,
)
from featureline.operators.reshape import with_column_evaluated_once

# Routes for single-record and batch requests.
SINGLE_ROUTE = "/predict"
LIST_ROUTE = "/predict/batch"


def check_requests(requests: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Validate requests, adding `accepted`, a rejection `reason` and `records` (one feature array per record).

    The reason is the first that applies of 'unknown_route', 'malformed' (invalid JSON), 'wrong_shape' (not the
    object or list of objects that the route expects) and 'bad_field' (a feature is not a finite number or a
    string that parses as one). One invalid record rejects the whole request. Invalid values are null in
    `records`, which is itself null for the first three reasons. `objects` holds the raw records.
    """
    allow_repeated_names(requests.sparkSession)
    route = F.col("route")
    document = F.col("_document")
    objects = F.when(
        route == SINGLE_ROUTE, F.array(document.try_cast("map<string, variant>"))
    ).when(route == LIST_ROUTE, document.try_cast("array<map<string, variant>>"))
    parsed_df = with_column_evaluated_once(
        requests, "_document", parse_document(F.col("body"))
    )
    parsed_df = with_column_evaluated_once(parsed_df, "objects", objects)

    def extract_features(record: Column) -> Column:
        return F.transform(
            F.lit(list(fields.values())),
            lambda name: coerce_to_finite_number(record[name]),
        )

    records = F.when(
        F.forall("objects", F.isnotnull), F.transform("objects", extract_features)
    )
    reason = (
        F.when(route.isNull() | ~route.isin(SINGLE_ROUTE, LIST_ROUTE), "unknown_route")
        .when(document.isNull(), "malformed")
        .when(F.col("records").isNull(), "wrong_shape")
        .when(
            F.exists("records", lambda record: F.exists(record, F.isnull)), "bad_field"
        )
    )
    checked_df = with_column_evaluated_once(parsed_df, "records", records).withColumn(
        "reason", reason
    )
    return checked_df.withColumn("accepted", F.col("reason").isNull()).drop("_document")


def split_accepted_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted requests with their records, and the rejected ones with their reason and body."""
    accepted_df = checked_df.filter("accepted").drop(
        "accepted", "reason", "body", "objects"
    )
    return accepted_df, checked_df.filter("NOT accepted").drop(
        "accepted", "records", "objects"
    )


def explode_records(accepted_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row per record, with the request columns, the record index `pos` and one double per feature."""
    request_cols = accepted_df.drop("records").columns
    exploded_df = accepted_df.select(
        *request_cols, F.posexplode("records").alias("pos", "_values")
    )
    return exploded_df.select(
        *request_cols,
        "pos",
        *[F.expr(f"_values[{i}] AS `{name}`") for i, name in enumerate(fields)],
    )


def count_field_errors(
    checked_df: DataFrame, fields: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    """Count the failing records as `errors` per 'bad_field' request, `feature` and `problem`.

    The problem is 'missing', 'null' or 'invalid'. Records are counted within each request's row, so
    counting requests downstream does not need a distinct aggregate.
    """
    missing_count = F.size(F.filter("_sent", F.isnull))
    null_count = F.size(F.filter("_sent", F.is_variant_null))
    error_count = F.size(
        F.filter("records", lambda record: F.get(record, "_index").isNull())
    )
    counts = {
        "missing": missing_count,
        "null": null_count,
        "invalid": error_count - missing_count - null_count,
    }
    field_map = F.map_from_arrays(F.lit(list(fields)), F.lit(list(fields.values())))
    return (
        checked_df.filter(F.col("reason") == "bad_field")
        .select(
            *id_cols,
            "objects",
            "records",
            F.posexplode(field_map).alias("_index", "feature", "_name"),
        )
        .withColumn(
            "_sent", F.transform("objects", lambda record: record[F.col("_name")])
        )
        .select(
            *id_cols,
            "feature",
            *[count.alias(problem) for problem, count in counts.items()],
        )
        .unpivot([*id_cols, "feature"], list(counts), "problem", "errors")
        .filter("errors > 0")
    )
