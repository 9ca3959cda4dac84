"""Batch and streaming operators for prediction log messages: JSON arrays with one entry per prediction.

An entry has `timestamp` (an ISO string in UTC, without an offset), `inputs`, `prediction_prob` and `model_name`,
plus the optional provenance fields `model_version`, `request_id` and `pos`.
`fields` maps each feature to its exact JSON name in `inputs`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.arrays import let
from featureline.functions.json import (
    allow_repeated_names,
    as_finite_number,
    as_json_text,
    as_number,
    as_string,
    parse_document,
    stand_in_tag,
    restore_long_names,
)
from featureline.operators.reshape import with_column_evaluated_once
from featureline.operators.running import running_sums

_ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
_RAW_ENTRIES_SCHEMA = """array<struct<
    timestamp: variant, model_name: variant, prediction_prob: variant, inputs: map<string, variant>,
    model_version: variant, request_id: variant>>"""


def timestamp_text(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS, with six fractional digits unless its microseconds are zero."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def build_log_message(
    records: Column,
    probabilities: Column,
    fields: Mapping[str, str],
    envelope: Mapping[str, Column],
) -> Column:
    """Build the JSON message for a request: one entry per record, in order, each with all `envelope` fields."""

    def build_entry(record: Column, pos: Column) -> Column:
        inputs = F.map_from_arrays(F.lit(list(fields.values())), record)
        metadata = [value.alias(name) for name, value in envelope.items()]
        return F.struct(
            *metadata,
            inputs.alias("inputs"),
            probabilities[pos].alias("prediction_prob"),
            pos.alias("pos"),
        )

    return F.to_json(F.transform(records, build_entry))


def filter_parseable_messages(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries whose `body` is valid JSON, regardless of its schema."""
    allow_repeated_names(deliveries.sparkSession)
    parsed = with_column_evaluated_once(
        deliveries, "_readable", parse_document(F.col("body")).isNotNull()
    )
    return parsed.filter("_readable").drop("_readable")


def validate_messages(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's `body` into typed `entries`, and add a rejection `reason` if it is invalid.

    The reason is the first of 'malformed' (not JSON), 'not_a_list', 'bad_entry' (one of the four required fields
    is missing or has the wrong type) and 'bad_time' that applies. One invalid entry rejects the whole delivery.
    """
    allow_repeated_names(deliveries.sparkSession)

    def parse_entry(raw: Column, tag: Column) -> Column:
        return F.struct(
            as_string(raw["timestamp"]).alias("timestamp"),
            as_string(raw["model_name"]).alias("model_name"),
            as_number(raw["prediction_prob"]).alias("prediction_prob"),
            restore_long_names(raw["inputs"], tag).alias("inputs"),
            *[raw[name].alias(name) for name in ("model_version", "request_id")],
            tag.alias("stand_in_tag"),
        )

    def parse_entries(tag: Column) -> Column:
        return F.transform(
            F.col("_document").try_cast(_RAW_ENTRIES_SCHEMA),
            lambda raw: parse_entry(raw, tag),
        )

    def is_incomplete(entry: Column) -> Column:
        missing_string_field = (
            entry["timestamp"].isNull() | entry["model_name"].isNull()
        )
        return (
            missing_string_field
            | entry["prediction_prob"].isNull()
            | entry["inputs"].isNull()
        )

    def has_invalid_timestamp(entry: Column) -> Column:
        return (
            ~entry["timestamp"].rlike(_ISO_TIME)
            | entry["timestamp"].try_cast("timestamp_ntz").isNull()
        )

    parsed = with_column_evaluated_once(
        deliveries, "_document", parse_document(F.col("body"))
    )
    parsed = with_column_evaluated_once(
        parsed, "entries", let(stand_in_tag(F.col("body")), parse_entries)
    )
    reason = (
        F.when(F.col("_document").isNull(), "malformed")
        .when(F.col("entries").isNull(), "not_a_list")
        .when(F.exists("entries", is_incomplete), "bad_entry")
        .when(F.exists("entries", has_invalid_timestamp), "bad_time")
    )
    return parsed.withColumn("reason", reason).drop("_document")


def entry_columns(entry: Column, fields: Mapping[str, str]) -> dict[str, Column]:
    """Return the flat log columns for one element of `entries`. Missing or non-numeric features are null.

    Input fields that are not features are kept as JSON strings in the `extra_inputs` map.
    """
    inputs = entry["inputs"]
    extra_inputs = F.map_filter(
        inputs, lambda name, _: ~name.isin(list(fields.values()))
    )
    return {
        "logged_at": entry["timestamp"].try_cast("timestamp_ntz"),
        "model_name": entry["model_name"],
        "model_version": F.to_json(entry["model_version"]).try_cast("long"),
        "request_id": F.to_json(entry["request_id"]).try_cast("long"),
        "prediction_prob": entry["prediction_prob"],
        **{feature: as_number(inputs[name]) for feature, name in fields.items()},
        "extra_inputs": F.transform_values(
            extra_inputs, lambda _, value: as_json_text(value, entry["stand_in_tag"])
        ),
    }


def _explode_valid_entries(validated: DataFrame) -> DataFrame:
    delivery_columns = validated.drop("body", "entries", "reason").columns
    return validated.filter("reason IS NULL").select(
        *delivery_columns, F.posexplode("entries").alias("pos", "_entry")
    )


def flatten_log_entries(validated: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Flatten valid deliveries to one row per entry, with the delivery's columns, `pos` and the `entry_columns`."""
    return (
        _explode_valid_entries(validated)
        .withColumns(entry_columns(F.col("_entry"), fields))
        .drop("_entry")
    )


def input_field_usage(validated: DataFrame) -> DataFrame:
    """Count present, finite, null and absent input values per `log_date`, `model_name` and `field_name`.

    Each entry is also counted once under a null sentinel name. That gives the total number of entries
    per date and model, from which `absent` is derived without a second scan of the messages.
    """
    entry = F.col("_entry")
    has_field_name = F.col("field_name").isNotNull()
    group_keys = {
        "log_date": entry["timestamp"].try_cast("timestamp_ntz").cast("date"),
        "model_name": entry["model_name"],
    }
    fields = F.array_append(
        F.map_entries(entry["inputs"]),
        F.lit(None).cast("struct<key: string, value: variant>"),
    )
    field_counts = (
        _explode_valid_entries(validated)
        .withColumns(group_keys)
        .select(*group_keys, F.explode(fields).alias("_field"))
        .select(*group_keys, F.col("_field.key").alias("field_name"), "_field.value")
        .groupBy(*group_keys, "field_name")
        .agg(
            F.count("*").alias("entries"),
            F.count(as_finite_number(F.col("value"))).alias("finite_values"),
            F.count_if(F.is_variant_null("value")).alias("null_values"),
            F.count_if(~has_field_name).alias("all"),
        )
    )
    return (
        running_sums(field_counts, list(group_keys), ["field_name"], ["all"])
        .filter(has_field_name)
        .select(
            *field_counts.drop("all").columns,
            (F.col("total_all") - F.col("entries")).alias("absent"),
        )
    )


def deduplicate_deliveries(
    df: DataFrame, message_keys: Sequence[str], arrival_order: Sequence[str]
) -> DataFrame:
    """Deduplicate deliveries by `message_keys`, keeping the earliest by `arrival_order`."""
    value_columns = [
        name for name in df.columns if name not in (*message_keys, *arrival_order)
    ]
    earliest = df.groupBy(*message_keys).agg(
        F.min(F.struct(*arrival_order, *value_columns)).alias("_first")
    )
    return earliest.select(*message_keys, "_first.*").select(*df.columns)
