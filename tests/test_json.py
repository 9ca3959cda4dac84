"""Test request and log message validation against a strict JSON parser.

All payloads are synthetic, and many are intentionally malformed.
"""

import json
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from featureline.operators.messages import (
    validate_messages,
    input_field_usage,
    flatten_log_entries,
    timestamp_text,
)
from featureline.operators.requests import (
    split_accepted_rejected,
    check_requests,
    count_field_errors,
)
from featureline.plans.credit import FEATURES, JSON_FIELD_NAMES
from featureline.plans.serving.requests import validate_requests
from featureline.sources.versioned import VersionedTable
from tests.odd_tables import entry, make_request_record
from tests.support import as_rows, assert_same_rows, at, make_df

ISO_TIME = re.compile(r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?")
EDGE_CASE_DOCUMENTS = [
    *[
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        " [ ] ",
        "{}",
        "[{}]",
        "[null]",
        "[[]]",
        "[1]",
        "NaN",
    ],
    *[
        "{bad",
        "[] []",
        "[],[]",
        "[]]",
        "[]],[[]",
        "{} x",
        "{},",
        "[{},]",
        "{'a': 1}",
        "[] // note",
        "\f[]",
    ],
]
EDGE_CASE_VALUES = [
    *[
        "1",
        "-0",
        "1.5",
        "1E2",
        "1e-400",
        "1e999",
        "0.1234567890123456789012345678901234567890123",
        "9" * 45,
    ],
    *[
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "-INF",
        "+INF",
        "INF",
        "-NaN",
        "nan",
        "+1",
        "01",
        "1.",
        ".5",
    ],
    *["null", "true", "false", "[1]", '{"a": 1}', '"INF"', '"+Infinity"', '"NaN"'],
    *['"1.5"', '" -2e3 "', '"+7"', '"007"'],
    *[
        '""',
        '"1d"',
        '"12,500"',
        '"1 2"',
        '"1e999"',
        '"1\\n"',
        '"\\t1"',
        '"0x10"',
        '"１"',
        '".5"',
        '"5."',
        '"a\tb"',
    ],
    *[
        '"2018-02-28T00:00:00.1"',
        '"2018-02-29T00:00:00"',
        '"2018-01-01T24:00:00"',
        '"2018-01-01T00:00:60"',
    ],
    *[
        '"2018-01-01 00:00:00"',
        '"2018-01-01T00:00:00Z"',
        '"2018-01-01T00:00:00."',
        '"2018-01-01T00:00:00.1234567"',
    ],
    *[
        '"2018-01-01T00:00:00\\n"',
        '"0000-01-01T00:00:00"',
        '"0001-01-01T00:00:00"',
        '"9999-12-31T23:59:59.999999"',
    ],
]


def generate_fuzz_documents(templates):
    """Return edge-case documents, templates with "?" replaced by each edge-case value, and random mutations."""
    rng = random.Random(3)
    json_templates = [json.dumps(template) for template in templates]
    bodies = [
        text.replace('"?"', value)
        for text in json_templates
        for value in EDGE_CASE_VALUES
    ]
    for first, last in (("null", "2"), ("2", "[]")):
        bodies += [
            re.sub(r'("\w+"): "\?"', rf"\1: {first}, \1: {last}", text)
            for text in json_templates
        ]
    for body in rng.sample(bodies, 100) * 5:
        pos = rng.randrange(len(body))
        bodies.append(
            body[:pos] + rng.choice('[]{},:"\\ -+.e0') + body[pos + rng.randrange(2) :]
        )
    return EDGE_CASE_DOCUMENTS + bodies


def try_parse_json(body):
    try:
        return [json.loads(body, parse_int=float)]
    except (TypeError, ValueError):
        return None


def reference_validate_request(route, body):
    def to_finite_float(value):
        if isinstance(value, str) and re.fullmatch(
            r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", value
        ):
            value = float(value)
        return value if isinstance(value, float) and math.isfinite(value) else None

    if route not in ("/predict", "/predict/batch"):
        return "unknown_route", None
    if not (document := try_parse_json(body)):
        return "malformed", None
    objects = document if route == "/predict" else document[0]
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return "wrong_shape", None
    records = [
        [to_finite_float(item.get(name)) for name in JSON_FIELD_NAMES.values()]
        for item in objects
    ]
    return "bad_field" if any(None in values for values in records) else None, records


def test_request_validation_matches_reference(spark):
    bodies = generate_fuzz_documents(
        [
            make_request_record(AMT_CREDIT="?"),
            [make_request_record(), make_request_record(bureau_credit_count="?")],
            make_request_record(extra="?"),
        ]
    )
    requests = [
        (route, body) for route in ("/predict", "/predict/batch") for body in bodies
    ]
    requests += [("/Predict", json.dumps(make_request_record())), (None, None)]
    df = make_df(
        spark,
        "id int, route string, body string",
        [(i, *request) for i, request in enumerate(requests)],
    )
    for row_id, reason, records in as_rows(
        check_requests(df, JSON_FIELD_NAMES).select("id", "reason", "records")
    ):
        assert (reason, records) == reference_validate_request(
            *requests[row_id]
        ), requests[row_id]


def test_large_payloads_are_accepted_unless_malformed(spark):
    def make_nested_json(depth, inner="1", opening="[", closing="]"):
        return opening * depth + inner + closing * depth

    long_name = "n\\u00e9[" * 60_000
    valid = [
        *map(make_nested_json, (498, 499, 500, 1001, 100_000)),
        make_nested_json(1500, '"]\\"["', '{"a":[1,', ',{}],"b":2}'),
    ]
    valid += [
        "9" * 1100,
        "0." + "3" * 5000,
        f'{{"{long_name}" : 1}}',
        f'["{long_name}", {make_nested_json(700)}, {make_nested_json(1200, "NaN")}]',
    ]
    invalid = [
        make_nested_json(1001, inner)
        for inner in ("1,", "x", "{]", '"open', "[", "]", "+INF", "[] []")
    ]
    invalid += [
        make_nested_json(499, "[] []"),
        make_nested_json(499, "1[]"),
        "[" * 50_000,
        f'{{"{long_name}\\x": 1}}',
    ]
    bodies = [
        json.dumps({"extra": "?", **make_request_record()}).replace('"?"', extra)
        for extra in valid + invalid
    ]
    df = make_df(
        spark,
        "id int, route string, body string",
        [(i, "/predict", body) for i, body in enumerate(bodies)],
    )
    expected = [(None, [list(make_request_record().values())])] * len(valid) + [
        ("malformed", None)
    ] * len(invalid)
    validated_df = check_requests(df, JSON_FIELD_NAMES).select(
        "id", "reason", "records"
    )
    assert_same_rows(
        validated_df, [(i, *outcome) for i, outcome in enumerate(expected)]
    )

    messages = [
        [
            json.dumps([entry(inputs=make_request_record(extra="?"))]).replace(
                '"?"', extra
            )
        ]
        for extra in valid
    ]
    entries_df = flatten_log_entries(
        validate_messages(make_df(spark, "body string", messages)), JSON_FIELD_NAMES
    )
    assert_same_rows(
        entries_df.select("amt_credit", F.size("extra_inputs")), [(2.0, 1)] * len(valid)
    )


def reference_validate_message(body):
    def try_parse_timestamp(text):
        try:
            return ISO_TIME.fullmatch(text) and datetime.fromisoformat(text)
        except ValueError:
            return None

    field_types = {
        "timestamp": str,
        "inputs": dict,
        "prediction_prob": float,
        "model_name": str,
    }
    if not (document := try_parse_json(body)):
        return "malformed", []
    if not isinstance(entries := document[0], list):
        return "not_a_list", []
    if not all(
        isinstance(e, dict) and isinstance(e.get(name), field_type)
        for e in entries
        for name, field_type in field_types.items()
    ):
        return "bad_entry", []
    if not all(try_parse_timestamp(e["timestamp"]) for e in entries):
        return "bad_time", []
    rows = []
    for pos, e in enumerate(entries):
        features = [
            value if isinstance(value, float) else None
            for value in map(e["inputs"].get, JSON_FIELD_NAMES.values())
        ]
        rows.append(
            (
                pos,
                try_parse_timestamp(e["timestamp"]),
                e["model_name"],
                e["prediction_prob"],
                *features,
            )
        )
    return None, rows


def test_message_validation_matches_reference(spark):
    templates = [[entry(), entry(**{name: "?"})] for name in (*entry(), "request_id")]
    bodies = generate_fuzz_documents(
        [*templates, [entry(inputs=make_request_record(DAYS_BIRTH="?"))]]
    )
    validated_df = validate_messages(
        make_df(spark, "id int, body string", enumerate(bodies))
    )
    for row_id, reason in as_rows(validated_df.select("id", "reason")):
        assert reason == reference_validate_message(bodies[row_id])[0], bodies[row_id]
    entries_df = flatten_log_entries(validated_df, JSON_FIELD_NAMES).select(
        "id", "pos", "logged_at", "model_name", "prediction_prob", *FEATURES
    )
    assert_same_rows(
        entries_df,
        [
            (i, *row)
            for i, body in enumerate(bodies)
            for row in reference_validate_message(body)[1]
        ],
        tolerance=0,
    )


def test_extra_input_fields_are_preserved_as_json(spark):
    extras = {
        "amt_credit": 1,
        "note": 'a "b"',
        "nested": {"x": [1, None]},
        "nothing": None,
        "huge": math.inf,
    }
    validated_df = validate_messages(
        make_df(
            spark,
            "body string",
            [[json.dumps([entry(inputs=make_request_record(**extras))])]],
        )
    )
    extra_inputs = (
        flatten_log_entries(validated_df, JSON_FIELD_NAMES).first().extra_inputs
    )
    assert {name: json.loads(text) for name, text in extra_inputs.items()} == extras


def validate_inputs(spark, inputs):
    bodies = [json.dumps([entry(inputs="?")]).replace('"?"', text) for text in inputs]
    return validate_messages(make_df(spark, "id int, body string", enumerate(bodies)))


def test_long_field_names_are_not_truncated_or_merged(spark):
    names = [
        prefix + suffix
        for prefix in ("n" * 20_000, "n" * 49_999, '"[' * 25_000, "🙂" * 25_000)
        for suffix in "ab"
    ]
    fields = [
        f"{json.dumps(name)}: null, {json.dumps(name, ensure_ascii=False)} : 1"
        for name in names
    ]
    validated_df = validate_inputs(spark, ["{" + ",".join(fields) + "}"])
    assert_same_rows(
        input_field_usage(validated_df).select("field_name", "finite_values"),
        [(name, 1) for name in names],
    )
    assert flatten_log_entries(
        validated_df, JSON_FIELD_NAMES
    ).first().extra_inputs == dict.fromkeys(names, "1")


def test_deeply_nested_values_and_long_nested_keys_are_preserved(spark):
    inner = json.dumps(
        {"a": '"]\\\n', "n" * 50_001: [1], "é": None},
        separators=(",", ":"),
        ensure_ascii=False,
    )
    values = ["[" * depth + "1" + "]" * depth for depth in (600, 997, 998, 3500)]
    values += [
        '{"a":' * 997 + "1" + "}" * 997,
        '{"a":[1,' * 1200 + inner + ',{}],"b":2}' * 1200,
    ]
    values += ['[{"' + "n" * 50_001 + '":' + values[3] + "}]"]
    validated_df = validate_inputs(
        spark, [f'{{"extra": {value}, "AMT_CREDIT": {value}}}' for value in values]
    )
    entries_df = flatten_log_entries(validated_df, JSON_FIELD_NAMES).select(
        "id", "amt_credit", F.col("extra_inputs")["extra"]
    )
    assert_same_rows(entries_df, [(i, None, value) for i, value in enumerate(values)])


def test_counts_all_field_errors_in_request(spark):
    incomplete_record = {
        name: value
        for name, value in make_request_record(amt_credit=1).items()
        if name != "AMT_CREDIT"
    }
    body = json.dumps(
        [
            incomplete_record,
            incomplete_record,
            make_request_record(AMT_CREDIT=None, DAYS_BIRTH="old"),
            make_request_record(),
        ]
    )
    validated_df = check_requests(
        make_df(spark, "route string, body string", [("/predict/batch", body)]),
        JSON_FIELD_NAMES,
    )
    expected = [
        ("amt_credit", "missing", 2),
        ("amt_credit", "null", 1),
        ("days_birth", "invalid", 1),
    ]
    assert_same_rows(count_field_errors(validated_df, JSON_FIELD_NAMES, []), expected)
    accepted_df, rejected_df = split_accepted_rejected(validated_df)
    assert (as_rows(accepted_df), as_rows(rejected_df)) == (
        [],
        [("/predict/batch", body, "bad_field")],
    )


def test_stored_requests_are_partitioned_by_outcome(spark, odd_dir, tmp_path):
    validate_requests(spark, odd_dir, str(tmp_path))
    table = VersionedTable(spark, tmp_path)
    assert [segment.partition for segment in table.snapshot().segments] == [
        "outcome=accepted",
        "outcome=rejected",
    ]
    rejected_df = table.read().filter("NOT accepted").select("request_id", "body")
    source_df = spark.read.parquet(f"{odd_dir}/predict_requests.parquet").join(
        rejected_df, "request_id", "semi"
    )
    assert_same_rows(rejected_df, source_df.select("request_id", "body"))


def test_timestamp_text_matches_python_isoformat(spark):
    timestamps = [at(0), at(0.5), at(0.000001), datetime(999, 1, 1)]
    df = make_df(spark, "ts timestamp_ntz", [[ts] for ts in timestamps])
    assert_same_rows(
        df.select(timestamp_text(F.col("ts"))), [[ts.isoformat()] for ts in timestamps]
    )
