"""Build copies of the sample tables with edge-case rows added, shuffled and split across several files."""

import json
import math
import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from featureline.plans.credit import JSON_FIELD_NAMES
from featureline.plans.inputs import TABLES

REGISTRY_TABLES = ("model_versions", "model_aliases")

# Each table's unique ID column, if any, and the edge-case values injected into copies of its rows.
_ID_COLUMNS = {
    "application_updates": "update_id",
    "loan_decisions": "decision_id",
    "predict_requests": "request_id",
    "log_messages": "delivery_id",
    "prediction_outcomes": "outcome_id",
    "request_timings": "call_id",
    "sweep_timings": "timing_id",
}
_HOT_KEY = 7000007
_BOUNDARY = datetime(2017, 7, 1)
_EDGE_CASE_APPLICATION_VALUES = {
    "sk_id_curr": [None, _HOT_KEY],
    "amt_income_total": [None, math.nan, 0.0],
    "amt_annuity": [None, math.nan, -5.5],
    "days_birth": [None, 0],
}
_EDGE_CASE_VALUES = {
    "application_train": {**_EDGE_CASE_APPLICATION_VALUES, "target": [None, 0, 1, 2]},
    "application_test": _EDGE_CASE_APPLICATION_VALUES,
    "bureau": {
        "sk_id_curr": [None, _HOT_KEY, _HOT_KEY, -1],
        "sk_id_bureau": [None],
        "credit_active": [None, "Active", "ACTIVE", "Active "],
        "days_credit_enddate": [None, math.nan],
        "amt_credit_sum": [None, 0.0],
        "reported_at": [
            None,
            _BOUNDARY,
            _BOUNDARY,
            datetime(1969, 12, 31),
            datetime(2019, 1, 1),
        ],
    },
    "application_updates": {
        **_EDGE_CASE_APPLICATION_VALUES,
        "event_timestamp": [
            None,
            _BOUNDARY,
            _BOUNDARY,
            datetime(2018, 1, 1),
            datetime(2018, 6, 1),
        ],
        "loaded_at": [_BOUNDARY, datetime(2016, 1, 1)],
    },
    "loan_decisions": {
        "sk_id_curr": [None, _HOT_KEY, _HOT_KEY],
        "event_timestamp": [
            None,
            _BOUNDARY,
            _BOUNDARY,
            datetime(2017, 3, 12, 2, 30),
            datetime(2017, 12, 27),
        ],
        "channel": [None, "", "Web"],
        "target": [None, 1, 2],
    },
    "predict_requests": {
        "caller": [None, ""],
        "route": ["/predict", "/predict/batch", "/predict/"],
        "received_at": [datetime(2018, 1, 29), datetime(2018, 3, 11, 2, 30, 0, 120000)],
    },
    "log_messages": {
        "message_id": [1],
        "worker": ["worker-odd"],
        "arrived_at": [datetime(2018, 1, 25), datetime(2018, 3, 11, 2, 30)],
    },
    "prediction_outcomes": {
        "message_id": [None, 1],
        "pos": [None, 0, -1],
        "target": [None, 0, 1, 2],
        "reported_at": [datetime(2016, 1, 1), datetime(2019, 1, 1)],
    },
    "metric_samples": {
        "instance": ["server-odd"],
        "le": [None, math.nan, 0.0, -1.0],
        "value": [None, math.nan, math.inf, 0.0, -3.0],
    },
    "request_timings": {
        "ts": [
            datetime(2018, 1, 25),
            datetime(2018, 3, 11, 2, 30),
            datetime(1969, 12, 31, 23, 59, 7),
        ],
        "route": [None, ""],
        "status": [None, 199, 399, 400],
        "latency_ms": [None, math.nan, math.inf, 0.0],
    },
    "sweep_timings": {"run_id": [1], "concurrency": [3], "latency_us": [None, -1, 0]},
}


def make_request_record(**changes) -> dict:
    """Build a valid synthetic request record, then apply `changes` as overrides."""
    return {
        name: float(i + 1) for i, name in enumerate(JSON_FIELD_NAMES.values())
    } | changes


def entry(**changes) -> dict:
    """Build a valid synthetic log entry, then apply `changes` as overrides."""
    defaults = {
        "timestamp": "2018-01-31T23:59:59",
        "inputs": make_request_record(),
        "prediction_prob": 0.25,
        "model_name": "m",
    }
    return defaults | changes


# Synthetic edge-case payloads for the `body` column.
_EDGE_CASE_BODIES = {
    "predict_requests": [
        None,
        "",
        "[]",
        "null",
        json.dumps(
            [make_request_record(AMT_CREDIT=None), make_request_record(AMT_CREDIT=True)]
        ),
    ],
    "log_messages": [
        None,
        "[]",
        json.dumps(
            [
                entry(inputs={}),
                entry(
                    inputs={"": 1, "a.b": None, "AMT_CREDIT": math.inf},
                    prediction_prob=1,
                ),
            ]
        ),
        json.dumps(
            [
                entry(prediction_prob=-math.inf),
                entry(timestamp="2018-02-01T00:00:00.5", model_name=""),
            ]
        ),
    ],
}


def write_parts(
    table: pa.Table,
    folder: Path,
    num_parts: int,
    only_part: int | None = None,
    age_seconds: int = 0,
) -> None:
    """Write a table as sequential part files, or just `only_part`, with mtimes backdated by `age_seconds`."""
    folder.mkdir(parents=True, exist_ok=True)
    rows_per_part = math.ceil(len(table) / num_parts)
    for part in range(num_parts) if only_part is None else [only_part]:
        path = folder / f"part-{part}.parquet"
        pq.write_table(table.slice(part * rows_per_part, rows_per_part), path)
        # The streaming file source processes files in modification time order.
        os.utime(path, (1e9 + part - age_seconds,) * 2)


def write_edge_case_copy(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for name in (*TABLES, *REGISTRY_TABLES):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        edge_cases = {
            **_EDGE_CASE_VALUES.get(name, {}),
            **({"body": _EDGE_CASE_BODIES[name]} if name in _EDGE_CASE_BODIES else {}),
        }
        for row_id, row in enumerate(
            rng.sample(rows, len(rows) // 2) if edge_cases else []
        ):
            changes = {
                column: rng.choice(values)
                for column, values in edge_cases.items()
                if rng.random() < 0.4
            }
            rows.append(
                row
                | changes
                | ({_ID_COLUMNS[name]: row_id} if name in _ID_COLUMNS else {})
            )
        if name in (
            "application_updates",
            "request_timings",
            "bureau",
            "metric_samples",
        ):
            rows += [rows[-1]] * (len(rows) // 2)
        rng.shuffle(rows)
        write_parts(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet", 3
        )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write empty tables with the same schemas. The model registry tables are copied in full."""
    for name in (*TABLES, *REGISTRY_TABLES):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(
            table if name in REGISTRY_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
