"""Tests for flush batch assignment against a sequential reference consumer."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from featureline.operators.batching import (
    assign_batches,
    get_latest_open_batches,
    get_open_batches,
)
from featureline.scratch import materialize
from tests.support import as_rows, assert_same_rows, at, make_df

SCHEMA = "id bigint, worker string, ts timestamp_ntz"
TEN_SECONDS = timedelta(seconds=10)


def reference_batches(messages, batch_size):
    worker_states, assignments = {}, []
    for message_id, worker, ts in sorted(
        messages, key=lambda message: (message[2], message[0])
    ):
        batch_number, num_buffered, last_flush = worker_states.get(worker, (0, 0, ts))
        flush_reason = (
            "count"
            if num_buffered + 1 == batch_size
            else "time" if ts - last_flush >= TEN_SECONDS else None
        )
        assignments.append(
            (message_id, worker, batch_number, num_buffered, flush_reason)
        )
        worker_states[worker] = (
            (batch_number + 1, 0, ts)
            if flush_reason
            else (batch_number, num_buffered + 1, last_flush)
        )
    return assignments


def label(spark, messages, batch_size, state_df=None):
    return assign_batches(
        make_df(spark, SCHEMA, messages),
        "worker",
        ["ts", "id"],
        batch_size,
        TEN_SECONDS,
        state_df,
    )


def test_burst_flushes_by_count_and_leaves_partial_batch_open(spark):
    batched_df = label(spark, [(i, "w", at(i / 200)) for i in range(120)], 50)
    assert Counter(row.batch_number for row in batched_df.collect()) == {
        0: 50,
        1: 50,
        2: 20,
    }


def test_message_after_timeout_is_included_in_the_batch_it_closes(spark):
    batched_df = label(
        spark, [(second, "w", at(second)) for second in (0, 4, 11, 12, 21)], 50
    )
    expected = [
        (0, 0, None),
        (4, 0, None),
        (11, 0, "time"),
        (12, 1, None),
        (21, 1, "time"),
    ]
    assert_same_rows(batched_df.select("id", "batch_number", "closed_by"), expected)


@pytest.mark.parametrize("size", [1, 4, 50])
def test_batches_match_reference_across_slices_and_restarts(spark, slicing, size):
    rng, second, messages = random.Random(size), 0, []
    for message_id in range(3000):
        second += rng.choice([0] * 20 + [0.25, 1, 10]) if message_id // 500 % 2 else 0
        workers = (
            ["busy"] * 30
            + [f"quiet-{rng.randrange(9)}"]
            + ["early"] * (20 if message_id < 900 else 0)
        )
        messages.append((message_id, rng.choice(workers), at(second)))

    actual, state_df = [], None
    for chunk in (messages[:1234], messages[1234:1240], messages[1240:]):
        batched_df = materialize(
            label(spark, rng.sample(chunk, len(chunk)), size, state_df)
        )
        actual += as_rows(batched_df.drop("clock", "ts"))
        open_batches_df = get_open_batches(batched_df, "worker")
        state_df = (
            get_latest_open_batches(state_df.union(open_batches_df), "worker")
            if state_df
            else open_batches_df
        )
    assert_same_rows(actual, reference_batches(messages, size))
