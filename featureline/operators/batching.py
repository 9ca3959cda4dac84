"""Group each consumer's messages into batches that close on a size limit or a timeout.

Each batch boundary depends on the previous one, but slices can still be processed in parallel because the first
close in a slice must fall within its first `size` messages. Skewed consumers are handled in three steps:
compute each slice's final state for every possible first close, scan these small summaries in order to find
each slice's actual initial state, then label each slice starting from that state.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.functions.time import epoch_micros, from_epoch_micros, to_micros
from featureline.operators.slicing import SLICE, plan_slices
from featureline.sources.tables import to_ddl

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task loads a whole slice into one pandas DataFrame, at about 200 bytes per message.
MAX_SLICE_MESSAGES = 500_000
# State schema for a consumer's open batch: batch number, buffered message count and timer start in microseconds.
OPEN_BATCH_TYPES = {"batch_number": "bigint", "held": "bigint", "clock": "bigint"}
_LABEL_TYPES = {
    "batch_number": "bigint",
    "batch_pos": "int",
    "closed_by": "string",
    "clock": "bigint",
}
_SUMMARY_TYPES = {"messages": "bigint"} | dict.fromkeys(
    ["times", "closed", "held", "clock"], "array<bigint>"
)


@dataclass(frozen=True)
class _OpenBatch:
    batch_number: int
    held: int
    clock: int

    @classmethod
    def resumed(cls, state_pdf: pd.DataFrame, first_time: int) -> "_OpenBatch":
        if state_pdf.empty:
            return cls(0, 0, int(first_time))
        return cls(*(int(state_pdf[name].iloc[0]) for name in OPEN_BATCH_TYPES))


@dataclass(frozen=True)
class _BatchClosingRule:
    """Finds batch boundaries from a slice's arrival times, which must be sorted in ascending order."""

    size: int
    interval: int

    def first_close(self, times: np.ndarray, state: _OpenBatch) -> int:
        timeout_idx = int(np.searchsorted(times, state.clock + self.interval))
        return min(max(self.size - 1 - state.held, 0), timeout_idx)

    def next_closes(self, times: np.ndarray) -> np.ndarray:
        """For each message, return the index at which the next batch would close if that message closed one."""
        return np.minimum(
            np.arange(len(times)) + self.size,
            np.searchsorted(times, times + self.interval),
        )

    def summary(self, times: np.ndarray) -> dict:
        """Compute the `closed` batch count and the final `held` and `clock` values for each possible first close."""
        next_close = self.next_closes(times)
        in_bounds = next_close < len(times)
        last_close = np.where(in_bounds, next_close, np.arange(len(times)))
        close_counts = in_bounds.astype(np.int64)
        while in_bounds[last_close[: self.size]].any():
            last_close, close_counts = (
                last_close[last_close],
                close_counts + close_counts[last_close],
            )
        last_close = last_close[: self.size]
        close_counts = close_counts[: self.size]
        final_states = {
            "closed": close_counts + 1,
            "held": len(times) - 1 - last_close,
            "clock": times[last_close],
        }
        return {"messages": len(times), "times": times[: self.size], **final_states}

    def after(self, summary, state: _OpenBatch) -> _OpenBatch:
        close_idx = self.first_close(summary.times, state)
        if close_idx >= summary.messages:
            return _OpenBatch(
                state.batch_number, state.held + summary.messages, state.clock
            )
        return _OpenBatch(
            state.batch_number + summary.closed[close_idx],
            summary.held[close_idx],
            summary.clock[close_idx],
        )

    def labels(self, times: np.ndarray, state: _OpenBatch) -> dict:
        next_close = self.next_closes(times).tolist()
        close_indices = []
        close_idx = self.first_close(times, state)
        while close_idx < len(times):
            close_indices.append(close_idx)
            close_idx = next_close[close_idx]

        index = np.arange(len(times))
        closed_before, closed_through = (
            np.searchsorted(close_indices, index, side) for side in ("left", "right")
        )
        position = (
            index - np.array([-1 - state.held, *close_indices])[closed_before] - 1
        )
        close_reason = np.where(position + 1 >= self.size, "count", "time").astype(
            object
        )
        return {
            "batch_number": state.batch_number + closed_before,
            "batch_pos": position.astype(np.int32),
            "closed_by": np.where(closed_through > closed_before, close_reason, None),
            "clock": np.append(state.clock, times[close_indices])[closed_through],
        }


def assign_batches(
    messages_df: DataFrame,
    consumer_col: str,
    order_cols: Sequence[str],
    size: int,
    interval: timedelta,
    prior_state_df: DataFrame | None = None,
) -> DataFrame:
    """Label each message with `batch_number`, `batch_pos`, `closed_by` and the resulting timer start, `clock`.

    `order_cols` names the arrival time column and a unique ID that breaks ties. A message closes its batch if
    the batch reaches `size` ('count'), or otherwise if it arrives at least `interval` after the timer started
    ('time'). The timer starts at a consumer's first message and resets whenever a batch closes.
    `prior_state_df` is the output of `get_open_batches` for the preceding messages.
    """
    if size < 1 or interval <= timedelta(0):
        raise ValueError("the batch size and interval must be positive")
    time_col, id_col = order_cols
    rule = _BatchClosingRule(size, to_micros(interval))
    df = messages_df.select(
        id_col, consumer_col, epoch_micros(F.col(time_col)).alias("t")
    )
    key_types = dict(df.drop("t").dtypes)
    if prior_state_df is None:
        prior_state_df = df.limit(0).select(
            consumer_col, *[F.col("t").alias(name) for name in OPEN_BATCH_TYPES]
        )

    state_df = prior_state_df.select(
        F.col(consumer_col).alias(consumer_col),
        F.lit(0).alias(SLICE),
        *OPEN_BATCH_TYPES,
    )
    if slice_plan := plan_slices(df, [consumer_col], ["t", id_col], MAX_SLICE_MESSAGES):
        df = slice_plan.place(df)
        slice_state_df = _initial_slice_states(
            df.where(slice_plan.is_cut()),
            state_df.where(slice_plan.is_cut()),
            consumer_col,
            rule,
        )
        state_df = state_df.where(~slice_plan.is_cut()).unionByName(slice_state_df)
    else:
        df = df.withColumn(SLICE, F.lit(0))

    def label_slice(pdf: pd.DataFrame, state_pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame()
        pdf = pdf.sort_values(["t", id_col])
        times = pdf["t"].to_numpy()
        return pdf[[id_col, consumer_col, "t"]].assign(
            **rule.labels(times, _OpenBatch.resumed(state_pdf, times[0]))
        )

    cogrouped = df.groupBy(consumer_col, SLICE).cogroup(
        state_df.groupBy(consumer_col, SLICE)
    )
    labelled_df = cogrouped.applyInPandas(
        label_slice, to_ddl(key_types | _LABEL_TYPES | {"t": "bigint"})
    )
    return labelled_df.withColumn("t", from_epoch_micros(F.col("t"))).withColumnRenamed(
        "t", time_col
    )


def _initial_slice_states(
    df: DataFrame, state_df: DataFrame, consumer_col: str, rule: _BatchClosingRule
) -> DataFrame:
    """Compute the open batch state at the start of each slice."""
    slice_types = dict(df.select(consumer_col, SLICE).dtypes)

    def summarize_slice(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                {
                    consumer_col: key[0],
                    SLICE: key[1],
                    **rule.summary(np.sort(pdf["t"].to_numpy())),
                }
            ]
        )

    def propagate_state(
        key: tuple, summaries_pdf: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if summaries_pdf.empty:
            return pd.DataFrame()
        sorted_summaries = list(
            summaries_pdf.set_index(SLICE).sort_index().itertuples()
        )
        state = _OpenBatch.resumed(state_pdf, sorted_summaries[0].times[0])
        initial_states = []
        for summary in sorted_summaries:
            initial_states.append(
                {consumer_col: key[0], SLICE: summary.Index, **vars(state)}
            )
            state = rule.after(summary, state)
        return pd.DataFrame(initial_states)

    summaries_df = df.groupBy(consumer_col, SLICE).applyInPandas(
        summarize_slice, to_ddl(slice_types | _SUMMARY_TYPES)
    )
    cogrouped = summaries_df.groupBy(consumer_col).cogroup(
        state_df.groupBy(consumer_col)
    )
    return cogrouped.applyInPandas(
        propagate_state, to_ddl(slice_types | OPEN_BATCH_TYPES)
    )


def get_open_batches(labelled_df: DataFrame, consumer_col: str) -> DataFrame:
    """Return each consumer's open batch state after the labelled messages."""
    is_closed = F.col("closed_by").isNotNull()
    state_df = labelled_df.select(
        consumer_col,
        (F.col("batch_number") + is_closed.cast("long")).alias("batch_number"),
        F.when(is_closed, 0)
        .otherwise(F.col("batch_pos") + 1)
        .cast("long")
        .alias("held"),
        "clock",
    )
    return get_latest_open_batches(state_df, consumer_col)


def get_latest_open_batches(state_df: DataFrame, consumer_col: str) -> DataFrame:
    """Return the latest open batch state for each consumer."""
    latest_state = F.max(F.struct(*OPEN_BATCH_TYPES)).alias("_open")
    return (
        state_df.groupBy(consumer_col).agg(latest_state).select(consumer_col, "_open.*")
    )
