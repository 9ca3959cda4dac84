"""As-of joins that look up each key's history as of a spine row's timestamp.

The spine and histories are unioned into one timeline per key and aggregated with a cumulative window. This takes
one shuffle and one sort for any number of histories, and avoids joining each row to its key's entire history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureline.operators.reshape import union_by_name, drop_null_rows
from featureline.operators.slicing import (
    SLICE,
    SlicePlan,
    plan_slices,
    deterministic_salt,
)

_EVENT_TIME = "_at"
_IS_SPINE = "_is_spine"
_SPINE_ROW = "_spine_row"


@dataclass(frozen=True)
class History:
    """Rows effective from `time`, with the expressions to aggregate by max or sum, keyed by output column name."""

    rows: DataFrame
    time: Column
    maxima: Mapping[str, Column] = field(default_factory=dict)
    sums: Mapping[str, Column] = field(default_factory=dict)

    def folds(self) -> dict[str, Column]:
        """Return the aggregate expressions for `events`. They can also merge their own partial results."""
        return {name: F.max(name) for name in self.maxima} | {
            name: F.sum(name) for name in self.sums
        }

    def events(self, keys: Sequence[str]) -> DataFrame:
        """Project rows to the timeline schema, dropping those with a null key or timestamp, which cannot match."""
        values = [
            value.alias(name) for name, value in {**self.maxima, **self.sums}.items()
        ]
        return drop_null_rows(
            self.rows.select(*keys, self.time.alias(_EVENT_TIME), *values),
            *keys,
            _EVENT_TIME,
        )


def aggregate_as_of(
    spine: DataFrame, keys: Sequence[str], time: str, histories: Sequence[History]
) -> DataFrame:
    """Add the maxima and sums of each spine row's history, matched by key at or before its timestamp.

    Each spine row is returned exactly once. Null keys and timestamps never match, and the added columns are
    null for unmatched rows. Keys and timestamps are scanned eagerly to detect skewed keys, so materialize
    inputs that are expensive to compute.
    """
    aggs = _all_aggregates(histories)
    payload = F.struct(*[name for name in spine.columns if name not in keys]).alias(
        _SPINE_ROW
    )
    spine_events = spine.select(
        *keys, F.col(time).alias(_EVENT_TIME), F.lit(True).alias(_IS_SPINE), payload
    )
    timeline = union_by_name(
        spine_events, *[history.events(keys) for history in histories]
    )

    partition_cols = list(keys)
    if slice_plan := plan_slices(timeline, keys, [_EVENT_TIME]):
        prior_aggs_df = _aggregate_prior_history(histories, timeline.schema, slice_plan)
        timeline = slice_plan.shuffle(
            union_by_name(_assign_slices(timeline, slice_plan), prior_aggs_df)
        )
        partition_cols.append(SLICE)

    # Nulls sort first, so each slice starts with its prior aggregates, and history precedes spine rows on ties.
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(_EVENT_TIME, _IS_SPINE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = timeline.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    return (
        cumulative_df.filter(_IS_SPINE)
        .select(*keys, f"{_SPINE_ROW}.*", *aggs)
        .select(*spine.columns, *aggs)
    )


def _all_aggregates(histories: Sequence[History]) -> dict[str, Column]:
    return {name: agg for history in histories for name, agg in history.folds().items()}


def _assign_slices(timeline: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Assign each row to a slice.

    History rows exactly on a slice boundary are left to `_aggregate_prior_history`. Even a heavily skewed timestamp
    is therefore aggregated before the shuffle, and its spine rows can be salted across the slices that start there.
    """
    num_ties = slice_plan.tied_cuts()
    offset = F.when(
        num_ties > 0, 1 + deterministic_salt(timeline.select(_SPINE_ROW), num_ties)
    ).otherwise(0)
    return (
        slice_plan.place(timeline)
        .filter(F.col(_IS_SPINE) | (num_ties == 0))
        .withColumn(SLICE, F.col(SLICE) + offset)
    )


def _aggregate_prior_history(
    histories: Sequence[History], timeline_schema: StructType, slice_plan: SlicePlan
) -> DataFrame:
    """Return one row per slice, aggregating its key's history up to and including the slice's lower boundary."""
    keys = slice_plan.keys
    aggs = _all_aggregates(histories)
    # Slice boundaries use the timeline's types, which may be wider than those of an individual history.
    casts = {
        name: F.col(name).cast(timeline_schema[name].dataType)
        for name in (*keys, _EVENT_TIME)
    }
    partial_aggs = [
        slice_plan.place(
            history.events(keys).withColumns(casts).filter(slice_plan.is_cut())
        )
        .groupBy(*keys, SLICE)
        .agg(*[agg.alias(name) for name, agg in history.folds().items()])
        for history in histories
    ]
    # Forward-fill each slice's cumulative aggregates through the next slice that has history rows.
    window = Window.partitionBy(*keys).orderBy(SLICE)
    return (
        union_by_name(*partial_aggs)
        .withColumns({name: agg.over(window) for name, agg in aggs.items()})
        .withColumn(
            "_last", F.coalesce(F.lead(SLICE).over(window), slice_plan.last_slice())
        )
        .filter(F.col(SLICE) < F.col("_last"))
        .select(
            *keys, F.explode(F.sequence(F.col(SLICE) + 1, "_last")).alias(SLICE), *aggs
        )
    )


def latest_row_struct(
    time: str, tiebreak: Sequence[str], columns: Sequence[str]
) -> Column:
    """Build a struct whose maximum is the entire latest row, so its nulls are never filled from other rows.

    Timestamp ties are broken by `tiebreak` and then by the remaining values, with null lowest and NaN highest.
    """
    return F.struct(*dict.fromkeys([time, *tiebreak, *columns]))


def is_fresh(feature_time: Column, as_of_time: Column, ttl: timedelta | None) -> Column:
    """Check whether a feature row exists and is no older than `ttl` at `as_of_time`."""
    return (
        feature_time.isNotNull()
        if ttl is None
        else as_of_time - feature_time <= F.lit(ttl)
    )


def point_in_time_join(
    spine: DataFrame,
    features_df: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    tiebreak: Sequence[str] = (),
    ttl: timedelta | None = None,
) -> DataFrame:
    """Join each spine row to the latest feature row for its key at or before its timestamp.

    Adds `match_status` ('fresh', 'expired' if older than `ttl`, or 'absent'), the feature timestamp as
    `feature_ts`, and the feature columns. The timestamp and features are null unless the match is fresh.
    """
    feature_cols = [name for name in features_df.columns if name not in (*keys, time)]
    history = History(
        features_df,
        F.col(time),
        maxima={"_match": latest_row_struct(time, tiebreak, feature_cols)},
    )
    match = F.col("_match")
    fresh = is_fresh(match[time], F.col(time), ttl)
    return aggregate_as_of(spine, keys, time, [history]).select(
        *spine.columns,
        F.when(fresh, "fresh")
        .when(match.isNotNull(), "expired")
        .otherwise("absent")
        .alias("match_status"),
        F.when(fresh, match[time]).alias("feature_ts"),
        *[F.when(fresh, match[name]).alias(name) for name in feature_cols],
    )
