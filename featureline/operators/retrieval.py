"""Feature retrieval by `view:feature` reference: point-in-time joins, snapshots and current-value lookups."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.errors import SchemaError
from featureline.operators.asof import (
    History,
    aggregate_as_of,
    is_fresh,
    latest_row_struct,
)
from featureline.operators.joins import salted_join
from featureline.operators.measures import (
    Measures,
    aggregate_entities,
    final_measure_columns,
    sum_input_columns,
)
from featureline.operators.views import between, latest_per_key


@dataclass(frozen=True)
class DatedFeatures:
    """A feature source whose rows are valid from their timestamp until superseded or until `ttl` expires."""

    rows: DataFrame
    time: str
    features: Sequence[str]
    tiebreak: Sequence[str] = ()
    ttl: timedelta | None = None

    def only(self, names: Sequence[str]) -> "DatedFeatures":
        """Select a subset of features. Without `tiebreak`, all original features still break timestamp ties."""
        return replace(self, features=names, tiebreak=self.tiebreak or self.features)

    def history(self, view: str) -> History:
        """Build this view's input to the as-of aggregation."""
        row_struct = latest_row_struct(self.time, self.tiebreak, self.features)
        return History(self.rows, F.col(self.time), maxima={f"_{view}": row_struct})

    def values(self, view: str, as_of: Column) -> dict[str, Column]:
        """Return the feature expressions for a spine row at `as_of`, using the columns added by `history`."""
        row = F.col(f"_{view}")
        within_ttl = is_fresh(row[self.time], as_of, self.ttl)
        return {name: F.when(within_ttl, row[name]) for name in self.features}

    def snapshot(self, keys: Sequence[str], as_of: datetime) -> DataFrame:
        """Return one row per key with the feature values at `as_of`."""
        df = between(
            self.rows, self.time, None if self.ttl is None else as_of - self.ttl, as_of
        )
        columns = dict.fromkeys([*keys, self.time, *self.tiebreak, *self.features])
        return latest_per_key(
            df.select(*columns), keys, self.time, self.tiebreak
        ).select(*keys, *self.features)


@dataclass(frozen=True)
class AggregatedFeatures:
    """An event source whose features are cumulative aggregates per key."""

    rows: DataFrame
    time: str
    features: Measures

    def only(self, names: Sequence[str]) -> "AggregatedFeatures":
        return replace(self, features={name: self.features[name] for name in names})

    def history(self, view: str) -> History:
        return History(
            self.rows, F.col(self.time), sums=sum_input_columns(self.features)
        )

    def values(self, view: str, as_of: Column) -> dict[str, Column]:
        return final_measure_columns(self.features)

    def snapshot(self, keys: Sequence[str], as_of: datetime) -> DataFrame:
        return aggregate_entities(
            between(self.rows, self.time, None, as_of), keys, self.features
        )


Sources = Mapping[str, DatedFeatures | AggregatedFeatures]


def features_as_of(
    spine: DataFrame,
    keys: Sequence[str],
    time: str,
    sources: Sources,
    feature_refs: Sequence[str],
) -> DataFrame:
    """Join the requested features as of each spine row's timestamp, in the order given.

    Views are matched independently but share a single shuffle.
    """
    names, selected_sources = _resolve_features(spine, sources, feature_refs)
    joined_df = aggregate_as_of(
        spine,
        keys,
        time,
        [source.history(view) for view, source in selected_sources.items()],
    )
    feature_cols = {}
    for view, source in selected_sources.items():
        feature_cols |= source.values(view, F.col(time))
    return joined_df.select(
        *spine.columns, *[feature_cols[name].alias(name) for name in names]
    )


def features_at(
    entities: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    sources: Sources,
    feature_refs: Sequence[str],
) -> DataFrame:
    """Join the requested features as of a single timestamp to `entities`, which has one row per key.

    A single timestamp needs no as-of join: each view is reduced to one row per key and joined on that key.
    """
    names, selected_sources = _resolve_features(entities, sources, feature_refs)
    joined_df = entities
    for source in selected_sources.values():
        joined_df = joined_df.join(source.snapshot(keys, as_of), list(keys), "left")
    return joined_df.select(*entities.columns, *names)


def look_up(
    lookups: DataFrame, keys: Sequence[str], views: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each view, a table with one row per key, to `lookups` and add a `<view>_found` flag.

    Unmatched and null keys get a false flag and null values.
    """
    flagged_views = [
        table.select(
            *keys, F.lit(True).alias(f"{view}_found"), *table.drop(*keys).columns
        )
        for view, table in views.items()
    ]
    df = salted_join(lookups, flagged_views, keys, "left").fillna(
        False, subset=[f"{view}_found" for view in views]
    )
    return df.select(*lookups.columns, *df.drop(*lookups.columns).columns)


def _resolve_features(
    spine: DataFrame, sources: Sources, feature_refs: Sequence[str]
) -> tuple[list[str], Sources]:
    """Return the output column names and the required sources, pruned to the requested features."""
    pairs = [ref.partition(":")[::2] for ref in feature_refs]
    known_pairs = {
        (view, name) for view, source in sources.items() for name in source.features
    }
    if unknown_refs := [
        ref for ref, pair in zip(feature_refs, pairs) if pair not in known_pairs
    ]:
        raise SchemaError("unknown features", unknown_refs)
    names = [name for _, name in pairs]
    name_counts = Counter(name.lower() for name in [*spine.columns, *names])
    if duplicate_names := [name for name, count in name_counts.items() if count > 1]:
        raise SchemaError("output names clash", duplicate_names)
    views = dict.fromkeys(view for view, _ in pairs)
    return names, {
        view: sources[view].only([name for v, name in pairs if v == view])
        for view in views
    }
