"""Feature views over timestamped sources and their materialization to the online store."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.errors import NotFoundError
from featureline.functions.time import moment
from featureline.operators.reshape import union_by_name
from featureline.operators.views import latest_per_key
from featureline.plans.catalog import job
from featureline.plans.credit import (
    APPLICANT,
    APPLICATION_FEATURES,
    APPLICATION_VIEW,
    BUREAU_VIEW,
    EVENT_TIME,
    EXPORT_TIME,
    UPDATES_VIEW,
)
from featureline.plans.features.incremental import online_bureau_sums
from featureline.plans.features.offline import (
    build_application_features,
    build_bureau_features,
)
from featureline.plans.inputs import load, stream
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.online import OnlineTable
from featureline.sources.tables import conform_to_schema, create_small_dataframe
from featureline.streaming.upserts import start_upserts

ONLINE_VIEWS = (APPLICATION_VIEW, UPDATES_VIEW, BUREAU_VIEW)
QUARTER_ENDS = (
    datetime(2017, 4, 1),
    datetime(2017, 7, 1),
    datetime(2017, 10, 1),
    datetime(2018, 1, 1),
)


@job
def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    online_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    end: datetime | None = None,
) -> DataFrame:
    """Publish and materialize both feature tables, and return the online tables joined on the applicant key.

    Materialization is recorded up to `end`, by default one day after `as_of`. An export with the same `as_of` as
    the previous one replaces it, and an export older than the served rows is rejected before anything is published.
    Each stage is atomic and idempotent, so a failed job is safe to rerun.
    """
    online_dir, end = online_dir or scratch_folder(
        spark, "online"
    ), end or as_of + timedelta(days=1)
    if end < as_of:
        raise ValueError(f"a load up to {end} would not reach the export of {as_of}")
    tables = [
        OnlineTable(spark, online_dir, view) for view in (APPLICATION_VIEW, BUREAU_VIEW)
    ]
    for table in tables:
        table.check_export(as_of)
    builders = (build_application_features, build_bureau_features)
    offline_dfs = [
        build(spark, data_dir, features_dir, as_of=as_of) for build in builders
    ]
    for table, offline_df in zip(tables, offline_dfs):
        table.load_export(offline_df, as_of, end)
    application, bureau = refreshed_views(spark, online_dir).values()
    return application.join(bureau, APPLICANT, "full")


def refreshed_views(spark: SparkSession, online_dir: str) -> dict[str, DataFrame]:
    """Read the online tables loaded by `feature_store_refresh`, with event times as `<view>_ts`. Both must exist."""
    return {
        view.name: OnlineTable(spark, online_dir, view)
        .read()
        .withColumnRenamed(EVENT_TIME, f"{view.name}_ts")
        for view in (APPLICATION_VIEW, BUREAU_VIEW)
    }


def online_views(spark: SparkSession, online_dir: str) -> dict[str, DataFrame]:
    """Return each view's latest online row per applicant, across batch refreshes and streaming updates."""
    application, updates, bureau = (
        OnlineTable(spark, online_dir, view) for view in ONLINE_VIEWS
    )
    bureau_sums = online_bureau_sums(spark, online_dir)
    sources = {
        "application": [
            table.read() for table in (application, updates) if table.current_version()
        ],
        "bureau": [bureau.read()] if bureau.current_version() else [],
    }
    if bureau_sums.current_version():
        sources["bureau"].append(
            bureau_sums.features().withColumnRenamed("last_reported_at", EVENT_TIME)
        )

    def get_latest_rows(view: str, schema: Mapping[str, str]) -> DataFrame:
        if not sources[view]:
            raise NotFoundError(
                f"the {view} features have never been loaded into {online_dir}"
            )
        df = conform_to_schema(
            union_by_name(create_small_dataframe(spark, [], schema), *sources[view]),
            schema,
            view,
        )
        return (
            latest_per_key(df, [APPLICANT], EVENT_TIME)
            if len(sources[view]) > 1
            else df
        )

    widened_bureau_schema = {
        name: "double" if dtype == "float" else dtype
        for name, dtype in BUREAU_VIEW.types.items()
    }
    return {
        "application": get_latest_rows("application", UPDATES_VIEW.types),
        "bureau": get_latest_rows("bureau", widened_bureau_schema),
    }


@job
def feature_view_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = QUARTER_ENDS[0],
    end: datetime = QUARTER_ENDS[2],
) -> DataFrame:
    """Scan application updates in a time range, selecting only the view's key, event time and typed features."""
    return APPLICATION_VIEW.scan(
        load(spark, data_dir, "application_updates", *APPLICATION_VIEW.types),
        start,
        end,
    )


@job
def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old: datetime = QUARTER_ENDS[1],
    new: datetime = QUARTER_ENDS[3],
) -> DataFrame:
    """Return a field-level diff of the application feature snapshots at `old` and `new`."""
    return UPDATES_VIEW.changes(load(spark, data_dir, "application_updates"), old, new)


@job
def materialize_incremental(
    spark: SparkSession,
    data_dir: str,
    online_dir: str | None = None,
    *,
    ends: Sequence[datetime] = QUARTER_ENDS,
) -> DataFrame:
    """Upsert application updates into the online table, in one run per end time, and return the table.

    Each run loads rows whose event time falls after the previous run and that arrived by its own end time.
    Late-arriving rows are handled by `online_store_backfill`.
    """
    updates = load(spark, data_dir, "application_updates")
    table = OnlineTable(
        spark, online_dir or scratch_folder(spark, "online"), UPDATES_VIEW
    )
    for end in ends:
        table.load(updates.filter(F.col("loaded_at") <= moment(end)), end)
    return table.read()


@job
def online_store_backfill(
    spark: SparkSession,
    data_dir: str,
    online_dir: str | None = None,
    *,
    end: datetime = QUARTER_ENDS[-1],
) -> DataFrame:
    """Backfill the online table with late updates missed by incremental runs, and return the changes.

    If `online_dir` is not set, the table is first built by `materialize_incremental`.
    """
    if online_dir is None:
        online_dir = scratch_folder(spark, "online")
        materialize_incremental(spark, data_dir, online_dir)
    table = OnlineTable(spark, online_dir, UPDATES_VIEW)
    return table.backfill(load(spark, data_dir, "application_updates"), end).select(
        APPLICANT,
        F.when(F.col("old").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        F.col("old.update_id").alias("old_update_id"),
        F.col("new.update_id").alias("new_update_id"),
        *[f"new.{name}" for name in (EVENT_TIME, *APPLICATION_FEATURES)],
    )


@job
def stream_online_features(
    spark: SparkSession,
    data_dir: str,
    online_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Stream application updates into the online table, handling late, duplicate and out-of-order records."""
    table = OnlineTable(
        spark, online_dir or scratch_folder(spark, "online"), UPDATES_VIEW
    )
    updates = stream(spark, data_dir, "application_updates", files_per_batch)
    start_upserts(
        updates,
        UPDATES_VIEW.latest,
        table,
        join_path(table.path, "checkpoint"),
        interval,
    ).awaitTermination()
    return table.read()
