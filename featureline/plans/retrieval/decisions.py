"""Loan decision features: point-in-time values for training and latest values for serving."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.numeric import is_missing
from featureline.functions.time import epoch_micros, to_micros, month_start
from featureline.operators import asof
from featureline.operators.asof import History, aggregate_as_of
from featureline.operators.joins import balanced_many_to_many_join
from featureline.operators.reshape import (
    assemble_features,
    fill_missing,
    drop_null_rows,
)
from featureline.operators.retrieval import (
    AggregatedFeatures,
    DatedFeatures,
    features_as_of,
    look_up,
)
from featureline.plans.catalog import job
from featureline.plans.credit import (
    APPLICANT,
    APPLICATION_FEATURES,
    BUREAU_FEATURES,
    EVENT_TIME,
    FEATURES,
    LABEL,
    QUALIFIED_FEATURES,
    UPDATES_VIEW,
)
from featureline.plans.features.offline import (
    application_features,
    bureau_features,
    feature_table,
)
from featureline.plans.features.online import online_views
from featureline.plans.inputs import load

_SPINE = ("decision_id", APPLICANT, EVENT_TIME)


def _matched_updates(
    spark: SparkSession, data_dir: str, ttl: timedelta | None
) -> DataFrame:
    decisions = load(spark, data_dir, "loan_decisions", *_SPINE)
    updates = load(spark, data_dir, "application_updates", *UPDATES_VIEW.types)
    return asof.point_in_time_join(
        decisions, updates, [APPLICANT], EVENT_TIME, tiebreak=["update_id"], ttl=ttl
    )


@job
def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan decision to the applicant's latest application features at or before the decision time."""
    return _matched_updates(spark, data_dir, None).select(
        *_SPINE, "update_id", "feature_ts", *APPLICATION_FEATURES
    )


@job
def point_in_time_join_ttl(
    spark: SparkSession, data_dir: str, *, ttl: timedelta = timedelta(days=90)
) -> DataFrame:
    """Fetch application features at most `ttl` old at decision time, distinguishing expired from missing ones."""
    matched = _matched_updates(spark, data_dir, ttl)
    return matched.select(
        "decision_id", "match_status", "update_id", "feature_ts", *APPLICATION_FEATURES
    )


def _with_features(
    decisions: DataFrame, data_dir: str, feature_refs: Sequence[str]
) -> DataFrame:
    spark = decisions.sparkSession
    updates = load(spark, data_dir, "application_updates", *UPDATES_VIEW.types)
    sources = {
        "application": DatedFeatures(
            updates, EVENT_TIME, list(APPLICATION_FEATURES), tiebreak=["update_id"]
        ),
        "bureau": AggregatedFeatures(
            load(spark, data_dir, "bureau"), "reported_at", BUREAU_FEATURES
        ),
    }
    return features_as_of(decisions, [APPLICANT], EVENT_TIME, sources, feature_refs)


def with_published_features(
    decisions: DataFrame, features_dir: str, feature_refs: Sequence[str]
) -> DataFrame:
    """Add features using only the published dated tables. Each view also exposes its event time as `<view>_ts`."""

    def load_source(
        view: str, features: Sequence[str], tiebreak: Sequence[str] = ()
    ) -> DatedFeatures:
        df = feature_table(decisions.sparkSession, features_dir, f"dated_{view}").read()
        timestamp_col = f"{view}_ts"
        timestamped = df.withColumn(timestamp_col, F.col(EVENT_TIME))
        return DatedFeatures(
            timestamped, EVENT_TIME, [timestamp_col, *features], tiebreak
        )

    sources = {
        "application": load_source(
            "application", list(APPLICATION_FEATURES), ["update_id"]
        ),
        "bureau": load_source("bureau", list(BUREAU_FEATURES)),
    }
    return features_as_of(decisions, [APPLICANT], EVENT_TIME, sources, feature_refs)


@job
def historical_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    features: Sequence[str] = QUALIFIED_FEATURES,
) -> DataFrame:
    """Fetch point-in-time values of the given `view:feature` references for every loan decision.

    Features are read from the published dated tables if `features_dir` is set, otherwise from the raw data.
    """
    decisions = load(spark, data_dir, "loan_decisions", *_SPINE, LABEL)
    if features_dir:
        enriched = with_published_features(decisions, features_dir, features)
    else:
        enriched = _with_features(decisions, data_dir, features)
    return enriched.select(*enriched.drop(LABEL).columns, LABEL)


def labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions with a non-null event time and a 0/1 label."""
    decisions = load(spark, data_dir, "loan_decisions", *_SPINE, LABEL)
    return decisions.filter(F.col(EVENT_TIME).isNotNull() & F.col(LABEL).isin(0, 1))


def decision_inputs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return every decision with `columns` and its point-in-time model inputs, filling missing inputs with 0."""
    decisions = load(spark, data_dir, "loan_decisions", *_SPINE, *columns)
    return assemble_features(
        _with_features(decisions, data_dir, QUALIFIED_FEATURES), FEATURES
    )


def labelled_decision_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `labelled_decisions` with the same model inputs as `decision_inputs`."""
    labelled = labelled_decisions(spark, data_dir)
    return assemble_features(
        _with_features(labelled, data_dir, QUALIFIED_FEATURES), FEATURES
    )


@job
def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join application features to labels on the applicant key only, and fill missing values with 0.

    Rows are not deduplicated: an applicant with m feature rows and k label rows produces m * k rows.
    """
    labels = load(spark, data_dir, "application_train", APPLICANT, LABEL)
    joined = balanced_many_to_many_join(
        application_features(spark, data_dir).drop(EVENT_TIME), labels, [APPLICANT]
    )
    return fill_missing(joined, [*APPLICATION_FEATURES, LABEL])


def current_features(
    spark: SparkSession, data_dir: str, online_dir: str | None = None
) -> dict[str, DataFrame]:
    """Return each applicant's latest application update and full-history bureau aggregates, keyed by view.

    Features are read from the online tables if `online_dir` is set, otherwise computed from the source data.
    """
    if online_dir:
        application, bureau = online_views(spark, online_dir).values()
    else:
        application = UPDATES_VIEW.latest(load(spark, data_dir, "application_updates"))
        bureau = bureau_features(spark, data_dir)
    return {
        "application": application.drop(EVENT_TIME),
        "bureau": bureau.select(APPLICANT, *BUREAU_FEATURES),
    }


@job
def online_lookup(
    spark: SparkSession, data_dir: str, online_dir: str | None = None
) -> DataFrame:
    """Fetch the current features of both views for each decision's applicant; unknown applicants get nulls."""
    lookups = load(spark, data_dir, "loan_decisions", "decision_id", APPLICANT)
    return look_up(lookups, [APPLICANT], current_features(spark, data_dir, online_dir))


@job
def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions where training uses a different application update than was available at serving time.

    An update is available for serving only once it is both effective and loaded. Updates are therefore
    matched twice: by event time (offline) and by the later of event time and load time (online).
    """
    updates = drop_null_rows(load(spark, data_dir, "application_updates"), EVENT_TIME)
    update = F.struct(*UPDATES_VIEW.precedence)
    histories = [
        History(updates, F.col(EVENT_TIME), maxima={"offline": update}),
        History(
            updates, F.greatest(EVENT_TIME, "loaded_at"), maxima={"online": update}
        ),
    ]

    def get_feature_or_zero(struct_col: str, feature: str) -> Column:
        value = F.col(struct_col)[feature]
        return F.when(is_missing(value), 0).otherwise(value)

    mismatch_flags = [
        (
            get_feature_or_zero("offline", name) != get_feature_or_zero("online", name)
        ).cast("int")
        for name in APPLICATION_FEATURES
    ]
    return (
        aggregate_as_of(
            load(spark, data_dir, "loan_decisions", *_SPINE),
            [APPLICANT],
            EVENT_TIME,
            histories,
        )
        .filter("offline.update_id IS DISTINCT FROM online.update_id")
        .select(
            "decision_id",
            APPLICANT,
            F.col("offline.update_id").alias("offline_update_id"),
            F.col("online.update_id").alias("online_update_id"),
            sum(mismatch_flags, F.lit(0)).alias("differing_features"),
        )
    )


@job
def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature coverage and feature age at decision time, by month and view."""
    sources = {
        "application": ("application_updates", EVENT_TIME),
        "bureau": ("bureau", "reported_at"),
    }
    histories = [
        History(
            load(spark, data_dir, table, APPLICANT, timestamp_col),
            F.col(timestamp_col),
            maxima={view: F.col(timestamp_col)},
        )
        for view, (table, timestamp_col) in sources.items()
    ]
    decisions = drop_null_rows(
        load(spark, data_dir, "loan_decisions", APPLICANT, EVENT_TIME), EVENT_TIME
    )
    age_days = (
        epoch_micros(F.col(EVENT_TIME)) - epoch_micros(F.col("feature_ts"))
    ) / to_micros(timedelta(days=1))
    return (
        aggregate_as_of(decisions, [APPLICANT], EVENT_TIME, histories)
        .unpivot([EVENT_TIME], list(sources), "view_name", "feature_ts")
        .groupBy(month_start(F.col(EVENT_TIME)).alias("month_start"), "view_name")
        .agg(
            F.count("*").alias("decisions"),
            F.count("feature_ts").alias("matched"),
            F.avg(age_days).alias("mean_age_days"),
            F.max(age_days).alias("max_age_days"),
        )
    )
