"""Prediction log reports. If `log_dir` is set, a report reads the ingested log instead of the raw deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.numeric import finite_or_null, sigmoid
from featureline.functions.time import MICROS_PER_SECOND, epoch_micros
from featureline.ml.registry import ModelRegistry
from featureline.ml.scoring import score_by_name, score_table
from featureline.operators.messages import input_field_usage
from featureline.plans.catalog import job
from featureline.plans.credit import FEATURES, PRODUCTION
from featureline.plans.logs.landing import validated_deliveries, logged_predictions


@job
def log_input_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input fields logged per day and model, including any beyond the ten known features."""
    return input_field_usage(validated_deliveries(spark, data_dir))


@job
def log_daily_summary(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Summarize the log per day and model: volume, redeliveries, scores and logging delay."""
    valid_score = F.when(
        F.col("prediction_prob").between(0, 1), F.col("prediction_prob")
    )
    delay_us = epoch_micros(F.col("arrived_at")) - epoch_micros(F.col("logged_at"))
    return (
        logged_predictions(spark, data_dir, log_dir)
        .groupBy("log_date", "model_name")
        .agg(
            F.count("*").alias("predictions"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count_distinct("message_id").alias("messages"),
            (F.count("*") - F.count(valid_score)).alias("invalid_scores"),
            F.avg(valid_score).alias("mean_probability"),
            F.max(valid_score).alias("max_probability"),
            (F.max(delay_us) / MICROS_PER_SECOND).alias("max_delay_seconds"),
            F.count_if(F.col("arrived_at").cast("date") > F.col("log_date")).alias(
                "late_predictions"
            ),
        )
    )


@job
def log_replay(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rescore the logged inputs with the production model and compare against the served scores.

    Missing values are not imputed: the new score is null unless all ten inputs are finite.
    """
    production_model = ModelRegistry(spark, registry_dir or data_dir).load_alias(
        PRODUCTION
    )
    log_df = logged_predictions(spark, data_dir, log_dir).select(
        "delivery_id", "pos", "prediction_prob", *FEATURES
    )
    scored_df = score_table(log_df, production_model.model, production_model.version)
    return scored_df.withColumn(
        "probability", finite_or_null(F.col("probability"))
    ).select(
        "delivery_id",
        "pos",
        F.col("prediction_prob").alias("logged_probability"),
        "model_version",
        "probability",
        (F.col("probability") - finite_or_null(F.col("prediction_prob"))).alias(
            "score_change"
        ),
    )


@job
def score_logged_inputs(
    spark: SparkSession, data_dir: str, registry_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Score each logged input with the production version of the model given by its `model_name`.

    Models with no production version yield nulls. The score is also null unless all ten inputs are finite.
    """
    production_models = ModelRegistry(spark, registry_dir).load_all_aliased(PRODUCTION)
    log_df = logged_predictions(spark, data_dir, log_dir).select(
        "delivery_id", "pos", "model_name", *FEATURES
    )
    probability = finite_or_null(sigmoid(F.col("logit"))).alias("probability")
    return score_by_name(log_df, production_models).select(
        "delivery_id", "pos", "model_name", "model_version", probability
    )
