"""Binary classification metrics. Labels are 1 and 0; rows with any other label are treated as unlabelled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.numeric import log_loss, probability_band, sigmoid
from featureline.operators.running import running_sums, with_rank
from featureline.operators.search import with_count_below


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]


def _pair_fraction(pairs_per_positive: Column) -> Column:
    """Aggregate pair counts into a fraction of all positive-negative pairs, using doubles to avoid bigint overflow."""
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(
        F.sum(F.col("positives") * pairs_per_positive.cast("double")), total_pairs
    )


def classifier_quality(
    predictions: DataFrame, keys: Sequence[str], logit: str, label: str
) -> DataFrame:
    """Compute `rows`, `labelled`, `positives`, `mean_probability`, `log_loss` and the exact `auc` per group.

    Rows are aggregated by logit before sorting, and tied pairs count as half (Hanley and McNeil, 1982).
    The AUC is null if a class is absent.
    """
    counts = predictions.groupBy(*keys, logit).agg(
        F.count("*").alias("rows"), *_class_counts(label)
    )
    score = F.col(logit)
    positives = F.col("positives")
    negatives = F.col("negatives")
    loss = positives * log_loss(score, F.lit(1)) + negatives * log_loss(score, F.lit(0))
    return (
        running_sums(counts, keys, [logit], ["negatives"])
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(positives + negatives).alias("labelled"),
            F.sum(positives).alias("positives"),
            F.try_divide(F.sum(F.col("rows") * sigmoid(score)), F.sum("rows")).alias(
                "mean_probability"
            ),
            F.try_divide(F.sum(loss), F.sum(positives + negatives)).alias("log_loss"),
            _pair_fraction(F.col("running_negatives") - negatives / 2).alias("auc"),
        )
    )


def bounded_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    logit: str,
    label: str,
    max_width: float = 0.008,
) -> DataFrame:
    """Bound the AUC to an interval of at most `max_width`, in two passes and without sorting the input.

    Returns `labelled`, `positives`, `auc_estimate`, `auc_low` and `auc_high` per group. Intended for few groups.

    Cut points come from a quantile sketch of the positive-class logits. Each cut point gets its own bin,
    in which pairs tie, as does each open interval between two. Only pairs within an open interval have an
    unknown order, and no interval holds more than `max_width` of the positives, whatever the distribution.
    """
    num_steps = math.ceil(2 / max_width)
    quantile_levels = F.expr(
        f"array({', '.join(f'{step / num_steps}D' for step in range(num_steps + 1))})"
    )
    quantiles = F.percentile_approx(logit, quantile_levels, 4 * num_steps)
    group_cuts = (
        predictions.filter(F.col(label) == 1)
        .groupBy(*keys)
        .agg(quantiles.alias("points"))
    )
    # Share cut points across all groups: extra cut points only narrow a group's intervals.
    pooled_cuts = F.sort_array(F.array_distinct(F.flatten(F.collect_list("points"))))
    cuts_json, num_cuts = group_cuts.agg(
        F.to_json(pooled_cuts), F.size(pooled_cuts)
    ).first()
    cuts = F.from_json(F.lit(cuts_json), "array<double>")

    negatives = F.col("negatives")
    on_cut = F.col("on_cut")
    bin_window = Window.partitionBy(*keys).orderBy("stretch", "on_cut")
    return (
        with_count_below(predictions, "stretch", cuts, num_cuts, F.col(logit))
        .groupBy(
            *keys,
            "stretch",
            F.get(cuts, "stretch").eqNullSafe(F.col(logit)).alias("on_cut"),
        )
        .agg(*_class_counts(label))
        .withColumn("below", F.sum(negatives).over(bin_window) - negatives)
        .groupBy(*keys)
        .agg(
            F.sum(F.col("positives") + negatives).alias("labelled"),
            F.sum("positives").alias("positives"),
            _pair_fraction(F.col("below") + negatives / 2).alias("auc_estimate"),
            _pair_fraction(
                F.col("below") + F.when(on_cut, negatives / 2).otherwise(0)
            ).alias("auc_low"),
            _pair_fraction(
                F.col("below") + F.when(on_cut, negatives / 2).otherwise(negatives)
            ).alias("auc_high"),
        )
    )


def gains_table(
    predictions: DataFrame, logit: str, label: str, tiebreak: str, num_groups: int = 10
) -> DataFrame:
    """Split rows into equal-sized groups by descending logit and compare predicted with observed positive rates."""
    ranked = with_rank(
        predictions.select(logit, label, tiebreak), [-F.col(logit), F.col(tiebreak)]
    )
    # Unpartitioned windows are safe here because they only run over the few aggregated rows.
    running_window = Window.orderBy("group")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ranked.groupBy(
            F.expr(f"int({num_groups} * (rank - 1) DIV ranked + 1)").alias("group")
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(label) == 1).alias("positives"),
            F.avg(sigmoid(F.col(logit))).alias("mean_probability"),
        )
        .withColumn("positive_rate", F.col("positives") / F.col("rows"))
        .withColumn(
            "captured_share",
            F.try_divide(
                F.sum("positives").over(running_window),
                F.sum("positives").over(full_window),
            ),
        )
    )


def confusion_matrix_by_threshold(
    predictions: DataFrame, probability: str, label: str, steps: int = 100
) -> DataFrame:
    """Compute confusion counts and rates for each cutoff, predicting positive at or above `cutoff / steps`.

    Each row is counted once, under the highest cutoff it meets, so the cumulative sums only run over
    the per-cutoff counts.
    """
    score = F.col(probability)
    band = probability_band(score, steps)
    # Floating-point rounding can put the band off by one, so correct it with the actual threshold comparison.
    max_cutoff = (
        F.when(score >= (band + 1) / steps, band + 1)
        .when(score >= band / steps, band)
        .otherwise(band - 1)
    )
    binned = predictions.select(
        F.least(max_cutoff, F.lit(steps - 1)).alias("cutoff"), label
    )
    all_cutoffs = predictions.sparkSession.range(0, steps, 1, 1).toDF("cutoff")
    descending_window = Window.orderBy(F.desc("cutoff"))
    below_cutoff_window = descending_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        binned.unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(*_class_counts(label))
        .select(
            F.col("cutoff").cast("int"),
            F.sum("positives").over(descending_window).alias("true_positives"),
            F.sum("negatives").over(descending_window).alias("false_positives"),
            F.coalesce(F.sum("positives").over(below_cutoff_window), F.lit(0)).alias(
                "false_negatives"
            ),
            F.coalesce(F.sum("negatives").over(below_cutoff_window), F.lit(0)).alias(
                "true_negatives"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_negatives) AS true_positive_rate",
            "try_divide(false_positives, false_positives + true_negatives) AS false_positive_rate",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
        )
    )
