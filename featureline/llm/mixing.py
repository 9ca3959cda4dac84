"""Mix sources with temperature sampling: smooth their token shares, then sample documents up to each source's quota.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 keeps the
natural mixture, and 0 weights all sources equally. Each quota is filled by reading the source in shuffled blocks
for as many epochs as needed. Large sources are downsampled and small ones upsampled, and no document is repeated
until every other document in its source has been sampled once.

With n documents, a source has up to sqrt(n) blocks of about sqrt(n) documents or fewer. This bounds the size of
every window partition, even when one source makes up most of the corpus.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.arrays import named_struct
from featureline.llm.expressions import WORD, flatten_struct, sanitize_text
from featureline.scratch import materialize

TARGET_ENTROPY, MAX_EPOCHS = 0.999, 1.25
DETAIL_COLUMNS = ("n_tokens", "epoch", "weight", "quota", "position")

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class Temperature:
    """Parameters for allocating `budget` tokens across sources that contain `total` tokens combined."""

    exponent: float
    normalizer: float
    total: int
    budget: int

    def weight(self, source_tokens: Column) -> Column:
        return (
            F.pow(source_tokens / max(self.total, 1), self.exponent) / self.normalizer
        )


def choose_temperature(
    sources: DataFrame,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    budget: int | None = None,
) -> Temperature:
    """Choose the sampling exponent from a DataFrame with a positive `tokens` count for each source.

    The exponent is lowered from 1 until the entropy of the weights, relative to uniform weights, reaches
    `target_entropy`, or until a source would exceed `max_epochs`, whichever comes first. `budget` defaults to the
    total token count. Raises ValueError if even the natural mixture cannot fill the budget within `max_epochs`.
    """
    # Collect only the distinct sizes. They sum to at most the total, so there are fewer than sqrt(2 * total).
    sizes, counts = (
        np.array(sorted(sources.groupBy("tokens").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    total = int(sizes @ counts)
    budget = total if budget is None else budget
    if total == 0:
        return Temperature(1.0, 1.0, 0, 0)
    if budget > max_epochs * total:
        raise ValueError(
            f"{total} tokens cannot fill a budget of {budget} in {max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        powers = (sizes / total) ** exponent
        return powers / (powers @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        return -(
            compute_weights(exponent) * np.log(compute_weights(exponent))
        ) @ counts < target_entropy * math.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    exponent = max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_max_epochs),
    )
    return Temperature(
        exponent, float((sizes / total) ** exponent @ counts), total, budget
    )


def mix_sources(
    docs: DataFrame,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    budget: int | None = None,
    *,
    seed: int = 0,
    tokens: Column | None = None,
    details: Sequence[str] = DETAIL_COLUMNS,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample `docs` using the weights from `choose_temperature`, returning one row each time a document is sampled.

    `details` selects the columns to add: `n_tokens`, the zero-based `epoch`, the source's `weight` and `quota`, and
    a `position` from 0 to 1. Sorting by `position` interleaves the sources so that any contiguous range follows the
    mixture weights. Documents are never split, so each source meets its quota to within half a document. The sample
    depends on `seed`, not on how `docs` is partitioned.

    Unless `tokens` is given, a document's token count is its word count plus one EOS token; counts that are null or
    below 1 are treated as 1. A null source is its own group, null IDs are preserved, and duplicate rows are sampled
    separately. Texts are never truncated, detail columns overwrite existing columns with the same names, and empty
    input produces empty output.
    """
    text = sanitize_text(text_col)
    token_count = F.regexp_count(text, F.lit(WORD)) + 1 if tokens is None else tokens
    rows = docs.select(
        F.struct("*").alias("row"),
        named_struct(name=F.col(source_col)).alias("source"),
        F.greatest(token_count.cast("bigint"), F.lit(1)).alias("n_tokens"),
        F.xxhash64(F.lit(seed), id_col, text).alias("draw"),
    ).withColumn("block", F.pmod("draw", F.lit(math.isqrt(docs.count()) + 1)))

    blocks = materialize(
        rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"))
    )
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    schedule = _schedule_block_reads(
        blocks, choose_temperature(sources, target_entropy, max_epochs, budget), seed
    )

    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    doc_midpoint = F.col("block_start") + F.col("block_so_far") - F.col("n_tokens") / 2
    sampled = (
        rows.withColumn(
            "block_so_far",
            F.sum("n_tokens").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .join(schedule, ["source", "block"])
        .filter(doc_midpoint < F.col("quota"))
        .withColumn("position", doc_midpoint / F.col("quota"))
    )
    return flatten_struct(sampled, "row", *details)


def _schedule_block_reads(
    blocks: DataFrame, temperature: Temperature, seed: int
) -> DataFrame:
    """Return each (block, epoch) read that starts within its source's quota, along with its starting token offset."""
    source_tokens = F.col("source_tokens")
    source_window = Window.partitionBy("source").orderBy(
        "epoch", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    cumulative_tokens = F.sum("tokens").over(
        source_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn(
            "source_tokens", F.sum("tokens").over(Window.partitionBy("source"))
        )
        .withColumn("weight", temperature.weight(source_tokens))
        .withColumn(
            "quota", F.round(F.col("weight") * temperature.budget).cast("bigint")
        )
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(
                    F.lit(0), F.floor(F.col("quota") / source_tokens).cast("int")
                )
            ),
        )
        .withColumn("block_start", cumulative_tokens - F.col("tokens"))
        .filter(F.col("block_start") < F.col("quota"))
        .select("source", "block", "epoch", "block_start", "weight", "quota")
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies `predicate` by bisection. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
