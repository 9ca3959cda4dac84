"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every n-gram in the training texts is counted, with no sampling or pruning. Each order is one Spark aggregation
into a `HashTable`, from the highest order down. Scoring memory-maps those tables and needs no shuffle unless they
are too large for a worker; see `Lookups`.

Lower orders use continuation counts: the number of distinct longer n-grams rather than occurrences. To compute
these from hashes alone, each occurrence of a longer n-gram seen r times is weighted by 1/r, so the words
themselves are never shuffled.

A text is tokenized into ASCII-lowercased words plus one end-of-sequence (EOS) token. It is left-padded with enough
beginning-of-sequence (BOS) markers to give its first token a full context.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from featureline.llm.expressions import sanitize_text
from featureline.llm.hash_arrays import GOLDEN_RATIO, word_hashes
from featureline.llm.hash_tables import (
    BLOCK_SCHEMA,
    HashTable,
    Sharding,
    Terms,
    merge_into_table,
    partial_sums,
)
from featureline.llm.lookups import LookUp, Lookups
from featureline.scratch import scratch_folder
from featureline.sources.files import Folder
from featureline.sources.tables import to_ddl

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST = "model.json"
_TEXT_BYTES_PER_SHARD = 12 << 20
# Words never contain spaces, so the leading space keeps these markers distinct from real words.
_BEGIN, _END = (np.uint64(xxh3_64_intdigest(marker)) for marker in (b" begin", b" end"))
# Column indices into an n-gram's sums: its raw count; the total count and total discount of the n-grams it is the
# context of; and its adjusted count in the model. The highest order has one column, used as both _SEEN and _COUNT.
_SEEN = 0
_EXTENSIONS = 1
_DISCOUNTED = 2
_COUNT = -1
_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "unigram_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class NgramOrder:
    """The n-gram table for one order, with its discounts for counts of 1, 2 and 3+."""

    table: HashTable
    discounts: Sequence[float]

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.discounts])[
            np.minimum(counts + 0.5, 3).astype(np.uint8)
        ]


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: its `orders` from unigrams up, training token count (`tokens`) and `vocabulary` size.

    `extensions` and `discounted` are the total count and total discount for the empty context.
    """

    orders: Sequence[NgramOrder]
    tokens: int
    vocabulary: int
    extensions: float
    discounted: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KneserNeyModel":
        """Load a model saved by `train_kneser_ney`, even if its folder has since been moved."""
        folder = Folder(spark, model_dir)
        manifest = json.loads(folder.read_text(_MANIFEST))
        orders = [
            NgramOrder(HashTable(**o["table"] | {"folder": folder.uri}), o["discounts"])
            for o in manifest["orders"]
        ]
        return cls(**manifest | {"orders": orders})


def train_kneser_ney(
    docs: DataFrame,
    model_dir: str | None = None,
    order: int = ORDER,
    text_col: str = "text",
) -> KneserNeyModel:
    """Train a model on all texts and save it to `model_dir`, which defaults to a new scratch folder.

    `docs` is read once per order and must be deterministic. A null or empty text counts as one EOS token, and
    duplicate rows are all counted. Empty input produces a model with no vocabulary that scores every text as 0.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    spark = docs.sparkSession
    folder = Folder(spark, model_dir or scratch_folder(spark, "language-model"))
    text_bytes = (
        docs.agg(F.sum(F.octet_length(sanitize_text(text_col)) + 1)).first()[0] or 0
    )
    sharding = Sharding.into(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD),
        )
    )

    orders: list[NgramOrder] = []
    for length in range(order, 0, -1):
        blocks = _count_ngrams(
            docs, text_col, length, orders[0] if orders else None, sharding
        )
        width = 4 if orders else 1
        table, summary = merge_into_table(
            blocks, _summarize_counts, width=width, sharding=sharding, folder=folder.uri
        )
        n_tokens, extensions, n_distinct, *counts_of_counts = summary.tolist()
        orders.insert(0, NgramOrder(table, _estimate_discounts(*counts_of_counts)))

    n1, n2 = counts_of_counts[:2]
    discount_mass = float(np.dot(orders[0].discounts, [n1, n2, n_distinct - n1 - n2]))
    model = KneserNeyModel(
        orders, round(n_tokens), round(n_distinct), extensions, discount_mass
    )
    folder.publish_text(_MANIFEST, json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame, model: KneserNeyModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's log10 probability as `score`, along with its per-token `perplexity`.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `unigram_score`, a baseline with add-one
    smoothing. All out-of-vocabulary words share one extra vocabulary entry, so scores are finite.
    A null or empty text is scored as one EOS token, and duplicate rows are preserved.
    Existing columns with the same names are overwritten, and empty input produces empty output.
    """
    lookups = Lookups(
        [order.table for order in model.orders],
        lambda texts: _hash_ngrams(texts, len(model.orders))[0],
    )
    scored = lookups.with_column(
        docs,
        "score",
        text_col,
        partial(_score, model=model),
        f"struct<{to_ddl(_SCORE_TYPES)}>",
    )
    scored = scored.withColumns({name: F.col("score")[name] for name in _SCORE_TYPES})
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _estimate_discounts(n1: float, n2: float, n3: float, n4: float) -> Sequence[float]:
    """Estimate the discounts from the number of n-grams with counts of exactly 1, 2, 3 and 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _summarize_counts(sums: np.ndarray) -> list[float]:
    counts = np.rint(sums[:, _COUNT])
    return [
        sums[:, _SEEN].sum(),
        counts.sum(),
        (counts > 0).sum(),
        *((counts == k).sum() for k in (1, 2, 3, 4)),
    ]


def _hash_ngrams(
    texts: pa.Array, max_order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each position, one array per order, and a mask of non-BOS positions.

    The texts are concatenated, each as a BOS marker followed by its words and an EOS token.
    """
    hashes, word_counts = word_hashes(pc.ascii_lower(texts))
    end_offsets = np.cumsum(word_counts)
    tokens = np.insert(
        hashes, np.concatenate([end_offsets - word_counts, end_offsets]), _END
    )
    bos_positions = end_offsets - word_counts + 2 * np.arange(len(texts))
    tokens[bos_positions] = _BEGIN

    ngrams = [tokens]
    while len(ngrams) < max_order:
        context = np.roll(ngrams[-1], 1)
        ngrams.append((context ^ context >> 31) * GOLDEN_RATIO + tokens)
        ngrams[-1][bos_positions] = _BEGIN
    return ngrams, tokens != _BEGIN


def _count_ngrams(
    docs: DataFrame,
    text_col: str,
    length: int,
    higher_order: NgramOrder | None,
    sharding: Sharding,
) -> DataFrame:
    """Compute partial sums for the n-grams of one length. Every order but the highest depends on `higher_order`."""

    def count_chunk(texts: pa.Array, look_ups: Sequence[LookUp]) -> pa.RecordBatch:
        return partial_sums(
            _compute_count_terms(texts, look_ups, length, higher_order), sharding
        )

    lookups = Lookups(
        [higher_order.table] if higher_order else [],
        lambda texts: _hash_ngrams(texts, length + 1)[0][-1:],
    )
    return lookups.map_chunks(docs, text_col, count_chunk, BLOCK_SCHEMA)


def _compute_count_terms(
    texts: pa.Array,
    look_ups: Sequence[LookUp],
    length: int,
    higher_order: NgramOrder | None,
) -> Terms:
    ngrams, is_token = _hash_ngrams(texts, length + bool(higher_order))
    if higher_order is None:
        return ngrams[-1], [is_token]
    sums = look_ups[0](ngrams[-1])
    weights = is_token / np.maximum(sums[:, _SEEN], 1)
    counts = sums[:, _COUNT]
    # A higher-order n-gram adds to the continuation count of its suffix, which ends at the same position, and to the
    # context totals of its prefix, which ends one position earlier.
    return ngrams[-2], [
        is_token,
        np.roll(weights * counts, -1),
        np.roll(weights * higher_order.discount(counts), -1),
        weights,
    ]


def _score(
    texts: pa.Array, look_ups: Sequence[LookUp], model: KneserNeyModel
) -> pa.StructArray:
    ngrams, is_token = _hash_ngrams(texts, len(model.orders))
    probability = np.full(len(is_token), 1 / (model.vocabulary + 1))
    extensions = model.extensions
    discount_mass = model.discounted
    for order, look_up, keys in zip(model.orders, look_ups, ngrams):
        sums = look_up(keys)
        mass = (
            sums[:, _COUNT]
            - order.discount(sums[:, _COUNT])
            + discount_mass * probability
        )
        # Back off to the lower-order probability for contexts not seen in training.
        np.divide(mass, extensions, out=probability, where=extensions > 0)
        if order is model.orders[0]:
            raw_counts = sums[:, _SEEN].copy()
        if order is not model.orders[-1]:
            extensions = np.roll(sums[:, _EXTENSIONS], 1)
            discount_mass = np.roll(sums[:, _DISCOUNTED], 1)

    unigram_probability = (raw_counts + 1) / (model.tokens + model.vocabulary + 1)
    per_token = (
        np.ones(len(raw_counts), np.int64),
        (raw_counts > 0).astype(np.int64),
        np.log10(unigram_probability),
        np.log10(probability),
    )
    bos_positions = np.flatnonzero(~is_token)
    return pa.StructArray.from_arrays(
        [np.add.reduceat(term * is_token, bos_positions) for term in per_token],
        list(_SCORE_TYPES),
    )
