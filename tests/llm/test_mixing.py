"""Tests for temperature-based source mixing: exponent selection, token quotas and sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featureline.llm.mixing import DETAIL_COLUMNS, choose_temperature, mix_sources
from featureline.llm.queries import source_mixture
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, make_df

SIZES = [9000, 500, 400, 100]
MAX_LENGTH = 40


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = ["hot"] * 2400 + ["warm"] * 400 + [None] * 200
    return documents(
        spark,
        [
            (n, "word " * rng.randrange(MAX_LENGTH), source)
            for n, source in enumerate(sources)
        ],
    )


def weights(spark, **targets):
    temperature = choose_temperature(
        make_df(spark, "tokens bigint", [(size,) for size in SIZES]), **targets
    )
    return [
        (size / sum(SIZES)) ** temperature.exponent / temperature.normalizer
        for size in SIZES
    ]


def test_exponent_meets_target_entropy(spark):
    actual = weights(spark, target_entropy=0.8, max_epochs=100)
    assert sum(actual) == pytest.approx(1)
    assert -sum(weight * math.log(weight) for weight in actual) == pytest.approx(
        0.8 * math.log(4)
    )


def test_max_epochs_constrains_exponent(spark):
    assert weights(spark, target_entropy=1, max_epochs=3)[-1] * sum(
        SIZES
    ) == pytest.approx(3 * SIZES[-1])


def test_weights_stay_between_proportional_and_uniform(spark):
    assert weights(spark, target_entropy=0.1, max_epochs=100) == pytest.approx(
        [0.9, 0.05, 0.04, 0.01]
    )
    assert weights(spark, target_entropy=1, max_epochs=100) == pytest.approx([0.25] * 4)


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="budget"):
        weights(spark, max_epochs=2, budget=20_001)


def test_sampling_meets_quotas_and_interleaves_sources_evenly(skewed):
    sampled = mix_sources(skewed, 0.95, 4, budget=50_000).collect()
    for source, size in {"hot": 2400, "warm": 400, None: 200}.items():
        rows = [row for row in sampled if row.source == source]
        assert (
            abs(sum(row.n_tokens for row in rows) - rows[0].weight * 50_000)
            <= MAX_LENGTH / 2 + 1
        )
        assert (
            abs(
                sum(row.n_tokens for row in rows if row.position < 0.25)
                - rows[0].quota / 4
            )
            <= MAX_LENGTH
        )
        per_epoch = Counter(row.epoch for row in rows)
        assert all(per_epoch[epoch] == size for epoch in range(max(per_epoch)))
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    assert (
        max(row.epoch for row in sampled) >= 2
        and sum(row.source == "hot" for row in sampled) < 1500
    )


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    sampled = mix_sources(skewed)
    assert_same_rows(mix_sources(skewed.repartition(7)), sampled)
    assert (
        not mix_sources(skewed, seed=1)
        .select("doc_id")
        .exceptAll(sampled.select("doc_id"))
        .isEmpty()
    )


def test_proportional_mixture_keeps_each_edge_case_row_once(spark):
    rows = [
        (*row, [None, "", "a"][n % 3])
        for n, row in enumerate(with_edge_case_rows(EDGE_CASE_TEXTS + LONG_TEXTS))
    ]
    sampled = mix_sources(
        with_conflicting_columns(documents(spark, rows * 2)), target_entropy=0
    )
    expected = [(*row, len(words(row[1])) + 1, 0) for row in rows * 2]
    assert_same_rows(
        sampled.select("doc_id", "text", "source", "n_tokens", "epoch"), expected
    )


def test_custom_token_counts_are_clamped_to_at_least_one(spark):
    sampled = mix_sources(
        documents(spark, [(None, "a"), (0, "b"), (5, "c")]), tokens=F.col("doc_id")
    )
    assert_same_rows(sampled.select("text", "n_tokens"), [("a", 1), ("b", 1), ("c", 5)])


def test_empty_table(spark):
    sampled = mix_sources(documents(spark, []))
    assert sampled.collect() == [] and tuple(sampled.columns[3:]) == DETAIL_COLUMNS


def test_job_on_sample_tables(spark, medium_dir):
    sampled = source_mixture(spark, medium_dir)
    sources = (
        sampled.groupBy("source", "weight", "quota")
        .agg(F.sum("n_tokens").alias("tokens"))
        .collect()
    )
    max_doc_tokens = sampled.agg(F.max("n_tokens")).first()[0]
    assert sum(source.weight for source in sources) == pytest.approx(1)
    assert all(
        abs(source.tokens - source.quota) <= max_doc_tokens for source in sources
    )
