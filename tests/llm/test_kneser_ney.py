"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import shutil
import zlib
from collections import Counter

import pytest

from featureline.llm import hash_tables, kneser_ney, lookups
from featureline.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    score_texts,
    train_kneser_ney,
)
from featureline.llm.lookups import MAX_MAPPED_SETTING
from featureline.llm.queries import language_model_scores
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, settings

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "unigram_score", "score"]


class ReferenceModel:
    def __init__(self, texts, order=3):
        self.order = order
        self.counts = {
            order: Counter(gram for text in texts for gram in self.ngrams(text))
        }
        self.seen = Counter(gram[-1] for gram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.discounts = {
            n: (0, *self.estimate(Counter(counts.values())))
            for n, counts in self.counts.items()
        }
        self.totals, self.freed = Counter(), Counter()
        for n, counts in self.counts.items():
            for gram, count in counts.items():
                self.totals[gram[:-1]] += count
                self.freed[gram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text):
        tokens = [" <s>"] * (self.order - 1) + words(text, lower=True) + [" </s>"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.seen) + 1)
        backoff = self.probability(gram[1:])
        count = self.counts[len(gram)][gram]
        history = gram[:-1]
        if not self.totals[history]:
            return backoff
        return (
            count
            - self.discounts[len(gram)][min(count, 3)]
            + self.freed[history] * backoff
        ) / self.totals[history]

    def scores(self, text):
        grams = self.ngrams(text)
        denominator = self.seen.total() + len(self.seen) + 1
        counts = [self.seen[gram[-1]] for gram in grams]
        unigram = math.fsum(math.log10((count + 1) / denominator) for count in counts)
        return (
            len(grams),
            sum(map(bool, counts)),
            unigram,
            math.fsum(math.log10(self.probability(g)) for g in grams),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_for_edge_case_training_and_unseen_texts(spark, order):
    train_rows = with_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 80, 600) for seed in range(60)),
            *LONG_TEXTS[: 2 * (order == 3)],
        ]
    )
    rows = [*train_rows, (900, generate_text(99, 200, 900)), (901, "never seen before")]
    model = train_kneser_ney(
        with_conflicting_columns(documents(spark, train_rows)).repartition(3),
        order=order,
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    scored = score_texts(with_conflicting_columns(documents(spark, rows)), model)
    assert_same_rows(
        scored.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
        1e-7,
    )


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceModel([generate_text(seed, 80, 300) for seed in range(60)])
    for history in [
        (" <s>", " <s>"),
        ("wob", "wob"),
        ("unknown", "woc"),
        ("unknown", "unknown"),
    ]:
        assert sum(
            reference.probability((*history, word))
            for word in [*reference.seen, "unknown"]
        ) == pytest.approx(1)


def test_relocated_model_gives_same_scores_without_memory_mapping(spark, tmp_path):
    docs = documents(spark, [(seed, generate_text(seed, 50)) for seed in range(20)])
    expected = score_texts(
        docs, train_kneser_ney(docs, str(tmp_path / "first model"), order=2)
    ).collect()
    shutil.move(tmp_path / "first model", tmp_path / "moved")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    assert_same_rows(
        score_texts(docs, KneserNeyModel.load(spark, "viewfs://models/all/moved")),
        expected,
    )
    with settings(spark, {MAX_MAPPED_SETTING: "100"}):
        assert_same_rows(
            score_texts(docs, KneserNeyModel.load(spark, str(tmp_path / "moved"))),
            expected,
        )


def test_tables_over_mmap_limit_are_trained_and_read_by_shard(spark, monkeypatch):
    monkeypatch.setattr(lookups, "_SHUFFLED_CHUNK_BYTES", 50_000)
    train_rows = with_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 80, 600) for seed in range(60)),
            *LONG_TEXTS,
            *["a copy"] * 40,
        ]
    )
    rows = [*train_rows, (900, generate_text(99, 200, 900)), (901, "never seen before")]
    docs = with_conflicting_columns(documents(spark, rows))
    reference = ReferenceModel([text for _, text in train_rows])
    with settings(spark, {MAX_MAPPED_SETTING: "0"}):
        model = train_kneser_ney(with_conflicting_columns(documents(spark, train_rows)))
        scored = score_texts(docs, model)
    assert_same_rows(
        scored.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
        1e-7,
    )
    assert scored.dtypes == score_texts(docs, model).dtypes


def test_sharded_lookup_handles_empty_shards_and_empty_input(spark):
    model = train_kneser_ney(documents(spark, [(1, "a")]), order=2)
    text = generate_text(0, 50)
    with settings(spark, {MAX_MAPPED_SETTING: "0"}):
        scored = score_texts(documents(spark, [(1, text)]), model)
        assert_same_rows(
            scored.select(*SCORE_COLUMNS),
            [(1, *ReferenceModel(["a"], 2).scores(text))],
            1e-7,
        )
        assert score_texts(documents(spark, []), model).collect() == []


def test_scores_match_reference_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_SHARD", 2000)
    monkeypatch.setattr(hash_tables, "_MAX_BLOCKS_PER_CHUNK", 5)
    rows = [(seed, generate_text(seed, 80, 600)) for seed in range(60)]
    docs = documents(spark, rows).repartition(7)
    reference = ReferenceModel([text for _, text in rows], 2)
    model = train_kneser_ney(docs, order=2)
    assert hash_tables.Sharding.into(len(model.orders[0].table.files)).run > 1
    scored = score_texts(docs, model)
    assert_same_rows(
        scored.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
        1e-7,
    )


def test_empty_table(spark):
    model = train_kneser_ney(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), model).select(*SCORE_COLUMNS),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_job_on_sample_tables(spark, small_dir):
    rows = [
        (r["doc_id"], zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2, r["text"])
        for r in sample_rows(small_dir)
    ]
    reference = ReferenceModel([text for _, held_out, text in rows if not held_out])
    expected = [
        (doc_id, held_out, reference.seen.total(), *reference.scores(text))
        for doc_id, held_out, text in rows
    ]
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    assert_same_rows(
        language_model_scores(spark, small_dir).select(*columns), expected, 1e-7
    )
