"""Test quality metrics against a reference implementation, and filtering policies against labelled documents."""

from collections import Counter

import pytest

from featureline.llm.quality import (
    CURRENT_POLICY,
    POLICIES,
    RULES,
    Policy,
    apply_policy,
    keep_quality,
    quality_ledger,
    rule_ablations,
    rule_mask,
)
from featureline.llm.queries import quality_ablations, quality_verdicts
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
from tests.support import assert_same_rows, make_df

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_text(0, 120)
LINES = [generate_text(seed, 12) for seed in range(10)]
# Synthetic texts, keyed by the quality rule each is designed to violate.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": " ".join(word * 4 for word in words(CLEAN_TEXT)),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letter_words": CLEAN_TEXT + "".join(f" {n}" for n in range(1000, 1040)),
    "mostly_bullets": "\n".join(f"• {line}" for line in LINES),
    "many_ellipses": "...\n".join(LINES),
    "mostly_repeated_lines": CLEAN_TEXT + "\nmenu" * 10,
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " spam "),
    "broken_encoding": CLEAN_TEXT.replace("a", "�"),
}


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("partitions", [1, 30])
def test_metrics_match_reference_for_edge_case_and_long_texts(spark, partitions):
    rows = with_edge_case_rows(
        [*EDGE_CASE_TEXTS, *LONG_TEXTS, "a b", "c a", "b c", "a b c", "a b c"]
    )
    ledger = quality_ledger(
        with_conflicting_columns(documents(spark, rows)).repartition(partitions)
    )
    assert_same_rows(
        ledger.select(*BASE_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    texts = [CLEAN_TEXT, generate_text(0, 50), None, *LOW_QUALITY_TEXTS.values()]
    results = (
        apply_policy(quality_ledger(documents(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.reasons) for row in results[:3]] == [
        (True, ""),
        (True, ""),
        (False, "too_few_words"),
    ]
    assert all(
        not row.kept and rule in row.reasons.split(",")
        for rule, row in zip(LOW_QUALITY_TEXTS, results[3:])
    )


def test_policy_versions_keep_different_documents(spark):
    text_with_footer = "\n".join(
        [CLEAN_TEXT, "see also", generate_text(1, 60), "see also", "see also"]
    )
    ledger = quality_ledger(
        documents(spark, enumerate([CLEAN_TEXT, text_with_footer, CLEAN_TEXT.upper()]))
    )
    kept_ids = {
        v: sorted(r.doc_id for r in apply_policy(ledger, p).filter("kept").collect())
        for v, p in POLICIES.items()
    }
    assert kept_ids == {1: [0, 1, 2], 2: [0], 3: [0, 1]}


def test_filter_preserves_schema_and_passing_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "")],
        )
    )
    filtered = keep_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(
        filtered.select("doc_id", "text"),
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT)],
    )


def test_ablations_match_hand_computed_values(spark):
    ledger = make_df(
        spark,
        "failure_bits bigint, n_words bigint",
        [(0, 1), (1, 10), (1, 20), (3, 5), (4, 7), (5, 9)],
    )
    rows = rule_ablations(ledger, POLICIES[1]).collect()
    assert [tuple(row) for row in rows[:4]] == [
        ("too_few_words", True, 4, 3, 39, 1, 7),
        ("repeated_phrases", True, 1, 0, 0, 3, 3),
        ("too_many_words", False, 2, 1, 7, 4, 5),
        ("odd_word_length", False, 0, 0, 0, 0, 0),
    ]


def test_empty_table(spark):
    ledger = quality_ledger(documents(spark, []))
    assert apply_policy(ledger).collect() == []
    assert [row.failed_docs for row in rule_ablations(ledger).collect()] == [0] * len(
        RULES
    )


def test_rejects_unknown_rules():
    with pytest.raises(ValueError, match="typo"):
        rule_mask("typo")


def test_job_on_sample_tables(spark, medium_dir, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    verdicts = quality_verdicts(spark, medium_dir, ledger_dir)
    metrics = [
        (row["doc_id"], *reference_metrics(row["text"]))
        for row in sample_rows(medium_dir)
    ]
    assert_same_rows(
        verdicts.select(*BASE_COLUMNS, "base_failed"),
        [(*m, m[1] < 50 or 2 * m[5] > m[1]) for m in metrics],
    )

    is_high_quality = {
        row["doc_id"]: row["quality"] == 1 for row in sample_rows(medium_dir, "labels")
    }
    labelled_rows = [row for row in verdicts.collect() if row.doc_id in is_high_quality]
    assert all(
        row.kept == (is_high_quality[row.doc_id] and not row.base_failed)
        for row in labelled_rows
    )

    lenient_policy = Policy(
        0, [rule for rule in CURRENT_POLICY.rules if rule != "many_symbols"]
    )
    n_recovered = (
        apply_policy(verdicts, lenient_policy).filter("kept").count()
        - verdicts.filter("kept").count()
    )
    assert (
        quality_ablations(spark, ledger_dir)
        .filter("rule = 'many_symbols'")
        .first()
        .decided_docs
        == n_recovered
        > 0
    )
