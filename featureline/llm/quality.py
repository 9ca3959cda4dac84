"""Rule-based quality filtering that computes metrics and evaluates every rule once per document.

The ledger stores each document's metrics and one failure bit per rule. A policy is a bitmask of the enforced rules,
so applying a new policy version or running a rule ablation needs only bitwise operations on the ledger and never
rescans the texts. Thresholds follow Rae et al., 2021, for the rules defined in that paper.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.llm.tasks import Parts, map_texts, to_numpy

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_top_word",
    "n_broken_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "mostly_repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "broken_encoding": "100 * n_broken_words > 5 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return rule_mask(*self.rules)


POLICIES = {
    1: Policy(1, ["too_few_words", "repeated_phrases"]),
    2: Policy(2, list(RULES)),
    # Do not reject documents just for being long, or short pages just for repeating a footer.
    3: Policy(
        3,
        [
            rule
            for rule in RULES
            if rule not in ("too_many_words", "many_repeated_lines")
        ],
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[3]


def rule_mask(*rules: str) -> int:
    """Return the failure bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"no such quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


def quality_ledger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ID, `MEASUREMENTS` and `failure_bits`, computed without a shuffle.

    Null or empty texts score 0 on every metric and fail only `too_few_words`. Values exactly at a threshold
    pass. Null IDs and duplicate rows are preserved. Texts are never truncated, other columns are not read,
    and empty input produces empty output.
    """
    return _evaluate_rules(docs, F.col(id_col), text_col).withColumnRenamed(
        "carried", id_col
    )


def fails_policy(policy: Policy) -> Column:
    """Return a predicate that is true for ledger rows rejected by the policy."""
    return F.col("failure_bits").bitwiseAND(policy.mask) != 0


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag, the applied `policy_version` and the comma-separated rejection `reasons`."""
    reasons = [
        F.when(F.col("failure_bits").bitwiseAND(rule_mask(rule)) != 0, rule)
        for rule in policy.rules
    ]
    result_cols = {
        "kept": ~fails_policy(policy),
        "policy_version": F.lit(policy.version),
        "reasons": F.concat_ws(",", *reasons),
    }
    return ledger.withColumns(result_cols)


def keep_quality(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns regardless of name.

    Rules are evaluated inline, so no join is needed. Edge cases are handled as in `quality_ledger`.
    """
    return (
        _evaluate_rules(docs, F.struct("*"), text_col)
        .filter(~fails_policy(policy))
        .select("carried.*")
    )


def rule_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute each rule's marginal impact on a policy from a single aggregation by failure bitmask.

    `failed_docs` counts documents that fail the rule. `decided_docs` and `decided_words` cover those that fail no
    other policy rule: removing the rule would restore them, and adding it would drop them. `implied_bits` marks the
    rules failed by all of the rule's failing documents, and `overlapping_bits` those failed by at least one.
    Returns one row per rule, even for an empty ledger.
    """
    bits = F.col("failure_bits")
    pattern_counts = ledger.groupBy(bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def summarize_rule(rule: str) -> Column:
        fails_rule = bits.bitwiseAND(rule_mask(rule)) != 0
        is_sole_failure = fails_rule & (
            bits.bitwiseAND(policy.mask & ~rule_mask(rule)) == 0
        )
        aggregates = {
            "failed_docs": F.sum(F.when(fails_rule, F.col("docs"))),
            "decided_docs": F.sum(F.when(is_sole_failure, F.col("docs"))),
            "decided_words": F.sum(F.when(is_sole_failure, F.col("words"))),
            "implied_bits": F.bit_and(F.when(fails_rule, bits)),
            "overlapping_bits": F.bit_or(F.when(fails_rule, bits)),
        }
        agg_cols = [
            F.coalesce(expr, F.lit(0)).alias(name) for name, expr in aggregates.items()
        ]
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("in_policy"),
            *agg_cols,
        )

    return pattern_counts.agg(
        F.array(*map(summarize_rule, RULES)).alias("rules")
    ).select(F.inline("rules"))


def _evaluate_rules(docs: DataFrame, passthrough: Column, text_col: str) -> DataFrame:
    metrics = map_texts(
        text_col,
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in MEASUREMENTS),
    )
    bits = [
        F.shiftleft(F.expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return (
        docs.select(passthrough.alias("carried"), metrics.alias("measured"))
        .select("carried", "measured.*")
        .withColumn("failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits))
    )


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    words = Parts.words(texts)
    lines = Parts.lines(texts)
    # IDs include the document index, so words never match across documents and cross-document trigrams are unique.
    word_ids = _factorize_pairs(words.owners, words.codes)
    line_ids = _factorize_pairs(lines.owners, lines.codes)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-1], word_ids[1:])[:-1], word_ids[2:]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.owners, np.bincount(word_ids)[word_ids])
    is_duplicate_line = np.ones(len(line_ids), bool)
    is_duplicate_line[np.unique(line_ids, return_index=True)[1]] = False

    metrics = {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length),
        "n_symbols": words.total(pc.count_substring_regex, "[#*$%&|<>]"),
        "n_dup_lines": lines.count(is_duplicate_line),
        "n_repeat_words": words.count(is_repeated),
        "n_lines": lines.count(),
        "n_letter_words": words.total(pc.match_substring_regex, r"\pL"),
        "n_upper_words": words.total(pc.utf8_is_upper),
        "n_top_word": top_word_counts,
        "n_broken_words": words.total(pc.match_substring, "�"),
        "n_bullet_lines": lines.total(pc.match_substring_regex, r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": lines.total(pc.match_substring_regex, r"(\.\.\.|…)\s*$"),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], MEASUREMENTS
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct `(first, second)` pair."""
    return to_numpy(
        pa.array(first.astype(np.int64) << 32 | second).dictionary_encode().indices
    )
