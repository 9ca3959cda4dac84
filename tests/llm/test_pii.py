"""Test PII detection: regexes against reference patterns, the CRF against brute force, and both on held-out text.

All names, addresses and numbers in this file are synthetic.
"""

import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureline.llm.pii import (
    PATTERN_KINDS,
    SPANS_TYPE,
    find_personal_data,
    mask_personal_data,
    pattern_spans,
    train_span_model,
)
from featureline.llm.pii_examples import generate_synthetic_lines
from featureline.llm.pii_segments import MAX_ENTITY_TOKENS, Tokens
from featureline.llm.queries import personal_data_spans
from featureline.llm.semi_crf import Segments, SemiCrf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "größe 🙂 write to jo.doe@mail.example.org, or not": "größe 🙂 write to [EMAIL], or not",
    "reach me: jodoe at example dot com thanks": "reach me: [EMAIL] thanks",
    "Please ask Dr. Imra Voskel about it": "Please ask Dr. [NAME] about it",
    "just call (415) 555-0134 after noon": "just call [PHONE] after noon",
    "they were born on 04/11/1987 and left on 05/12/2001": "they were born on [BIRTH_DATE] and left on 05/12/2001",
    "send it to 742 Larkspur Avenue please": "send it to [ADDRESS] please",
    "the SSN 219-09-9999 is on file": "the SSN [NATIONAL_ID] is on file",
    "mistyped 4111 1111 1111 1112 again": "mistyped [CARD] again",
    "both +1 (555) 555-0100 4068516892505468 at once": "both [PHONE] [CARD] at once",
    "In 2019 version 3.11.4 cost $1,299.00 at 10:30": "In 2019 version 3.11.4 cost $1,299.00 at 10:30",
}
UNANCHORED_MASKING_CASES = {
    "Please ask Imra Voskel about it": "Please ask [NAME] about it",
    "yesterday we visited Tolvar Quennet again": "yesterday we visited [NAME] again",
    "Imra Voskel said so": "[NAME] said so",
    "Sincerely, Jane Doe": "Sincerely, [NAME]",
    "Regards,\nJane Doe": "Regards,\n[NAME]",
    "See page 3.\r\nRegards,\r\n\r\n  Jane Doe\r\n": "See page 3.\r\nRegards,\r\n\r\n  [NAME]\r\n",
    "jo.doe [at] example.com": "[EMAIL]",
    "Nothing here is personal.\nIt is only text.": "Nothing here is personal.\nIt is only text.",
}


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            sum(map(int, str(digit * (1 + pos % 2))))
            for pos, digit in enumerate(reversed(digits))
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    spans = [
        (k, *m.span())
        for k, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
        if is_valid(k, m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_lines(spark))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (é٣0", "1.", "0255.", "256", "4111", "00000", "@b.c", "+49"]
        ),
        max_size=25,
    )
)
def test_pattern_spans_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for end in range(1, 7)
        for start in range(max(end - 3, 0), end)
        if rng.random() < 0.7
    ]
    segments = Segments(*np.array(spans).T, np.arange(len(spans))[:, None])
    crf = SemiCrf.untrained(2)
    crf.weights[: len(spans)], crf.transitions[:] = rng.normal(
        size=(len(spans), 2)
    ), 2 * rng.normal(size=(2, 2))

    def iter_labellings(min_start):
        yield []
        for start, end in spans:
            if start >= min_start:
                yield from (
                    [(start, end, kind), *rest]
                    for kind in (0, 1)
                    for rest in iter_labellings(end)
                )

    def score(labelling):
        transition_score = sum(
            crf.transitions[a[2], b[2]] for a, b in pairwise(labelling) if a[1] == b[0]
        )
        return transition_score + sum(
            crf.weights[spans.index(segment[:2]), segment[2]] for segment in labelling
        )

    expected = np.zeros((len(spans), 2))
    total = sum(np.exp(score(labelling)) for labelling in iter_labellings(0))
    for labelling in iter_labellings(0):
        for start, end, kind in labelling:
            expected[spans.index((start, end)), kind] += (
                np.exp(score(labelling)) / total
            )
    assert crf.best_labelling([segments]) == max(iter_labellings(0), key=score)
    assert crf.marginals(segments)[0] == pytest.approx(expected, abs=1e-4)


def test_masks_pii_in_handwritten_examples(spark, model):
    masked = mask_personal_data(
        documents(spark, [*enumerate(MASKING_CASES), (None, None)]), model
    )
    assert {row.text: row.masked for row in masked.collect()} == {
        **MASKING_CASES,
        None: None,
    }


def test_masks_pii_on_lines_without_an_anchor(spark, model):
    masked = mask_personal_data(
        documents(spark, enumerate(UNANCHORED_MASKING_CASES)), model
    )
    assert {
        row.text: row.masked for row in masked.collect()
    } == UNANCHORED_MASKING_CASES


def test_all_segments_are_scored_independently_of_block_boundaries():
    def score_segments(blocks, score_fn):
        return [
            row
            for block in blocks
            for row in zip(block.starts, block.ends, score_fn(block)[:, 0])
        ]

    tokens = Tokens(
        "- plain words ;\n\n" + "and so on , " * 600 + "\nend", frozenset(["so"])
    )
    crf = SemiCrf.untrained(1)
    crf.weights[:] = np.random.default_rng(0).integers(-99, 99, crf.weights.shape)
    expected = [
        (start, end)
        for line_start, line_end in pairwise([0, 4, 2404, 2405])
        for start in range(line_start, line_end)
        for end in range(start + 1, min(start + MAX_ENTITY_TOKENS, line_end) + 1)
    ]
    actual = score_segments(tokens.segments(), crf.scores)
    assert [row[:2] for row in actual] == expected
    assert actual == score_segments(
        tokens.segments_by_line(),
        lambda block: crf.weights[block.standalone().features].sum(1),
    )


def test_precision_and_recall_on_held_out_lines(spark, model):
    lines = generate_synthetic_lines(spark, 600, seed=1).collect()
    expected = {(n, *span) for n, line in enumerate(lines) for span in line.spans}
    predicted = {
        (n, *span) for n, line in enumerate(lines) for span in model.spans(line.text)
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_edge_case_rows_have_no_spans(spark, model):
    rows = with_edge_case_rows(EDGE_CASE_TEXTS)
    result = find_personal_data(with_conflicting_columns(documents(spark, rows)), model)
    assert_same_rows(
        result.select("doc_id", "pattern_spans", "spans"),
        [(doc_id, [], []) for doc_id, _ in rows],
    )


def test_detects_pii_at_end_of_very_long_texts(spark, model):
    texts = [
        f"{prefix} and jo@example.org"
        for prefix in (
            generate_text(0, 100_000),
            "a" * 10**6,
            "7" * 10**6,
            "1, " * 20_000,
        )
    ]
    for row in find_personal_data(documents(spark, enumerate(texts)), model).collect():
        assert tuple(row.spans[-1]) == ("email", len(row.text) - 14, len(row.text))


def test_empty_table(spark, model):
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_rejects_training_data_without_spans(spark):
    with pytest.raises(ValueError, match="spans"):
        train_span_model(
            make_df(
                spark,
                f"text string, spans {SPANS_TYPE}",
                [(None, None), ("page 3", [])],
            )
        )


def test_job_detects_exactly_the_pii_in_sample_corpus(spark, medium_dir):
    injected_pii_regex = (
        r"\S@mail\d\.example\.com|(?:\d+\.){3}\d+|\b\d{16}\b|\+1 \(\d+\) \d+-\d+"
    )
    texts = {row["doc_id"]: row["text"] for row in sample_rows(medium_dir)}
    rows = personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        end_offsets = [
            str(match.end())
            for match in re.finditer(
                injected_pii_regex, texts[row.doc_id], re.IGNORECASE
            )
        ]
        assert re.findall(r"\d+(?=,|$)", row.spans) == end_offsets
