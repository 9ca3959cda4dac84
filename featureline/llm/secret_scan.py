"""Credential detection and redaction using only DataFrame functions.

A high-recall regex extracts candidates: private key blocks, passwords in URLs, assigned values, values of CLI options
and XML elements with credential names, tokens that follow a credential keyword or have a known issuer prefix, and
long tokens. Most are harmless, so a random forest trained on labelled findings filters out the false positives.
The scan is a single per-row expression and needs no shuffle or join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.arrays import let, prefix_sums, named_struct
from featureline.llm.expressions import flatten_struct, sanitize_text
from featureline.llm.forest import Forest
from featureline.llm.secret_features import (
    ISSUER_PREFIXES,
    SECRET_WORDS,
    extract_finding_features,
)
from featureline.scratch import materialize

PLACEHOLDER = "[SECRET]"
MAX_TRAINING_ROWS = 20_000

_CONTEXT_CHARS = 60
_FINDING_COLUMNS = ("value", "before", "after", "path")
_SECRET_WORD = f"(?i:(?:{SECRET_WORDS})(?:[_-]?key)?)"
_SECRET_NAME = rf"[\w.-]{{0,32}}{_SECRET_WORD}"
# Prefixes that may precede the value in a match: a URL username, an opening tag, or an assignment, CLI option
# or credential keyword with its opening quote.
_URL_USER = r"://[^\s:/@]{0,64}+:"
_ASSIGNMENT = r"[:=]>?+[ \t]{0,8}+"
_TAG = f"<{_SECRET_NAME}>"
_OPTION = f"--(?=[A-Za-z]){_SECRET_NAME} "
_AFTER_WORD = r"""(?:[ \t]++(?i:is[ \t]++)?+|\((?=["']))["'`(\[<{]*+"""
_VALUE_PREFIX = rf"""\A(?:{_URL_USER}|{_TAG}|(?:{_ASSIGNMENT}|{_OPTION})["']?|{_SECRET_WORD}?{_AFTER_WORD})"""
# Skip assigned values that are key blocks, URLs or nested credential assignments, so the candidates inside them
# match separately. Otherwise they would be scored as part of one long, harmless-looking value.
_NO_WRAPPER = rf"(?!-----BEGIN |[\w+.:-]{{1,32}}://|{_SECRET_NAME}[:=])"
_NO_ASSIGNMENT = (
    rf"""(?!{_OPTION}|(?<=<){_SECRET_NAME}>|[:=]|[A-Za-z_.-]++["']?(?::|=++\S))"""
)
# Outside a URL query string, an unquoted credential may contain any punctuation that does not end it or start another.
_AFTER_SECRET_NAME = (
    rf"""(?=[:=])(?<={_SECRET_WORD}["']?[ \t]{{0,8}})(?<![?&][\w.-]{{1,64}})"""
)
_UNQUOTED = (
    rf"""(?:[^\s"'`,;&]|(?:[,;&](?=[^\s"'`])|["'`](?=\w))(?!{_SECRET_NAME}[:=]))"""
)
_IN_SENTENCE = r"""(?:[^\s"'`.,;)\]>}]|[.,;)\]>}]++(?=[^\s"'`]))"""
_TOKEN_END = r"(?:\.[\w-]{8,}+){0,2}(?:={1,2}+(?![\w\"']))?"
_KEY_LABEL = "[A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = r"(?:(?:\s|\\[rn]){1,32}+(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]{0,200}+){0,8}+"
# Quantifiers are bounded, or possessive over single characters, so matching takes linear time and little stack.
_CANDIDATE = "|".join(
    [
        rf"-----BEGIN {_KEY_LABEL}{_KEY_HEADERS}[A-Za-z0-9+/=\\\s]++(?:-----END {_KEY_LABEL})?",
        rf"{_URL_USER}[^\s/@]{{3,}}+(?=@)",
        rf"""{_ASSIGNMENT}["']{_NO_WRAPPER}[^\s"']{{6,}}+(?=["'])""",
        rf"""{_AFTER_SECRET_NAME}{_ASSIGNMENT}(?!//|["'`]){_NO_WRAPPER}{_UNQUOTED}{{6,}}+""",
        rf"""{_ASSIGNMENT}(?!//){_NO_WRAPPER}[^\s"'`,;&]{{6,}}+""",
        rf"""{_OPTION}["']?+(?!-){_NO_WRAPPER}[^\s"'`,;&]{{6,}}+""",
        rf"{_TAG}[^\s<]{{6,}}+(?=</)",
        rf"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{{16,}}+{_TOKEN_END}",
        rf"(?<!\w)(?:{ISSUER_PREFIXES})[\w+/-]++(?:(?==)|{_TOKEN_END})",
        # The credential keyword may be the end of the previous match, as in "Authorization: Bearer".
        rf"(?:{_SECRET_WORD}|\G(?<={_SECRET_WORD})){_AFTER_WORD}{_NO_WRAPPER}{_NO_ASSIGNMENT}{_IN_SENTENCE}++",
    ]
)


def extract_candidate_findings(
    docs: DataFrame, text_col: str = "text", path_col: str | None = "source"
) -> DataFrame:
    """Explode `docs` to one row per candidate, adding its `value`, `before` and `after` context, and `path`.

    Once labelled, these rows are the training data for `train_secret_forest`. Texts without candidates yield no rows.
    """
    candidates = _with_candidate_segments(
        sanitize_text(text_col), lambda segments, _: segments
    )
    rows = docs.select(
        F.struct("*").alias("row"), _path(path_col).alias("path"), F.inline(candidates)
    )
    return flatten_struct(rows, "row", *_FINDING_COLUMNS)


def train_secret_forest(
    findings: DataFrame,
    n_trees: int = 31,
    max_depth: int = 10,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> Forest:
    """Train a random forest on findings with `value`, `before`, `after`, `path` and a boolean `is_secret` label.

    Uses at most `max_rows` rows, sampled by hash. Null texts are treated as empty, and unlabelled findings are
    dropped. Raises ValueError unless both classes are present.
    """
    text_cols = [sanitize_text(name).alias(name) for name in _FINDING_COLUMNS]
    labelled = findings.select(
        *text_cols, F.col("is_secret").cast("boolean").alias("label")
    ).dropna(subset="label")
    sample = labelled.orderBy(F.xxhash64(*_FINDING_COLUMNS, "label")).limit(max_rows)
    examples = materialize(
        sample.select(
            extract_finding_features(*map(F.col, _FINDING_COLUMNS)).alias("features"),
            "label",
        )
    )
    if examples.agg(F.bool_or("label") & ~F.bool_and("label")).first()[0] is not True:
        raise ValueError("training needs both secrets and false positives")
    return Forest.fit(examples, n_trees, max_depth, seed)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str | None = "source",
) -> DataFrame:
    """Add the columns `n_candidates`, `secrets` and `redacted` (the text with each secret replaced by `PLACEHOLDER`).

    Each secret has `start` and exclusive `end` offsets in code points, and a `score` of at least `threshold`: the
    fraction of trees that voted for it. Null or empty texts have no candidates and are unchanged. Null paths are
    treated as empty, and duplicate rows are preserved. Texts are never truncated, existing columns with the output
    names are overwritten, and empty input gives empty output.
    """
    return flatten_struct(
        _scan_and_redact(docs, forest, threshold, text_col, path_col),
        "row",
        "n_candidates",
        "secrets",
        "redacted",
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str | None = "source",
) -> DataFrame:
    """Replace `text_col` with the `redacted` text from `scan_secrets`, preserving all rows and other columns."""
    scanned = _scan_and_redact(docs, forest, threshold, text_col, path_col)
    return scanned.select(
        F.col("row").withField(text_col, F.col("redacted")).alias("row")
    ).select("row.*")


def _scan_and_redact(
    docs: DataFrame,
    forest: Forest,
    threshold: float,
    text_col: str,
    path_col: str | None,
) -> DataFrame:
    path = F.col("path")

    def score_segment(segment: Column) -> Column:
        score = forest.vote(
            extract_finding_features(
                segment["value"], segment["before"], segment["after"], path
            )
        )
        return named_struct(kept=segment["kept"], value=segment["value"], score=score)

    def build_result(scored: Column, tail: Column) -> Column:
        def to_span(segment: Column, end: Column) -> Column:
            return named_struct(
                start=end - F.length(segment["value"]), end=end, score=segment["score"]
            )

        def redact(segment: Column) -> Column:
            return F.concat(
                segment["kept"],
                F.when(segment["score"] >= threshold, PLACEHOLDER).otherwise(
                    segment["value"]
                ),
            )

        ends = prefix_sums(
            F.transform(
                scored,
                lambda segment: F.length(segment["kept"]) + F.length(segment["value"]),
            )
        )
        return named_struct(
            n_candidates=F.size(scored),
            secrets=F.filter(
                F.zip_with(scored, ends, to_span),
                lambda span: span["score"] >= threshold,
            ),
            redacted=F.concat(F.array_join(F.transform(scored, redact), ""), tail),
        )

    def scan(segments: Column, tail: Column) -> Column:
        return let(
            F.transform(segments, score_segment),
            lambda scored: build_result(scored, tail),
        )

    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        _path(path_col).alias("path"),
    )
    scanned = rows.select(
        "row",
        "text",
        F.inline_outer(F.array(_with_candidate_segments(sanitize_text("text"), scan))),
    )
    return scanned.withColumn(
        "redacted", F.when(F.col("text").isNotNull(), F.col("redacted"))
    )


def _with_candidate_segments(
    text: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Split `text` into one segment per candidate plus the trailing text, and return `body(segments, tail)`.

    Each segment holds the text since the previous candidate (`kept`), the candidate `value` and its context.
    """

    def apply_to_segments(matches: Column, gaps: Column) -> Column:
        def build_segment(match: Column, index: Column) -> Column:
            prefix = F.regexp_extract(match, _VALUE_PREFIX, 0)
            before = F.concat_ws("", F.get(matches, index - 1), gaps[index], prefix)
            return named_struct(
                kept=F.concat(gaps[index], prefix),
                value=F.substr(match, F.length(prefix) + 1),
                before=F.substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS),
                after=F.substring(gaps[index + 1], 1, _CONTEXT_CHARS),
            )

        return body(F.transform(matches, build_segment), F.element_at(gaps, -1))

    def with_gaps(full_text: Column, matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(full_text, _CANDIDATE)).otherwise(
            F.array(full_text)
        )
        return let(gaps, lambda bound_gaps: apply_to_segments(matches, bound_gaps))

    def with_matches(full_text: Column) -> Column:
        return let(
            F.regexp_extract_all(full_text, F.lit(_CANDIDATE), 0),
            lambda matches: with_gaps(full_text, matches),
        )

    return let(text, with_matches)


def _path(path_col: str | None) -> Column:
    return sanitize_text(F.col(path_col).cast("string")) if path_col else F.lit("")
