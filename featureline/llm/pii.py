"""PII detection and masking with strict regex patterns and a semi-Markov CRF for entities that regexes miss.

The patterns match email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
numbers. The model scores every segment of every line and jointly predicts boundaries and entity types. It adds
names, postal addresses, birth dates, account numbers, national IDs, and mistyped, local or spelled-out variants of
the four patterns. Detection requires no shuffle, and training tasks exchange only weights.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.expressions import sanitize_text
from featureline.llm.pii_segments import Tokens
from featureline.llm.semi_crf import Segments, SemiCrf
from featureline.llm.tasks import map_texts, ship_package, to_numpy
from featureline.scratch import materialize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
MAX_TRAINING_ROWS = 20_000

Span = tuple[str, int, int]

_TRAINING_PARTS, _WEIGHT_SLICES = 6, 64
_MAX_VOCABULARY, _MIN_WORD_COUNT = 2000, 5


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# Regex and match validator for each entity type. If a leading run fails to match, so do all of its suffixes.
# (*SKIP) avoids retrying them, which keeps the search linear when the text is one long run.
_PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


@dataclass(frozen=True)
class SpanModel:
    """A CRF with its entity types and vocabulary. Model size is independent of corpus size."""

    kinds: Sequence[str]
    vocabulary: frozenset[str]
    crf: SemiCrf

    def spans(self, text: str) -> Iterator[Span]:
        tokens = Tokens(text, self.vocabulary)
        for start, end, kind in self.crf.best_labelling(tokens.segments()):
            yield self.kinds[kind], int(tokens.firsts[start]), int(tokens.ends[end - 1])


def train_span_model(
    examples: DataFrame, epochs: int = 3, max_rows: int = MAX_TRAINING_ROWS
) -> SpanModel:
    """Train a span model on up to `max_rows` texts with labeled `spans`, sampled by hash.

    In each epoch, every task trains on its own partition of the examples and the weight updates are averaged
    (McDonald et al., 2010). Null spans are treated as empty, and spans that match no candidate segment are ignored.
    Raises ValueError if none of the sampled examples has a span.
    """
    ship_package(examples.sparkSession)
    spans = F.coalesce(
        F.filter(
            F.col("spans").cast(SPANS_TYPE), lambda span: span["kind"].isNotNull()
        ),
        F.array(),
    )
    cleaned = examples.select(sanitize_text("text").alias("text"), spans.alias("spans"))
    sample = materialize(
        cleaned.withColumn("turn", F.xxhash64("text", "spans"))
        .orderBy("turn")
        .limit(max_rows)
    )
    kinds = (
        sample.select(F.explode("spans.kind").alias("kind"))
        .agg(F.sort_array(F.collect_set("kind")))
        .first()[0]
    )
    if not kinds:
        raise ValueError("training needs examples with spans")
    word = F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\b\p{L}{2,}\b"), 0)
    ).alias("word")
    word_counts = (
        sample.select(word)
        .groupBy("word")
        .count()
        .filter(F.col("count") >= _MIN_WORD_COUNT)
    )
    vocabulary = frozenset(
        row.word
        for row in word_counts.orderBy(F.desc("count"), "word").take(_MAX_VOCABULARY)
    )

    model = SpanModel(kinds, vocabulary, SemiCrf.untrained(len(kinds)))
    partitions = sample.withColumn(
        "part", F.pmod("turn", F.lit(_TRAINING_PARTS)).cast("int")
    )
    partitions = partitions.repartitionById(_TRAINING_PARTS, "part").groupBy("part")
    for _ in range(epochs):
        updates = partitions.applyInArrow(
            lambda table: _train_partition(table, model),
            "part int, slice int, changes binary",
        )
        means = sorted(
            updates.groupBy("slice")
            .applyInArrow(_average_weight_updates, "slice int, changes binary")
            .collect()
        )
        deltas = np.frombuffer(
            b"".join(mean.changes for mean in means), np.float32
        ).reshape(-1, len(kinds))
        model = SpanModel(kinds, vocabulary, SemiCrf(model.crf.weights + deltas))
    return model


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add `pattern_spans` (regex matches) and `spans` (regex matches plus model spans that do not overlap them).

    A span has a `kind`, a `start` and an exclusive `end` in code points. Spans are sorted by start, then in
    `PATTERN_KINDS` order; matches of different patterns may overlap. Null or empty texts have no spans, and
    duplicate rows are preserved. Texts are never truncated, existing columns with the same names are overwritten,
    and empty input produces empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, model),
            pa.struct({"pattern_spans": SPANS_ARROW_TYPE, "spans": SPANS_ARROW_TYPE}),
        )

    detected = docs.withColumn(
        "spans",
        map_texts(
            text_col, detect_batch, f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
        ),
    )
    return detected.withColumns(
        {name: F.col("spans")[name] for name in ("pattern_spans", "spans")}
    )


def mask_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add a `masked` column with each PII span replaced by a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """
    masked = map_texts(text_col, partial(_mask, model=model), "string")
    return docs.withColumn("masked", F.when(F.col(text_col).isNotNull(), masked))


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, sorted by start."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _detect_spans(
    texts: pa.Array, model: SpanModel
) -> list[tuple[list[Span], list[Span]]]:
    results = []
    # Every pattern requires a digit or an @, so skip the regexes for other texts. The model runs on all texts.
    for text, may_match in zip(
        to_numpy(texts), to_numpy(pc.match_substring_regex(texts, "[0-9@]"))
    ):
        regex_spans = pattern_spans(text) if may_match else []
        starts, max_ends = [span[1] for span in regex_spans], [
            0,
            *accumulate((span[2] for span in regex_spans), max),
        ]
        model_spans = [
            span
            for span in model.spans(text)
            if max_ends[bisect_left(starts, span[2])] <= span[1]
        ]
        results.append(
            (regex_spans, sorted(regex_spans + model_spans, key=lambda span: span[1]))
        )
    return results


def _mask(texts: pa.Array, model: SpanModel) -> pa.Array:
    masked = []
    for text, (_, spans) in zip(to_numpy(texts), _detect_spans(texts, model)):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        masked.append("".join([*parts, text[cursor:]]))
    return pa.array(masked, pa.string())


def _train_partition(partition: pa.Table, model: SpanModel) -> pa.Table:
    """Train for one pass over a partition and return the weight deltas, one row per weight slice."""

    def iter_labeled_blocks() -> Iterator[tuple[Segments, np.ndarray]]:
        for example in partition.sort_by("turn").to_pylist():
            tokens = Tokens(example["text"], model.vocabulary)
            for block in tokens.segments_by_line():
                starts = tokens.firsts[block.starts]
                ends = tokens.ends[block.ends - 1]
                labels = np.zeros((len(starts), len(model.kinds)))
                for span in example["spans"]:
                    labels[
                        (starts == span["start"]) & (ends == span["end"]),
                        model.kinds.index(span["kind"]),
                    ] = 1
                yield block, labels

    deltas = model.crf.improved(iter_labeled_blocks()).weights - model.crf.weights
    slices = [chunk.tobytes() for chunk in np.array_split(deltas, _WEIGHT_SLICES)]
    slice_ids = np.arange(_WEIGHT_SLICES, dtype=np.int32)
    return pa.table(
        {
            "part": pa.repeat(partition["part"][0], _WEIGHT_SLICES),
            "slice": slice_ids,
            "changes": slices,
        }
    )


def _average_weight_updates(steps: pa.Table) -> pa.Table:
    """Average one slice's weight deltas across partitions, summing in a fixed order for determinism."""
    deltas = [
        np.frombuffer(buffer, np.float32)
        for buffer in steps.sort_by("part")["changes"].to_pylist()
    ]
    return pa.table(
        {
            "slice": steps["slice"][:1],
            "changes": [(sum(deltas) / len(deltas)).tobytes()],
        }
    )
