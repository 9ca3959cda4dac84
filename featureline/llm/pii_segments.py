"""Candidate segment generation for each line, up to a maximum length, and segment-level feature hashing."""

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from featureline.llm.semi_crf import FEATURE_BITS, Segments

MAX_ENTITY_TOKENS = 16

# Tokens other than digits that often appear in or just before PII. They are only one of several features.
_ANCHOR_WORDS = frozenset(
    "@ dot mr mrs ms dr prof herr frau mme sr sra dear name regards signed".split()
)
_GAP_AND_TOKEN = re.compile(r"\s*+(?:[^\W_]+|\S)")
_TOUCHING, _SPACE, _LINE_BREAK = range(3)
_TOKEN_FEATURES_STRUCT = struct.Struct("8I")
_CONTEXT_TOKENS = 3
_STARTS_PER_BLOCK = 1024
_MULTIPLIER = np.uint32(0x9E3779B5)
_BLOCK_TOKENS = _STARTS_PER_BLOCK + MAX_ENTITY_TOKENS + 2 * _CONTEXT_TOKENS
_POWERS = np.cumprod(np.full(_BLOCK_TOKENS, _MULTIPLIER), dtype=np.uint32)
_INVERSE_POWERS = np.cumprod(
    np.full(_BLOCK_TOKENS, pow(int(_MULTIPLIER), -1, 2**32)), dtype=np.uint32
)


class _SpanHash(NamedTuple):
    """Per-token arrays that give a span's hash as `sums[last] * scale[first] + head[first] + tail[last]`."""

    sums: np.ndarray
    scale: np.ndarray
    head: np.ndarray
    tail: np.ndarray


class Tokens:
    """A tokenized text. Each token is an alphanumeric run or any other single non-whitespace character.

    Only words in `vocabulary` get lexical features; out-of-vocabulary tokens are represented by their shape.
    Segments never cross a line break, but their context window can extend into neighboring lines.
    """

    def __init__(self, text: str, vocabulary: frozenset[str]):
        padding = [""] * _CONTEXT_TOKENS
        padded = [*padding, *_GAP_AND_TOKEN.findall("\n" + text.rstrip()), *padding]
        features = (
            np.frombuffer(b"".join(map(_traits, padded)), np.uint32)
            .reshape(len(padded), -1)
            .T
        )
        widths, lengths, gaps = features[:3, _CONTEXT_TOKENS:-_CONTEXT_TOKENS].astype(
            np.int64
        )
        self.ends = np.cumsum(widths) - 1
        self.firsts = self.ends - lengths
        self._line_bounds = np.append(np.flatnonzero(gaps == _LINE_BREAK), len(gaps))
        self._traits = features[2:]
        self._vocabulary = _sorted_hashes(vocabulary)

    def segments(self) -> Iterator[Segments]:
        """Yield blocks of all single-line segments of up to `MAX_ENTITY_TOKENS` tokens."""
        return self._blocks(0, len(self.ends))

    def segments_by_line(self) -> Iterator[Segments]:
        """Yield the same candidates as `segments`, starting a new block for each line."""
        for start, end in pairwise(self._line_bounds.tolist()):
            yield from self._blocks(start, end)

    def _blocks(self, start: int, end: int) -> Iterator[Segments]:
        for block_start in range(start, end, _STARTS_PER_BLOCK):
            yield self._starting_between(
                block_start, min(block_start + _STARTS_PER_BLOCK, end)
            )

    def _starting_between(self, start: int, end: int) -> Segments:
        starts = np.arange(start, end)
        line_ends = self._line_bounds[
            np.searchsorted(self._line_bounds, starts, "right")
        ]
        counts = np.minimum(line_ends - starts, MAX_ENTITY_TOKENS)
        last_indices = np.arange(counts.sum()) + (
            starts - start - np.cumsum(counts) + counts
        ).repeat(counts)
        num_tokens = int(last_indices[-1]) + 1
        features = np.ascontiguousarray(
            self._traits[:, start : start + num_tokens + 2 * _CONTEXT_TOKENS]
        )
        gaps, word_hashes, shapes, classes, digits, anchors = features
        in_vocabulary = (
            self._vocabulary.take(np.searchsorted(self._vocabulary, word_hashes))
            == word_hashes
        )
        words = np.where(in_vocabulary, word_hashes, classes)
        has_space = np.minimum(gaps, _SPACE)

        def shift(values: np.ndarray, offset: int = 0) -> np.ndarray:
            """Return the value `offset` positions away from each token covered by the block's spans."""
            return values[
                _CONTEXT_TOKENS + offset : _CONTEXT_TOKENS + offset + num_tokens
            ]

        def hash_sum(
            feature_id: int, values: np.ndarray, gap_values: np.ndarray | int = 0
        ) -> _SpanHash:
            """Hash the sum of `values` over a span's tokens plus `gap_values` over all but its first token."""
            sums = np.cumsum(values + gap_values, dtype=np.uint32) * _MULTIPLIER
            return _SpanHash(
                zeros, zeros, _combine_hashes(feature_id, values) - sums, sums
            )

        def hash_sequence(feature_id: int, values: np.ndarray) -> _SpanHash:
            """Compute a rolling hash of a span's ordered token values and the spacing between them."""
            heads = _combine_hashes(feature_id, values)
            scale = _INVERSE_POWERS[: len(values)]
            sums = np.cumsum(
                _combine_hashes(feature_id, heads, shift(has_space))
                * _POWERS[: len(values)],
                dtype=np.uint32,
            )
            return _SpanHash(sums, scale, heads - sums * scale, zeros)

        def pack_counts(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Pack two counts into one integer so both can be summed in a single pass."""
            return low + (high.astype(np.uint32) << 18)

        zeros = np.zeros(num_tokens, np.uint32)
        word = shift(words)
        token_class = shift(classes)
        gap = shift(gaps)
        next_gap = shift(gaps, 1)
        is_repeated = (shift(word_hashes) == shift(word_hashes, -1)) | (
            shift(word_hashes) == shift(word_hashes, 1)
        )
        start_features = [
            _combine_hashes(1, shift(shapes)),
            _combine_hashes(2, word, shift(words, 1), next_gap),
            _combine_hashes(3, shift(words, -1), gap),
            _combine_hashes(4, shift(words, -1), token_class, shift(has_space)),
            _combine_hashes(5, shift(words, -2)),
            _combine_hashes(6, shift(words, -2), shift(words, -1), token_class),
            _combine_hashes(7, shift(words, -3)),
            _combine_hashes(
                8,
                shift(anchors, -1) | shift(anchors, -2) | shift(anchors, -3),
                token_class,
            ),
            _combine_hashes(9, token_class, is_repeated),
        ]
        end_features = [
            _combine_hashes(10, shift(shapes)),
            _combine_hashes(11, word),
            _combine_hashes(12, word, shift(words, -1), gap),
            _combine_hashes(13, shift(words, 1), next_gap),
            _combine_hashes(
                14, shift(classes, 1), next_gap, shift(has_space, 2), shift(classes, 2)
            ),
            _combine_hashes(15, token_class, is_repeated),
        ]
        class_sequence = hash_sequence(16, token_class)
        digit_count = hash_sum(17, shift(digits))
        span_features = [
            class_sequence,
            digit_count,
            class_sequence._replace(
                head=class_sequence.head + digit_count.head, tail=digit_count.tail
            ),
            class_sequence._replace(
                head=class_sequence.head + _combine_hashes(18, shift(classes, -1), gap)
            ),
            class_sequence._replace(
                tail=_combine_hashes(19, shift(words, 1), next_gap)
            ),
            hash_sum(20, pack_counts(zeros + 1, shift(anchors))),
            hash_sum(21, pack_counts(shift(digits), token_class == _hash("a"))),
            hash_sum(
                22,
                pack_counts(zeros, token_class == _hash("@")),
                gap_values=shift(has_space),
            ),
            hash_sum(23, pack_counts(word == _hash("at"), word == _hash("dot"))),
            hash_sequence(24, shift(shapes)),
            hash_sequence(25, word),
        ]
        sums, scale, head, tail = np.ascontiguousarray(
            np.array(span_features).transpose(1, 2, 0)
        )
        hashes = sums.take(last_indices, axis=0)
        hashes *= scale[: len(starts)].repeat(counts, axis=0)
        hashes += head[: len(starts)].repeat(counts, axis=0)
        hashes += tail.take(last_indices, axis=0)
        hashes >>= 32 - FEATURE_BITS
        boundary_hashes = tuple(
            np.array(group).T >> (32 - FEATURE_BITS)
            for group in (start_features, end_features)
        )
        return Segments(
            starts.repeat(counts), last_indices + (start + 1), hashes, boundary_hashes
        )


def _combine_hashes(
    feature_id: int, first: np.ndarray, *others: np.ndarray
) -> np.ndarray:
    combined = (first + (feature_id << 24)) * _MULTIPLIER
    for values in others:
        combined = ((combined ^ combined >> 15) + values) * _MULTIPLIER
    return combined


@lru_cache(maxsize=1 << 16)
def _traits(spaced_token: str) -> bytes:
    """Pack a token's raw and stripped lengths, gap type, word, shape and class hashes, digit count and anchor flag."""
    token = spaced_token.lstrip()
    gap = (
        _LINE_BREAK
        if "\n" in spaced_token
        else _SPACE if token != spaced_token else _TOUCHING
    )
    word = token.lower()
    num_digits = 0 if token.isalpha() else sum(map(str.isdecimal, token))
    if not token.isalnum():
        token_class = token
    elif num_digits:
        token_class = (
            "0"
            if num_digits == len(token)
            else "A0" if token[:2].isalpha() and token.isupper() else "a0"
        )
    else:
        token_class = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
    class_hash = _hash(token_class)
    shape_hash = (
        _hash(f"{token_class}:{min(len(token), 33)}") if num_digits else class_hash
    )
    is_anchor = num_digits > 0 or word in _ANCHOR_WORDS
    return _TOKEN_FEATURES_STRUCT.pack(
        len(spaced_token),
        len(token),
        gap,
        _hash(word),
        shape_hash,
        class_hash,
        num_digits,
        is_anchor,
    )


@lru_cache(maxsize=4)
def _sorted_hashes(words: frozenset[str]) -> np.ndarray:
    """Return the sorted word hashes, followed by a sentinel larger than any hash."""
    return np.array([*sorted(map(_hash, words)), 2**32], np.uint64)


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())
