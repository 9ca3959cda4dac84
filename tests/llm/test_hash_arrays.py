"""Test hashing, deduplication and lookup against reference implementations, including skewed hash distributions."""

import numpy as np
import pyarrow as pa
import pytest

from featureline.llm.hash_arrays import distinct_hashes, find_hashes, word_hashes
from tests.llm.corpus import LONG_TEXTS, EDGE_CASE_TEXTS, words

RANDOM = np.random.default_rng(0).integers(0, 2**64, 200_000, dtype=np.uint64)
NUMBERS = {
    "even": RANDOM,
    "equal in their high bits": RANDOM % 5000,
    "crowded at both ends": (RANDOM % 5000 - 2500) ** 3,
    "one": RANDOM[:1],
    "extremes": np.array([2**64 - 1, 0, 2**63, 0], np.uint64),
}


def test_word_hashes_are_consistent_and_collision_free():
    near_misses = [
        f"{'a' * n} {'a' * n}b b{'a' * n} {'a' * n}\x00 {'a' * n}b{'a' * (70 - n)}"
        for n in range(70)
    ]
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            *LONG_TEXTS,
            *near_misses,
            *EDGE_CASE_TEXTS[::-1],
            "end",
        )
    ]
    hashes, counts = word_hashes(pa.array(["sliced off", *texts])[1:])
    assert counts.tolist() == [len(words(text)) for text in texts]
    tokens = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(tokens, hashes.tolist(), strict=True)))
        == len(set(tokens))
        == len(set(hashes.tolist()))
    )


@pytest.mark.parametrize("texts", [[], [""], [" \n", ""]])
def test_blank_texts_produce_no_hashes(texts):
    hashes, counts = word_hashes(pa.array(texts, pa.string()))
    assert (hashes.tolist(), counts.tolist()) == ([], [0] * len(texts))


@pytest.mark.parametrize("name", NUMBERS)
def test_distinct_hashes_matches_numpy_unique(name):
    for actual, expected in zip(
        distinct_hashes(NUMBERS[name]), np.unique(NUMBERS[name], return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


@pytest.mark.parametrize("name", NUMBERS)
def test_find_hashes_locates_every_stored_value(name):
    stored = np.unique(NUMBERS[name])
    lookup_keys = np.concatenate([stored, stored + 1, stored - 1, RANDOM[:1000]])
    assert np.array_equal(
        stored[find_hashes(stored, lookup_keys)] == lookup_keys,
        np.isin(lookup_keys, stored),
    )
