"""Tests for Elias-Fano encoding and for token files, using the tokenizers library as the reference."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from featureline.errors import NotFoundError, WriteConflictError
from featureline.llm.elias_fano import EliasFano
from featureline.llm.pieces import resolve_tokenizer_path
from featureline.llm.queries import token_file_index
from featureline.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    list_token_shards,
    write_token_files,
)
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def reference_encoder(name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded[np.arange(len(values))].tolist() == values


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 2000, 100_000)
    lengths[500] = 10**7
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets)
    indices = rng.permutation(len(offsets))
    assert np.array_equal(encoded[indices], offsets[indices])
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(lengths.mean()) + 2.25


def test_elias_fano_rejects_unsorted_input_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2])[[2]]


@pytest.mark.parametrize(
    ("name", "end"),
    [
        (DEFAULT_TOKENIZER, [2]),
        ("byte_bpe_50k.json", [70_000]),
        (DEFAULT_TOKENIZER, []),
    ],
)
def test_edge_case_long_and_random_texts_round_trip_in_order(
    spark, tmp_path, name, end
):
    rng = random.Random(0)
    encode = reference_encoder(name)
    fragments = [*"aZé1.,'s \n\t\u00a0\u0301Σ<|", "  ", "word", "<|endoftext|>"]
    texts = (
        EDGE_CASE_TEXTS
        + LONG_TEXTS
        + ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    )
    rows = [*with_edge_case_rows(texts), (-(2**63), "least"), (2**63 - 1, "greatest")]
    docs_df = with_conflicting_columns(documents(spark, rows)).repartition(5)
    write_token_files(docs_df, str(tmp_path / "token files"), *end or [None], name)

    stored_df = read_token_files(spark, str(tmp_path / "token files"))
    assert_same_rows(
        stored_df.select("doc_id", "ids"),
        [(doc_id, encode(text) + end) for doc_id, text in rows],
    )
    sorted_rows = stored_df.orderBy("doc_id", "start", "n_tokens").drop("ids").collect()
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows),
    ][:-1]


@pytest.mark.parametrize(("prefix", "added"), [("Text:", []), ("", ["more words"])])
def test_tokenizer_with_cross_word_rules_receives_unsplit_text(
    spark, tmp_path, prefix, added
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    path = str(tmp_path / "prefixed.json")
    tokenizer.normalizer = normalizers.Prepend(prefix) if prefix else None
    tokenizer.add_tokens(added)
    tokenizer.save(path)
    write_token_files(
        documents(spark, [(1, "some more words")]), str(tmp_path / "ids"), None, path
    )
    assert read_token_files(
        spark, str(tmp_path / "ids")
    ).first().ids == reference_encoder(path)("some more words")


def test_shards_support_random_access_and_ignore_orphan_files(spark, tmp_path):
    write_token_files(
        documents(spark, [(n, f"text {n}") for n in range(600)]),
        str(tmp_path),
        2,
        shards=1,
    )
    (tmp_path / "00000000-lost-attempt.ids").write_bytes(b"half")
    (shard,) = list_token_shards(spark, str(tmp_path))
    assert shard.ids(577, 578).tolist() == [*reference_encoder()("text 577"), 2]


def test_empty_committed_and_uncommitted_directories(spark, tmp_path):
    with pytest.raises(NotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(WriteConflictError):
        write_token_files(documents(spark, []), str(tmp_path), 2)


def test_token_file_index_matches_reference_on_sample_tables(spark, small_dir):
    encode = reference_encoder()
    expected = []
    offset = 0
    for row in sorted(sample_rows(small_dir), key=lambda row: row["doc_id"]):
        ids = [*encode(row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert_same_rows(token_file_index(spark, small_dir), expected)
