"""Test SentencePiece encoding and decoding against the sentencepiece library and a naive BPE implementation."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from featureline.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    resolve_tokenizer_path,
)
from featureline.llm.prefix_table import PrefixTableEncoder
from featureline.llm.queries import sentencepiece_round_trip
from featureline.llm.tasks import iter_chunks
from featureline.llm.word_memo import CachedWordEncoder
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(DEFAULT_MODEL)))


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 5)),
    st.text("abé", max_size=30),
)
def test_prefix_table_matches_naive_bpe_for_tied_and_unordered_ranks(ranks, text):
    symbols = list(text)
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    ids = {piece: 256 + index for index, piece in enumerate(["a", "b", *ranks])}
    expected = [
        token
        for symbol in symbols
        for token in ([ids[symbol]] if symbol in ids else symbol.encode())
    ]
    assert PrefixTableEncoder(ids, ranks, range(256)).encode(text) == expected


def test_round_trip_matches_library_for_edge_case_long_and_random_texts(spark, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(token) for token in range(len(library))] + [
        " ",
        "  ",
        "\n",
        "\r",
    ] * 3000
    rows = with_edge_case_rows(
        EDGE_CASE_TEXTS
        + LONG_TEXTS
        + ["".join(rng.choices(pieces, k=60)) for _ in range(500)]
    )
    result = decode_pieces(
        encode_pieces(with_conflicting_columns(documents(spark, rows)))
    )
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *[3 + byte for byte in "▁é🙂".encode()],
    ]
    id_lists = [rng.choices(edge_case_ids, k=rng.randint(0, 6)) for _ in range(500)]
    decoded = decode_pieces(
        make_df(spark, "ids array<int>", [(ids,) for ids in id_lists])
    )
    assert_same_rows(decoded, [(ids, library.decode(ids)) for ids in id_lists])


def test_null_and_out_of_range_ids_decode_as_unknown(spark, library):
    ids_df = make_df(
        spark,
        "ids array<bigint>",
        [(None,), ([None],), ([-1],), ([32000],), ([2**40],)],
    )
    assert_same_rows(
        decode_pieces(ids_df).select("decoded"), [("",)] + [(library.decode([0]),)] * 4
    )


def test_invalid_utf8_bytes_are_replaced(spark, library):
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert encode_pieces(invalid_df).select("ids").first().ids == library.encode("a�b")


def test_empty_table(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []


def test_cache_eviction_does_not_change_results():
    encoder = CachedWordEncoder(
        lambda words: [list(word.encode()) for word in words],
        lambda _, next_byte: next_byte == 32,
        capacity=400,
    )
    for i in range(50):
        texts = [f"common word{i} other{i % 7}", ""]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_chunks_are_bounded_without_splitting_values():
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array(["ab", "cd", "a long one", "", "e"]), 4)
    ]
    assert chunks == [["ab", "cd"], ["a long one"], ["", "e"]]


def test_job_on_sample_tables(spark, medium_dir, library):
    def compute_digests(text):
        ids = library.encode(text)
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in sample_rows(medium_dir)
    ]
    assert_same_rows(sentencepiece_round_trip(spark, medium_dir), expected)
