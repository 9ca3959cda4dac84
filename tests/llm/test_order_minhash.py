"""Test Order MinHash against a reference implementation that re-sorts all items for each slot."""

import struct
from collections import Counter

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featureline.llm.order_minhash import (
    as_hex,
    fingerprint_documents,
    signature_similarity,
    order_minhash,
)
from featureline.llm.queries import document_fingerprints
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, make_df


def chained_hash(*parts: bytes) -> bytes:
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return struct.pack("<Q", state)


def reference_tuples(text, k, tuple_length, slots):
    """Yield the k-mer hashes of each slot's lowest-ranked items, in text order."""
    hashes = [bytes(8)] * (k - 1) + [
        chained_hash(word.encode()) for word in words(text) or [""]
    ]
    occurrences, items = Counter(), []
    for pos in range(len(hashes)):
        kmer = chained_hash(*hashes[pos : pos + k])
        items.append(
            (
                *struct.unpack(
                    "<qq",
                    chained_hash(kmer, struct.pack("<i", occurrences[kmer])) + kmer,
                ),
                pos,
            )
        )
        occurrences[kmer] += 1
    for slot in range(slots):
        origin = slot * 2**64 // slots - 2**63
        smallest = sorted(items, key=lambda item: (item[0] - origin) % 2**64)[
            :tuple_length
        ]
        yield [kmer for _, kmer, _ in sorted(smallest, key=lambda item: item[2])]


def compute_similarities(spark, text, others, **minhash_options):
    pairs = make_df(spark, "a string, b string", [(text, other) for other in others])
    similarity = signature_similarity(
        order_minhash("a", **minhash_options), order_minhash("b", **minhash_options)
    )
    return [row[0] for row in pairs.select(similarity).collect()]


def test_signatures_match_reference_for_edge_case_and_long_texts(spark):
    rows = with_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            *LONG_TEXTS,
            generate_text(0, 500, vocabulary=4),
            "same " * 3000,
        ]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    result = fingerprint_documents(docs, kmer_words=3, tuple_length=3, slots=8).select(
        "doc_id", "signature"
    )
    tuples = make_df(
        spark,
        "id bigint, t array<array<bigint>>",
        [(i, list(reference_tuples(t, 3, 3, 8))) for i, t in rows],
    )
    assert_same_rows(
        result, tuples.select("id", F.transform("t", lambda kmers: F.hash(kmers)))
    )


def test_similarity_decreases_as_more_words_are_edited(spark):
    tokens = words(generate_text(0, 2000))
    edited = [
        " ".join(tokens[:n] + words(generate_text(1, 2000 - n)))
        for n in (2000, 1900, 1500, 1000, 0)
    ]
    similarities = compute_similarities(spark, "\n".join(tokens), edited, slots=256)
    assert (
        similarities[0] == 1
        and similarities[-1] == 0
        and similarities == sorted(set(similarities), reverse=True)
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    tokens = [f"w{n}" for n in range(2000)]
    others = [
        " ".join(tokens[::-1]),
        " ".join(tokens[1000:] + tokens[:1000]),
        " ".join(tokens * 2),
    ]
    backwards, swapped, doubled = compute_similarities(
        spark, " ".join(tokens), others, kmer_words=1, slots=256
    )
    assert backwards == 0 and 0.4 < swapped < 0.6 and 0.15 < doubled < 0.35


def test_null_and_blank_texts_have_identical_signatures(spark):
    assert compute_similarities(spark, None, [None, "", " \n", "word"]) == [1, 1, 1, 0]


def test_hex_encoding(spark):
    assert (
        spark.range(1).select(as_hex(F.lit([0, -1, 171]))).first()[0]
        == "00000000ffffffff000000ab"
    )


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_job_fingerprints_ignore_whitespace_but_not_word_order(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, " a\nb c"), (3, "c b a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = dict(document_fingerprints(spark, str(tmp_path)).collect())
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
