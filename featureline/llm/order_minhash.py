"""Order MinHash (Marçais et al., 2019): locality-sensitive document fingerprints for edit distance.

Standard MinHash treats a text as a set. Order MinHash captures repetition by treating each occurrence of a k-mer
as a separate item, and captures reordering by hashing each signature slot's lowest-ranked items in text order.

Items are hashed once onto a ring, and each slot ranks them by distance from its own origin. This gives every slot
a uniformly random ordering from a single shared sort. The whole computation is a per-row SQL expression that runs
in O(n log n) for n words, with no shuffle or Python UDF.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.arrays import count_leading, let
from featureline.llm.expressions import WHITESPACE, WORD_GAP, sanitize_text

KMER_WORDS, TUPLE_LENGTH, SLOTS = 5, 2, 64

_POSITION_MASK = 2**31 - 1


def order_minhash(
    text: Column | str,
    kmer_words: int = KMER_WORDS,
    tuple_length: int = TUPLE_LENGTH,
    slots: int = SLOTS,
) -> Column:
    """Compute the signature of the full text as an array of `slots` integers.

    The signature depends on the words and their order, not on whitespace. K-mers may extend past either end of the
    text, so short texts still produce k-mers. Null texts and texts with no words all have the same signature.
    """
    if min(kmer_words, tuple_length, slots) < 1:
        raise ValueError("kmer_words, tuple_length and slots must be positive")
    origins = F.array(
        *[F.lit(slot * 2**64 // slots - 2**63).cast("bigint") for slot in range(slots)]
    )

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_slot(origin: Column) -> Column:
            return F.hash(
                F.transform(
                    _select_positions(ring, origin, tuple_length),
                    lambda position: kmers[position],
                )
            )

        return F.transform(origins, hash_slot)

    return let(
        _hash_kmers(sanitize_text(text), kmer_words),
        lambda kmers: let(_build_hash_ring(kmers), partial(build_signature, kmers)),
    )


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", name: str = "signature", **shape: int
) -> DataFrame:
    """Add each text's signature as column `name`, forwarding `shape` to `order_minhash`.

    Duplicate rows are preserved, any existing column `name` is overwritten, and empty input produces empty output.
    """
    return docs.withColumn(name, order_minhash(text_col, **shape))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots, from 0 to 1, between two signatures of the same shape."""
    matches = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.size(left)


def as_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hex digits per slot."""
    digits = F.transform(
        signature,
        lambda slot: F.lpad(F.hex(slot.cast("bigint").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def _hash_kmers(text: Column, kmer_words: int) -> Column:
    """Return the hash of the k-mer at each position."""
    words = F.split(F.btrim(text, F.lit(WHITESPACE)), WORD_GAP)
    padding = F.array_repeat(F.lit(0).cast("bigint"), kmer_words - 1)

    def hash_windows(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda _, position: F.xxhash64(F.slice(hashes, position + 1, kmer_words)),
        )

    return let(
        F.concat(padding, F.transform(words, lambda word: F.xxhash64(word))),
        hash_windows,
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the packed items, sorted by the hash of each (k-mer, occurrence index) pair."""

    def hash_occurrence(by_kmer: Column, item: Column, index: Column) -> Column:
        lower_bound = item.bitwiseAND(~_POSITION_MASK)
        first_index = count_leading(index, lambda i: by_kmer[i] < lower_bound)
        occurrence = F.when(
            F.get(by_kmer, index - 1) >= lower_bound, index - first_index
        ).otherwise(0)
        return _pack_item(
            F.xxhash64(kmers[_unpack_position(item)], occurrence),
            item.bitwiseAND(_POSITION_MASK),
        )

    sorted_items = F.sort_array(F.transform(kmers, _pack_item))
    return F.sort_array(
        let(
            sorted_items,
            lambda by_kmer: F.transform(
                by_kmer, lambda item, i: hash_occurrence(by_kmer, item, i)
            ),
        )
    )


def _select_positions(ring: Column, origin: Column, count: int) -> Column:
    """Return the text positions of the first `count` ring items at or after `origin`, in ascending order."""

    def take_positions(start: Column) -> Column:
        return F.transform(
            F.sequence(start, start + (count - 1)),
            lambda index: _unpack_position(ring[index % F.size(ring)]),
        )

    return F.sort_array(
        let(
            count_leading(F.size(ring), lambda index: ring[index] < origin),
            take_positions,
        )
    )


def _pack_item(hashed: Column, position: Column) -> Column:
    """Pack a hash (high bits) and a position (low bits) into a long, which sorts several times faster than a struct."""
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_position(item: Column) -> Column:
    return item.bitwiseAND(_POSITION_MASK).cast("int")
