"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a range join on their bit counts.

A fingerprint is split into segments, whose popcounts are the coordinates of a point on a grid. Flipping a bit
moves that point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Two points within distance d share a cell at most d/2 steps from each. This turns the
range join into an equi-join on cells, whose candidate pairs are then verified by exact Hamming distance.

Fingerprints are deduplicated before the join, so a cell holds only distinct fingerprints with similar popcounts.
With two-bit segments, about one in 5e10 unrelated pairs falls within two steps. Any remaining hot cells are
salted across tasks, and the join emits only verified pairs.
"""

from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featureline.functions.arrays import named_struct
from featureline.llm.components import connected_components, salt_column, with_group_min
from featureline.llm.expressions import sanitize_text
from featureline.llm.tasks import map_texts, to_numpy
from featureline.operators.joins import salted_join
from featureline.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 2

_HASH_SEED = 42
_SHINGLES_PER_VOTE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with too few words is one shingle.
    Tied bits are 0, and a text that is null or has no words gets fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return the pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    No pair is missed, but a pair that matches in several cells is returned once per cell. Every two bits of distance
    multiply the cells per fingerprint by roughly the number of segments; wider segments give fewer, denser cells.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError(f"segments are 2, 4, 8 or 16 bits wide, not {segment_bits}")
    points = fingerprints.select(
        "fingerprint",
        _segment_bit_counts(F.col("fingerprint"), segment_bits).alias("cell"),
    )
    left = _explode_neighbour_cells(points, (max_distance + 1) // 2, segment_bits).toDF(
        "a", "cell"
    )
    right = _explode_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "b", "cell"
    )

    a, b = F.col("a"), F.col("b")
    point = _segment_bit_counts(a, segment_bits)
    # Fingerprints at the same point match in every neighbouring cell, so keep only the match in their own cell.
    is_needed = (point != _segment_bit_counts(b, segment_bits)) | (
        point == F.col("cell")
    )
    is_close = F.bit_count(a.bitwiseXOR(b)) <= max_distance
    return (
        salted_join(left, [right], ["cell"])
        .filter((a < b) & is_close & is_needed)
        .select("a", "b")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its near-duplicate connected component.

    Texts that are null or have no words share fingerprint 0, and therefore a group. Duplicate rows are preserved.
    Rows with a null id are grouped like any other; `component_id` is null only if every id in the group is null.
    Texts are never truncated, other columns are not read, and empty input gives empty output.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("fingerprint")
    )
    rows = materialize(rows.withColumn("salt", salt_column(rows, "id")))
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), F.collect_set("salt").alias("salts")
    )
    groups = with_group_min(
        materialize(_with_component_roots(fingerprints, max_distance, segment_bits)),
        "root",
        "first_id",
    )
    labels = groups.select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.col("least").alias("component_id"),
    )
    return rows.join(labels, ["fingerprint", "salt"]).select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the minimum id in each `near_duplicate_groups` group.

    Null ids sort last. Ties are broken by text hash and then row hash, and identical rows are reduced to one.
    Texts are shuffled once, by id, so a large group of duplicates does not cause partition skew.
    All columns pass through unchanged regardless of name, and empty input gives empty output.
    """
    id_ = F.col(id_col)
    row_key = named_struct(
        missing=id_.isNull(), id=id_, digest=F.xxhash64(sanitize_text(text_col))
    ).alias("id")
    rows = docs.select(row_key, simhash(text_col, shingle_words).alias("fingerprint"))
    fingerprints = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    canonical_keys = (
        _with_component_roots(fingerprints, max_distance, segment_bits)
        .groupBy("root")
        .agg(F.min("id").alias("id"))
    )

    row_num = F.row_number().over(
        Window.partitionBy("id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduped = (
        docs.select(row_key, F.struct("*").alias("row"))
        .withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
    )
    return deduped.join(canonical_keys, "id", "left_semi").select("row.*")


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Label each distinct fingerprint with the `root` fingerprint of its connected component."""
    fingerprints = materialize(fingerprints)
    roots = connected_components(
        find_close_pairs(fingerprints, max_distance, segment_bits)
    ).toDF("fingerprint", "root")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _segment_bit_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Return a fingerprint's grid point, packed into a long in which each segment holds its popcount."""
    low, high = _split_halves(fingerprint, 1)
    # Add with bitwise operations: the top count can reach the sign bit, where an arithmetic sum would overflow.
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    width = 2
    while width < segment_bits:
        low, high = _split_halves(counts, width)
        counts, width = low + high, 2 * width
    return counts


def _split_halves(bits: Column, width: int) -> tuple[Column, Column]:
    mask = sum((2**width - 1) << shift for shift in range(0, 64, 2 * width))
    return bits.bitwiseAND(mask), F.shiftrightunsigned(bits, width).bitwiseAND(mask)


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint to one row per `cell` within Manhattan distance `radius` of its grid point.

    A move is +1 or -1 along one axis, or a no-op. Moves are applied in ascending axis order and never reversed,
    so each cell is generated exactly once.
    """
    moves = [
        (-1, 0),
        *((shift, step) for shift in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    all_moves = F.inline(
        F.array(
            *[
                named_struct(shift=F.lit(shift), step=F.lit(step))
                for shift, step in moves
            ]
        )
    )
    shift, step = F.col("shift"), F.col("step")
    count = F.call_function("shiftrightunsigned", F.col("cell"), shift).bitwiseAND(
        2**segment_bits - 1
    )
    in_order = (shift > F.col("last_shift")) | (
        (shift == F.col("last_shift")) & (step == F.col("last_step"))
    )
    next_cell = F.col("cell").bitwiseXOR(
        F.call_function("shiftleft", count.bitwiseXOR(count + step), shift)
    )

    cells = points.withColumns({"last_shift": F.lit(-1), "last_step": F.lit(0)})
    for _ in range(radius):
        valid_moves = cells.select("*", all_moves).filter(
            in_order & (count + step).between(0, segment_bits)
        )
        cells = valid_moves.select(
            "fingerprint",
            next_cell.alias("cell"),
            shift.alias("last_shift"),
            step.alias("last_step"),
        )
    return cells.select("fingerprint", "cell")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(to_numpy(pc.ascii_lower(texts).cast(pa.large_binary()))):
        words = text.split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))]
        )
        counts, n_hashes = 0, 0
        for hashes in batched(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
            _SHINGLES_PER_VOTE,
        ):
            set_bits = np.unpackbits(
                np.array(hashes, "<u8").view(np.uint8), bitorder="little"
            )
            counts = counts + set_bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
            n_hashes = n_hashes + len(hashes)
        bits[row] = counts > n_hashes // 2
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))
