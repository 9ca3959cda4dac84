"""Test SimHash fingerprints, the grid join and connected components against brute-force results."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from featureline.llm.components import connected_components
from featureline.llm.queries import simhash_groups
from featureline.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)
from tests.support import as_rows, assert_same_rows, make_df


def reference_simhash(text):
    tokens = words(text, lower=True)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(rows):
    """Return each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = {value: {value} for value in fingerprints}
    for a, b in combinations(list(clusters), 2):
        if (a ^ b).bit_count() <= 2:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_ids = {
        value: min(
            (i for i, other in with_ids if other in clusters[value]), default=None
        )
        for value in clusters
    }
    return [
        (doc_id, value, min_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_clusters_match_reference_for_edge_cases_and_chained_edits(spark):
    chain = [
        " ".join(words(generate_text(1, 1500))[shift : shift + 1000])
        for shift in range(0, 240, 2)
    ]
    rows = [
        *with_edge_case_rows(EDGE_CASE_TEXTS + LONG_TEXTS + chain),
        (None, "only rows without an id"),
    ]
    expected = [
        (doc_id, signed(value), cluster_id)
        for doc_id, value, cluster_id in reference_clusters(rows)
    ]
    assert (
        len({value for _, value, _ in expected})
        > len({cluster_id for *_, cluster_id in expected}) + 10
    )
    assert_same_rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"),
    [(0, 2), (1, 2), (2, 2), (2, 4), (3, 4), (4, 8), (5, 16)],
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    centres = [
        0,
        2**64 - 1,
        2**63,
        0x5555555555555555,
        *(rng.getrandbits(64) for _ in range(6)),
    ]
    flip_bits = [0, 1, 2, 3, 30, 31, 32, 60, 61, 62, 63]
    values = {
        c ^ sum(1 << bit for bit in rng.sample(flip_bits, rng.randint(0, 4)))
        for c in centres
        for _ in range(40)
    }
    close_pairs = [
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    actual = find_close_pairs(
        make_df(spark, "fingerprint bigint", [(signed(v),) for v in values]),
        distance,
        segment_bits,
    )
    assert set(as_rows(actual)) == {
        tuple(sorted(map(signed, pair))) for pair in close_pairs
    }


def test_grid_join_finds_all_pairs_with_skewed_join_key(spark, slicing):
    # Each segment has one set bit, so all values share a grid point. Each has nine neighbours at Hamming distance 2.
    values = [
        0x5555555555555555 ^ sum(3 << 2 * bit for bit in range(9) if n >> bit & 1)
        for n in range(512)
    ]
    pairs = as_rows(
        find_close_pairs(
            make_df(spark, "fingerprint bigint", [(value,) for value in values])
        )
    )
    assert len(set(pairs)) == len(pairs) == 512 * 9 / 2 and {
        (a ^ b).bit_count() for a, b in pairs
    } == {2}


def test_connected_components_of_path_star_and_self_loop(spark):
    path = [(n, n + 1) for n in range(40)]
    star = [(900, leaf) for leaf in range(100, 400)]
    edges = make_df(
        spark,
        "a bigint, b bigint",
        [*path, *star, *star, (50, 50), (61, 60), (None, 70)],
    )
    expected = [
        *((n, 0) for n in range(1, 41)),
        *((n, 100) for n in [*range(101, 400), 900]),
        (61, 60),
    ]
    assert_same_rows(connected_components(edges), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(seed, 400) for seed in range(4))
    duplicates = [(n, a.upper(), "mirror") for n in range(10, 300)]
    rows = [
        (3, a, "x"),
        (3, a, "x"),
        (None, a, "y"),
        *duplicates,
        (3, b, "z"),
        (None, c, None),
        (None, c, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (7, d, "x"), (9, None, "x"), (8, " ", "x")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(3, a, "x"), (3, b, "z"), (None, c, None), (7, d, "x"), (8, " ", "x")]
    assert_same_rows(deduplicated.select("doc_id", "text", "source"), expected)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_on_sample_tables(spark, small_dir):
    clusters = reference_clusters(
        [(row["doc_id"], row["text"]) for row in sample_rows(small_dir)]
    )
    assert_same_rows(
        simhash_groups(spark, small_dir),
        [(i, f"{value:016x}", cluster_id) for i, value, cluster_id in clusters],
    )
