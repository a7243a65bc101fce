"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from pinglake.llm import queries, simhash
from pinglake.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    Rows,
    edge_case_rows,
    create_documents_df,
    assert_rows_equal,
    read_document_rows,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def _hamming_clusters(fingerprints, radius: int) -> dict:
    return _connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= radius
        ),
    )


def groups(rows: Rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = _hamming_clusters({value for _, value in doc_fingerprints}, 4)
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in clusters[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, small_tables):
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in groups(read_document_rows(small_tables))
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, small_tables), expected)


def test_near_duplicates_handles_edge_case_rows(spark, no_broadcast):
    result_df = near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows()), "fingerprint", "component_id"
        )
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, _to_signed_int64(value), group)
            for doc_id, value, group in groups(edge_case_rows())
        ],
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 8), (0, 512), (7, 1)])
def test_tiling_large_buckets_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = {
        0,
        2**63,
        2**64 - 1,
        2**64 - 2,
        *(rng.getrandbits(64) for _ in range(20)),
    }
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(64), rng.randint(1, 9))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = spark.createDataFrame(
        [(_to_signed_int64(value),) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in simhash._find_near_duplicate_edges(
            df, radius, tile_size
        ).collect()
    ]
    assert _connected_components(fingerprints, edges) == _hamming_clusters(
        fingerprints, radius
    )


@pytest.mark.parametrize("count", [1, 10**8, 10**11])
def test_near_duplicate_pairs_share_a_bucket_at_any_corpus_size(count):
    masks = simhash._build_bucket_masks(count, 4, 512)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c d e"),
        (2, "A  B c d e"),
        (2, "A  B c d e"),
        (5, None),
        (6, ""),
        (None, "alone"),
        (5, "other"),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "leader"
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    expected = [(2, "A  B c d e"), (5, None), (None, "alone"), (5, "other")]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "leader"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
