"""Test exact top-k search against brute-force inner products."""

from itertools import zip_longest

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pinglake.llm import queries, search
from pinglake.llm.search import quantise, top_inner_products
from tests.llm.corpora import assert_rows_equal


def _create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return quantise(df.selectExpr("*", "'mine' AS vector", "'mine' AS length"), scale=1)


def _brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(x * y for x, y in zip_longest(query, v, fillvalue=0)), i)
            for i, v in rows
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -int(neg_score))
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], 1)
        )


def test_query_matches_reference_sql(spark, small_tables):
    connection = duckdb.connect().register(
        "embeddings", pq.read_table(f"{small_tables}/embeddings.parquet")
    )
    assert_rows_equal(
        queries.exact_top_k_search(spark, small_tables),
        connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall(),
    )


@pytest.mark.parametrize("band_size", [150, 5000])
def test_pruned_search_is_exact_with_clusters_duplicates_and_varying_norms(
    spark, no_broadcast, band_size
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 6))[rng.integers(0, 12, 3000)] + rng.normal(
        0, 0.1, (3000, 6)
    )
    points *= rng.choice([3, 30, 98, 100], (3000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[::3] = points[0]
    rows = list(enumerate(np.floor(points).tolist()))
    vectors = _create_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, 5, band_size, block_size=4
    )
    assert_rows_equal(result_df, list(_brute_force_top_k(rows[::100], rows, 5)))


def test_both_pruning_strategies_eliminate_candidates():
    bucket = np.array([[100, 0], [0, 100], [70, 70], [10, 0]])
    candidate_mask = search._prune_candidates(
        np.array([[10, 0]] * 4), np.array([-5, 500, 950, 1001]), bucket
    )
    assert candidate_mask.tolist() == [
        [True] * 4,
        [True, True, True, False],
        [True, False, False, True],
        [False] * 4,
    ]


def test_search_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (2, [1, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-3, 1, 9]),
        (6, [2**31 + 1, 0]),
    ]
    valid_rows += [(-7, [2**30 + 1, 3])]
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [float("nan"), 1.0]),
        (13, [float("-inf")]),
        (None, [1.0, 1.0]),
    ]
    vectors = _create_vectors_df(
        spark,
        [(i, [float(x) for x in vector]) for i, vector in valid_rows] + invalid_rows,
    )
    expected = list(_brute_force_top_k(dict(valid_rows).items(), valid_rows, 20))
    assert_rows_equal(top_inner_products(vectors, vectors, 20, band_size=2), expected)


def test_empty_queries_or_corpus_return_no_rows(spark):
    non_empty_df = _create_vectors_df(spark, [(1, [1.0])])
    empty_df = _create_vectors_df(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )
