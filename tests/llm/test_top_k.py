"""Test ball-tree top-k search against brute-force scoring."""

import random

import duckdb
import numpy as np
import pyarrow as pa

from feverline.llm import queries, queries_sql
from feverline.llm.ball_tree import NO_SCORE, BallTree, TopKSearch
from feverline.llm.top_k import quantise, top_inner_products
from tests.compare import assert_same_rows, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def test_bounds_prune_search_and_score_threshold_prunes_further():
    rng = np.random.default_rng(0)
    points = rng.integers(-999, 999, size=(5000, 3))
    query_vectors = rng.integers(-999, 999, size=(40, 3))
    tree = BallTree.build(np.arange(5000), points, leaf_size=16)
    top_scores = -np.sort(-query_vectors @ points.T)[:, :20]
    baseline = TopKSearch(
        tree, np.full(40, -1), query_vectors, np.full(40, NO_SCORE), 20
    )
    with_threshold = TopKSearch(
        tree, np.full(40, -1), query_vectors, top_scores[:, -1], 20
    )
    assert (baseline.scores == top_scores).all() and (
        with_threshold.scores == top_scores
    ).all()
    assert with_threshold.pairs_scored < baseline.pairs_scored < 0.2 * 40 * 5000


def test_multi_round_sharded_search_handles_ties_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (n, [3, 3, 3] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(600)
    ]
    rows += [(600, []), (601, [9]), (610, [1, 2, 3, 4, 5])]
    rows += [(620, [2**31 + 1, 1, 0]), (621, [2**31 + 1, 0, 1]), rows[10]]
    invalid_rows = [(None, [1, 1, 1]), (700, None), (710, [9, None, 9]), (720, [2**40])]
    vectors = spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS score", "3 AS shard"
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        5,
        shard_size=30,
        block_size=25,
        leaf_size=4,
    )
    assert to_sorted_tuples(actual) == brute_force_top_k(
        [row for row in rows[:-1] if row[0] % 10 == 0], rows, 5
    )


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [-2])], VECTORS_SCHEMA)
    assert to_sorted_tuples(top_inner_products(vectors, vectors, 5)) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
    ]
    assert top_inner_products(vectors, vectors.limit(0), 5).isEmpty()


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [float("-inf")], [1e30]]
    actual = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<float>"
    ).select(quantise("x"))
    assert [row[0] for row in actual.collect()] == [[128, -1], []] + [None] * 5


def test_nearest_sample_embeddings_match_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(queries_sql.NEAREST_EMBEDDINGS_SQL))
    assert_same_rows(queries.find_nearest_embeddings(spark, sample_dir), expected)
