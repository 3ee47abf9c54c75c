"""Test top-k search against a brute-force reference."""

import math
import random

import pytest

from roadpace.llm.queries import BEST_INNER_PRODUCTS_SQL, best_inner_products
from roadpace.llm.search import quantize, top_inner_products
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings, "vector")),
        "query",
        "row",
        "low",
        "down",
    )


def brute_force_top_k(rows, query_ids, k):
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in quantized:
        if query_id in query_ids:
            candidates = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in quantized
                if vec_id != query_id
            ]
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
                yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("magnitude", [0.03, 5e6])
def test_tiled_search_matches_brute_force_with_duplicate_vectors(spark, magnitude):
    rng = random.Random(0)
    rows = [
        (n, [rng.uniform(-magnitude, magnitude) for _ in range(4)])
        for n in range(-50, 150)
    ]
    rows += [(n, [magnitude] * 4) for n in range(150, 250)]
    vectors_df = make_vectors_df(spark, rows)
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, 16, 64
    )
    assert_rows_equal(top_k_df, brute_force_top_k(rows, range(-50, 250, 10), 7))


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (0, [-0.01, 1.0]),
        (0, [-0.01, 1.0]),
        (1, [1.0]),
        (2, []),
        (3, [-1.0, -1.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_rows, *invalid_rows, (8, [1e30])])
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, range(4), 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        top_inner_products(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        best_inner_products(spark, larger_dir), BEST_INNER_PRODUCTS_SQL, larger_dir
    )
