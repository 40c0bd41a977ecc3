"""Tests that top-k search matches a brute-force pairwise comparison."""

import math
import random

from pyspark.sql import functions as F

from firmrisk.llm import queries, queries_sql, search
from firmrisk.operators.frames import create_local_df
from tests.llm.support import has_same_rows
from tests.support import assert_matches_sql


def make_quantized_vectors(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    conflicting_columns = {
        name: F.lit(name) for name in ("terms", "weights", "levels", "score", "rank")
    }
    return search.quantize(df.withColumns(conflicting_columns), 64)


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id, query in quantized.items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query, candidate))
            for candidate_id, candidate in quantized.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda candidate_id: (-scores[candidate_id], candidate_id),
        )[:k]
        yield from (
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        )


def test_query_matches_sql(spark, data_dir):
    matches = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(matches, queries_sql.NEAREST_EMBEDDINGS, data_dir)


def test_handles_ties_sparse_vectors_and_variable_lengths_across_blocks(spark):
    rng = random.Random(1)
    values = [0, 0, 0, 0.001, -0.001, 0.5, -0.5, 3, 900]
    rows = [
        (vec_id, rng.choices(values, k=rng.randint(0, 5))) for vec_id in range(-20, 130)
    ]
    rows += [(vec_id, [0.5, 0.5]) for vec_id in range(200, 270)]
    vectors = make_quantized_vectors(spark, rows)
    matches = search.find_top_k_matches(
        vectors, vectors, 7, queries_per_block=100, candidates_per_block=60
    )
    assert has_same_rows(matches, brute_force_top_k(rows, 7))


def test_excludes_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(1, [1.0, -1.0]), (2, [0.5, 2.0]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = make_quantized_vectors(spark, valid_rows + invalid_rows + valid_rows[:1])
    assert has_same_rows(
        search.find_top_k_matches(vectors, vectors, 20),
        brute_force_top_k(valid_rows, 20),
    )


def test_clamps_scores_to_bigint_range(spark):
    vectors = make_quantized_vectors(
        spark, [(1, [1e12]), (2, [1e12]), (3, [-1e12]), (4, [1.0])]
    )
    matches = search.find_top_k_matches(vectors.filter("vec_id = 1"), vectors, 3)
    assert has_same_rows(
        matches, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 4096 * 10**12), (1, 3, 3, -(2**63))]
    )


def test_empty_queries_or_candidates_return_no_matches(spark):
    vectors = make_quantized_vectors(spark, [(1, [1.0])])
    empty_df = make_quantized_vectors(spark, [])
    assert (
        search.find_top_k_matches(vectors, empty_df, 3).isEmpty()
        and search.find_top_k_matches(empty_df, vectors, 3).isEmpty()
    )
