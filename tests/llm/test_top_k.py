"""Tests for exact top-k search against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skytill.llm.top_k import VerticalTile, search_top_k
from tests.compare import assert_rows
from tests.llm.corpora import documents


def brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        dot_products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        scores = {
            vec_id: max(-(2**63), min(2**63 - 1, score))
            for vec_id, score in dot_products.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("tile_values", [300, 1 << 20], ids=["many tiles", "one tile"])
def test_integer_search_matches_brute_force_with_ties_and_edge_cases(
    spark, tile_values
):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-9, 10, (300, 12)).tolist())
    )
    vectors |= dict.fromkeys(range(300, 450), vectors[0])
    vectors |= {
        450: [],
        455: [0] * 12,
        460: [5, -5],
        465: [2**62] * 12,
        470: [-(2**62), 2**53 + 1],
        475: [0, 1],
    }
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [9] * 12),
        (480, None),
        (485, [1, None]),
    ]
    df = documents(spark, rows, "vec_id long, embedding array<long>")
    top_k_df = search_top_k(
        df.filter("vec_id % 5 = 0"), df, 4, block_dims=3, tile_values=tile_values
    )
    assert_rows(
        top_k_df,
        brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 4),
    )


def test_float_search_skips_non_finite_vectors_and_returns_all_when_fewer_than_k(spark):
    vectors = {1: [0.5, 1.0], 2: [-1.5, 0.25], 3: [2.0, 2.0]}
    rows = [
        *vectors.items(),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (6, [1.0, -math.inf]),
    ]
    df = documents(spark, rows, "vec_id long, embedding array<float>")
    assert_rows(search_top_k(df, df), brute_force(vectors, vectors, 10))
    assert_rows(
        search_top_k(df.filter("vec_id = 3"), df, 1, skip_own_id=False),
        [(3, 1, 3, 8.0)],
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = documents(spark, [(1, [1])], "vec_id long, embedding array<int>")
    assert (
        search_top_k(df, df.limit(0)).collect()
        == search_top_k(df.limit(0), df).collect()
        == []
    )


def test_score_bounds_prune_most_candidates_and_retain_top_k():
    vectors = np.random.default_rng(1).normal(size=(5000, 64))
    candidates = VerticalTile(vectors).survivors(vectors[0], 10, 16)
    assert (
        set(np.argsort(vectors @ vectors[0])[-10:]) <= set(candidates)
        and len(candidates) < 15
    )
