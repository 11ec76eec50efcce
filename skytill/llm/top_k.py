"""Exact top-k search by inner product, with columnar branch and bound.

Based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD 2002).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from skytill.llm.frames import deduplicate_by_id, apply_per_cogroup
from skytill.llm.texts import list_lengths

# Bounds are widened by this fraction of the product of the two norms, which far exceeds their rounding error.
_TOLERANCE = 1e-5
_LONG_LIMIT = 2**63


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_dims: int = 16,
    tile_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``candidate_id`` and ``score``.

    Both inputs are partitioned into tiles of about ``tile_values`` components. Each task searches one
    candidate tile for one query tile, so neither input is broadcast or has to fit in memory.

    Ties go to the smaller id. If both inputs hold integers, scores are exact longs that saturate on
    overflow; otherwise they are doubles. Shorter or empty vectors are zero-padded. Vectors that fail
    ``is_finite`` are dropped, and null or duplicate ids are handled as in ``deduplicate_by_id``.
    A query with fewer than ``k`` candidates returns all of them, or no rows if there are none. Other
    columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col, numeric_type)
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    dims = max(width or 1 for _, width in shapes)
    num_query_tiles, num_candidate_tiles = (
        count * dims // tile_values + 1 for count, _ in shapes
    )

    def hash_to_tile(num_tiles: int) -> Column:
        return pmod(xxhash64("id"), lit(num_tiles))

    def explode_tiles(num_tiles: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_tiles - 1)))

    tiled_queries = queries.select(
        "*",
        hash_to_tile(num_query_tiles).alias("row"),
        explode_tiles(num_candidate_tiles).alias("column"),
    )
    tiled_candidates = candidates.select(
        "*",
        explode_tiles(num_query_tiles).alias("row"),
        hash_to_tile(num_candidate_tiles).alias("column"),
    )
    query_id_type, candidate_id_type = (
        dict(df.dtypes)["id"] for df in (queries, candidates)
    )
    schema = f"query_id {query_id_type}, candidate_id {candidate_id_type}, score {numeric_type}"
    tiles = tiled_queries.groupBy("row", "column"), tiled_candidates.groupBy(
        "row", "column"
    )
    tile_top_k = apply_per_cogroup(
        *tiles,
        _search_tile,
        schema,
        k=k,
        dims=dims,
        block_dims=block_dims,
        skip_own_id=skip_own_id,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "candidate_id")
    )
    return tile_top_k.select(
        "query_id", rank.alias("rank"), "candidate_id", "score"
    ).filter(col("rank") <= k)


class VerticalTile:
    """Candidate vectors in columnar layout, so that a search reads only the dimensions it needs."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T, np.float64)
        self.mass = np.einsum("ij,ij->j", self.columns, self.columns)
        self.norms = np.sqrt(self.mass)
        self.limit = float(_LONG_LIMIT) if vectors.dtype.kind == "i" else np.inf

    def survivors(self, query: np.ndarray, k: int, block_dims: int) -> np.ndarray:
        """Return the indices of the candidates that cannot be pruned from the top ``k``, in stored order.

        Scores are accumulated in blocks of dimensions, largest query magnitude first. By Cauchy-Schwarz,
        the remaining dimensions contribute at most the product of the two residual norms.
        """
        query = query.astype(np.float64)
        dim_order = np.argsort(-np.abs(query))
        active = np.arange(len(self.mass))
        scores = np.zeros(len(self.mass))
        residual_sq_norms = self.mass.copy()
        slack = _TOLERANCE * np.linalg.norm(query) * self.norms
        threshold = -np.inf
        for start in range(0, len(dim_order), block_dims):
            if len(active) <= k:
                break
            block = dim_order[start : start + block_dims]
            remaining_dims = dim_order[start + block_dims :]
            values = (
                self.columns[block]
                if len(active) == len(self.mass)
                else self.columns[np.ix_(block, active)]
            )
            scores += query[block] @ values
            residual_sq_norms -= np.einsum("ij,ij->j", values, values)

            top_indices = np.argpartition(scores, -k)[-k:]
            lower_bounds = (
                query @ self.columns[:, active[top_indices]] - slack[top_indices]
            )
            threshold = min(max(threshold, lower_bounds.min()), self.limit)
            upper_bounds = (
                scores
                + np.linalg.norm(query[remaining_dims])
                * np.sqrt(np.maximum(residual_sq_norms, 0))
                + slack
            )
            unpruned = np.flatnonzero(
                np.maximum(upper_bounds, -self.limit) >= threshold
            )
            # Defer pruning while most candidates remain: a full column scan is cheaper than gathering most of its values.
            if 2 * len(unpruned) <= len(self.mass) or not len(remaining_dims):
                active = active[unpruned]
                scores = scores[unpruned]
                residual_sq_norms = residual_sq_norms[unpruned]
                slack = slack[unpruned]
        return active


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    vectors = deduplicate_by_id(
        df.select(id_col, vector_col).toDF("id", "vector"), "id", "vector"
    )
    return vectors.filter(is_finite(col("vector"))).withColumn(
        "vector", col("vector").cast(f"array<{numeric_type}>")
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    *,
    k: int,
    dims: int,
    block_dims: int,
    skip_own_id: bool,
) -> pa.Table:
    # Sort by descending id so that the reversed stable sort below breaks score ties by the smaller id.
    candidates = candidates.sort_by([("id", "descending")])
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates, dims)
    tile = VerticalTile(vectors)
    query_indices = []
    candidate_indices = []
    scores = []
    for query_index, (query_id, query) in enumerate(
        zip(queries["id"].to_numpy(), _to_matrix(queries, dims))
    ):
        active = tile.survivors(query, k + skip_own_id, block_dims)
        if skip_own_id:
            active = active[ids[active] != query_id]
        exact_scores = _inner_products(vectors[active], query)
        top_indices = np.argsort(exact_scores, kind="stable")[::-1][:k]
        query_indices += [query_index] * len(top_indices)
        candidate_indices += active[top_indices].tolist()
        scores += exact_scores[top_indices].tolist()
    return pa.table(
        {
            "query_id": queries["id"].take(pa.array(query_indices, pa.int64())),
            "candidate_id": candidates["id"].take(
                pa.array(candidate_indices, pa.int64())
            ),
            "score": np.array(scores, vectors.dtype),
        }
    )


def _to_matrix(table: pa.Table, dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dims), values.dtype)
    matrix[np.arange(dims) < list_lengths(vectors)[:, None]] = values
    return matrix


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        vectors.dtype.kind == "i"
        and np.abs(vectors * query.astype(float)).sum(axis=1).max(initial=0)
        > _LONG_LIMIT / 2
    ):
        bigint_scores = vectors.astype(object) @ query.astype(object)
        return bigint_scores.clip(-_LONG_LIMIT, _LONG_LIMIT - 1).astype(np.int64)
    return (vectors * query).sum(axis=1)
