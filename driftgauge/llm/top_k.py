"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors and queries are hash-partitioned into blocks of bounded size, and each task searches one vector block
for one query block. It sorts its vectors along every dimension and scans each sorted list in the direction
given by the sign of the query component. The values at the current depth give an upper bound on the score of
any unseen vector, so a query terminates once that bound falls below its kth score. Each task emits only its
local top candidates per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.llm.words import indices_within_groups
from driftgauge.storage.workspace import stage_to_parquet

_QUERY_BATCH_SIZE = 128
_NO_SCORE = np.iinfo(np.int64).min
# Below this squared norm no inner product can overflow 64 bits.
_MAX_SQUARED_LENGTH = 9e18


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`, so that scores are exact integers.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm so large
    (about three billion after scaling) that a score could overflow.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < _MAX_SQUARED_LENGTH, F.transform(scaled, lambda x: F.floor(x))
    )


class SortedLists:
    """A block of integer vectors with a sorted row index for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0).astype(np.int32)
        self.n_scored = 0
        self._largest = int(np.abs(vectors).max())

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Score `rows` by random access. Doubles multiply much faster and are exact while sums stay below 2 ** 53."""
        self.n_scored += len(queries) * len(rows)
        dtype = (
            np.float64
            if int(np.abs(queries).sum(axis=1).max()) * self._largest < 2**53
            else np.int64
        )
        return (queries.astype(dtype) @ self.vectors[rows].astype(dtype).T).astype(
            np.int64
        )

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of vectors beyond the first `depth` entries of every list."""
        lowest, highest = np.take_along_axis(
            self.vectors, self.order[[depth, -1 - depth]], axis=0
        )
        terms = queries * np.where(queries > 0, highest, lowest)
        may_overflow = (
            np.abs(terms).sum(axis=1, dtype=np.float64) >= _MAX_SQUARED_LENGTH
        )
        return np.where(may_overflow, np.iinfo(np.int64).max, terms.sum(axis=1))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top k scores and row indices, highest first, breaking ties by lower row index.

        Sorted access is shared across queries, and the scan depth doubles between threshold checks.
        """
        n_rows = len(self.vectors)
        top_scores = np.full((len(queries), min(k, n_rows)), _NO_SCORE)
        top_rows = np.zeros(top_scores.shape, np.int64)
        active = np.arange(len(queries))
        is_seen = np.zeros(n_rows, bool)
        depth = 0
        while len(active):
            next_depth = min(2 * depth + 1, n_rows)
            active_queries = queries[active]
            ascending_rows = self.order[
                depth:next_depth, (active_queries <= 0).any(axis=0)
            ]
            descending_rows = self.order[::-1][
                depth:next_depth, (active_queries > 0).any(axis=0)
            ]
            was_seen = is_seen.copy()
            is_seen[ascending_rows] = is_seen[descending_rows] = True
            rows = np.flatnonzero(is_seen & ~was_seen)
            depth = next_depth
            scores = self._scores(active_queries, rows)
            top_scores[active], top_rows[active] = _merge_top_k(
                top_scores[active], top_rows[active], scores, rows
            )
            if is_seen.all():
                break
            # An unseen vector that equals the kth score could still win the tie-break.
            active = active[
                self._bounds(active_queries, depth) >= top_scores[active, -1]
            ]
        return top_scores, top_rows


def _merge_top_k(
    top_scores: np.ndarray, top_rows: np.ndarray, scores: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the `scores` of new `rows` into the running top k and return the updated scores and rows."""
    n_queries, k = top_scores.shape
    threshold = top_scores[:, -1:]
    if len(rows) > k:
        threshold = np.maximum(threshold, np.partition(scores, -k, axis=1)[:, [-k]])
    query_indices, column_indices = np.nonzero(scores >= threshold)
    all_queries = np.concatenate([np.repeat(np.arange(n_queries), k), query_indices])
    all_scores = np.concatenate(
        [top_scores.ravel(), scores[query_indices, column_indices]]
    )
    all_rows = np.concatenate([top_rows.ravel(), rows[column_indices]])
    order = np.lexsort((all_rows, ~all_scores, all_queries))
    top_indices = order[indices_within_groups(np.bincount(all_queries)) < k]
    return all_scores[top_indices].reshape(top_scores.shape), all_rows[
        top_indices
    ].reshape(top_scores.shape)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _deduplicate_vectors(df: DataFrame, id_column: str) -> DataFrame:
    valid_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col("vector").cast("array<long>")
    ).dropna()
    return stage_to_parquet(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _assign_tiles(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    bucketed_df = df.withColumn(block_column, F.pmod(F.hash("id"), F.lit(n_blocks)))
    return bucketed_df.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_cells: int = 1 << 20
) -> DataFrame:
    """Return each query's k largest inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `vectors` needs `vec_id` and `queries` needs `query_id`, each with a `vector` as produced by `quantise`. Other
    columns are ignored. Self-matches by id are excluded, and ties are broken by the smaller id. Rows with a
    null id or vector are dropped, and duplicate ids are deduplicated to their greatest vector. Shorter
    vectors are zero-padded. A query with fewer than k candidates returns them all, and an empty input
    returns no rows. Each block holds about `block_cells` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = _deduplicate_vectors(vectors, "vec_id"), _deduplicate_vectors(
        queries, "query_id"
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, queries)
    ]
    n_dims = max(max_size or 1 for _, max_size in shapes)
    n_vector_blocks, n_query_blocks = (
        max(1, math.ceil(n_rows * n_dims / block_cells)) for n_rows, _ in shapes
    )

    def search_tile(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(vector_block) or not len(query_block):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
            )
        vector_block = vector_block.sort_by("id")
        index = SortedLists(_to_matrix(vector_block["vector"], n_dims))
        query_matrix = _to_matrix(query_block["vector"], n_dims)
        # Fetch k + 1 candidates, since one may be a self-match.
        results = [
            index.search(query_matrix[i : i + _QUERY_BATCH_SIZE], k + 1)
            for i in range(0, len(query_matrix), _QUERY_BATCH_SIZE)
        ]
        scores, rows = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": np.repeat(query_block["id"].to_numpy(), rows.shape[1]),
                "vec_id": vector_block["id"].to_numpy()[rows.ravel()],
                "score": scores.ravel(),
            }
        )

    tile_keys = ["vector_block", "query_block"]
    vector_groups = _assign_tiles(
        vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
    ).groupBy(*tile_keys)
    query_groups = _assign_tiles(
        queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
    ).groupBy(*tile_keys)
    candidates_df = vector_groups.cogroup(query_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates_df.where(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )
