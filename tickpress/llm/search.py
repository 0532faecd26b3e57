"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into m slices. Each slice gives a query one list of partial scores, and a
candidate's total score is the sum of its entries in the m lists.

1. Each candidate block reports the top entries of its lists. The k-th best total score among them is the
   cutoff, a lower bound on the true k-th best score.
2. The cutoffs are sent to all blocks. A candidate that reaches a cutoff must score at least cutoff / m in
   some list, so only those entries are collected.
3. Their remaining partial scores are computed, and the candidates that reach the cutoff are ranked.

Queries and candidates are cogrouped into tiles of bounded size, so neither side has to fit in memory. All
lists of a block are processed in the same task, so each tile emits at most k rows per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.llm.arrays import lengths_to_row_indices, concat_ranges, run_offsets
from tickpress.llm.corpus import count_partitions, store

# Approximate number of vector components per query or candidate block.
BLOCK_COMPONENTS = 1 << 19

_SCORES_AT_ONCE = 1 << 20
# Just below 2^63. An inner product never exceeds the larger squared norm, so scores cannot overflow.
_LARGEST_SQUARE = 9.2e18
_NO_CUTOFF = np.iinfo(np.int64).min
_HITS = ["query_id", "vec_id", "score"]


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Non-finite values and 64-bit overflows become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    num_lists: int = 2,
    skip_self: bool = True,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id,
    and a query with fewer than `k` candidates returns them all. `skip_self` excludes the query's own id. Vectors
    of different lengths are zero-padded. A row is dropped if its id, its vector or any component is null, or if
    its squared norm would overflow 64 bits. Duplicate ids are resolved by keeping the greatest vector.
    """
    if k < 1 or num_lists < 1:
        raise ValueError("k and the number of lists are at least 1.")
    queries, candidates = store(_clean_vectors(queries)), store(
        _clean_vectors(candidates)
    )
    (n_queries, query_width), (n_candidates, width) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    width = num_lists * count_partitions(max(query_width or 0, width or 0), num_lists)
    grid_shape = count_partitions(
        n_queries * width, BLOCK_COMPONENTS
    ), count_partitions(n_candidates * width, BLOCK_COMPONENTS)

    def select_top_scores(scores: np.ndarray, _: np.ndarray) -> np.ndarray:
        # Take k + 1 entries, since one of them may be the query itself.
        depth = min(k + 1, scores.shape[1])
        mask = np.zeros(scores.shape, bool)
        np.put_along_axis(
            mask, np.argpartition(scores, -depth, axis=1)[:, -depth:], True, axis=1
        )
        return mask

    def select_above_threshold(scores: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        return scores >= (cutoffs // num_lists)[:, None]

    def rank_candidates(query_df: DataFrame, selector: Callable) -> DataFrame:
        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, selector, k, num_lists, width, skip_self)

        hits = _cogroup_tiles(query_df, candidates, *grid_shape).applyInArrow(
            search, ", ".join(f"{name} long" for name in _HITS)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    initial_hits = rank_candidates(
        queries.withColumn("cutoff", F.lit(None).cast("long")), select_top_scores
    )
    cutoffs = initial_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    return rank_candidates(
        queries.join(store(cutoffs), "vec_id", "left"), select_above_threshold
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = rows.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _LARGEST_SQUARE)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _cogroup_tiles(
    queries: DataFrame, candidates: DataFrame, query_blocks: int, candidate_blocks: int
):
    """Group both inputs into tiles, one for each pair of query block and candidate block."""

    def assign_tiles(
        rows: DataFrame,
        hash_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        rows = rows.withColumn(hash_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
        return rows.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    tiled_queries = assign_tiles(
        queries, "row", query_blocks, "column", candidate_blocks
    ).withColumn("asks", F.lit(True))
    tiled_candidates = assign_tiles(
        candidates, "column", candidate_blocks, "row", query_blocks
    ).withColumn("asks", F.lit(False))
    return tiled_queries.unionByName(
        tiled_candidates, allowMissingColumns=True
    ).groupBy("row", "column")


def _search_tile(
    tile: pa.Table,
    selector: Callable,
    k: int,
    num_lists: int,
    width: int,
    skip_self: bool,
) -> pa.Table:
    """Return each query's top `k` candidates that reach its cutoff, among those `selector` picks from any list."""
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"]))
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_vectors = _to_matrix(candidates, width)
    hits = [np.empty((len(_HITS), 0), np.int64)]
    batch_size = count_partitions(_SCORES_AT_ONCE, max(len(candidate_ids), 1))
    for start in range(0, len(queries) if len(candidate_ids) else 0, batch_size):
        batch = queries[start : start + batch_size]
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _to_matrix(batch, width)
        cutoffs = batch["cutoff"].fill_null(_NO_CUTOFF).to_numpy()
        selected = np.zeros((len(batch), len(candidate_ids)), bool)
        for query_slice, candidate_slice in zip(
            np.hsplit(query_vectors, num_lists), np.hsplit(candidate_vectors, num_lists)
        ):
            selected |= selector(
                _compute_inner_products(query_slice, candidate_slice), cutoffs
            )
        if skip_self:
            selected &= query_ids[:, None] != candidate_ids
        rows, columns = np.nonzero(selected)
        num_chunks = count_partitions(len(rows) * width, _SCORES_AT_ONCE)
        chunks = zip(
            np.array_split(rows, num_chunks), np.array_split(columns, num_chunks)
        )
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", query_vectors[i], candidate_vectors[j])
                for i, j in chunks
            ]
        )
        matches = np.stack([query_ids[rows], candidate_ids[columns], scores])[
            :, scores >= cutoffs[rows]
        ]
        matches = matches[:, np.lexsort([matches[1], -matches[2], matches[0]])]
        hits.append(matches[:, concat_ranges(0, np.diff(run_offsets(matches[0]))) < k])
    return pa.table(list(np.hstack(hits)), _HITS)


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Doubles are much faster, and exact if no sum can exceed 2^53."""
    if int(np.abs(left).max()) * int(np.abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T
