"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors become integers.  Candidates lie in blocks of neighbouring ids; a block
keeps the largest and smallest value of every component, whose sum against a
query bounds every score in the block.  Each query visits blocks from the highest bound
down and stops when the next bound is below its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if one is null, not finite, or beyond a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**62))
    return F.when(vector.isNotNull() & fits, F.transform(scaled, lambda x: F.floor(x).cast("long")))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and their vectors padded with zeros; of a repeated id the first vector counts."""
    table = table.combine_chunks()
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
    result = np.zeros((len(ids), width), np.int64)
    for row, values in enumerate(table["v"].take(pa.array(first)).to_pylist()):
        result[row, :len(values)] = values
    return ids, result


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids and scores per query, best first, ties to the smaller id; a query's own id is left out.

    Places that have no candidate hold id -1.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if bound < 2**53 else object  # both exact
    lowest = -2**62 if kind is np.float64 else -2**200
    count = -(-len(ids) // BLOCK)
    block_ids = np.full(count * BLOCK, -1)
    block_ids[:len(ids)] = ids
    padded = np.concatenate([vectors, np.repeat(vectors[-1:], count * BLOCK - len(ids), axis=0)]).astype(kind)
    blocks, block_ids = padded.reshape(count, BLOCK, -1), block_ids.reshape(count, BLOCK)
    queries = queries.astype(kind)
    bounds = np.maximum(queries, 0) @ blocks.max(axis=1).T + np.minimum(queries, 0) @ blocks.min(axis=1).T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids, best = np.full((len(queries), k), -1), np.full((len(queries), k), lowest, kind)
    active = np.arange(len(queries))
    for step in range(count):
        block = order[active, step]
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        if not len(active):
            break
        for b in np.unique(block).tolist():
            rows = active[block == b]
            scores = queries[rows] @ blocks[b].T
            scores[(block_ids[b] == -1) | (block_ids[b] == query_ids[rows][:, None])] = lowest
            better = (scores >= best[rows, -1:]).any(axis=1) & (scores > lowest).any(axis=1)
            rows, scores = rows[better], scores[better]
            every = np.concatenate([best[rows], scores], axis=1)
            named = np.concatenate([best_ids[rows], np.broadcast_to(block_ids[b], scores.shape)], axis=1)
            named = np.where(every == lowest, -1, named)
            top = np.lexsort((named, -every), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(every, top, 1), np.take_along_axis(named, top, 1)
    return best_ids, best


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id",
          vector_column: str = "embedding", group_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best candidates.

    The score is the inner product of whole numbers (components times ``scale``,
    rounded down).  Ties go to the smaller id; a query never finds its own
    id.  Vectors that are null or hold null or non-finite components, and null ids,
    take no part.  Shorter vectors are filled with zeros.  Ids are expected once;
    a repeated id counts once, with one of its vectors.

    Queries and candidates are cut into groups of about ``group_rows`` rows, and each
    pair of groups is searched by one task.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), whole_numbers(F.col(vector_column), scale).alias("v")).dropna()

    queries, candidates = ready(queries), ready(candidates)
    n, width = candidates.agg(F.count("*"), F.max(F.size("v"))).first()
    asked, widest = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, widest or 0, 1)
    groups, query_groups = max(1, math.ceil(n / group_rows)), max(1, math.ceil(asked / group_rows))

    def dealt(df: DataFrame, own: int, others: int, cell) -> DataFrame:
        group = F.pmod(F.xxhash64("id"), F.lit(own))
        return df.select(group.alias("g"), "id", "v").withColumn("o", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).select(cell.alias("cell"), "id", "v")

    def search(asked: pa.Table, table: pa.Table) -> pa.Table:
        (query_ids, wanted), (ids, vectors) = _matrix(asked, width), _matrix(table, width)
        found, scores = search_blocks(query_ids, wanted, ids, vectors, k) if len(ids) and len(query_ids) else (np.zeros((0, k)), np.zeros((0, k)))
        row, place = np.nonzero(found != -1) if len(found) else (np.zeros(0, int), np.zeros(0, int))
        return pa.table({"query_id": pa.array(query_ids[row], pa.int64()), "vec_id": pa.array(found[row, place], pa.int64()),
                         "score": pa.array(scores[row, place].astype(np.int64), pa.int64())})

    left = dealt(queries, query_groups, groups, F.col("g") * groups + F.col("o"))
    right = dealt(candidates, groups, query_groups, F.col("o") * groups + F.col("g"))
    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
