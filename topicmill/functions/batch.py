"""Arrow-batched column functions for the two lookups SQL cannot do fast.

* Replacing tokens through a dictionary: Spark's map lookup is a linear scan
  and a join would need a full shuffle to rebuild each token list, so the
  dictionary (bounded by the lexicon, never by the posts) is broadcast once
  and applied per Arrow batch with a hash lookup in Arrow's C++ kernels.
* Nearest centre for arbitrary, caller-given centres: the centres (k rows of
  the feature width, size checked before broadcasting) are applied per Arrow
  batch with NumPy, sparse rows against dense centres.

Both are scalar functions: they keep Spark's partitioning and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dense centre matrix (k x width doubles) that is broadcast.
MAX_CENTRE_BYTES = 1 << 30

# Arrays that tasks add up travel in pieces of this many numbers.
PIECE = 1 << 16
PIECES = "at bigint, piece binary"

_lookup_cache: list = []


def _lookup_arrays(bc):
    """The broadcast lookup lists as Arrow arrays, built once per worker.

    The cache holds the broadcast object itself, so a later broadcast can
    never be mistaken for it.
    """
    if _lookup_cache and _lookup_cache[0] is bc:
        return _lookup_cache[1]
    forms, targets = bc.value
    got = (pa.array(forms, pa.string()), pa.array(targets, pa.string()))
    _lookup_cache[:] = [bc, got]
    return got


def replace_tokens_udf(broadcast_pairs):
    """Arrow UDF ``array<string> -> array<string>`` replacing every token that
    is a key of the broadcast ``(forms, targets)`` lists; others pass through."""

    @F.arrow_udf("array<string>")
    def replace_tokens(tokens: pa.Array) -> pa.Array:
        forms, targets = _lookup_arrays(broadcast_pairs)
        values = tokens.values
        if values.type != pa.string():
            forms = forms.cast(values.type)
            targets = targets.cast(values.type)
        hit = pc.index_in(values, value_set=forms)
        new_values = pc.coalesce(pc.take(targets, hit), values)
        return pa.ListArray.from_arrays(tokens.offsets, new_values, mask=tokens.is_null())

    # Declared nondeterministic only so that the optimizer never copies the
    # call (and the text expressions below it) into a pushed-down filter.
    return replace_tokens.asNondeterministic()


def broadcast_centres(spark: SparkSession, centres: np.ndarray):
    """Broadcast a dense ``k x width`` centre matrix after checking its size."""
    centres = np.ascontiguousarray(centres, dtype=np.float64)
    if centres.nbytes > MAX_CENTRE_BYTES:
        raise ValueError(
            f"centre matrix of {centres.nbytes} bytes exceeds the broadcast limit "
            f"of {MAX_CENTRE_BYTES}; lower k or the feature width"
        )
    return spark.sparkContext.broadcast(centres)


def flat_lists(lists: pa.Array):
    """Offsets from 0 and the values of a list column."""
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    flat = np.asarray(lists.values.to_numpy(zero_copy_only=False))[offsets[0]:offsets[-1]]
    return offsets - offsets[0], flat


def pieces(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's part of a sum as ``PIECES``, without those that are all zero."""
    flat = total.reshape(-1)
    for at in range(0, len(flat), PIECE):
        if flat[at:at + PIECE].any():
            yield pa.record_batch([pa.array([at]), pa.array([flat[at:at + PIECE].tobytes()], pa.binary())], ["at", "piece"])


def sum_pieces(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the tasks' arrays; each piece is added up by one task, so only the result reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
                piece = np.frombuffer(piece.as_buffer())
                total[at] = total[at] + piece if at in total else piece.copy()
        for at, piece in total.items():
            yield pa.record_batch([pa.array([at]), pa.array([piece.tobytes()], pa.binary())], ["at", "piece"])

    flat = np.zeros(int(np.prod(shape)))
    tasks = min(parts.sparkSession.sparkContext.defaultParallelism, -(-len(flat) // PIECE))
    rows = parts.repartition(tasks, "at").mapInArrow(add, PIECES).toArrow()
    for at, piece in zip(rows["at"].to_pylist(), rows["piece"]):
        flat[at:at + PIECE] = np.frombuffer(piece.as_buffer())
    return flat.reshape(shape)


def packed(rows: DataFrame) -> DataFrame:
    """``bucket_ids, weights`` as a few large rows of bytes, which pass to Python much faster."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, ids = flat_lists(batch.column(0))
            parts = np.diff(offsets).astype(np.int32), ids.astype(np.int32), flat_lists(batch.column(1))[1].astype(np.float64)
            yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in parts], ["sizes", "ids", "weights"])

    return rows.select("bucket_ids", "weights").mapInArrow(pack, "sizes binary, ids binary, weights binary")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows' sizes, ids and weights from ``packed``."""
    for batch in batches:
        for block in zip(*batch.columns):
            yield tuple(np.frombuffer(part.as_buffer(), kind) for part, kind in zip(block, (np.int32, np.int32, np.float64)))


def _distances(centres: np.ndarray, norms: np.ndarray, ids: pa.Array, weights: pa.Array):
    """Squared Euclidean distances, shape (k, rows), of sparse rows to centres."""
    offsets, flat_ids = flat_lists(ids)
    return distances(centres, norms, np.diff(offsets), flat_ids, flat_lists(weights)[1])


def distances(centres: np.ndarray, norms: np.ndarray, sizes: np.ndarray, flat_ids: np.ndarray, flat_w: np.ndarray) -> np.ndarray:
    """As ``_distances``, of rows given by their sizes and all their entries."""
    n = len(sizes)
    k = centres.shape[0]
    row = np.repeat(np.arange(n), sizes)
    out = np.empty((k, n))
    xx = flat_w * flat_w
    for j in range(k):
        cj = centres[j, flat_ids]
        out[j] = norms[j] + np.bincount(row, weights=xx - 2.0 * flat_w * cj, minlength=n)
    return np.maximum(out, 0.0)


def nearest_centre_udf(bc_centres, bc_previous=None):
    """Arrow UDF ``(bucket_ids, weights) -> struct(cluster, distance, changed)``.

    ``cluster`` is the index of the centre at least squared Euclidean distance
    (ties to the lower index) and ``distance`` that squared distance.  When
    ``bc_previous`` is given, ``changed`` tells whether the nearest centre
    index differs from the one under the previous centres.
    """

    @F.arrow_udf("struct<cluster:int,distance:double,changed:boolean>")
    def nearest(ids: pa.Array, weights: pa.Array) -> pa.Array:
        centres = bc_centres.value
        d = _distances(centres, np.einsum("ij,ij->i", centres, centres), ids, weights)
        cluster = np.argmin(d, axis=0)
        dist = d[cluster, np.arange(len(ids))]
        if bc_previous is not None:
            prev = bc_previous.value
            dp = _distances(prev, np.einsum("ij,ij->i", prev, prev), ids, weights)
            changed = np.argmin(dp, axis=0) != cluster
        else:
            changed = np.ones(len(ids), dtype=bool)
        mask = np.asarray(ids.is_null().to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays(
            [
                pa.array(cluster.astype(np.int32), mask=mask),
                pa.array(dist, mask=mask),
                pa.array(changed, mask=mask),
            ],
            names=["cluster", "distance", "changed"],
        )

    return nearest.asNondeterministic()


def nearest_centre(spark: SparkSession, centres: np.ndarray, bucket_ids="bucket_ids",
                   weights="weights", previous: np.ndarray | None = None) -> Column:
    """Column ``struct(cluster, distance, changed)`` against the given centres."""
    bc = broadcast_centres(spark, centres)
    bp = broadcast_centres(spark, previous) if previous is not None else None
    ids = F.col(bucket_ids) if isinstance(bucket_ids, str) else bucket_ids
    ws = F.col(weights) if isinstance(weights, str) else weights
    return nearest_centre_udf(bc, bp)(ids, ws)


def distance_to_cluster(spark: SparkSession, centres: np.ndarray, bucket_ids="bucket_ids",
                        weights="weights", cluster="cluster") -> Column:
    """Column: squared distance of each row to the centre named by ``cluster``."""
    bc = broadcast_centres(spark, centres)

    @F.arrow_udf("double")
    def dist(ids: pa.Array, ws: pa.Array, cl: pa.Array) -> pa.Array:
        mat = bc.value
        rel, flat_ids = flat_lists(ids)
        _, flat_w = flat_lists(ws)
        c = np.asarray(cl.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        n = len(ids)
        row = np.repeat(np.arange(n), np.diff(rel))
        norms = np.einsum("ij,ij->i", mat, mat)
        own = mat[c[row], flat_ids]
        d = norms[c] + np.bincount(row, weights=flat_w * flat_w - 2.0 * flat_w * own, minlength=n)
        mask = np.asarray(cl.is_null().to_numpy(zero_copy_only=False))
        return pa.array(np.maximum(d, 0.0), mask=mask)

    col = [F.col(x) if isinstance(x, str) else x for x in (bucket_ids, weights, cluster)]
    return dist.asNondeterministic()(*col)
