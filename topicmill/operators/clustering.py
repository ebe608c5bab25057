"""Clustering feature vectors and scoring the result.

Fitting uses Spark ML's ``KMeans`` and, for k-means that splits clusters,
:mod:`.bisecting`; each iteration broadcasts the centres and combines partial
sums map-side, so the data never moves.  Scores are computed from per-cluster sums, never from pairs of
points: the silhouette with ``ClusteringEvaluator`` (its squared-Euclidean
form is exact, from cluster sums and squared norms) and the within-cluster
sum of squares from the identity

    sum_{x in c} |x - m|^2 = sum |x|^2 - 2 m . sum x + n |m|^2,

which needs one aggregation of the sparse entries per (cluster, bucket).
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.batch import (MAX_CENTRE_BYTES, PIECES, broadcast_centres, distance_to_cluster, distances, nearest_centre,
                               packed, pieces, sum_pieces, unpacked)
from ..functions.vectors import arrays_to_vector, squared_norm
from ..sources.tables import spread_rows
from ..workspace import stable
from . import bisecting
from .sweeps import fit_many, score_many

DEFAULT_K = 10
DEFAULT_MAX_ITER = 20
DEFAULT_SEED = 1
DEFAULT_TOL = 1e-4
DEFAULT_INIT_STEPS = 2
ALGORITHMS = ("kmeans", "b-kmeans")
SWEPT_ROWS = 1_000_000  # a part of the rows that a sweep holds in memory: entries only, about 150 bytes a row


def clusterer(algorithm: str = "kmeans", k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
              seed: int = DEFAULT_SEED, features_col: str = "features",
              prediction_col: str = "prediction"):
    """The estimator for ``algorithm``; unknown names raise ``ValueError``."""
    name = algorithm.lower()
    if name in ("kmeans", "k-means"):
        return KMeans(k=int(k), maxIter=int(max_iter), seed=int(seed), tol=DEFAULT_TOL,
                      initMode="k-means||", initSteps=DEFAULT_INIT_STEPS,
                      featuresCol=features_col, predictionCol=prediction_col,
                      distanceMeasure="euclidean")
    if name in ("b-kmeans", "bisecting", "bisecting-kmeans", "bisecting kmeans"):
        return bisecting.BisectingKMeans(int(k), int(max_iter), int(seed), features_col, prediction_col)
    raise ValueError(f"unknown clustering algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def fit(vectors: DataFrame, algorithm: str = "kmeans", k: int = DEFAULT_K,
        max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED, features_col: str = "features"):
    return clusterer(algorithm, k, max_iter, seed, features_col).fit(vectors)


def fit_kmeans(vectors: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
               seed: int = DEFAULT_SEED, features_col: str = "features"):
    return fit(vectors, "kmeans", k, max_iter, seed, features_col)


def fit_bisecting_kmeans(vectors: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                         seed: int = DEFAULT_SEED, features_col: str = "features"):
    return fit(vectors, "b-kmeans", k, max_iter, seed, features_col)


def centres_frame(spark: SparkSession, model) -> DataFrame:
    """``cluster int, centre array<double>``, one row per fitted centre."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    schema = T.StructType([T.StructField("cluster", T.IntegerType(), False),
                           T.StructField("centre", T.ArrayType(T.DoubleType(), False), False)])
    return spark.createDataFrame(rows, schema)


def assign_with_model(model, vectors: DataFrame) -> DataFrame:
    """Add ``cluster int`` from a fitted model."""
    return model.transform(vectors).withColumn("cluster", F.col("prediction").cast("int")).drop("prediction")


def centre_matrix(centres: DataFrame) -> np.ndarray:
    """Collect a ``cluster, centre`` table as a dense matrix after a size check."""
    shape = centres.agg(F.count("*").alias("k"), F.max(F.size("centre")).alias("w"),
                        F.max("cluster").alias("top")).first()
    k, w = int(shape["k"]), int(shape["w"] or 0)
    if k * w * 8 > MAX_CENTRE_BYTES:
        raise ValueError(f"{k} centres of width {w} exceed the broadcast limit")
    if shape["top"] is not None and int(shape["top"]) != k - 1:
        raise ValueError("centre clusters must be numbered 0 .. k-1")
    mat = np.zeros((k, w))
    for r in centres.select("cluster", "centre").collect():
        mat[r["cluster"], : len(r["centre"])] = r["centre"]
    return mat


def assign_clusters(table: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``cluster``: the nearest of the given centres, ties to the lower index."""
    mat = centre_matrix(centres)
    near = nearest_centre(table.sparkSession, mat)
    return table.withColumn("_near", near).withColumn("cluster", F.col("_near.cluster")).drop("_near")


def mean_centres(assigned: DataFrame, cluster_col: str = "cluster", width: int | None = None) -> DataFrame:
    """``cluster, centre``: the mean vector of each cluster's rows (dense)."""
    if width is None:
        width = int(assigned.select(F.max(F.array_max("bucket_ids"))).first()[0] or 0) + 1
    most = MAX_CENTRE_BYTES // (8 * width)
    if assigned.select(cluster_col).distinct().limit(most + 1).count() > most:
        raise ValueError(f"the centres of more than {most} clusters of width {width} exceed the broadcast limit")
    vector = arrays_to_vector("bucket_ids", "weights", width)
    means = assigned.select(F.col(cluster_col).cast("int").alias("cluster"), vector.alias("_v")).groupBy("cluster").agg(Summarizer.mean(F.col("_v")).alias("_mean"))
    return means.select("cluster", vector_to_array("_mean").alias("centre"))


def silhouette(assigned: DataFrame, features_col: str = "features", cluster_col: str = "cluster",
               known_clusters: int | None = None):
    """Mean silhouette under squared Euclidean distance; ``None`` with one cluster.

    ``known_clusters``, when the caller already counted the clusters in use,
    saves the pass that checks for a single cluster.
    """
    n_clusters = (known_clusters if known_clusters is not None
                  else assigned.select(cluster_col).distinct().limit(2).count())
    if n_clusters < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=features_col, predictionCol=cluster_col,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assigned.withColumn(cluster_col, F.col(cluster_col).cast("double"))))


def within_cluster_ss(assigned: DataFrame, centres: DataFrame | None = None,
                      cluster_col: str = "cluster") -> float:
    """Sum of squared distances of rows to their cluster's centre.

    With no ``centres`` the centre of a cluster is the mean of its rows.
    """
    per_row = assigned.select(cluster_col, "bucket_ids", "weights", squared_norm("weights").alias("q"))
    stats = per_row.groupBy(cluster_col).agg(F.count("*").alias("n"), F.sum("q").alias("q"))
    sums = (per_row.select(cluster_col, F.explode(F.arrays_zip("bucket_ids", "weights")).alias("e"))
            .groupBy(cluster_col, F.col("e.bucket_ids").alias("bucket"))
            .agg(F.sum("e.weights").alias("s")))
    if centres is None:
        cross = sums.groupBy(cluster_col).agg(F.sum(F.col("s") * F.col("s")).alias("ss"))
        total = (stats.join(cross, cluster_col, "left")
                 .agg(F.sum(F.col("q") - F.coalesce(F.col("ss"), F.lit(0.0)) / F.col("n"))).first()[0])
    else:
        # Only non-zero centre entries can meet a row's entries.
        cent = (centres.select(F.col("cluster").alias(cluster_col), F.posexplode("centre").alias("bucket", "c"))
                .where(F.col("c") != 0.0))
        dot = (sums.join(cent, [cluster_col, "bucket"])
               .groupBy(cluster_col).agg(F.sum(F.col("s") * F.col("c")).alias("dot")))
        norms = centres.select(F.col("cluster").alias(cluster_col), squared_norm("centre").alias("cc"))
        total = (stats.join(dot, cluster_col, "left").join(norms, cluster_col, "left")
                 .agg(F.sum(F.col("q") - 2.0 * F.coalesce(F.col("dot"), F.lit(0.0))
                            + F.col("n") * F.coalesce(F.col("cc"), F.lit(0.0)))).first()[0])
    return max(float(total or 0.0), 0.0)


def model_wss(model, assigned: DataFrame) -> float:
    """Sum of squared distances of rows to their fitted centres, in one pass.

    Each row's distance to its own centre is computed against the broadcast
    centre matrix (k x width, size-checked); only the sum leaves the tasks.
    """
    return wss_and_used(model, assigned)[0]


def wss_and_used(model, assigned: DataFrame, cluster_col: str = "cluster"):
    """``(wss, number of clusters holding rows)`` of a fitted model, in one pass."""
    centres = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    dist = distance_to_cluster(assigned.sparkSession, centres, cluster=cluster_col)
    got = (assigned.select(dist.alias("d"), F.col(cluster_col).alias("c"))
           .agg(F.sum("d").alias("wss"), F.count_distinct("c").alias("used")).first())
    return max(float(got["wss"] or 0.0), 0.0), int(got["used"])


def sweep_k(vectors_table: DataFrame, ks=range(10, 101, 10), algorithm: str = "kmeans",
            max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED, keep_best: bool = False):
    """Fit for each k and score each fit by silhouette and WSS.

    ``vectors_table`` carries ``bucket_ids`` and ``weights``, which are held in
    memory once; all fits share their passes over them.  Returns the sweep table and,
    when ``keep_best`` is set, the best fit's ``(k, silhouette, assign)``, or the
    first fit's if no silhouette is defined; ``assign`` adds ``cluster`` to such a table.
    """
    spark, ks = vectors_table.sparkSession, [int(k) for k in ks]
    data = spread_rows(vectors_table.select("bucket_ids", "weights"), SWEPT_ROWS).persist()
    width = int(data.select(F.max(F.array_max("bucket_ids"))).first()[0] or 0) + 1
    if isinstance(clusterer(algorithm), KMeans):
        fits = fit_many(data, ks, width, int(max_iter), int(seed), DEFAULT_TOL, DEFAULT_INIT_STEPS)
        scores = score_many(data, fits)
    else:
        tree = bisecting.grow(data, max(ks), width, int(max_iter), int(seed))
        scores = bisecting.scores(data, tree, ks)
    data.unpersist()
    rows = [(k, s, w) for k, (s, w) in zip(ks, scores)]
    at = max(range(len(ks)), key=lambda i: (rows[i][1] is not None, rows[i][1] or 0.0, ks[i] if rows[i][1] is not None else -i))

    def assign(table: DataFrame) -> DataFrame:
        near = nearest_centre(spark, fits[at])["cluster"] if isinstance(clusterer(algorithm), KMeans) else bisecting.cluster_of(table, tree, ks[at])
        return table.withColumn("cluster", near)

    best = (*rows[at][:2], assign)
    schema = T.StructType([T.StructField("k", T.IntegerType(), False),
                           T.StructField("silhouette", T.DoubleType(), True),
                           T.StructField("wss", T.DoubleType(), False)])
    sweep = spark.createDataFrame(rows, schema)
    return (sweep, best) if keep_best else sweep


def best_k(sweep: DataFrame) -> DataFrame:
    """The row with the highest silhouette, ties to the larger k; nulls never win."""
    return (sweep.where(F.col("silhouette").isNotNull())
            .orderBy(F.desc("silhouette"), F.desc("k")).limit(1)
            .select(F.col("k").cast("int").alias("k"), F.col("silhouette").cast("double").alias("silhouette")))


def lloyd_from_first_rows(table: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                          key: str = "post_id", width: int | None = None) -> DataFrame:
    """Lloyd's k-means from a start fixed by the data.

    Centre ``j`` starts at the vector of the row with the ``(j+1)``-th
    smallest distinct ``key``.  Each iteration assigns every row to its
    nearest centre (ties to the lower index) with the centres broadcast, then
    moves each centre to the mean of its rows, of which only sums leave the
    tasks; an empty cluster keeps its centre.  Stops after
    ``max_iter`` iterations or when no assignment changes.  Returns
    ``post_id, user_id, cluster, distance`` (squared distance to the final
    centre of the row's cluster).
    """
    spark = table.sparkSession
    if width is None:
        width = int(table.select(F.max(F.array_max("bucket_ids"))).first()[0] or 0) + 1
    data = stable(table.select("post_id", "user_id", "bucket_ids", "weights"))
    ids = [row[0] for row in data.select(key).distinct().orderBy(key).limit(int(k)).collect()]
    firsts = data.where(F.col(key).isin(ids)).dropDuplicates([key]).select(key, "bucket_ids", "weights").orderBy(key).collect()
    centres = np.zeros((len(firsts), width))
    for j, r in enumerate(firsts):
        centres[j, r["bucket_ids"]] = r["weights"]
    blocks, previous = packed(data).persist(), centres
    for step in range(int(max_iter)):
        total = _sums_and_changes(blocks, centres, previous if step else None)
        n = total[:, width:width + 1]
        previous, centres = centres, np.where(n > 0, total[:, :width] / np.maximum(n, 1), centres)
        if not total[:, width + 1].any():
            break
    blocks.unpersist()
    assigned = data.withColumn("cluster", nearest_centre(spark, previous)["cluster"])
    return assigned.select("post_id", "user_id", "cluster", distance_to_cluster(spark, centres).alias("distance"))


def _sums_and_changes(blocks: DataFrame, centres: np.ndarray, previous: np.ndarray | None) -> np.ndarray:
    """For each centre the sum of the rows nearest to it, their number, and how many were not nearest to the previous one."""
    spark, (k, width) = blocks.sparkSession, centres.shape
    shipped = [broadcast_centres(spark, own) for own in (centres, previous) if own is not None]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [(own.value, np.einsum("ij,ij->i", own.value, own.value)) for own in shipped]
        total = np.zeros((k, width + 2))
        for sizes, ids, weights in unpacked(batches):
            near, *last = (distances(*own, sizes, ids, weights).argmin(axis=0) for own in sets)
            np.add.at(total.reshape(-1), np.repeat(near, sizes) * (width + 2) + ids, weights)
            total[:, width] += np.bincount(near, minlength=k)
            total[:, width + 1] += np.bincount(near[near != last[0]] if last else near, minlength=k)
        yield from pieces(total)

    total = sum_pieces(blocks.mapInArrow(add, PIECES), (k, width + 2))
    for own in shipped:
        own.unpersist()
    return total


def timed_fit(vectors: DataFrame, algorithm: str, k: int, max_iter: int, seed: int):
    """Fit and return ``(model, seconds)``; used by scaling studies."""
    t0 = time.perf_counter()
    model = fit(vectors, algorithm, k, max_iter, seed)
    return model, time.perf_counter() - t0
