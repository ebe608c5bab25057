"""Whole jobs: featurise, cluster, report, profile, collect.

Each job takes paths (any Hadoop URI) and the caller's session, reads its
inputs, writes its outputs and returns what it wrote as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as cl
from ..operators import features as ft
from ..operators import mixtures as mx
from ..operators import reports as rp
from ..operators.cleaning import Cleaner
from ..operators.sampling import DEFAULT_SEED, DEFAULT_SIZES, nested_samples
from ..sources import store
from ..sources.posts import read_posts_csv
from ..sources.tables import spread_rows
from ..workspace import write_scratch


def featurize_posts(posts: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
                    width: int | None = ft.DEFAULT_WIDTH, min_doc_freq: int = ft.DEFAULT_MIN_DOC_FREQ,
                    auto_width: bool = False) -> ft.FeatureSet:
    """Clean and featurise; ``auto_width`` sizes the vector to the vocabulary."""
    cleaned = Cleaner(lexicon, exceptions)(spread_rows(posts))
    if auto_width:
        # Two passes over the cleaned rows: one to size the vector, one to hash.
        cleaned = cleaned.persist()
        width = int(ft.vocabulary_size(cleaned).first()["n_terms"]) or 1
    return ft.featurize(cleaned, width, min_doc_freq)


def featurize_job(spark: SparkSession, posts_csv: str, lexicon_path: str, exceptions_path: str,
                  output: str, width: int = ft.DEFAULT_WIDTH, min_doc_freq: int = ft.DEFAULT_MIN_DOC_FREQ,
                  auto_width: bool = False, slice_sizes=None, seed: int = DEFAULT_SEED) -> dict:
    """Read headerless posts CSV, featurise, write Parquet.

    With ``slice_sizes`` the table goes to ``output/complete`` and nested
    samples of each size not above the row count to ``output/slice_<size>``,
    all with the one IDF fitted before slicing.
    """
    posts = read_posts_csv(spark, posts_csv)
    fs = featurize_posts(posts, spark.read.parquet(lexicon_path), spark.read.parquet(exceptions_path),
                         width, min_doc_freq, auto_width)
    table = fs.table().persist()
    if slice_sizes is None:
        store.write_features(table, output)
        return {"width": fs.width, "written": [output]}
    n = table.count()
    samples = nested_samples(table, slice_sizes, seed, n_rows=n)
    names = store.write_slices(samples, table, output)
    return {"width": fs.width, "rows": n, "written": names}


def featurize_slices(table: DataFrame, out: str, sizes=DEFAULT_SIZES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write nested slices and ``complete`` from one feature table; return them tagged."""
    table = table.persist()
    n = table.count()
    names = store.write_slices(nested_samples(table, sizes, seed, n_rows=n), table, out)
    return store.read_slices(table.sparkSession, out, names)


def fit_vectors(table: DataFrame, width: int) -> DataFrame:
    """Only the vectors of a stored feature table, held in memory in parts of bounded size."""
    return ft.feature_vectors(spread_rows(table.select("bucket_ids", "weights")), width).select("features").persist()


def cluster_features(spark: SparkSession, features_path: str, output: str, algorithm: str = "kmeans",
                     k: int = cl.DEFAULT_K, max_iter: int = cl.DEFAULT_MAX_ITER, seed: int = cl.DEFAULT_SEED,
                     report: bool = True) -> DataFrame:
    """Fit on a stored feature table; write ``output/predictions`` and, with
    ``report``, the term report under ``output/terms``.  Returns the
    assignments read back."""
    cl.clusterer(algorithm, k, max_iter, seed)  # reject unknown names before reading anything
    table = store.read_feature_table(spark, features_path)
    width = ft.infer_width(table)
    vectors = fit_vectors(table, width)
    model = cl.fit(vectors, algorithm, k, max_iter, seed)
    vectors.unpersist()
    assigned = cl.assign_with_model(model, ft.feature_vectors(table, width)).drop("features")
    path = store.write_assignments(assigned, output)
    result = spark.read.parquet(path)
    if report:
        store.write_cluster_terms(rp.cluster_terms(result), f"{output}/terms")
    return result.select("post_id", "user_id", "tokens", "cluster")


def find_k(spark: SparkSession, features_path: str, output: str, ks=range(10, 101, 10), algorithm: str = "kmeans",
           max_iter: int = cl.DEFAULT_MAX_ITER, seed: int = cl.DEFAULT_SEED) -> DataFrame:
    """Sweep k and keep the best by silhouette, ties to the larger k; the first k
    if no silhouette is defined.  Writes its assignments under ``output/predictions`` and its
    term report under ``output/terms``; returns the sweep with ``chosen``."""
    table = store.read_feature_table(spark, features_path)
    vectors = ft.feature_vectors(table, ft.infer_width(table))
    sweep, best = cl.sweep_k(vectors, ks, algorithm, max_iter, seed, keep_best=True)
    path = store.write_assignments(best[2](vectors).drop("features"), output)
    store.write_cluster_terms(rp.cluster_terms(spark.read.parquet(path)), f"{output}/terms")
    return sweep.withColumn("chosen", F.col("k") == best[0])


def cluster_term_report(assigned: DataFrame, out: str) -> DataFrame:
    """Write every (cluster, token, n) as CSV folders per cluster; return them read back."""
    store.write_cluster_terms(rp.cluster_terms(assigned), out)
    return store.read_cluster_terms(assigned.sparkSession, out)


def profile_user(spark: SparkSession, assignments_path: str, user_id: int, n: int = 10) -> DataFrame:
    """One author's ``n`` most frequent clusters from a stored assignment table."""
    return rp.profile_user(spark.read.parquet(assignments_path), user_id, n)


def kmeans_scaling(spark: SparkSession, slices_root: str, names, k: int = 100,
                   max_iter: int = cl.DEFAULT_MAX_ITER, seed: int = cl.DEFAULT_SEED,
                   width: int | None = None):
    """Fit k-means separately on each slice; return ``(table, seconds)``.

    The table holds ``slice, n_rows, k, n_clusters, wss``; ``seconds`` maps
    each slice to its wall-clock fit time.  ``width`` is the feature width
    the slices were written with (read from the data when not given).
    """
    rows, seconds = [], {}
    for name in names:
        table = spark.read.parquet(f"{slices_root}/{name}")
        size = width or ft.infer_width(table)
        vectors = fit_vectors(table, size)
        n_rows = vectors.count()
        model, seconds[name] = cl.timed_fit(vectors, "kmeans", k, max_iter, seed)
        vectors.unpersist()
        assigned = cl.assign_with_model(model, ft.feature_vectors(table, size))
        wss, n_clusters = cl.wss_and_used(model, assigned)
        rows.append((name, int(n_rows), int(k), int(n_clusters), float(wss)))
    table = spark.createDataFrame(rows, "slice string, n_rows bigint, k int, n_clusters int, wss double")
    return table, seconds


def user_topic_profiles(posts: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
                        k: int = cl.DEFAULT_K, max_iter: int = cl.DEFAULT_MAX_ITER,
                        seed: int = cl.DEFAULT_SEED, n: int = 10) -> DataFrame:
    """Featurise, fit k-means and give every author their ``n`` main clusters."""
    fs = featurize_posts(posts, lexicon, exceptions)
    vectors = fs.vectors.select("post_id", "user_id", "features").persist()
    model = cl.fit_kmeans(vectors, k, max_iter, seed)
    return rp.user_top_clusters(cl.assign_with_model(model, vectors), n)


def topic_mixtures(cleaned: DataFrame, terms_path: str, k: int = cl.DEFAULT_K, max_iter: int = cl.DEFAULT_MAX_ITER,
                   seed: int = cl.DEFAULT_SEED) -> DataFrame:
    """Learn ``k`` topics and give every cleaned row its mix of them as ``mixture`` and ``topic``.

    The topics' tokens are written to ``terms_path``, highest weight first.  Without any row both tables are empty.
    """
    rows = write_scratch(cleaned, "mixture-rows")
    fitted = mx.fit_mixtures(rows, k, max_iter, seed)
    if fitted is None:
        terms = rows.sparkSession.createDataFrame([], "topic int, rank int, token string, weight double")
        mixed = rows.select("*", F.lit(None).cast("array<double>").alias("mixture"), F.lit(None).cast("int").alias("topic"))
    else:
        terms, mixed = mx.topic_terms(rows.sparkSession, *fitted), mx.add_mixtures(rows, *fitted)
    terms.repartitionByRange("topic", "rank").sortWithinPartitions("topic", "rank").write.mode("errorifexists").parquet(terms_path)
    return mixed
