"""Reports over cluster assignments: terms per cluster and clusters per author.

All counts are one grouped aggregation with map-side partial counts, so a
hot author or a dominant cluster is combined inside each task before the
shuffle.  Rankings work on the already aggregated rows (at most one row per
(cluster, token) or (author, cluster)): with a top-n limit a window with
Spark's per-group limit before the shuffle; for a full ranking of terms,
positions numbered across range partitions.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import squared_norm
from ..workspace import stable
from .clustering import DEFAULT_K, fit_kmeans
from .sampling import with_positions


def cluster_terms(assigned: DataFrame, top_n: int | None = None, tokens_col: str = "tokens",
                  cluster_col: str = "cluster") -> DataFrame:
    """``cluster, token, n, rank``: token occurrences per cluster.

    ``n`` counts occurrences (repeats within a list and repeated rows each
    count); ``rank`` orders a cluster's tokens by ``n`` descending, then token
    ascending (code-point order), from 1.  ``top_n`` keeps ranks up to it.
    """
    counts = (assigned.select(F.col(cluster_col).cast("int").alias("cluster"),
                              F.explode(tokens_col).alias("token"))
              .groupBy("cluster", "token").agg(F.count("*").alias("n")))
    if top_n is not None:
        # Spark limits each cluster to top_n rows before and after the shuffle.
        w = Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("token"))
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(top_n))
    else:
        # Every row is ranked: number all rows in (cluster, n desc, token)
        # order across range partitions, so a cluster with a huge vocabulary
        # is spread over many tasks; a cluster's rank is its offset from the
        # cluster's first position (one row per cluster).
        ordered = with_positions(counts.withColumn("_neg", -F.col("n")), ["cluster", "_neg", "token"], "_pos")
        first = ordered.groupBy("cluster").agg(F.min("_pos").alias("_first"))
        ranked = (ordered.join(F.broadcast(first), "cluster")
                  .withColumn("rank", F.col("_pos") - F.col("_first") + 1))
    return ranked.select("cluster", "token", F.col("n").cast("bigint").alias("n"), F.col("rank").cast("int"))


def cluster_top_terms(assigned: DataFrame, n: int = 10) -> DataFrame:
    """``cluster, rank, token, n``: each cluster's ``n`` most frequent tokens."""
    return cluster_terms(assigned, n).select("cluster", "rank", "token", "n")


def user_cluster_counts(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """``user_id, cluster, n_posts``; rows without an author form no group."""
    return (assigned.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.col(cluster_col).cast("int").alias("cluster"))
            .agg(F.count("*").cast("bigint").alias("n_posts")))


def user_top_clusters(assigned: DataFrame, n: int = 10, cluster_col: str = "cluster") -> DataFrame:
    """``user_id, rank, cluster, n_posts``: every author's ``n`` main clusters."""
    counts = user_cluster_counts(assigned, cluster_col)
    w = Window.partitionBy("user_id").orderBy(F.desc("n_posts"), F.asc("cluster"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(n))
            .select("user_id", F.col("rank").cast("int"), "cluster", "n_posts"))


def profile_user(assigned: DataFrame, user_id: int, n: int = 10,
                 cluster_col: str = "cluster") -> DataFrame:
    """``cluster, n_posts, rank``: one author's ``n`` most frequent clusters.

    The author filter is applied first, so it reaches the scan of a stored
    assignment table; an unknown author gives no rows.
    """
    rows = assigned.where(F.col("user_id") == F.lit(int(user_id)).cast("bigint"))
    counts = rows.groupBy(F.col(cluster_col).cast("int").alias("cluster")).agg(
        F.count("*").cast("bigint").alias("n_posts"))
    w = Window.orderBy(F.desc("n_posts"), F.asc("cluster"))
    # At most one row per cluster reaches this window, so one partition is fine.
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(n))
            .select("cluster", "n_posts", F.col("rank").cast("int")))


def cluster_sizes(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """``cluster, n_rows, share`` of every cluster that has rows."""
    sizes = assigned.groupBy(F.col(cluster_col).cast("int").alias("cluster")).agg(F.count("*").alias("n_rows"))
    total = sizes.agg(F.sum("n_rows").alias("_total"))
    return sizes.crossJoin(F.broadcast(total)).select("cluster", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))


def cluster_distinctive_terms(assigned: DataFrame, top_n: int = 10, tokens_col: str = "tokens",
                              cluster_col: str = "cluster") -> DataFrame:
    """``cluster, rank, token, n, score``: the tokens that a cluster holds more often than the corpus.

    ``score`` is ``n * ln(n * T / (C * A))`` with the token's count ``n`` in the
    cluster and ``A`` in all, and the sizes ``C`` of the cluster and ``T`` of all.
    """
    counts = (assigned.select(F.col(cluster_col).cast("int").alias("cluster"), F.explode(tokens_col).alias("token"))
              .groupBy("cluster", "token").agg(F.count("*").alias("n")))
    overall = counts.groupBy("token").agg(F.sum("n").alias("_a"))
    sizes = counts.groupBy("cluster").agg(F.sum("n").alias("_c"))
    total = sizes.agg(F.sum("_c").alias("_t"))
    lift = F.col("n").cast("double") * F.col("_t") / (F.col("_c").cast("double") * F.col("_a"))
    scored = (counts.join(overall, "token").join(sizes, "cluster").crossJoin(F.broadcast(total))
              .where(F.col("n").cast("decimal(38,0)") * F.col("_t") > F.col("_c").cast("decimal(38,0)") * F.col("_a"))
              .select("cluster", "token", "n", (F.col("n") * F.log(lift)).alias("score")))
    order = Window.partitionBy("cluster").orderBy(F.desc("score"), F.asc("token"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(top_n))
            .select("cluster", "rank", "token", "n", "score"))


def cluster_examples(assigned: DataFrame, posts: DataFrame, top_n: int = 5, cluster_col: str = "cluster") -> DataFrame:
    """``cluster, rank, post_id, text, similarity``: the ``top_n`` most typical posts of each cluster.

    ``assigned`` is a feature table with clusters, ``posts`` holds the texts as written.  A post
    is typical if its vector points where the mean of the cluster's unit vectors does;
    ``similarity`` is that cosine, rounded to six decimals, and ties go to the lower id.  Posts
    with equal vectors, such as reposts, weigh in the mean each but are shown once, by
    their lowest id.  Posts without any weight are left out.
    """
    weighted = F.filter(F.arrays_zip("bucket_ids", "weights"), lambda entry: entry["weights"] != 0)
    examples = stable(assigned.select(F.col(cluster_col).cast("int").alias("cluster"), "post_id", weighted.alias("entries"))
                      .where(F.size("entries") > 0)
                      .groupBy("cluster", "entries").agg(F.min("post_id").alias("post_id"), F.count("*").alias("n")))
    entries = (examples.withColumn("length", F.sqrt(squared_norm(F.col("entries.weights"))))
               .select("cluster", "post_id", "n", "length", F.inline("entries"))
               .select("cluster", "post_id", "n", F.col("bucket_ids").alias("bucket"), (F.col("weights") / F.col("length")).alias("part")))
    profile = entries.groupBy("cluster", "bucket").agg(F.sum(F.col("n") * F.col("part")).alias("mean"))
    lengths = profile.groupBy("cluster").agg(F.sqrt(F.sum(F.col("mean") * F.col("mean"))).alias("length"))
    scored = (entries.join(profile, ["cluster", "bucket"]).groupBy("cluster", "post_id").agg(F.sum(F.col("part") * F.col("mean")).alias("product"))
              .join(lengths, "cluster").select("cluster", "post_id", F.round(F.col("product") / F.col("length"), 6).alias("similarity")))
    order = Window.partitionBy("cluster").orderBy(F.desc("similarity"), F.asc("post_id"))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(top_n))
    # A few posts per cluster look for their texts, so the posts themselves stay where they are.
    return (posts.select("post_id", "text").join(F.broadcast(best), "post_id")
            .groupBy("cluster", "rank", "post_id", "similarity").agg(F.min("text").alias("text"))
            .select("cluster", "rank", "post_id", "text", "similarity"))


def topic_profiles(assigned: DataFrame, k: int = DEFAULT_K, cluster_col: str = "cluster") -> DataFrame:
    """``user_id, n_posts, profile``: the share of an author's posts in each of ``k`` clusters."""
    counts = user_cluster_counts(assigned, cluster_col)
    shares = [F.sum(F.when(F.col("cluster") == c, F.col("n_posts")).otherwise(0)) / F.sum("n_posts") for c in range(k)]
    return counts.groupBy("user_id").agg(F.sum("n_posts").alias("n_posts"), F.array(*shares).alias("profile"))


def user_communities(assigned: DataFrame, k: int = DEFAULT_K, cluster_col: str = "cluster") -> DataFrame:
    """``user_id, n_posts, profile, community``: authors grouped by k-means on their topic profiles.

    Each author is one point, however many posts they have.
    """
    profiles = stable(topic_profiles(assigned, k, cluster_col).withColumn("_v", array_to_vector("profile")))
    if profiles.isEmpty():
        return profiles.select("user_id", "n_posts", "profile", F.lit(0).alias("community"))
    model = fit_kmeans(profiles, k, features_col="_v")
    return model.transform(profiles).select("user_id", "n_posts", "profile", F.col("prediction").cast("int").alias("community"))
