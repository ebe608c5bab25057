"""Streaming jobs: collect and archive, clean as posts arrive, assign topics live.

Every job appends to files through Spark's exactly-once file sink with a
checkpoint, so it can be stopped and started again on the same folders; the
final tables then hold each input line's result once.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import sketches
from ..operators.cleaning import Cleaner
from . import feed


def mine(lines: DataFrame, archive_path: str, checkpoint: str, keywords=feed.DEFAULT_KEYWORDS,
         languages=feed.DEFAULT_LANGUAGES, max_records: int = feed.DEFAULT_MAX_RECORDS,
         manifest_path: str | None = None) -> DataFrame:
    """Filter a feed and archive the kept raw lines as gzip JSON lines.

    Runs everything available, then adds the files that are new since the last
    run to the manifest table at ``manifest_path`` (one row per committed
    file) and returns the archived lines.
    """
    spark = lines.sparkSession
    feed.archive_lines(feed.filter_posts(lines, keywords, languages), archive_path, checkpoint, max_records)
    if manifest_path:
        try:
            known = spark.read.schema(feed.MANIFEST_SCHEMA).parquet(manifest_path)
        except AnalysisException:  # the first run
            known = spark.createDataFrame([], feed.MANIFEST_SCHEMA)
        feed.archive_manifest(spark, archive_path, known).write.mode("append").parquet(manifest_path)
    return feed.read_archive(spark, archive_path)


def clean_stream(lines: DataFrame, cleaner: Cleaner, table_path: str, checkpoint: str) -> DataFrame:
    """Append ``seq, id, user_id, tokens`` of posts with content tokens to a table."""
    posts = feed.feed_posts(lines).select("seq", "id", F.col("user.id").alias("user_id"), "text")
    cleaned = cleaner.content(posts, "text", keys=("seq", "id", "user_id"))
    feed.run_to_table(cleaned, table_path, checkpoint)
    return lines.sparkSession.read.parquet(table_path)


def save_topic_model(fitted_idf: IDFModel, kmeans_model, width: int, folder: str) -> None:
    """Save the IDF and k-means models of a batch fit for streaming use.

    ``folder`` must not exist yet; nothing is overwritten."""
    fitted_idf.write().save(f"{folder}/idf")
    kmeans_model.write().save(f"{folder}/kmeans")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(int(width),)], "width int").write.mode("errorifexists").parquet(f"{folder}/width")


def assign_stream(lines: DataFrame, cleaner: Cleaner, model_folder: str, table_path: str,
                  checkpoint: str) -> DataFrame:
    """Append ``seq, id, user_id, tokens, cluster`` for each arriving post,
    using the IDF weights and centres saved by :func:`save_topic_model`."""
    spark = lines.sparkSession
    width = spark.read.parquet(f"{model_folder}/width").first()["width"]
    idf = IDFModel.load(f"{model_folder}/idf")
    kmeans = KMeansModel.load(f"{model_folder}/kmeans")
    posts = feed.feed_posts(lines).select("seq", "id", F.col("user.id").alias("user_id"), "text")
    cleaned = cleaner.content(posts, "text", keys=("seq", "id", "user_id"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=int(width)).transform(cleaned)
    weighted = idf.setInputCol("tf").setOutputCol("features").transform(tf)
    assigned = (kmeans.setFeaturesCol("features").setPredictionCol("prediction").transform(weighted)
                .select("seq", "id", "user_id", "tokens", F.col("prediction").cast("int").alias("cluster")))
    feed.run_to_table(assigned, table_path, checkpoint)
    return spark.read.parquet(table_path)


def frequent_terms_stream(lines: DataFrame, cleaner: Cleaner, summary_path: str, checkpoint: str,
                          error: float = 0.001) -> None:
    """Append each micro-batch's Misra-Gries summaries of cleaned tokens.

    Summaries merge by adding counts, so
    :func:`topicmill.operators.sketches.top_from_summaries` over the summary
    table gives the frequent terms of everything seen so far, with the same
    error bound as the batch version, across stops and restarts.
    """
    posts = feed.feed_posts(lines).select("seq", "id", F.col("user.id").alias("user_id"), "text")
    cleaned = cleaner.content(posts, "text", keys=("seq", "id", "user_id"))
    feed.run_to_table(sketches.summaries(cleaned, error), summary_path, checkpoint)
