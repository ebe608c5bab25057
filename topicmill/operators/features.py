"""Hashed TF-IDF features.

Term frequencies come from Spark ML's ``HashingTF`` (32-bit MurmurHash3,
x86 variant, seed 42, over UTF-8 bytes; non-negative remainder by the
width) and the weights from ``IDF`` / ``IDFModel``; all of it runs in the JVM
and adds no shuffle except the document-frequency aggregation, whose result
is one number per bucket.  Feature tables are written as two aligned arrays
(``bucket_ids`` ascending, ``weights``), converted to and from vectors inside
the JVM (:mod:`topicmill.functions.vectors`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.vectors import arrays_to_vector, vector_parts
from .cleaning import drop_null_text

DEFAULT_WIDTH = 8192
DEFAULT_MIN_DOC_FREQ = 5
FEATURE_COLUMNS = ("post_id", "user_id", "tokens", "bucket_ids", "weights")


def hashed_tf(cleaned: DataFrame, width: int = DEFAULT_WIDTH, tokens_col: str = "tokens",
              out_col: str = "tf") -> DataFrame:
    """Add a sparse term-frequency vector of ``width`` buckets."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=int(width)).transform(cleaned)


def with_arrays(df: DataFrame, vector_col: str, ids_col: str, values_col: str) -> DataFrame:
    """Replace a sparse vector column by its ids and values arrays."""
    parts = vector_parts(vector_col)
    return (df.withColumn("_parts", parts)
            .withColumn(ids_col, F.col("_parts.indices"))
            .withColumn(values_col, F.col("_parts.values"))
            .drop("_parts", vector_col))


def hashed_tf_table(cleaned: DataFrame, width: int = DEFAULT_WIDTH,
                    keys=("post_id", "user_id")) -> DataFrame:
    """``keys, bucket_ids, tf``: the term-frequency vector as aligned arrays."""
    tf = hashed_tf(cleaned, width).select(*keys, "tf")
    return with_arrays(tf, "tf", "bucket_ids", "tf_values").withColumnRenamed("tf_values", "tf")


def document_frequency(bucket_rows: DataFrame, width: int = DEFAULT_WIDTH,
                       min_doc_freq: int = DEFAULT_MIN_DOC_FREQ,
                       ids_col: str = "bucket_ids") -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket ``0 .. width-1``.

    ``idf = ln((N + 1) / (doc_freq + 1))`` when ``doc_freq >= min_doc_freq``,
    else 0, with ``N`` the number of rows.  The per-bucket counts are
    combined map-side, so the shuffle carries at most ``width`` rows per task.
    """
    spark = bucket_rows.sparkSession
    counts = bucket_rows.select(F.explode(F.array_distinct(ids_col)).alias("bucket")).groupBy("bucket").count()
    n_rows = bucket_rows.count()
    buckets = spark.range(int(width)).select(F.col("id").cast("int").alias("bucket"))
    df = (buckets.join(counts, "bucket", "left")
          .select("bucket", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("doc_freq")))
    idf = F.when(F.col("doc_freq") >= int(min_doc_freq),
                 F.log(F.lit(float(n_rows + 1)) / (F.col("doc_freq") + 1.0))).otherwise(F.lit(0.0))
    return df.withColumn("idf", idf)


def fit_idf(tf_vectors: DataFrame, min_doc_freq: int = DEFAULT_MIN_DOC_FREQ,
            tf_col: str = "tf", out_col: str = "features") -> IDFModel:
    """Fit inverse document frequencies over all rows of ``tf_vectors``."""
    return IDF(inputCol=tf_col, outputCol=out_col, minDocFreq=int(min_doc_freq)).fit(tf_vectors)


@dataclass
class FeatureSet:
    """Featurised posts: vectors for Spark ML plus the fitted IDF model."""

    vectors: DataFrame  # post_id, user_id, tokens, tf, features
    idf_model: IDFModel
    width: int

    def table(self, keep_vectors: bool = False) -> DataFrame:
        """The five stored columns: ids, tokens, ascending bucket ids, weights; with ``keep_vectors`` also ``features``."""
        out = self.vectors.select("post_id", "user_id", "tokens", "features")
        if keep_vectors:
            return with_arrays(out.withColumn("_vector", F.col("features")), "features", "bucket_ids", "weights").withColumnRenamed("_vector", "features")
        return with_arrays(out, "features", "bucket_ids", "weights")

    def tf_table(self) -> DataFrame:
        out = self.vectors.select("post_id", "user_id", "tf")
        return with_arrays(out, "tf", "bucket_ids", "tf_values").withColumnRenamed("tf_values", "tf")


def featurize(cleaned: DataFrame, width: int = DEFAULT_WIDTH,
              min_doc_freq: int = DEFAULT_MIN_DOC_FREQ, persist: bool = True) -> FeatureSet:
    """Hashed TF-IDF over the cleaned rows; IDF is fitted once on all of them.

    The term-frequency table is persisted (memory, spilling to disk) because
    the IDF fit and every later use read it.
    """
    tf = hashed_tf(cleaned, width)
    if persist:
        tf = tf.persist()
    model = fit_idf(tf, min_doc_freq)
    return FeatureSet(model.transform(tf), model, int(width))


def feature_vectors(table: DataFrame, width: int, out_col: str = "features") -> DataFrame:
    """Add a sparse vector column rebuilt from a stored feature table."""
    return table.withColumn(out_col, arrays_to_vector("bucket_ids", "weights", width))


def infer_width(table: DataFrame) -> int:
    """Smallest width that holds every bucket id of a stored table."""
    top = table.select(F.max(F.array_max("bucket_ids"))).first()[0]
    return int(top) + 1 if top is not None else 1


def quick_features(posts: DataFrame, width: int = 20, min_doc_freq: int = 0,
                   text_col: str = "text", key: str = "post_id") -> DataFrame:
    """TF-IDF of raw lower-cased whitespace tokens, with no other cleaning.

    Empty tokens are hashed like any other.  Returns ``key, bucket_ids, weights``.
    """
    rows = drop_null_text(posts, text_col)
    pieces = rows.select(key, F.split(tx.lowercase(text_col), tx.SEPARATOR_CLASS, -1).alias("_p"))
    toks = pieces.select(key, F.when(F.size("_p") == 1, F.col("_p"))
                         .otherwise(tx.drop_trailing_empty("_p")).alias("tokens"))
    tf = hashed_tf(toks, width).persist()
    model = fit_idf(tf, min_doc_freq)
    out = model.transform(tf).select(key, "features")
    return with_arrays(out, "features", "bucket_ids", "weights")


def features_to_columns(table: DataFrame, buckets, keys=("post_id", "user_id")) -> DataFrame:
    """One ``f_<bucket>`` double column per listed bucket, 0.0 where absent."""
    m = F.map_from_arrays("bucket_ids", "weights")
    cols = [F.coalesce(m[F.lit(int(b))], F.lit(0.0)).alias(f"f_{int(b)}") for b in buckets]
    return table.select(*keys, *cols)


def vocabulary_size(cleaned: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """One row, ``n_terms``: exact number of distinct tokens."""
    return (cleaned.select(F.explode(tokens_col).alias("token"))
            .agg(F.count_distinct("token").cast("bigint").alias("n_terms")))


def approx_vocabulary_size(cleaned: DataFrame, tokens_col: str = "tokens",
                           rsd: float = 0.01) -> DataFrame:
    """One row, ``n_terms_est``: HyperLogLog++ estimate of the distinct tokens."""
    return (cleaned.select(F.explode(tokens_col).alias("token"))
            .agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("n_terms_est")))
