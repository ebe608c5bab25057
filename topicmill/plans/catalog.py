"""Ready-made queries over a folder of input tables.

Each function takes the session and a folder holding ``post_texts``,
``lexicon``, ``lemma_exceptions`` and ``stream_lines`` (one Parquet dataset
each) and returns a DataFrame.  They are the library's entry points for the
standard reports; jobs that write files put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import clustering as cl
from ..operators import features as ft
from ..operators import influence
from ..operators import reports as rp
from ..operators import sampling as sp
from ..operators.cleaning import Cleaner, drop_empty_tokens, drop_null_text, explode_tokens as _explode
from ..operators.cleaning import posts_of_user as _posts_of_user
from ..operators.cleaning import tokenized
from ..operators.phrases import find_phrases, join_phrases
from ..operators.sketches import approx_top_terms as _approx_top_terms
from ..sources import store
from ..sources.posts import author_lines as _author_lines
from ..sources.posts import current_posts as _current_posts
from ..sources.posts import posts_from_lines, posts_table, read_posts_csv, write_posts_csv
from ..sources.tables import PostTables, read_table, spread_rows
from ..streaming import feed
from ..streaming import jobs as sj
from ..streaming import topics
from . import jobs
from ..workspace import new_folder, write_scratch

FEATURE_BUCKETS = tuple(range(16))


def _tables(spark: SparkSession, data_dir: str) -> PostTables:
    return PostTables(spark, data_dir)


def cleaner_for(spark: SparkSession, data_dir: str) -> Cleaner:
    """The cleaning chain for a folder's word lists as they are now."""
    t = _tables(spark, data_dir)
    return Cleaner(t.lexicon, t.exceptions)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaner_for(spark, data_dir)(_tables(spark, data_dir).posts)


def _features(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> ft.FeatureSet:
    t = _tables(spark, data_dir)
    return jobs.featurize_posts(t.raw_posts(), t.lexicon, t.exceptions, width)


def _feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the vectors it comes from."""
    return _features(spark, data_dir).table(keep_vectors=True)


def _text_step(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    posts = _tables(spark, data_dir).posts
    return posts.select("post_id", fn(F.col("text")).alias("text_out"))


# --- text steps ---------------------------------------------------------------

def strip_urls(spark, data_dir):
    return _text_step(spark, data_dir, tx.strip_urls)


def strip_mentions(spark, data_dir):
    return _text_step(spark, data_dir, tx.strip_mentions)


def lowercase(spark, data_dir):
    return _text_step(spark, data_dir, tx.lowercase)


def strip_punctuation(spark, data_dir):
    return _text_step(spark, data_dir, tx.strip_punctuation)


def normalize_text(spark, data_dir):
    posts = _tables(spark, data_dir).posts
    return posts.select("post_id", "user_id", tx.normalize_text(F.col("text")).alias("clean_text"))


def tokenize(spark, data_dir):
    return tokenized(_tables(spark, data_dir).posts)


def drop_null_text_query(spark, data_dir):
    return drop_null_text(_tables(spark, data_dir).posts).select("post_id", "user_id", "text")


def drop_empty_tokens_query(spark, data_dir):
    return drop_empty_tokens(tokenized(_tables(spark, data_dir).posts))


def lemmatize(spark, data_dir):
    return cleaner_for(spark, data_dir).lemmas(_tables(spark, data_dir).posts)


def remove_stopwords(spark, data_dir):
    return cleaner_for(spark, data_dir).words(_tables(spark, data_dir).posts)


def keep_content_tokens(spark, data_dir):
    return _cleaned(spark, data_dir).withColumnRenamed("tokens", "content")


def clean_tokens(spark, data_dir):
    return _cleaned(spark, data_dir)


def format_array(spark, data_dir):
    rows = cleaner_for(spark, data_dir).all_rows(_tables(spark, data_dir).posts)
    return rows.select("post_id", tx.format_array(F.col("tokens")).alias("tokens_text"))


def explode_tokens(spark, data_dir):
    return _explode(_cleaned(spark, data_dir))


def posts_of_user(spark, data_dir, user_id: int):
    # Cleaning works row by row, so the author filter goes first and reaches the scan.
    return cleaner_for(spark, data_dir)(_posts_of_user(_tables(spark, data_dir).raw_posts(), user_id))


def row_count(spark, data_dir):
    return _cleaned(spark, data_dir).agg(F.count("*").cast("bigint").alias("n_rows"))


def vocabulary_size(spark, data_dir):
    return ft.vocabulary_size(_cleaned(spark, data_dir))


def approx_vocabulary_size(spark, data_dir):
    return ft.approx_vocabulary_size(_cleaned(spark, data_dir))


def approx_top_terms(spark, data_dir):
    return _approx_top_terms(_cleaned(spark, data_dir))


# --- features -----------------------------------------------------------------

def hashed_tf(spark, data_dir):
    return ft.hashed_tf_table(_cleaned(spark, data_dir))


def fit_idf(spark, data_dir):
    tf = ft.hashed_tf_table(_cleaned(spark, data_dir)).persist()
    return ft.document_frequency(tf)


def tfidf(spark, data_dir):
    return _features(spark, data_dir).table().select("post_id", "user_id", "bucket_ids", "weights")


def select_features(spark, data_dir):
    return _features(spark, data_dir).table()


def quick_features(spark, data_dir):
    return ft.quick_features(spread_rows(_tables(spark, data_dir).raw_posts()))


def features_to_columns(spark, data_dir):
    return ft.features_to_columns(_features(spark, data_dir).table(), FEATURE_BUCKETS)


def featurize_auto_width(spark, data_dir):
    t = _tables(spark, data_dir)
    fs = jobs.featurize_posts(t.raw_posts(), t.lexicon, t.exceptions, auto_width=True)
    out = new_folder(spark, "features-auto")
    store.write_features(fs.table(), out)
    return store.read_feature_table(spark, out)


def write_features(spark, data_dir):
    out = new_folder(spark, "features")
    store.write_features(_features(spark, data_dir).table(), out)
    return store.read_feature_table(spark, out)


def featurize_slices(spark, data_dir):
    return jobs.featurize_slices(_features(spark, data_dir).table(), new_folder(spark, "slices"))


def write_slices(spark, data_dir):
    return featurize_slices(spark, data_dir)


def seeded_shuffle(spark, data_dir):
    return sp.seeded_shuffle(_cleaned(spark, data_dir))


def nested_samples(spark, data_dir, sizes=sp.DEFAULT_SIZES):
    return sp.nested_samples(_cleaned(spark, data_dir).persist(), sizes)


# --- clustering ---------------------------------------------------------------

def _fit_input(spark, data_dir) -> DataFrame:
    """Only the vector column, straight from the IDF model, for fitting."""
    return _features(spark, data_dir).vectors.select("features").persist()


def fit_kmeans(spark, data_dir):
    return cl.centres_frame(spark, cl.fit_kmeans(_fit_input(spark, data_dir)))


def fit_bisecting_kmeans(spark, data_dir):
    return cl.centres_frame(spark, cl.fit_bisecting_kmeans(_fit_input(spark, data_dir)))


def _cluster_job(spark, data_dir, algorithm):
    features = new_folder(spark, "features")
    store.write_features(_features(spark, data_dir).table(), features)
    return jobs.cluster_features(spark, features, new_folder(spark, f"clusters-{algorithm}"), algorithm)


def cluster_kmeans(spark, data_dir):
    return _cluster_job(spark, data_dir, "kmeans")


def cluster_bisecting(spark, data_dir):
    return _cluster_job(spark, data_dir, "b-kmeans")


def sweep_k(spark, data_dir):
    return cl.sweep_k(_feature_vectors(spark, data_dir))


def _find_k(spark, data_dir, output, algorithm="kmeans"):
    features = new_folder(spark, "features")
    store.write_features(_features(spark, data_dir).table(), features)
    return jobs.find_k(spark, features, output, algorithm=algorithm)


def find_k(spark, data_dir):
    return _find_k(spark, data_dir, new_folder(spark, "find-k"))


def find_k_bisecting(spark, data_dir):
    return _find_k(spark, data_dir, new_folder(spark, "find-k"), "b-kmeans")


def best_k_term_report(spark, data_dir):
    """Every token's occurrences per cluster of the k-means fit with the best k."""
    out = new_folder(spark, "find-k")
    k = _find_k(spark, data_dir, out).where("chosen").first()["k"]
    return store.read_cluster_terms(spark, f"{out}/terms").select(F.lit(k).alias("k"), "cluster", "token", "n")


def cluster_sizes(spark, data_dir):
    """Rows per k-means cluster, which shows a fit that puts nearly everything into one."""
    return rp.cluster_sizes(cluster_kmeans(spark, data_dir))


def kmeans_fixed_start(spark, data_dir):
    fs = _features(spark, data_dir)
    return cl.lloyd_from_first_rows(fs.table(), width=fs.width)


def kmeans_scaling_benchmark(spark, data_dir):
    root = new_folder(spark, "slices")
    fs = _features(spark, data_dir)
    table = fs.table().persist()
    n = table.count()
    names = store.write_slices(sp.nested_samples(table, sp.DEFAULT_SIZES, n_rows=n), table, root)
    result, seconds = jobs.kmeans_scaling(spark, root, names, k=100, width=fs.width)
    # The fit times go beside the slices, as a small table of their own.
    spark.createDataFrame(sorted(seconds.items()), "slice string, fit_seconds double") \
        .write.mode("errorifexists").parquet(f"{root}/fit_times")
    return result


def user_topic_profiles(spark, data_dir):
    t = _tables(spark, data_dir)
    return jobs.user_topic_profiles(t.raw_posts(), t.lexicon, t.exceptions)


# --- feed ---------------------------------------------------------------------

def _lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "stream_lines")


def _line_stream(spark, data_dir) -> DataFrame:
    # As a pattern, the path may name one file as well as a folder of files.
    return feed.read_line_stream(spark, data_dir.rstrip("/") + "/stream_lines.parque[t]")


def read_posts_json(spark, data_dir):
    return feed.feed_posts(_lines(spark, data_dir))


def author_lines(spark, data_dir):
    return _author_lines(posts_from_lines(_lines(spark, data_dir), keys=("seq", "value")))


def current_posts(spark, data_dir):
    """The feed as a posts table: each post once, as last delivered, without deleted ones."""
    return _current_posts(_lines(spark, data_dir))


def posts_from_stream(spark, data_dir):
    out = new_folder(spark, "posts-csv")
    rows = posts_table(feed.feed_posts(_lines(spark, data_dir)))
    write_posts_csv(rows, out)
    return read_posts_csv(spark, out)


def filter_post_stream(spark, data_dir):
    out, cp = new_folder(spark, "kept"), new_folder(spark, "kept-checkpoint")
    feed.run_to_table(feed.filter_posts(_line_stream(spark, data_dir)), out, cp)
    return spark.read.parquet(out)


def stream_rejects(spark, data_dir):
    out, cp = new_folder(spark, "rejects"), new_folder(spark, "rejects-checkpoint")
    feed.run_to_table(feed.reject_reasons(_line_stream(spark, data_dir)), out, cp)
    return spark.read.parquet(out)


def archive_stream(spark, data_dir):
    out, cp = new_folder(spark, "archive"), new_folder(spark, "archive-checkpoint")
    feed.archive_lines(feed.filter_posts(_line_stream(spark, data_dir)), out, cp)
    return feed.read_archive(spark, out)


def archive_manifest(spark, data_dir):
    out, cp = new_folder(spark, "archive"), new_folder(spark, "archive-checkpoint")
    feed.archive_lines(feed.filter_posts(_line_stream(spark, data_dir)), out, cp)
    return feed.archive_manifest(spark, out)


def mine_stream(spark, data_dir):
    out, cp = new_folder(spark, "archive"), new_folder(spark, "archive-checkpoint")
    return sj.mine(_line_stream(spark, data_dir), out, cp, manifest_path=out + "-manifest")


def stream_clean_tokens(spark, data_dir):
    t = _tables(spark, data_dir)
    out, cp = new_folder(spark, "stream-tokens"), new_folder(spark, "stream-tokens-checkpoint")
    return sj.clean_stream(_line_stream(spark, data_dir), Cleaner(t.lexicon, t.exceptions), out, cp)


def stream_assign_clusters(spark, data_dir):
    t = _tables(spark, data_dir)
    cleaner = Cleaner(t.lexicon, t.exceptions)
    fs = ft.featurize(cleaner(spread_rows(t.raw_posts())))
    model = cl.fit_kmeans(fs.vectors.select("features").persist())
    folder = new_folder(spark, "topic-model")
    sj.save_topic_model(fs.idf_model, model, fs.width, folder)
    out, cp = new_folder(spark, "stream-topics"), new_folder(spark, "stream-topics-checkpoint")
    return sj.assign_stream(_line_stream(spark, data_dir), cleaner, folder, out, cp)


def unique_post_stream(spark, data_dir):
    """Each post of the feed once, although some lines are delivered again."""
    out, cp = new_folder(spark, "unique"), new_folder(spark, "unique-checkpoint")
    feed.run_to_table(topics.unique_posts(_line_stream(spark, data_dir)), out, cp)
    return spark.read.parquet(out)


def trending_terms(spark, data_dir):
    """Each day's ten terms that the feed uses far more than in the week before."""
    out = new_folder(spark, "terms")
    counts = topics.count_terms(_line_stream(spark, data_dir), cleaner_for(spark, data_dir), f"{out}/tokens", f"{out}/counts", f"{out}/checkpoint", ended=True)
    return topics.trending_terms(counts)


def user_communities(spark, data_dir):
    """Authors grouped by the mix of topics that they write about."""
    return rp.user_communities(cluster_kmeans(spark, data_dir))


def topic_mixtures(spark, data_dir):
    """Every post's mix of ten topics; the topics' tokens go to a table of their own."""
    return jobs.topic_mixtures(_cleaned(spark, data_dir), new_folder(spark, "topic-terms"))


def phrase_tokens(spark, data_dir):
    """Cleaned tokens with phrases joined; the phrases go to a table of their own."""
    cleaned = write_scratch(_cleaned(spark, data_dir), "phrase-tokens")
    path = new_folder(spark, "phrases")
    find_phrases(cleaned).write.mode("errorifexists").parquet(path)
    return join_phrases(cleaned, spark.read.parquet(path))


def author_influence(spark, data_dir):
    """Authors of the feed by how much influential authors reply to them."""
    return influence.author_influence(*influence.replies(_lines(spark, data_dir)))
