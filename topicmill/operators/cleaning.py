"""Turning raw posts into content-token lists.

The chain is: drop null texts, normalise, tokenise, lemmatise, remove stop
words, keep content tokens, drop emptied rows.  Every step but the lemma
lookup is a JVM expression; nothing here shuffles, so the cleaned table keeps
the partitioning of the scan and duplicate posts are never merged.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from .lemmas import lemmatizer

DEFAULT_STOP_LANGUAGES = ("english", "italian")


def drop_null_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose text is not null; empty strings stay."""
    return df.where(F.col(text_col).isNotNull())


def drop_empty_tokens(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Drop rows whose token list is null or empty."""
    return df.where(F.size(F.col(tokens_col)) > 0)


def stop_words(languages=DEFAULT_STOP_LANGUAGES, extra=()) -> list[str]:
    """Spark's built-in stop lists for ``languages`` plus ``extra`` words."""
    words: list[str] = []
    for lang in languages:
        words.extend(StopWordsRemover.loadDefaultStopWords(lang))
    words.extend(extra)
    return words


def remove_stopwords(df: DataFrame, in_col: str, out_col: str,
                     languages=DEFAULT_STOP_LANGUAGES, extra=()) -> DataFrame:
    """Remove stop words ignoring case; order and duplicates are kept."""
    remover = StopWordsRemover(inputCol=in_col, outputCol=out_col,
                               stopWords=stop_words(languages, extra),
                               caseSensitive=False, locale="en_US")
    return remover.transform(df)


def normalized(posts: DataFrame, text_col: str = "text", out_col: str = "clean_text") -> DataFrame:
    """Posts with their normalised text (null text gives null)."""
    return posts.withColumn(out_col, tx.normalize_text(F.col(text_col)))


def tokenized(posts: DataFrame, text_col: str = "text", out_col: str = "tokens",
              keys=("post_id", "user_id")) -> DataFrame:
    """Token lists of the posts with non-null text (possibly empty lists).

    Each step is its own projection so that the optimizer keeps the split
    text as one value instead of re-evaluating the regular expressions in
    every branch of the trailing-token logic.
    """
    clean = drop_null_text(posts, text_col).select(
        *keys, tx.normalize_text(F.col(text_col)).alias("_clean"))
    pieces = clean.select(*keys, F.split(tx.lowercase("_clean"), tx.SEPARATOR_CLASS, -1).alias("_pieces"))
    return pieces.select(*keys, F.when(F.size("_pieces") == 1, F.col("_pieces"))
                         .otherwise(tx.drop_trailing_empty("_pieces")).alias(out_col))


class Cleaner:
    """Reusable cleaning chain with a prepared lemma table.

    The lexicon and exception tables are turned into a broadcast lookup once,
    so that batch and streaming jobs share one set of rules.
    """

    def __init__(self, lexicon: DataFrame, exceptions: DataFrame,
                 languages=DEFAULT_STOP_LANGUAGES, extra_stop_words=(),
                 min_length: int = tx.MIN_TOKEN_LENGTH):
        self._lemmatize = lemmatizer(lexicon, exceptions)
        self.languages = tuple(languages)
        self.extra_stop_words = tuple(extra_stop_words)
        self.min_length = min_length

    def lemmas(self, posts: DataFrame, text_col: str = "text", keys=("post_id", "user_id")) -> DataFrame:
        """``keys + lemmas`` for rows with a non-empty token list."""
        # Empty lists are dropped after the lookup, never below it: a filter
        # there would be pushed into the scan and run the text chain twice.
        toks = tokenized(posts, text_col, "_raw", keys)
        return drop_empty_tokens(self._lemmatize(toks, "_raw", "lemmas").drop("_raw"), "lemmas")

    def words(self, posts: DataFrame, text_col: str = "text", keys=("post_id", "user_id")) -> DataFrame:
        """``keys + words``: lemmas without stop words, non-empty rows only."""
        lem = self.lemmas(posts, text_col, keys)
        out = remove_stopwords(lem, "lemmas", "words", self.languages, self.extra_stop_words)
        return drop_empty_tokens(out.drop("lemmas"), "words")

    def content(self, posts: DataFrame, text_col: str = "text", keys=("post_id", "user_id"),
                out_col: str = "tokens", drop_empty: bool = True) -> DataFrame:
        """``keys + tokens``: the cleaned content tokens."""
        w = self.words(posts, text_col, keys)
        out = w.select(*keys, tx.keep_content_tokens(F.col("words"), self.min_length).alias(out_col))
        return drop_empty_tokens(out, out_col) if drop_empty else out

    def all_rows(self, posts: DataFrame, text_col: str = "text", keys=("post_id", "user_id"),
                 out_col: str = "tokens") -> DataFrame:
        """Content tokens for every row with non-null text, empty lists kept."""
        raw = tokenized(posts, text_col, "_raw", keys)
        lem = self._lemmatize(raw, "_raw", "_lem")
        sw = remove_stopwords(lem, "_lem", "_words", self.languages, self.extra_stop_words)
        return sw.select(*keys, tx.keep_content_tokens(F.col("_words"), self.min_length).alias(out_col))

    def __call__(self, posts: DataFrame, text_col: str = "text", keys=("post_id", "user_id")) -> DataFrame:
        return self.content(posts, text_col, keys)


def clean_tokens(posts: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
                 text_col: str = "text", keys=("post_id", "user_id")) -> DataFrame:
    """``post_id, user_id, tokens`` for every post left with content tokens."""
    return Cleaner(lexicon, exceptions).content(posts, text_col, keys)


def explode_tokens(cleaned: DataFrame, tokens_col: str = "tokens",
                   keys=("post_id", "user_id")) -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    return cleaned.select(*keys, F.posexplode(tokens_col).alias("pos", "token"))


def posts_of_user(cleaned: DataFrame, user_id: int) -> DataFrame:
    """One author's rows.  Applied to raw posts or a stored table, the
    equality reaches the Parquet scan as a pushed filter; cleaning is row by
    row, so filtering before it gives the same rows."""
    return cleaned.where(F.col("user_id") == F.lit(int(user_id)).cast("bigint"))


def posts_in_cluster(assigned: DataFrame, cluster: int) -> DataFrame:
    """Rows assigned to one cluster."""
    return assigned.where(F.col("cluster") == F.lit(int(cluster)))
