"""Ready-made queries over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import new_folder
from . import (filter_audit, language, line_dedup, lm_scoring, mixing, piece_lattice, simhash, suffix_dedup, syncmers, token_counts,
               token_files, topk)


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional fingerprints of all documents, compared with an edited text and the next document."""
    return syncmers.document_fingerprints(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of three-word shingles, at 3 bits or fewer."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, radius=3)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def token_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded, written as Huffman-coded token files and read back: place, length and checksum of each."""
    path = new_folder(spark, "token-files")
    token_files.store_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_files.checksums(token_files.read_tokens(spark, path)).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th vector id among all other vectors, by exact integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3 : 1 : 2 and holds 1.5 times all words."""
    drawn, (size, source_size, target, shards) = mixing.draw(read_table(spark, data_dir, "documents"))
    return drawn.select("doc_id", F.col(size).alias("size"), F.col(source_size).alias("source_size"), F.col(target).alias("target"),
                        (F.col(size) * F.size(shards)).alias("taken"))


def _fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a bigram model of nine tenths of them."""
    return lm_scoring.score_texts(read_table(spark, data_dir, "documents"), training=_fold(10) != 0, held_out=_fold(10) == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language.predict(docs.select("doc_id", "text"), language.fit(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier place, already holds."""
    return line_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    encoded = piece_lattice.encode(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), decoded="decoded")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "decoded")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand in more than one place."""
    left = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents in every order in which they can run."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
