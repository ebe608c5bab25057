"""From raw documents to a deduplicated, mixed and encoded training corpus.

Every stage takes (spark, docs, folder of tables) and returns a table.  All but the
last keep the columns of ``docs``; stages hand over through Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import language, line_dedup, mixing, piece_lattice, simhash
from topicmill.llm.ranges import unused
from topicmill.sources.tables import read_table
from topicmill.workspace import write_scratch


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language (null or without a letter), and label those without a label.

    The classifier learns from the labels that the documents have; without any
    labels all documents stay.
    """
    model = language.fit(docs)
    if not model.families:
        return docs
    label, score = unused(docs, "language"), unused(docs, "language_score")
    found = language.predict(docs, model, label=label, score=score)
    return found.where(F.col(label) != language.UNKNOWN).withColumn("lang", F.coalesce("lang", label)).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that occurred before out of the texts; no document is dropped."""
    return line_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows of one id stay together."""
    groups = simhash.near_duplicate_groups(docs, words=3, radius=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw every source to its target weight; a document can appear twice."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and SentencePiece ``ids`` of every row."""
    return piece_lattice.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_scratch(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
