"""Reading the input tables of a job.

Jobs take a folder (any Hadoop URI) holding one Parquet dataset per table,
named ``<table>.parquet``.  A scan that yields fewer splits than the cluster
has cores, which only happens for small inputs, is spread round-robin over
all cores before the CPU-heavy text work; large inputs are only reshuffled
where they are then held in memory, since a task reads a whole part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Posts with their tokens and vectors take about 1 KB each in memory.
ROWS_PER_PART = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan over all cores; leave large scans alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_rows(df: DataFrame, rows: int = ROWS_PER_PART) -> DataFrame:
    """Deal a table that is about to be held in memory over all cores, with about ``rows`` rows a part at most."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df if df.rdd.getNumPartitions() >= parts else df.repartition(parts)


def read_table(spark: SparkSession, data_dir: str, name: str, spread_small: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_small else df


class PostTables:
    """The posts table with the two word lists that lemmatisation needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.posts = read_table(spark, data_dir, "post_texts", spread_small=True)
        self.lexicon = read_table(spark, data_dir, "lexicon")
        self.exceptions = read_table(spark, data_dir, "lemma_exceptions")

    def raw_posts(self) -> DataFrame:
        """The posts scan as stored, for plans that should show the pushed filters."""
        return read_table(self.spark, self.data_dir, "post_texts")
