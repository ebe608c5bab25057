"""Stored tables of the pipeline: features, slices, assignments, term reports.

Writers refuse to overwrite: a path that exists raises and is left as it
was.  Feature tables are Parquet with ``post_id, user_id, tokens,
bucket_ids, weights``; assignments add ``cluster int``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import FEATURE_COLUMNS

PREDICTIONS = "predictions"
COMPLETE = "complete"


def write_features(table: DataFrame, path: str) -> None:
    table.select(*FEATURE_COLUMNS).write.mode("errorifexists").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def slice_name(size: int) -> str:
    return f"slice_{int(size)}"


def write_slices(samples: DataFrame, complete: DataFrame, out: str) -> list[str]:
    """One Parquet folder per sample size (``slice_<size>``) and ``complete``.

    ``samples`` carries a ``size`` column (see ``nested_samples``); it is
    persisted once so that each folder's write reads it from memory.
    """
    samples = samples.persist()
    names = []
    for row in samples.select("size").distinct().orderBy("size").collect():
        size = int(row["size"])
        samples.where(F.col("size") == size).select(*FEATURE_COLUMNS).write.mode(
            "errorifexists").parquet(f"{out}/{slice_name(size)}")
        names.append(slice_name(size))
    complete.select(*FEATURE_COLUMNS).write.mode("errorifexists").parquet(f"{out}/{COMPLETE}")
    names.append(COMPLETE)
    return names


def read_slices(spark: SparkSession, out: str, names) -> DataFrame:
    """All written slices as one table tagged with ``slice``."""
    parts = [spark.read.parquet(f"{out}/{n}").select(F.lit(n).alias("slice"), *FEATURE_COLUMNS)
             for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def write_assignments(assigned: DataFrame, out: str) -> str:
    path = f"{out}/{PREDICTIONS}"
    cols = [c for c in assigned.columns if c not in ("features", "tf")]
    assigned.select(*cols).withColumn("cluster", F.col("cluster").cast("int")).write.mode(
        "errorifexists").parquet(path)
    return path


def write_cluster_terms(terms: DataFrame, out: str) -> None:
    """Headerless ``token,n`` CSV, one folder per cluster, most frequent first.

    Rows are range-partitioned on (cluster, n descending, token), so a large
    cluster spreads over several files whose names follow the order, and each
    file is sorted; reading a folder's files by name yields its sorted rows.
    """
    order = [F.col("cluster"), F.desc("n"), F.asc("token")]
    (terms.select("cluster", "token", "n")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("cluster")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))


def read_cluster_terms(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema("token string, n bigint, cluster int").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
            .select("cluster", "token", "n"))
