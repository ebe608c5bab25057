"""Where jobs put intermediate tables, checkpoints and archives.

The folder comes from the session's ``spark.checkpoint.dir``, which on a
cluster names storage every executor can reach.  Each run takes a fresh,
uniquely named sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared directory (not created yet)."""
    return f"{shared_dir(spark)}/topicmill/{name}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Materialise a table that many later jobs read.

    With a checkpoint folder set, the rows are written there and the lineage
    is cut, so a lost executor costs a re-read rather than a recomputation of
    everything upstream; without one they are persisted (memory, then disk).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
