"""Repeatable random order and nested samples that do not depend on partitioning.

Each row's place comes from a seeded hash of its key,
``md5('<seed>:<key>')``, so the order is the same however the input is split.

Positions for a whole table are numbered without a single-partition window:
the rows are range-partitioned and sorted by the hash, each partition numbers
its rows locally (``monotonically_increasing_id`` restarts in every
partition), and a table of per-partition counts (one row per partition)
gives the offsets.

Samples need only the first rows of that order.  As the hash is uniform, the
first ``s`` of ``N`` rows lie below the hash value ``s / N`` of the way up
the hash range; a cheap filter with a safety margin keeps a candidate set
barely larger than the biggest sample, which alone is sorted and numbered.
If the margin ever proves too small the filter is widened and rerun.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SIZES = (1000, 10000, 100000, 1000000)
DEFAULT_SEED = 1
_HASH_SPACE = 1 << 128


def sort_key(key_col: str = "post_id", seed: int = DEFAULT_SEED):
    """Lower-case hex MD5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(key_col).cast("string")))


def with_positions(df: DataFrame, order_col, pos_col: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add 1-based positions in ``order_col`` order (a name or a list of
    names), numbered partition by partition."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    # The input row id breaks ties, so many copies of one key (which share a
    # hash) can still be split over several range partitions.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = (keyed.repartitionByRange(n_parts, *order, "_tie").sortWithinPartitions(*order, "_tie")
               .drop("_tie").withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftrightunsigned("_mid", 33)).persist()
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a single-partition window is bounded by the partition count.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_part", "_offset")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def seeded_shuffle(df: DataFrame, key_col: str = "post_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """``key, sort_key, pos`` for every row (copies of a row take consecutive positions)."""
    keyed = df.select(key_col, sort_key(key_col, seed).alias("sort_key"))
    return with_positions(keyed, "sort_key").select(key_col, "sort_key", "pos")


def _threshold(fraction: float) -> str | None:
    if fraction >= 1.0:
        return None
    return format(min(int(fraction * _HASH_SPACE), _HASH_SPACE - 1), "032x")


def nested_samples(df: DataFrame, sizes=DEFAULT_SIZES, seed: int = DEFAULT_SEED,
                   key_col: str = "post_id", n_rows: int | None = None) -> DataFrame:
    """``size`` plus the input columns: the first ``size`` rows of the seeded order.

    Sizes above the row count give no rows; each sample contains every
    smaller one.  The input is persisted while the samples are cut.
    """
    data = df.withColumn("_key", sort_key(key_col, seed))
    n = int(n_rows) if n_rows is not None else df.count()
    keep = sorted({int(s) for s in sizes if 0 < int(s) <= n})
    cols = df.columns
    if not keep:
        return data.select(F.lit(0).cast("bigint").alias("size"), *cols).where(F.lit(False))
    top = keep[-1]
    fraction = (top + 6.0 * math.sqrt(top) + 10.0) / n
    while True:
        cut = _threshold(fraction)
        cand = data if cut is None else data.where(F.col("_key") < F.lit(cut))
        cand = cand.persist()
        if cut is None or cand.count() >= top:
            break
        cand.unpersist()
        fraction *= 2.0
    ranked = with_positions(cand, "_key", partitions=max(1, min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), top // 1000 + 1)))
    ranked = ranked.persist()
    parts = [ranked.where(F.col("pos") <= s).select(F.lit(s).cast("bigint").alias("size"), *cols)
             for s in keep]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
