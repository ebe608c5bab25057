"""Rows in ascending id order, dealt out by ranges of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = -2**63


def order_id(column: str) -> Column:
    """An id to sort by: null becomes the smallest long, so such rows come first."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def id_cuts(df: DataFrame, column: str, parts: int) -> tuple[int | None, np.ndarray]:
    """The smallest id, and at most ``parts - 1`` occurring ids that begin the further ranges."""
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)] or [F.lit(1.0)])
    least, cuts = df.agg(F.min(column), F.percentile_approx(column, shares, 100 * parts)).first()
    return least, np.array(sorted({c for c in cuts or [] if c > least}), np.int64)


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
