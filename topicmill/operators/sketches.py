"""Frequent tokens with a bounded count error, in one pass.

Each partition summarises its token occurrences with a Misra-Gries summary
of ``m`` counters (exact counts per partition with Arrow, then every count
lowered by the ``(m+1)``-th largest, keeping only positive ones).  Summaries
are merged by adding counts per token, a map-side combined aggregation over
at most ``m`` rows per partition.  Every estimate undercounts by at most
``T / (m + 1)`` where ``T`` is the number of occurrences, whatever the skew,
and any token above that share survives.  Summaries of stream micro-batches
merge the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "token string, n bigint"


def misra_gries(tokens_col: str = "tokens", counters: int = 10000):
    """A ``mapInArrow`` function producing one summary per partition."""

    def summarise(batches):
        totals: dict = {}
        for batch in batches:
            col = batch.column(tokens_col)
            flat = pc.list_flatten(col)
            if len(flat) == 0:
                continue
            vc = pc.value_counts(flat)
            for tok, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                totals[tok] = totals.get(tok, 0) + n
            if len(totals) > 4 * counters:
                totals = _reduce(totals, counters)
        totals = _reduce(totals, counters)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals.keys()), pa.string()),
                 pa.array(list(totals.values()), pa.int64())], names=["token", "n"])

    return summarise


def _reduce(counts: dict, m: int) -> dict:
    if len(counts) <= m:
        return counts
    values = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    cut = np.partition(values, len(values) - m - 1)[len(values) - m - 1]
    return {t: n - cut for t, n in counts.items() if n > cut}


def summaries(cleaned: DataFrame, error: float = 0.001, tokens_col: str = "tokens") -> DataFrame:
    """``token, n``: one Misra-Gries summary per partition (works on streams too)."""
    counters = int(math.ceil(10.0 / error))
    return cleaned.select(tokens_col).mapInArrow(misra_gries(tokens_col, counters), SUMMARY_SCHEMA)


def top_from_summaries(summary_rows: DataFrame, n: int = 20) -> DataFrame:
    """``token, n_est``: merge summaries by adding counts, keep the ``n`` largest."""
    merged = summary_rows.groupBy("token").agg(F.sum("n").cast("bigint").alias("n_est"))
    return merged.orderBy(F.desc("n_est"), F.asc("token")).limit(int(n))


def approx_top_terms(cleaned: DataFrame, n: int = 20, error: float = 0.001,
                     tokens_col: str = "tokens") -> DataFrame:
    """``token, n_est``: the ``n`` most frequent tokens by estimate.

    Estimates are at most ``error / 10`` times the total occurrences below
    the true counts (ten times tighter than asked, so near-ties at the cut
    rarely change the reported set).
    """
    return top_from_summaries(summaries(cleaned, error, tokens_col), n)
