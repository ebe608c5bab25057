"""Word pairs that belong together, found by a likelihood ratio and joined in token lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..workspace import write_scratch

MIN_COUNT = 5
MOST_SENT = 2_000_000  # about 50 MB
MIN_RATIO = 10.83  # the 0.1% point of a chi-squared distribution with one degree of freedom


def _pairs(tokens: str):
    """Neighbouring tokens of a list with the first one's place."""
    places = F.sequence(F.lit(1), F.size(tokens) - 1)
    return F.when(F.size(tokens) > 1, F.transform(places, lambda i: F.struct(i.alias("at"), F.element_at(tokens, i).alias("a"), F.element_at(tokens, i + 1).alias("b"))))


def find_phrases(cleaned: DataFrame, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO, tokens_col: str = "tokens") -> DataFrame:
    """``a, b, n, g``: neighbouring tokens that follow each other more often than chance explains.

    ``n`` counts the pair in all rows, and ``g`` is the log-likelihood ratio of the table "starts with a" by "ends
    with b" over all pairs.
    """
    counts = cleaned.select(F.inline(_pairs(tokens_col))).groupBy("a", "b").agg(F.count("*").alias("n"))
    counts = write_scratch(counts, "pair-counts")
    starts, ends = (counts.groupBy(name).agg(F.sum("n").alias(f"with_{name}")) for name in ("a", "b"))
    total = starts.agg(F.sum("with_a").alias("all"))
    frequent = counts.where(F.col("n") >= min_count).join(starts, "a").join(ends, "b").crossJoin(F.broadcast(total))  # one row
    n, a, b, every = map(F.col, ("n", "with_a", "with_b", "all"))
    cells = [(n, a, b), (a - n, a, every - b), (b - n, every - a, b), (every - a - b + n, every - a, every - b)]
    ratio = 2 * sum((F.when(seen > 0, seen * F.log(seen.cast("double") * every / (row.cast("double") * column))).otherwise(0.0) for seen, row, column in cells), F.lit(0.0))
    together = n.cast("decimal(38,0)") * every > a.cast("decimal(38,0)") * b
    return frequent.where(together).select("a", "b", "n", ratio.alias("g")).where(F.col("g") >= min_ratio)


@F.arrow_udf(ArrayType(StringType()))
def _joined(tokens: pa.Array, starts: pa.Array) -> pa.Array:
    """Token lists with a phrase at each of the sorted starts (from 1) joined, read from the left."""
    result = []
    for words, own in zip(tokens.to_pylist(), starts.to_pylist()):
        free = 0
        for at in own or ():
            if at > free:
                words[at - 1:at + 1] = [f"{words[at - 1]}_{words[at]}", None]
                free = at + 1
        result.append([word for word in words if word is not None])
    return pa.array(result, pa.list_(pa.string()))


def _join_known(pairs) -> Callable:
    """As ``_joined`` for phrases that every task holds, each as its tokens with a line break between."""

    @F.arrow_udf("array<string>")
    def join(tokens: pa.Array) -> pa.Array:
        words, offsets = tokens.values.cast(pa.string()), np.asarray(tokens.offsets)
        after = pc.take(words, pa.array(np.minimum(np.arange(1, len(words) + 1), max(len(words) - 1, 0))))
        found = pc.is_in(pc.binary_join_element_wise(words, after, "\n"), pairs.value).to_numpy(zero_copy_only=False).copy()
        found[offsets[1:][offsets[1:] > 0] - 1] = False  # a list's last token starts no pair
        # Of pairs that overlap in a row, every second one is taken.
        place = np.arange(len(found))
        start = found & ((place - np.maximum.accumulate(np.where(found, -1, place))) % 2 == 1)
        kept = np.ones(len(found), bool)
        kept[1:] = ~start[:-1]
        result = pc.if_else(pa.array(start), pc.binary_join_element_wise(words, after, "_"), words).filter(pa.array(kept))
        ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
        return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), result.slice(ends[0]), mask=tokens.is_null())

    return join


def join_phrases(cleaned: DataFrame, phrases: DataFrame, tokens_col: str = "tokens", most_sent: int = MOST_SENT) -> DataFrame:
    """The rows with each phrase in their token lists as one token ``a_b``.

    Lists are read from the left, and a token belongs to one phrase at most.  Tokens hold no line breaks.  Up to
    ``most_sent`` phrases are sent to all tasks, so that the rows stay where they are; more are joined by a shuffle.
    """
    known = phrases.select(F.concat_ws("\n", "a", "b").alias("pair")).limit(most_sent + 1).toArrow()["pair"].combine_chunks()
    if len(known) <= most_sent:
        return cleaned.withColumn(tokens_col, _join_known(cleaned.sparkSession.sparkContext.broadcast(known))(tokens_col))
    rows = write_scratch(cleaned.withColumn("_row", F.monotonically_increasing_id()), "phrase-rows")
    found = (rows.select("_row", F.inline(_pairs(tokens_col))).join(phrases.select("a", "b"), ["a", "b"], "left_semi")
             .groupBy("_row").agg(F.array_sort(F.collect_list("at")).alias("_starts")))
    joined = rows.join(found, "_row", "left").withColumn(tokens_col, _joined(tokens_col, "_starts"))
    return joined.select(*cleaned.columns)
