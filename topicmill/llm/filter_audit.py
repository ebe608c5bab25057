"""How filters of a corpus interact, for every order in which they could run.

Each document fails some of the filters.  Only the counts of these combinations
matter, so a part of the corpus becomes a small tensor with an axis of length two
per filter (pass, fail).  What any step of any order keeps or removes is a contraction
of that tensor: every axis is summed over pass, fail or both.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranges import order_id
from .words import WORD

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Four tests of a text, by letter; true where it fails.

    A: under 100 words; B: under 80% distinct words; C: over 10% of all characters are
    A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def selectors(filters: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All orders, and for each of their steps what the steps before, the filter itself and the later ones select.

    The array has the axes order, step, filter and (pass, fail).
    """
    orders = list(itertools.permutations(range(filters)))
    chosen = np.empty((len(orders), filters, filters, 2), np.int64)
    for order, places in zip(chosen, orders):
        for step, place in enumerate(places):
            order[step, list(places[:step])] = PASS
            order[step, place] = FAIL
            order[step, list(places[step + 1:])] = ALL
    return orders, chosen


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (kind, then an axis per filter) under each choice (..., filter, 2); the kinds come last."""
    axes = "abcdefgh"[:chosen.shape[-2]]
    flat = chosen.reshape(-1, *chosen.shape[-2:])
    sums = np.einsum(f"k{axes},{','.join('n' + axis for axis in axes)}->nk", counts, *np.moveaxis(flat, 1, 0), optimize="greedy")
    return sums.reshape(*chosen.shape[:-2], -1)


def step_report(counts: np.ndarray, orders: list[tuple[int, ...]], chosen: np.ndarray) -> np.ndarray:
    """``COUNTS`` of every order and step from the counts of (all, good, toxic) documents."""
    removed = contract(counts, chosen)
    filters, place = chosen.shape[2], np.array(orders)
    own = np.arange(filters)
    through = chosen.copy()
    np.put_along_axis(through, place[:, :, None, None], np.array(PASS)[None, None, None], axis=2)
    failing, only = (np.full((filters, filters, 2), rest) for rest in (ALL, PASS))
    failing[own, own] = only[own, own] = FAIL
    failing, only = contract(counts, failing)[:, 0], contract(counts, only)[:, 0]
    total = np.bincount(place.ravel(), removed[..., 0].ravel(), filters).astype(np.int64)
    return np.stack([contract(counts, through)[..., 0], removed[..., 0], failing[place] - removed[..., 0], only[place],
                     removed[..., 1], removed[..., 2], total[place]], axis=-1)


def failure_counts(tested: DataFrame, filters: int) -> DataFrame:
    """``part``, ``cell``, ``n``, ``good`` and ``toxic``: documents by the filters that they fail.

    ``tested`` has for each document ``id``, ``part``, ``digest`` of the text, ``cell`` with bit i set if the
    i-th filter fails, ``good`` and ``toxic``.  Here the bit after the last is set too for a text that an
    earlier document has.  Copies are counted before they are dealt out by text, so a text with very many copies
    costs no more than any other.
    """
    alike = ["part", "cell", "good", "toxic"]
    copies = tested.groupBy("digest", *alike).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    first = F.when(F.row_number().over(Window.partitionBy("digest").orderBy("id", *alike)) == 1, 1).otherwise(0)
    split = copies.withColumn("first", first).select("part", "good", "toxic", F.inline(F.array(
        F.struct("cell", F.col("first").cast("long").alias("n")), F.struct((F.col("cell") + (1 << filters)).alias("cell"), (F.col("n") - F.col("first")).alias("n")))))
    return split.where("n > 0").groupBy("part", "cell").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in ("good", "toxic")])


def interactions(cells: DataFrame, letters: Sequence[str]) -> DataFrame:
    """``part``, ``filter_order``, ``step`` and ``COUNTS`` for every part, order and step.

    ``kept`` remain after the step, which ``removed`` some; ``redundant`` fail its filter but were gone before;
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the removed ones with that label;
    ``shapley`` sums what the filter removes over all orders.
    """
    letters = list(letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, chosen = selectors(len(letters))
        names = ["".join(letters[i] for i in order) for order in orders]
        fixed = [pa.array(np.repeat(names, len(letters)), pa.string()), pa.array(np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders)))]
        for batch in batches:
            for part, rows in zip(batch["part"].to_pylist(), batch["cells"].to_pylist()):
                counts = np.zeros((3, 1 << len(letters)), np.int64)
                for row in rows:
                    counts[:, row["cell"]] = row["n"], row["good"], row["toxic"]
                # The last filter's bit is the highest, so the axes are turned round.
                counts = counts.reshape(3, *[2] * len(letters)).transpose(0, *range(len(letters), 0, -1))
                report = step_report(counts, orders, chosen).reshape(-1, len(COUNTS))
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(report), pa.string()), *fixed, *map(pa.array, report.T)],
                                                 ["part", "filter_order", "step", *COUNTS])

    grouped = cells.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))
    return grouped.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def audit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """Interactions of the four text filters (A to D) and of E, which drops a text that a smaller id has.

    ``labels`` has ``quality`` and ``toxic`` (1 for good, for toxic) for some ids, each once.  Null texts count as
    empty and null parts as the part ``""``.  Of rows that are equal in text and id all but one are repeats.  An empty
    table gives no rows; other columns, whatever their names, play no part.
    """
    marks = labels.select(F.col(id_column).alias("marked"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    own = docs.select(order_id(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                      F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    failures = text_failures(F.col("text"))
    bits = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(failures.values())), F.lit(0))
    tested = own.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits.alias("cell"))  # no text travels to the labels
    joined = tested.join(marks, F.col("id") == F.col("marked"), "left").na.fill(False, ["good", "toxic"])
    return interactions(failure_counts(joined, len(failures)), [*failures, "E"])
