"""Mixing sources to target weights.

Each source's documents lie in blocks chosen by a hash.  A source takes whole
passes over its blocks, then single blocks in a random order until its target is
met.  A splitting tree deals these draws out: at each node a multivariate
hypergeometric draw decides how many of each source's blocks go to the left half
of the output shards.  Every shard then takes the next blocks of each source's
permuted list, so draws are disjoint, and shuffles its rows by itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranges import shuffle_parts, unused
from .words import WORD

PLAN_ROWS = 500_000


def word_count(text: Column) -> Column:
    """Words of a text; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """``share`` of all words divided by weight, none above ``most`` times a source's own size.

    What a full source can't take is divided again among the others.
    """
    result = [0.0] * len(sizes)
    left, free = share * sum(sizes), list(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            result[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(result[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return result


def block_draws(blocks: np.ndarray, words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Blocks to take, in random order: whole passes, then single blocks that still fit the target."""
    total = int(words.sum())
    if not total:
        return blocks[:0]
    passes = math.floor(target / total + 1e-9)
    rest, extra = target - passes * total, []
    order = rng.permutation(len(blocks)) if rest >= 1 else np.zeros(0, np.int64)
    for i in order.tolist():
        if words[i] <= rest:
            extra.append(i)
            rest -= words[i]
    spare = np.setdiff1d(order, extra)
    if len(spare) and words[spare].min() < 2 * rest:  # one more comes closer than none
        extra.append(int(spare[words[spare].argmin()]))
    draws = np.concatenate([np.tile(blocks, passes), blocks[np.array(extra, np.int64)]])
    return rng.permutation(draws)


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source per shard (shards x sources), by halving the shards again and again."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * left / shards), method="marginals")
    return np.concatenate([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def draw(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
         shards: int | None = None, blocks: int = 1000, block_words: int = 20_000_000, seed: int = 1,
         id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, list[str]]:
    """The documents with four more columns, whose names are returned too.

    They are: ``size`` (words), ``source_size``, ``target`` (its source's words in
    the mix) and ``shards`` (the output shards that take a copy; empty if none).
    Sources weigh ``weights`` in turn, in code-point order with null last.  A
    document is taken at most ``ceil(most)`` times.  Reruns with one seed agree.

    A source has ``blocks`` blocks, or more so that none holds much over
    ``block_words`` words; one row per source and block reaches the Spark driver.
    Null texts have no words and are only drawn with their block.
    """
    size, block, source_size, target, taken = (unused(docs, n) for n in ("size", "block", "source_size", "target", "shards"))
    own_source, own_blocks, plan_source, plan_block, plan_shards = (unused(docs, n) for n in ("own_source", "own_blocks", "plan_source", "plan_block", "plan_shards"))
    spark, rng, source = docs.sparkSession, np.random.default_rng(seed), F.col(source_column)
    kind = docs.schema[source_column].dataType.simpleString()
    sized = docs.withColumn(size, word_count(F.col(text_column)))
    spot = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    fine = sized.groupBy(source.alias("source"), F.pmod(spot, F.lit(blocks)).alias("block")).agg(F.sum(size).alias("words")).collect()
    names = sorted({r.source for r in fine}, key=lambda x: (x is None, x))
    if not names:
        return sized.selectExpr("*", f"0L as `{source_size}`", f"0D as `{target}`", f"array(0) as `{taken}`"), [size, source_size, target, taken]
    sizes = [sum(r.words for r in fine if r.source == name) for name in names]
    counts = [max(blocks, math.ceil(n / block_words)) for n in sizes]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    per_source = spark.createDataFrame(list(zip(names, sizes, wanted, counts)), 
                                       f"`{own_source}` {kind}, `{source_size}` long, `{target}` double, `{own_blocks}` long")
    placed = (sized.join(per_source, source.eqNullSafe(F.col(own_source)), "left").withColumn(block, F.pmod(spot, F.col(own_blocks))))
    if max(counts) > blocks:
        fine = placed.groupBy(source.alias("source"), F.col(block).alias("block")).agg(F.sum(size).alias("words")).collect()
    own: dict = {name: [] for name in names}
    for r in sorted(fine, key=lambda r: r.block):
        own[r.source].append((r.block, r.words))
    draws = [block_draws(*np.array(own[name], np.int64).T, goal, rng) for name, goal in zip(names, wanted)]
    shares = split_quotas(np.array([len(d) for d in draws]), shards or shuffle_parts(docs), rng)
    plan: dict = {}
    for i, name in enumerate(names):
        for number, shard in zip(draws[i].tolist(), np.repeat(np.arange(len(shares)), shares[:, i]).tolist()):
            plan.setdefault((i, number), []).append(shard)
    rows = [(names[i], number, to) for (i, number), to in plan.items()]
    dealt = spark.createDataFrame(rows, f"`{plan_source}` {kind}, `{plan_block}` long, `{plan_shards}` array<int>")
    if len(rows) <= PLAN_ROWS:  # then no text moves; a longer plan is joined like any other table
        dealt = F.broadcast(dealt)
    joined = placed.join(dealt, source.eqNullSafe(F.col(plan_source)) & (F.col(block) == F.col(plan_block)), "left")
    added = [size, source_size, target, taken]
    return joined.withColumn(taken, F.coalesce(plan_shards, F.array().cast("array<int>"))).select(*docs.columns, *added), added


def mix(docs: DataFrame, seed: int = 1, id_column: str = "doc_id", **options) -> DataFrame:
    """The mixed documents with their own columns: one partition per shard, shuffled within.

    ``options`` are those of ``draw``.  A document appears as often as it was drawn.
    """
    drawn, (_, _, _, taken) = draw(docs, seed=seed, id_column=id_column, **options)
    shard = unused(drawn, "shard")
    copies = drawn.select(*docs.columns, F.posexplode(taken).alias(f"{shard}_copy", shard))
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(shard), F.col(f"{shard}_copy"))
    return (copies.repartition(options.get("shards") or shuffle_parts(docs), shard)
            .sortWithinPartitions(shard, order).select(*docs.columns))
