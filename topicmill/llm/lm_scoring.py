"""Log-probabilities of texts under a bigram model with deleted interpolation.

P(w | h) mixes the maximum-likelihood estimates of the pair, of the word alone, and a
uniform one.  The three weights depend on how often the context h was
seen (by powers of two).  Expectation-maximisation learns them on held-out
counts: every training document is held out in turn, its own counts being
deleted from those of the corpus.

Each block of documents asks for the counts of its distinct words and pairs, so no
count table is broadcast and no task holds more than its share of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import write_scratch
from .blocks import expand, pack, squeeze, unpack
from .ranges import shuffle_parts
from .words import split_words

END = np.uint64(0x9AE16A3B2F90404F)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
STEPS = 4  # counts in held-out statistics are rounded to quarter powers of two


def gram_keys(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tokens per text (words, then one end), and 64-bit keys of all words and of all pairs.

    The context of a text's first token is an end.
    """
    offsets, words = split_words(texts)
    words = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(word) for word in words.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(words.dictionary))
    counts = np.diff(offsets) + 1
    ends = np.cumsum(counts) - 1
    single = np.empty(int(counts.sum()), np.uint64)
    inner = np.ones(len(single), bool)
    inner[ends] = False
    single[ends] = END
    single[inner] = hashed[words.indices.to_numpy()]
    context = np.concatenate([[END], single[:-1]]).astype(np.uint64)
    pair = (context * FACTOR) ^ (single >> np.uint64(31)) ^ single
    pair = (pair ^ (pair >> np.uint64(32))) * FACTOR
    return counts, [single, pair ^ (pair >> np.uint64(29))]


def _bounds(keys: np.ndarray, bins: int) -> np.ndarray:
    """Where each bin begins among sorted keys, and their end."""
    first = np.array([i * 2**64 // bins for i in range(bins)], np.uint64)
    return np.append(np.searchsorted(keys, first), len(keys))


def _scale(counts: np.ndarray) -> np.ndarray:
    """0 for no count, else 1 + its logarithm in ``STEPS`` to a power of two."""
    return np.where(counts > 0, np.rint(STEPS * np.log2(np.maximum(counts, 1))) + 1, 0).astype(np.int64)


def _ask(bins: int):
    """Per block: the distinct keys, split among bins, with how often its training documents hold them."""
    def ask(table: pa.Table) -> pa.Table:
        docs = unpack(table["rows"])
        counts, grams = gram_keys(docs["text"].chunk(0))
        training = np.repeat(docs["training"].to_numpy(), counts)
        rows = []
        for order, keys in enumerate(grams):
            distinct, place = np.unique(keys, return_inverse=True)
            seen = np.bincount(place[training], minlength=len(distinct)).astype("<u4")
            bounds = _bounds(distinct, bins)
            rows += [(i, table["block"][0].as_py(), order, squeeze(np.diff(distinct[a:b], prepend=np.uint64(0))), squeeze(seen[a:b]))
                     for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return pa.table([pa.array(column) for column in zip(*rows)], ["bin", "block", "grams", "keys", "seen"]).cast(
            pa.schema([("bin", pa.int32()), ("block", pa.int32()), ("grams", pa.int32()), ("keys", pa.binary()), ("seen", pa.binary())]))
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Per bin and kind of gram: the corpus counts of each block's keys; ``known`` counts the bin's training grams once."""
    keys = [np.cumsum(expand(x, "<u8"), dtype=np.uint64) for x in table["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    seen = np.concatenate([expand(x, "<u4") for x in table["seen"].to_pylist()])
    total = np.bincount(place, seen, len(distinct)).astype("<u8")
    ends = np.concatenate([[0], np.cumsum([len(x) for x in keys])])
    answers = [squeeze(total[place[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
    known = np.zeros(len(keys), np.int64)
    known[0] = (total > 0).sum()
    return pa.table({"block": table["block"], "bin": table["bin"], "grams": table["grams"], "known": known, "totals": pa.array(answers, pa.binary())})


def _attach(packed: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document: its tokens' counts; and one row with the block's held-out statistics."""
    docs = unpack(packed["rows"])
    sizes, grams = gram_keys(docs["text"].chunk(0))
    training = docs["training"].to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    answers = answers.sort_by([("grams", "ascending"), ("bin", "ascending")])
    kinds = answers["grams"].to_numpy()
    counts, left = [], []
    for order, keys in enumerate(grams):
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.concatenate([expand(x, "<i8") for x in answers["totals"].filter(pa.array(kinds == order)).to_pylist()])[place]
        _, own, held = np.unique(owner * len(distinct) + place, return_inverse=True, return_counts=True)
        counts.append(total)
        left.append(total - held[own])
    ends = np.cumsum(sizes)
    chosen = np.repeat(training, sizes)
    context = _contexts(left[0], ends)
    cells, events = np.unique((_scale(context[chosen]) << 20) | (_scale(left[1][chosen]) << 10) | _scale(left[0][chosen]), return_counts=True)
    starts = ends - sizes
    blobs = [squeeze(np.concatenate([counts[0][a:b], counts[1][a:b]])) for a, b in zip(starts, ends)]
    base = np.add.reduceat(np.log10(counts[0] + 0.1), starts)
    known = np.add.reduceat((counts[0] > 0).astype(np.int64), starts)
    words = int(answers["known"].to_numpy()[kinds == 0].sum())
    rows = pa.table({"id": docs["id"], "held_out": docs["held_out"], "training": docs["training"], "n_tokens": sizes, "n_known": known,
                     "base": base, "counts": pa.array(blobs, pa.binary())})
    block = pa.table({"counts": pa.array([squeeze(np.concatenate([cells, events]))], pa.binary()), "words": [words]})
    return pa.concat_tables([rows, block], promote_options="default")


def _contexts(single: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The count of each token's context; a text begins after an end, whose count its last token has."""
    context = np.roll(single, 1)
    context[np.concatenate([[0], ends[:-1]])] = single[ends - 1]
    return context


def learn_weights(cells: np.ndarray, events: np.ndarray, tokens: int, words: int, rounds: int = 50) -> np.ndarray:
    """Weights (pair, word, uniform) for each power of two of the context's count, by expectation-maximisation.

    Row 0 is for unseen contexts.  Contexts without held-out events use the average over all.
    """
    def count(scaled: np.ndarray) -> np.ndarray:
        return np.where(scaled > 0, 2.0 ** ((scaled - 1) / STEPS), 0)

    context, pair, word = cells >> 20, (cells >> 10) & 1023, cells & 1023
    bucket = np.where(context > 0, (context - 1) // STEPS + 1, 0)
    given = np.stack([np.minimum(count(pair) / np.maximum(count(context), 1), 1), count(word) / max(tokens, 1), np.full(len(cells), 1 / (words + 1))], axis=1)
    weights = np.full((66, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]
    prior = np.array([[0, 0.5, 0.5], *[[1 / 3] * 3] * 65])  # one more event keeps every weight above 0
    for _ in range(rounds):
        share = weights[bucket] * given
        share *= (events / share.sum(axis=1))[:, None]
        total = prior + np.stack([np.bincount(bucket, column, 66) for column in share.T], axis=1)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column, held_out: Column | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text under a model of the rows for which ``training`` holds.

    Columns: id, ``held_out`` (by default, not training), ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10, words alone with 0.1 added to every count) and
    ``score`` (log10 under the model).  Null texts count as empty; with no training
    rows every token is equally unlikely.  Words and pairs are told apart by 64-bit hashes.
    """
    training = F.coalesce(training, F.lit(False))
    packed = pack(docs, text_column, most_bytes=4 << 20, id=F.col(id_column), training=training, held_out=~training if held_out is None else held_out)
    kind = docs.schema[id_column].dataType.simpleString()
    asked = packed.groupBy("block").applyInArrow(_ask(2 * shuffle_parts(docs)), "bin int, block int, grams int, keys binary, seen binary")
    answers = asked.groupBy("bin", "grams").applyInArrow(_answer, "block int, bin int, grams int, known long, totals binary")
    counted = write_scratch(packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _attach, f"id {kind}, held_out boolean, training boolean, n_tokens long, n_known long, base double, counts binary, words long"), "lm-counts")

    tokens, words = counted.agg(F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.sum("words")).first()
    tokens, words = tokens or 0, words or 0

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["counts"].to_pylist():
                yield pa.RecordBatch.from_arrays(list(expand(blob, "<i8").reshape(2, -1)), ["cell", "n"])

    events = counted.where("words is not null").select("counts").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(events["cell"].to_numpy(np.int64), events["n"].to_numpy(np.float64), tokens, words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for blob in batch["counts"].to_pylist():
                word, pair = expand(blob, "<i8").reshape(2, -1)
                context = _contexts(word, np.array([len(word)]))
                own = weights[np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)]
                chance = own[:, 0] * pair / np.maximum(context, 1) + own[:, 1] * word / max(tokens, 1) + own[:, 2] / (words + 1)
                totals.append(float(np.log10(chance).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(totals, pa.float64())], [*batch.schema.names[:-1], "score"])

    scored = counted.where("words is null").select("id", "held_out", "n_tokens", "n_known", "base", "counts").mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double")
    return scored.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.1 * (words + 1)))).alias("base_score"), "score")
