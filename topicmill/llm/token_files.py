"""Token ids of documents in Huffman-coded files.

A store is a folder with two Parquet tables.  ``codes`` holds the code length of
every id that occurs, from which the canonical code follows.  ``blocks`` holds
documents in ascending id order, some thousands of tokens per row.  Every
document's bits begin at a whole 64-bit word, and its checkpoints give the bit offset of
every 256th token, so blocks decode independently and all stretches between
checkpoints decode side by side through one table.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..workspace import write_scratch
from .ranges import NO_ID, id_cuts, order_id, shuffle_parts
from .words import split_words, text_slices

STRIDE = 256
LONGEST = 16
BLOCK_TOKENS = 1 << 16
WORD64 = np.uint64(64)


class WordIds:
    """Ids of words without white space, each encoded once; forgotten beyond ``most`` words to bound memory."""

    def __init__(self, tokenizer: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self.model = self.tokenizer.model
        self.folds_case = "Lowercase" in str(json.loads(tokenizer)["normalizer"])
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_letter = self._after_letter()
        self.letters = self._letters()
        self.of_letters = re.compile("[" + "".join(map(chr, self.letters)) + "]+" if self.letters else "(?!)").fullmatch
        self.clear()

    def _after_letter(self) -> str:
        """A letter and the ASCII punctuation after it, where parting them changes no ids.

        An apostrophe may belong to the word ("it's"), some marks to an added token, and lower-casing U+0130 leaves
        a dot above of its own, which joins the punctuation.
        """
        inside = {b for token in self.added for a, b in itertools.pairwise(token) if a.isalpha()} | {"'"}
        return r"([^\PL\x{130}])([" + "".join(re.escape(mark) for mark in string.punctuation if mark not in inside) + "])"

    def _pieces(self, text: str) -> list[str]:
        """What the model gets to see of a text."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _letters(self) -> dict[int, str]:
        """Latin letters and how the model sees each of them; none if their neighbours or added tokens have a say in it."""
        if self.tokenizer.pre_tokenizer is None or any(token[:1].isalpha() for token in self.added):
            return {}
        seen = {code: self._pieces(chr(code)) for code in range(0x250) if chr(code).isalpha()}
        letters = {code: pieces[0] for code, pieces in seen.items() if len(pieces) == 1}
        word = "".join(map(chr, letters))
        return letters if self._pieces(f"{word} {word[::-1]}") == ["".join(map(letters.get, map(ord, own))) for own in (word, word[::-1])] else {}

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where ``starts`` has each word's first id."""
        if self.folds_case:
            words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        words = words.to_numpy(zero_copy_only=False)
        if len(self.known) > self.most:
            self.clear()
        found = np.fromiter(map(self.known.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = words[missing].tolist()
            self._learn(dict.fromkeys(new))
            found[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return found

    def _learn(self, words: Iterable[str]) -> None:
        """Words of Latin letters go straight to the model, which is much faster; the others take all steps before it."""
        plain, others = [], []
        for word in words:
            (plain if self.of_letters(word) else others).append(word)
        ids, counts = array("I"), array("q")
        for word in "\n".join(plain).translate(self.letters).split("\n") if plain else ():
            own = [token.id for token in self.model.tokenize(word)]
            ids.extend(own)
            counts.append(len(own))
        for first in range(0, len(others), 500):
            part = others[first:first + 500]
            made = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0, *(len(word) + 1 for word in part)])
            places = np.fromiter((start for start, _ in made.offsets), np.int64, len(made.ids))
            ids.extend(made.ids)
            counts.extend(np.bincount(np.searchsorted(begins, places, side="right") - 1, minlength=len(part)).tolist())
        self.known.update(zip(plain + others, itertools.count(len(self.known))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.array(counts, np.int64))])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The words that this Python worker has encoded so far."""
    return WordIds(tokenizer)


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every span, end to end."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (unsigned 32-bit little-endian ids, ``end_id`` last) of every row.

    For tokenizers that drop white space and split between letters and punctuation:
    each distinct word, without the punctuation after it, is encoded once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        end = np.uint32(end_id).tobytes()
        for part in text_slices(batches, limit=8 << 20):
            apart = pc.replace_substring_regex(part["text"], known.after_letter, r"\1 \2")
            offsets, words = split_words(apart, lower=False)
            words = words.dictionary_encode()
            entry = known.places(words.dictionary)[words.indices.to_numpy()]
            sizes = np.diff(known.starts)[entry]
            flat = known.ids[spans(known.starts[entry], sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
            tokens = [flat[a:b].astype("<u4").tobytes() + end for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(tokens, pa.binary())], ["id", "tokens"])

    source = docs.select(order_id(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, tokens binary")


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by merging packages of the rarest ids."""
    order = np.argsort(counts, kind="stable")
    weights, lengths = counts[order].astype(np.float64), np.zeros(len(counts), np.int64)
    if len(counts) < 2:
        return lengths + 1
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(weights))
        merged = merged[place][:len(merged) // 2 * 2]
        packages = merged[0::2] + merged[1::2]
    take = 2 * len(counts) - 2
    for single in reversed(levels):
        leaves = int(single[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class Code:
    """The canonical code of ids with given lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        room = 1 << (self.longest - lengths)
        values = np.cumsum(room) - room
        self.bits, self.sizes = np.zeros(int(ids.max(initial=0)) + 1, np.uint64), np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.bits[ids], self.sizes[ids] = (values >> (self.longest - lengths)).astype(np.uint64), lengths
        self.table_ids, self.table_sizes = np.repeat(ids, room).astype(np.uint32), np.repeat(lengths, room)
        unused = (1 << self.longest) - len(self.table_ids)  # only a code with a single id leaves any
        self.table_ids, self.table_sizes = np.pad(self.table_ids, (0, unused)), np.pad(self.table_sizes, (0, unused), constant_values=1)

    def encode(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """64-bit words of all documents, each document's number of words, and checkpoints from its own start."""
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        first = np.cumsum(counts) - counts
        before = ends[first] - sizes[first]
        bits = ends[first + counts - 1] - before
        words = -(-bits // 64)
        at = ends - sizes - np.repeat(before - 64 * (np.cumsum(words) - words), counts)
        out = np.zeros(int(words.sum()) + 1, np.uint64)
        word, free = at >> 6, 64 - (at & 63) - sizes
        code = self.bits[tokens]
        head = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64), code >> np.maximum(-free, 0).astype(np.uint64))
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[begins]] = np.bitwise_or.reduceat(head, begins)
        over = np.flatnonzero(free < 0)
        out[word[over] + 1] |= code[over] << (WORD64 + free[over].astype(np.uint64))
        points = -(-counts // STRIDE)
        marks = spans(np.zeros(len(counts), np.int64), points) * STRIDE + np.repeat(first, points)
        return out[:-1], words, at[marks] - np.repeat(64 * (np.cumsum(words) - words), points)

    def decode(self, words: np.ndarray, doc_words: np.ndarray, counts: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """The ids of all documents, end to end."""
        points = -(-counts // STRIDE)
        at = checkpoints + np.repeat(64 * (np.cumsum(doc_words) - doc_words), points)
        step = spans(np.zeros(len(counts), np.int64), points) * STRIDE
        left = np.minimum(np.repeat(counts, points) - step, STRIDE)
        to = np.repeat(np.cumsum(counts) - counts, points) + step
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        words, out = np.append(words, np.uint64(0)), np.zeros(int(counts.sum()), np.uint32)
        drop, one = np.uint64(64 - self.longest), np.uint64(1)
        for i in range(int(left.max(initial=0))):
            lanes = int(np.searchsorted(-left, -i, side="left"))
            at, to = at[:lanes], to[:lanes]
            word, skip = at >> 6, (at & 63).astype(np.uint64)
            key = ((words[word] << skip) | (words[word + 1] >> one >> (np.uint64(63) - skip))) >> drop
            out[to + i] = self.table_ids[key]
            at = at + self.table_sizes[key]
        return out


BLOCKS = ("part int, before long, ids array<long>, counts array<int>, words array<int>, checkpoints binary, payload binary")


def write_tokens(tokens: DataFrame, path: str, longest: int = LONGEST) -> None:
    """Write rows (``id``, ``tokens``), as ``token_ids`` makes them, to a new store in ascending id order.

    Code lengths come from the counts of all ids; ``longest`` grows if there are
    more ids than it can tell apart.  Rows of one id are ordered by their tokens.
    """
    spark, parts = tokens.sparkSession, shuffle_parts(tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in text_slices(iter([batch]), "tokens"):
                new = np.bincount(np.frombuffer(b"".join(part["tokens"].to_pylist()), "<u4"))
                total = np.pad(total, (0, max(0, len(new) - len(total))))
                total[:len(new)] += new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = tokens.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas().sort_values("token")
    used = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), max(longest, len(used).bit_length()))
    code = spark.sparkContext.broadcast(Code(used, lengths))
    spark.createDataFrame(list(zip(used.tolist(), lengths.tolist())), "token long, length int").coalesce(1).write.parquet(f"{path}/codes")
    _, cuts = id_cuts(tokens, "id", parts)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "tokens", 4 << 20):
            flat = np.frombuffer(b"".join(part["tokens"].to_pylist()), "<u4").astype(np.int64)
            sizes = pc.binary_length(part["tokens"]).to_numpy().astype(np.int64) // 4
            words, own, marks = code.value.encode(flat, sizes)
            word_ends, mark_ends = np.concatenate([[0], np.cumsum(own)]), np.concatenate([[0], np.cumsum(-(-sizes // STRIDE))])
            cut = lambda values, ends: pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(cuts, part["id"].to_numpy(), side="right").astype(np.int32)),
                                              part["id"], pa.array(sizes.astype(np.int32)), cut(marks.astype("<u4"), mark_ends), cut(words.astype("<u8"), word_ends)],
                                             ["part", "id", "n", "checkpoints", "payload"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, rows, held = None, 0, [], 0

        def block() -> pa.RecordBatch:
            ids, sizes, marks, payload = zip(*rows)
            columns = [[part], [before], [list(ids)], [list(sizes)], [[len(p) // 8 for p in payload]], [b"".join(marks)], [b"".join(payload)]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["part", "before", "ids", "counts", "words", "checkpoints", "payload"])

        for batch in batches:
            for own, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (own != part or held >= BLOCK_TOKENS):
                    yield block()
                    before, rows, held = before + held, [], 0
                before = before if own == part else 0
                part = own
                rows.append(row)
                held += row[1]
        if rows:
            yield block()

    (tokens.mapInArrow(coded, "part int, id long, n int, checkpoints binary, payload binary")
     .repartition(parts, "part").sortWithinPartitions("part", "id", "payload")
     .mapInArrow(packed, BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (tokens of all rows before it), ``n_tokens`` and ``tokens`` of a store's rows."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    code = spark.sparkContext.broadcast(Code(codes["token"].to_numpy(np.int64), codes["length"].to_numpy(np.int64)))
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).orderBy("part").toPandas()
    starts = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (piece for batch in batches for piece in text_slices(iter([batch]), "payload", 2 << 20)):
            flat = lambda name: part[name].flatten().to_numpy().astype(np.int64)
            counts = flat("counts")
            joined = lambda name, kind: np.frombuffer(b"".join(part[name].to_pylist()), kind)
            tokens = code.value.decode(joined("payload", "<u8"), flat("words"), counts, joined("checkpoints", "<u4").astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(counts)])
            per_block = np.diff(part["ids"].offsets.to_numpy())
            first = np.concatenate([[0], np.cumsum(per_block)])[:-1]
            base = np.array([starts[p] + b for p, b in zip(part["part"].to_pylist(), part["before"].to_pylist())])
            at = ends[:-1] + np.repeat(base - ends[:-1][first], per_block)
            yield pa.RecordBatch.from_arrays([part["ids"].flatten(), pa.array(at), pa.array(counts),
                                              pa.array([tokens[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                                             ["id", "start", "n_tokens", "tokens"])

    return blocks.mapInArrow(decoded, "id long, start long, n_tokens long, tokens binary").withColumn("id", F.nullif("id", F.lit(NO_ID)))


def store_documents(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_column: str = "doc_id",
                    text_column: str = "text") -> None:
    """Encode all texts, append ``end_id`` to each, and write them to a new store.

    Null and empty texts hold the end id alone; an empty table gives an empty store.
    """
    write_tokens(write_scratch(token_ids(docs, tokenizer_path, end_id, id_column, text_column), "token-ids"), path)


def checksums(tokens: DataFrame) -> DataFrame:
    """The rows of ``read_tokens`` with ``ids_crc32`` in place of the ids."""
    return tokens.select("id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
