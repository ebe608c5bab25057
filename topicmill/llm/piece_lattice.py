"""SentencePiece encoding as a relational lattice, and decoding.

The distinct words of the corpus, cut where no piece can reach across, are exploded into
their substrings, which meet the piece table in an equi-join.  The pieces found are the edges of a lattice, grouped by
word, and a fold over them finds the path that byte-pair merging leaves: the one
whose neighbouring pieces all stay apart when they are merged by themselves.  Blocks
of documents ask for their distinct words and put the answers together.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .blocks import freeze, pack, unpack
from .pieces import SPACE, read_model, read_pieces
from .ranges import shuffle_parts
from .words import text_bytes


class History(NamedTuple):
    """How byte-pair merging (highest score first, then leftmost) puts a text together by itself."""
    scores: list[float]  # of each merge, and one below all at the end
    lefts: list[str]  # the first symbol before each merge and at the end
    rights: list[str]  # the last symbol
    whole: bool  # whether one symbol remains


def merge_history(text: str, scores: dict[str, float]) -> History:
    symbols, steps, lefts, rights = list(text), [], [text[0]], [text[-1]]
    while True:
        pairs = [scores.get(a + b, -np.inf) for a, b in itertools.pairwise(symbols)]
        best = max(pairs, default=-np.inf)
        steps.append(best)
        if best == -np.inf:
            return History(steps, lefts, rights, len(symbols) == 1)
        at = pairs.index(best)
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        lefts.append(symbols[0])
        rights.append(symbols[-1])


class Histories(dict):
    """The merge histories of pieces and single characters, worked out when asked for."""

    def __init__(self, scores: dict[str, float], most: int = 100_000):
        super().__init__()
        self.scores, self.most = scores, most
        self.pairs: dict[tuple[str, str], bool] = {}  # answers so far; emptied at ``most``, to bound memory

    def __missing__(self, text: str) -> History:
        self[text] = history = merge_history(text, self.scores)
        return history

    def apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves two pieces side by side, or one piece whole after ``""``."""
        stay = self.pairs.get(pair)
        if stay is None:
            if len(self.pairs) >= self.most:
                self.pairs.clear()
            self.pairs[pair] = stay = self.grow(*pair)
        return stay

    def grow(self, before: str, piece: str) -> bool:
        """Both grow as they would alone until a pair across their border has the highest score."""
        second = self[piece]
        if not before or not second.whole:
            return second.whole
        first, i, j = self[before], 0, 0
        while True:
            left, right = first.scores[i], second.scores[j]
            across = self.scores.get(first.rights[i] + second.lefts[j], -np.inf)
            if across > left and across >= right:
                return False
            if left == right == -np.inf:
                return True
            if left >= right:
                i += 1
            else:
                j += 1


def merged_path(word: str, edges: list[int], histories: Histories) -> str:
    """The sizes of the pieces along the path, one letter each; an edge is 256 times its end plus its size.

    Exactly one edge to each end continues the path before it.
    """
    sizes = [0] * (len(word) + 1)
    for edge in sorted(edges):
        end, size = edge >> 8, edge & 255
        start = end - size
        if not sizes[end] and histories.apart((word[start - sizes[start]:start], word[start:end])):
            sizes[end] = size
    cuts, end = [], len(word)
    while end:
        cuts.append(chr(sizes[end] + 64))
        end -= sizes[end]
    return "".join(reversed(cuts))


def joints(pieces: Iterable[str]) -> np.ndarray:
    """Every pair of neighbouring characters within a piece, as sorted numbers, and a number above all pairs."""
    return np.array(sorted({ord(a) << 21 | ord(b) for piece in pieces for a, b in itertools.pairwise(piece)} | {1 << 42}), np.int64)


def end_to_end(texts: pa.Array) -> bytes:
    """The UTF-8 bytes of texts without nulls, joined as they lie in memory."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0]
    return data[int(bounds[0]):int(bounds[-1])].to_pybytes() if bounds[-1] > bounds[0] else b""


class Letters:
    """A text by characters and by UTF-8 bytes."""

    def __init__(self, data: bytes):
        self.codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        self.data = data
        self.ends = np.cumsum(np.append(0, 1 + (self.codes >= 0x80) + (self.codes >= 0x800) + (self.codes >= 0x10000)))

    def between(self, cuts: np.ndarray) -> pa.Array:
        """The text between neighbouring cuts, given as numbers of characters."""
        return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(self.ends[cuts].astype(np.int32)), pa.py_buffer(self.data))


def spaced_words(texts: pa.Array, splits: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Words per text, and all words with the spaces before them; one more space leads each text, and space marks count as spaces.

    Without ``splits`` a whole text is one word, for piece tables that reach across spaces.  An empty text has no words.
    """
    filled = pc.greater(pc.binary_length(texts), 0)
    lead = pc.if_else(filled, " ", "")
    data, bounds = text_bytes(pc.binary_join_element_wise(lead, pc.replace_substring(texts, SPACE, " "), ""))
    begins = bounds[:-1][filled.to_numpy(zero_copy_only=False)]
    if splits:
        spaces = np.frombuffer(data, np.uint8) == 0x20
        spaces[1:] &= ~spaces[:-1]  # the first of each run
        spaces[begins] = True
        begins = np.flatnonzero(spaces)
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int32)), pa.py_buffer(data))
    return np.diff(np.searchsorted(begins, bounds)), words


def cut_words(words: pa.Array, joints: np.ndarray, at_once: int = 20_000) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Cut words between characters that no piece holds side by side: where each word's parts begin (plus the end), the parts, and their hashes.

    Spaces are written as the space mark.  Longer lists are cut ``at_once`` words at a time, which bounds the memory for single characters.
    """
    if len(words) > at_once:
        begins, parts, hashes = zip(*(cut_words(words.slice(i, at_once), joints, at_once) for i in range(0, len(words), at_once)))
        before = np.cumsum([0, *map(len, parts)])
        return np.concatenate([*(own[:-1] + n for own, n in zip(begins, before)), before[-1:]]), pa.concat_arrays(parts), np.concatenate(hashes)
    letters = Letters(end_to_end(words).replace(b" ", SPACE.encode()))
    pairs = letters.codes[:-1] << 21 | letters.codes[1:]
    ends = np.cumsum(np.append(0, pc.utf8_length(words).to_numpy()))
    cut = np.ones(len(letters.codes) + 1, bool)
    cut[1:-1] = joints[np.searchsorted(joints, pairs)] != pairs
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    mixed = (letters.codes * 0x9E3779B1) ^ (letters.codes << 7)
    return np.searchsorted(cuts, ends), letters.between(cuts), np.add.reduceat(mixed, cuts[:-1]) if len(cuts) > 1 else cuts[:0]


def freeze_words(words: list[str] | pa.Array) -> bytes:
    return freeze(pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["word"]))


def thaw_words(frozen: pa.ChunkedArray) -> pa.Array:
    """The words of all frozen lists, one after another."""
    return unpack(frozen)["word"].combine_chunks() if len(frozen) else pa.array([], pa.string())


@functools.lru_cache(1)
def model_histories(model: bytes) -> Histories:
    """Shared by the tasks of a Python worker; its size is bounded by the piece table."""
    return Histories({piece: score for piece, (_, score) in read_pieces(model).items()})


def merged_paths(words: DataFrame, model: bytes, keys: list[str]) -> DataFrame:
    """The segmentation of each ``word`` as ``cuts``: one letter per piece, A for length 1, B for 2, ...

    ``keys`` identify a row, ``word`` among them.  A character that no piece holds is
    an edge of its own.
    """
    pieces = read_pieces(model)
    spark, longest = words.sparkSession, max(map(len, pieces))
    table = spark.createDataFrame([(piece,) for piece in pieces if len(piece) > 1], "known string").select(F.xxhash64("known").alias("key"), "known")
    edges = (words.select(*keys, F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end"))
             .select(*keys, "end", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.col("end")))).alias("size"))
             .withColumn("piece", F.expr("substring(word, end - size + 1, size)"))
             .withColumn("key", F.xxhash64("piece")).join(F.broadcast(table), "key", "left")  # whole numbers join faster than text
             .where("piece = known or size = 1").select(*keys, F.expr("end * 256 + size").alias("edge")))

    @F.arrow_udf("string")
    def fold(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        histories = model_histories(model)
        for words, edges in batches:
            yield pa.array([merged_path(word, own, histories) for word, own in zip(words.to_pylist(), edges.to_pylist())], pa.string())

    return edges.groupBy(*keys).agg(F.collect_list("edge").alias("edges")).select(*keys, fold("word", "edges").alias("cuts"))


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", decoded: str | None = None) -> DataFrame:
    """``id_column`` and ``ids`` (array of piece ids) of every row; with ``decoded``, also the text of these ids in a column of that name.

    The ids are those of the sentencepiece library for BPE models with byte fallback, no
    normalisation and a leading space; characters outside the piece table become their UTF-8 bytes.  Null and empty texts have no ids.  Repeated
    rows are encoded each.
    """
    model, bins = read_model(model_path), 2 * shuffle_parts(docs)
    table = read_pieces(model)
    splits, joined = not any(SPACE in piece.lstrip(SPACE) for piece in table), joints(table)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte_ids = np.array([processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
    packed = pack(docs, text_column, most_bytes=4 << 20, id=F.col(id_column))

    def opened(packed: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """The block's ids, words per text and each word's number; where each number's parts begin and their places among the
        distinct parts, which lie bin by bin; and where each bin begins."""
        docs = unpack(packed["rows"])
        docs = docs.take(pc.sort_indices(docs, [("id", "ascending"), ("text", "ascending")]))  # rows arrive in any order
        counts, words = spaced_words(docs["text"].combine_chunks(), splits)
        seen = words.dictionary_encode()
        order = seen.indices.to_numpy()
        begins, parts, hashes = cut_words(seen.dictionary, joined)
        encoded = parts.dictionary_encode()
        codes = encoded.indices.to_numpy()
        where = hashes[np.unique(codes, return_index=True)[1]] % bins
        by_bin = np.argsort(where, kind="stable")
        place = np.empty(len(where), np.int32)
        place[by_bin] = np.arange(len(where))
        return (docs["id"], counts, order, begins, place[codes], encoded.dictionary.take(pa.array(by_bin)),
                np.searchsorted(where[by_bin], np.arange(bins + 1)))

    def ask(packed: pa.Table) -> pa.Table:
        """The block's distinct parts, compressed bin by bin."""
        *_, parts, bounds = opened(packed)
        full = np.flatnonzero(np.diff(bounds)).astype(np.int32)
        return pa.table({"bin": full, "block": np.full(len(full), packed["block"][0].as_py(), np.int32),
                         "words": pa.array([freeze_words(parts.slice(bounds[i], bounds[i + 1] - bounds[i])) for i in full], pa.binary())})

    def once(asked: pa.Table) -> pa.Table:
        """Every part of a bin once, whatever the number of blocks that ask for it."""
        own = pc.unique(thaw_words(asked["words"]))
        return pa.table({"bin": np.full(len(own), asked["bin"][0].as_py(), np.int32), "word": own})

    def answer(asked: pa.Table, paths: pa.Table) -> pa.Table:
        """The cuts of each block's parts, in the order of its question."""
        wanted = [thaw_words(asked["words"].slice(i, 1)) for i in range(asked.num_rows)]
        cuts = paths["cuts"].combine_chunks().take(pc.index_in(pa.concat_arrays(wanted), paths["word"].combine_chunks()))
        ends = np.cumsum([0, *map(len, wanted)]).tolist()
        found = [freeze_words(cuts.slice(a, b - a)) for a, b in itertools.pairwise(ends)]
        return pa.table({"home": asked["block"], "bin": asked["bin"], "cuts": pa.array(found, pa.binary())})

    asked = packed.groupBy("block").applyInArrow(ask, "bin int, block int, words binary")
    words = asked.groupBy("bin").applyInArrow(once, "bin int, word string").repartition(bins, "bin")  # all groups of the lattice stay where they are
    paths = merged_paths(words, model, ["bin", "word"])
    answers = asked.groupBy("bin").cogroup(paths.groupBy("bin")).applyInArrow(answer, "home int, bin int, cuts binary")

    known_bytes = surfaces(processor)
    names, numbers = pa.array(list(table)), np.array([number for number, _ in table.values()], np.int32)

    def spell(parts: pa.Array, cuts: pa.Array) -> pa.Array:
        """Ids of each part's pieces; what is no piece becomes its UTF-8 bytes."""
        letters = Letters(end_to_end(parts))
        bounds = np.cumsum(np.append(0, Letters(end_to_end(cuts)).codes - 64))
        found = pc.index_in(letters.between(bounds), names)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        start, size = letters.ends[bounds[:-1]], np.diff(letters.ends[bounds])
        ends = np.cumsum(np.append(0, np.where(known, 1, size)))
        ids = np.empty(ends[-1], np.int32)
        ids[ends[:-1][known]] = numbers[found.drop_null().to_numpy()]
        size = size[~known]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        ids[np.repeat(ends[:-1][~known], size) + inside] = byte_ids[np.frombuffer(letters.data, np.uint8)[np.repeat(start[~known], size) + inside]]
        pieces = np.cumsum(np.append(0, pc.utf8_length(cuts).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(ends[pieces], pa.int32()), pa.array(ids))

    def assemble(packed: pa.Table, answers: pa.Table) -> pa.Table:
        model_histories.cache_clear()  # every path is known by now, and the worker may hold what finding them took
        found, counts, order, begins, places, known, _ = opened(packed)
        cuts, slices = thaw_words(answers.sort_by("bin")["cuts"]), range(0, max(len(known), 1), 20_000)
        parts = pa.concat_arrays([spell(known.slice(i, 20_000), cuts.slice(i, 20_000)) for i in slices]).take(pa.array(places))
        words = pa.ListArray.from_arrays(parts.offsets.take(pa.array(begins)), parts.values)
        entry = words.take(pa.array(order))
        ends = entry.offsets.to_numpy()[np.concatenate([[0], np.cumsum(counts)])]
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entry.values)
        return pa.table({"id": found, "ids": ids} | ({"decoded": texts_of(ids, known_bytes)} if decoded else {}))

    kind = docs.schema[id_column].dataType.simpleString()
    more = ", decoded string" if decoded else ""
    encoded = packed.groupBy("block").cogroup(answers.groupBy("home")).applyInArrow(assemble, f"id {kind}, ids array<int>{more}")
    return encoded.toDF(*[id_column, "ids", decoded][:len(encoded.columns)])


def surfaces(processor: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The bytes that each piece id stands for; control pieces stand for none."""
    def surface(i: int) -> bytes:
        if processor.is_byte(i):
            return bytes([int(processor.id_to_piece(i)[3:-1], 16)])
        if processor.is_control(i):
            return b""
        return " \u2047 ".encode() if processor.is_unknown(i) else processor.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array(map(surface, range(processor.get_piece_size())), pa.binary())


def texts_of(lists: pa.ListArray, surfaces: pa.Array, at_once: int = 500) -> pa.Array:
    """The text of each list of ids; null stays null."""
    texts = []
    for start in range(0, len(lists), at_once):
        part = lists.slice(start, at_once)
        letters = surfaces.take(part.flatten())
        _, offsets, data = letters.buffers()
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(part), 0)))
        spans = itertools.pairwise(np.frombuffer(offsets, np.int32)[ends].tolist())
        whole = data.to_pybytes() if data else b""
        texts += [whole[a:b].removeprefix(b" ").decode(errors="replace") if valid else None for (a, b), valid in zip(spans, part.is_valid().to_pylist())]
    return pa.array(texts, pa.string())


def decode(encoded: DataFrame, model_path: str, ids_column: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of piece ids as column ``text``; null stays null.

    The space that leads every encoded text is left out, and bytes that are no UTF-8 become U+FFFD.
    """
    model = read_model(model_path)
    at, names = encoded.columns.index(ids_column), [*encoded.columns, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = surfaces(sentencepiece.SentencePieceProcessor(model_proto=model))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, texts_of(part.column(at), known)], names)

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(text, StringType())]))
