"""Removal of passages that repeat across a corpus.

Texts are cut between words.  A hash over two neighbouring words is a chunk
boundary where it is smaller than those of the four places on either side, so a
passage has the same chunks, about nine words each, wherever it stands.  Blocks of
documents ask where each chunk occurs first and get the text around that place.
There the bytes are compared, and the match grows word by word to the edges of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .blocks import freeze, pack, unpack
from .ranges import shuffle_parts
from .words import text_bytes, text_slices

REACH = 4
AROUND = 2  # chunks sent along on either side; at most one boundary near a passage's edge is not shared
FACTOR, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
BLANK = b" \t\n\v\f\r"


class Chunks(NamedTuple):
    """Per chunk: its text, its number in it, where its words start and end in the joined bytes, and a hash of them."""
    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def chunks(data: bytes, begins: np.ndarray) -> Chunks:
    """The chunks of texts that lie end to end and begin at ``begins`` (plus the end)."""
    letters = np.frombuffer(data, np.uint8)
    filled = (letters != 32) & ((letters < 9) | (letters > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    apart = edge.copy()
    apart[1:] |= ~filled
    starts = np.flatnonzero(filled & apart[:-1])
    apart = edge
    apart[:-1] |= ~filled
    ends = np.flatnonzero(filled & apart[1:]) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Chunks(none, none, none, none, none.astype(np.uint64))

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(len(data), factor, np.uint64)))

    sums = np.append(np.uint64(0), np.cumsum((letters + np.uint64(1)) * powers(FACTOR)[:-1]))
    back = powers(pow(FACTOR, -1, 1 << 64))

    def digest(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((sums[end] - sums[start]) * back[start])

    words, owner = digest(starts, ends), np.searchsorted(begins, starts, side="right") - 1
    first = np.append(True, owner[1:] != owner[:-1])
    pairs = _mixed(np.roll(words, 1) * np.uint64(FACTOR) + words)
    pairs[first] = 0
    place = np.arange(len(words)) + REACH * np.cumsum(first)  # zeros between texts keep them apart
    spread = np.zeros(place[-1] + REACH + 1, np.uint64)
    spread[place] = pairs
    cut = np.ones(len(words), bool)
    for step in range(1, REACH + 1):
        cut &= (pairs < spread[place - step]) & (pairs <= spread[place + step])
    heads = np.flatnonzero(cut | first)
    start, end, text = starts[heads], ends[np.append(heads[1:], len(words)) - 1], owner[heads]
    new = np.append(True, text[1:] != text[:-1])
    return Chunks(text, np.arange(len(heads)) - np.flatnonzero(new)[np.cumsum(new) - 1], start, end, digest(start, end))


def cut_texts(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray, Chunks]]:
    """Slices of the texts: number of the first text, joined bytes, where each text begins, and the chunks."""
    done = 0
    for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), limit=2 << 20):
        data, begins = text_bytes(part["text"])
        yield done, data, begins, chunks(data, begins)
        done += part.num_rows


def shared(a: bytes, i: int, b: bytes, j: int, most: int, step: int) -> int:
    """How many bytes, ``most`` at the most, agree from ``a[i]`` and ``b[j]`` on (``step`` 1) or before them (-1)."""
    done, size = 0, 64
    while done < most and size:
        size = min(size, most - done)
        x, y = (i + done, j + done) if step > 0 else (i - done - size, j - done - size)
        if a[x:x + size] == b[y:y + size]:
            done += size
            size *= 2
        else:
            most = done + size - 1
            size //= 2
    return done


def word_edge(data: bytes, place: int, low: int, high: int) -> bool:
    return place in (low, high) or data[place - 1] in BLANK or data[place] in BLANK


def grown(data: bytes, low: int, high: int, start: int, end: int, piece: bytes, at: int, least: int) -> tuple[int, int] | None:
    """The passage around ``data[start:end]`` that ``piece`` holds around ``at``, in whole words; none if these bytes differ.

    The text reaches from ``low`` to ``high``; the passage begins at ``least`` or later.
    """
    stop = at + end - start
    if data[start:end] != piece[at:stop]:
        return None
    left = shared(data, start, piece, at, min(start - least, at), -1)
    while left and not (word_edge(data, start - left, low, high) and word_edge(piece, at - left, 0, len(piece))):
        left -= 1
    right = shared(data, end, piece, stop, min(high - end, len(piece) - stop), 1)
    while right and not (word_edge(data, end + right, low, high) and word_edge(piece, stop + right, 0, len(piece))):
        right -= 1
    start, end = start - left, end + right
    while data[start] in BLANK:
        start += 1
    while end < high and data[end] in BLANK:
        end += 1
    lead = start
    while lead > low and data[lead - 1] in BLANK:
        lead -= 1
    return (low if lead == low else start), end


def without(data: bytes, low: int, high: int, spans: list[tuple[int, int]]) -> str:
    """The text from ``low`` to ``high`` without the spans."""
    kept = []
    for start, end in sorted(spans):
        if start > low:
            kept.append(data[low:start])
        low = max(low, end)
    return b"".join([*kept, data[low:high]]).decode()


def split_rows(rows: pa.RecordBatch, by: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The distinct values of ``by``, and for each its rows, frozen."""
    order = np.argsort(by, kind="stable")
    values, first = np.unique(by[order], return_index=True)
    rows = rows.take(pa.array(order))
    ends = [*first[1:].tolist(), len(order)] if len(order) else []
    return pa.array(values, pa.int32()), pa.array([freeze(rows.slice(a, b - a)) for a, b in zip(first.tolist(), ends)], pa.binary())


def remove_repeats(docs: DataFrame, least_words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows with repeated passages of ``least_words`` words or more taken out of their texts.

    A passage stays in the text with the smallest id, and in it where it stands
    first.  Other columns are untouched; no row is dropped, so a full copy
    becomes an empty text.  Null and empty texts stay as they are, and rows that are equal in id and
    text count as one.
    """
    text = F.col(text_column).cast("string")
    names = docs.columns
    others = [name for name in names if name != text_column]
    packed = pack(docs, text_column, carried=F.struct(*others), id=F.col(id_column), key=F.xxhash64(text), missing=text.isNull())
    bins = shuffle_parts(docs)
    in_order = {"null_placement": "at_start"}

    def opened(packed: pa.Table) -> tuple[pa.Table, np.ndarray, pa.Table]:
        """A block's rows by id and text, the number of each row's text, and the distinct texts."""
        rows = unpack(packed["rows"])
        rows = rows.take(pc.sort_indices(rows.select(["id", "key"]), [("id", "ascending"), ("key", "ascending")], **in_order)).combine_chunks()
        ids = pc.dictionary_encode(rows["id"].combine_chunks(), null_encoding="encode").indices.to_numpy()
        keys = rows["key"].to_numpy()
        new = np.append(True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))
        return rows, np.cumsum(new) - 1, rows.select(["id", "key", "text"]).filter(pa.array(new)).combine_chunks()

    def ask(packed: pa.Table) -> pa.Table:
        """The block's distinct chunks with their first place, dealt out by hash."""
        _, _, texts = opened(packed)
        cut = [(found.digest, found.text + done, found.number) for done, _, _, found in cut_texts(texts["text"].combine_chunks())]
        digest, text, number = map(np.concatenate, zip(*cut))
        digest, first, count = np.unique(digest, return_index=True, return_counts=True)
        owner = pa.array(text[first])
        rows = pa.RecordBatch.from_arrays(
            [pa.array(digest), pa.array(count > 1), texts["id"].combine_chunks().take(owner), texts["key"].combine_chunks().take(owner),
             pa.array(text[first] << 32 | number[first]), pa.array(np.full(len(first), packed["block"][0].as_py(), np.int32))],
            ["digest", "again", "id", "key", "spot", "block"])
        where, parts = split_rows(rows, (digest % np.uint64(bins)).astype(np.int32))
        return pa.table({"bin": where, "rows": parts})

    def match(asked: pa.Table) -> pa.Table:
        """For the block that holds a repeated chunk first: where, and which block wants to see it."""
        rows = unpack(asked["rows"])
        digest = rows["digest"].to_numpy()
        order = np.argsort(digest)
        same = np.flatnonzero(digest[order[1:]] == digest[order[:-1]])
        repeated = rows["again"].to_numpy().copy()
        repeated[order[same]] = repeated[order[same + 1]] = True
        rows = rows.filter(pa.array(repeated))
        rows = rows.take(pc.sort_indices(rows, [(name, "ascending") for name in ("digest", "id", "key", "spot")], **in_order))
        digest, block = rows["digest"].to_numpy(), rows["block"].to_numpy()
        head = np.searchsorted(digest, digest)
        wanted = (head != np.arange(len(head))) | rows["again"].to_numpy()
        head = head[wanted]
        home, parts = split_rows(pa.RecordBatch.from_arrays([pa.array(block[wanted]), pa.array(rows["spot"].to_numpy()[head])], ["to", "spot"]), block[head])
        return pa.table({"home": home, "wanted": parts})

    def show(packed: pa.Table, asked: pa.Table) -> pa.Table:
        """The wanted chunks with the text around them, for each block that asked."""
        if not asked.num_rows:
            return pa.table({"block": pa.array([], pa.int32()), "pieces": pa.array([], pa.binary()), "places": pa.array([], pa.binary())})
        _, _, texts = opened(packed)
        wanted = unpack(asked["wanted"])
        to, spot = wanted["to"].to_numpy(), wanted["spot"].to_numpy()
        order = np.lexsort((spot, to))
        to, spot = to[order], spot[order]
        own = np.unique(spot >> 32)
        taken = texts["text"].combine_chunks().take(pa.array(own))
        cut = [(found.text + done, found.number, found.start - begins[found.text], found.end - begins[found.text], found.digest)
               for done, _, begins, found in cut_texts(taken)]
        text, number, start, end, digest = map(np.concatenate, zip(*cut))
        at = np.searchsorted(own[text] << 32 | number, spot)
        low, high = np.searchsorted(text, text[at]), np.searchsorted(text, text[at], side="right") - 1
        low, high = np.maximum(at - AROUND, low), np.minimum(at + AROUND, high)
        new = np.append(True, (to[1:] != to[:-1]) | (text[at[1:]] != text[at[:-1]]) | (low[1:] > high[:-1] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        begin, piece = start[low[first]], np.cumsum(new) - 1
        data = [own.as_py().encode() for own in taken]
        pieces = [data[t][a:b] for t, a, b in zip(text[at[first]].tolist(), begin.tolist(), end[high[last]].tolist())]
        blocks, heads = np.unique(to, return_index=True)
        home, out = packed["block"][0].as_py(), []
        for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(to)]):
            places = pa.RecordBatch.from_arrays(
                [pa.array(digest[at[a:b]]), pa.array(piece[a:b] - piece[a]), pa.array(start[at[a:b]] - begin[piece[a:b]]), pa.array(end[at[a:b]]),
                 pa.array(spot[a:b]), pa.array(np.full(b - a, home, np.int32))], ["digest", "piece", "at", "end", "spot", "home"])
            held = pa.array(pieces[piece[a]:piece[b - 1] + 1], pa.binary())
            out.append((freeze(pa.RecordBatch.from_arrays([held], ["piece"])), freeze(places)))
        return pa.table({"block": pa.array(blocks, pa.int32()), "pieces": pa.array([x for x, _ in out], pa.binary()), "places": pa.array([x for _, x in out], pa.binary())})

    def rewrite(packed: pa.Table, shown: pa.Table) -> pa.Table:
        """The block's rows without the passages that stand earlier."""
        rows, numbers, texts = opened(packed)
        changed: dict[int, str] = {}
        if shown.num_rows:
            pieces, places = [], []
            for row in shown.select(["pieces", "places"]).to_pylist():
                held, found = (unpack(pa.chunked_array([pa.array([row[name]], pa.binary())])) for name in ("pieces", "places"))
                places.append(found.set_column(1, "piece", pc.add(found["piece"], len(pieces))))
                pieces += held["piece"].to_pylist()
            places = pa.concat_tables(places).sort_by("digest")
            known, piece, at, source_end, spot, home = (places[name].to_numpy() for name in ("digest", "piece", "at", "end", "spot", "home"))
            inside = home == packed["block"][0].as_py()
            for done, data, begins, found in cut_texts(texts["text"].combine_chunks()):
                place = np.minimum(np.searchsorted(known, found.digest), len(known) - 1)
                text = found.text + done
                later = (known[place] == found.digest) & ~(inside[place] & (spot[place] == (text << 32 | found.number)))
                place, text, start, end = place[later], found.text[later], found.start[later], found.end[later]
                itself = inside[place] & (spot[place] >> 32 == text + done)
                spans: dict[int, list[tuple[int, int]]] = {}
                seen, reached = None, 0
                for t, a, b, p, i, own in zip(text.tolist(), start.tolist(), end.tolist(), piece[place].tolist(), at[place].tolist(),
                                              np.where(itself, source_end[place], 0).tolist()):
                    if (t, p, i - a) == seen and b <= reached:
                        continue
                    low, high = int(begins[t]), int(begins[t + 1])
                    span = grown(data, low, high, a, b, pieces[p], i, low + own)
                    if span:
                        seen, reached = (t, p, i - a), span[1]
                        if len(data[span[0]:span[1]].split()) >= least_words:
                            spans.setdefault(t, []).append(span)
                changed |= {t + done: without(data, int(begins[t]), int(begins[t + 1]), own) for t, own in spans.items()}
        written = texts["text"].to_pylist()
        for t, new in changed.items():
            written[t] = new
        column = pa.array(written, pa.string()).take(pa.array(numbers))
        column = pc.if_else(rows["missing"].combine_chunks(), pa.scalar(None, pa.string()), column)
        carried = dict(zip(others, rows["carried"].combine_chunks().flatten()))
        return pa.table([column if name == text_column else carried[name] for name in names], names)

    asked = packed.groupBy("block").applyInArrow(ask, "bin int, rows binary").groupBy("bin").applyInArrow(match, "home int, wanted binary")
    shown = packed.groupBy("block").cogroup(asked.groupBy("home")).applyInArrow(show, "block int, pieces binary, places binary")
    schema = StructType([StructField(field.name, StringType()) if field.name == text_column else field for field in docs.schema])
    return packed.groupBy("block").cogroup(shown.groupBy("block")).applyInArrow(rewrite, schema)
