"""Removal of every byte string of a given length that stands in more than one place.

A string of 200 bytes has an anchor, its 64 bytes with the smallest hash, so two equal
strings have the same anchor at the same distance.  Neighbouring strings with one anchor form a
piece of text, and pieces meet by anchor.  There a Burrows-Wheeler transform of the
collection is built column by column, from the last to the first: each round puts one more byte before
every piece, sorts the new suffixes by that byte and the order of the round before, and updates how much each has in
common with the one above it.  Only the last column's order and prefixes are needed to go on, so columns are
read once, in sequence.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import expand, freeze, pack, squeeze, unpack
from .ranges import shuffle_parts
from .words import text_bytes

ANCHOR = 64
FACTOR, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
PLACE = np.uint64((1 << 24) - 1)  # the lower bits of a hash make way for its place
AT_ONCE = 1 << 20
CROWD = 20_000  # an anchor with more different surroundings has its strings compared one by one
NO_BYTE = 0xFF  # never part of UTF-8


class Pieces(NamedTuple):
    """Per piece: the first and last-but-one start of its strings, its anchor's place, and hashes of the anchor and of all."""
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    content: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


@functools.lru_cache(4)
def powers(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, factor, np.uint64)))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def cut_pieces(data: bytes, begins: np.ndarray, least: int, single: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[Pieces]:
    """The pieces of texts that lie end to end and begin at ``begins`` (plus the end).

    With ``single``, the sorted keys that matter and whether they are crowded, other
    pieces are left out and crowded ones are cut into single strings, whose key covers them whole.
    """
    for low in range(0, len(data) - least + 1, AT_ONCE):
        letters = np.frombuffer(data, np.uint8, min(AT_ONCE + least - 1, len(data) - low), low)
        count = len(letters) - least + 1
        sums = np.append(np.uint64(0), np.cumsum((letters + np.uint64(1)) * powers(FACTOR, AT_ONCE + 2 * least)[:len(letters)]))
        back = powers(pow(FACTOR, -1, 1 << 64), AT_ONCE + 2 * least)
        grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(sums) - ANCHOR])
        anchor = (lowest((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), least - ANCHOR + 1) & PLACE).astype(np.int64)
        # Strings that reach over a text's end don't count.
        near = np.searchsorted(begins, [low, low + len(letters)])
        edges = begins[near[0]:near[1] + 1] - low
        previous = np.maximum(np.append(-low, edges[:-1]), edges - least + 1) if len(edges) else edges
        change = np.zeros(count + 1, np.int64)
        np.add.at(change, np.clip(previous, 0, count), 1)
        np.add.at(change, np.clip(edges, 0, count), -1)
        at = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        if not len(at):
            continue
        new = np.append(True, (np.diff(at) != 1) | (np.diff(anchor[at]) != 0))
        start, stop = at[new], at[np.append(new[1:], True)] + 1
        place = anchor[start]
        key = grams[place]
        if single:
            keys, crowded = single
            found = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            wanted = keys[found] == key
            start, stop, place, key, many = start[wanted], stop[wanted], place[wanted], key[wanted], crowded[found[wanted]]
            times = np.where(many, stop - start, 1)
            begin = np.repeat(start, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            many = np.repeat(many, times)
            start, stop, place, key = begin, np.where(many, begin + 1, np.repeat(stop, times)), np.repeat(place, times), np.repeat(key, times)
        content = mixed((sums[stop + least - 1] - sums[start]) * back[start] + (place - start).astype(np.uint64))
        if single:
            key = np.where(many, content, key)
        yield Pieces(start + low, stop + low, place + low, key, content)


def repeated_starts(pieces: list[bytes], before: np.ndarray, twice: np.ndarray, least: int) -> np.ndarray:
    """For each piece and distance from its anchor, whether the string that starts there is in another piece too.

    ``before`` is how many bytes stand before a piece's anchor.  Pieces that occur ``twice`` are inserted two times.
    """
    most = least - ANCHOR
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = most + least
    columns = np.full((width, len(pieces)), NO_BYTE, np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns[most - before[owner] + inside, owner] = np.frombuffer(b"".join(pieces), np.uint8)
    order = np.concatenate([np.arange(len(pieces)), np.flatnonzero(twice)])
    common = np.zeros(len(order) + 1, np.int16)  # with the suffix above; the last place is only a border
    repeated = np.zeros((len(pieces), most + 1), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column, order]
        by_symbol = np.argsort(symbols, kind="stable")
        borders = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1, append=-1))
        longer = np.zeros(len(order) + 1, np.int16)
        for first, last in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if last - first > 1:
                longer[first + 1:last] = np.minimum.reduceat(common, by_symbol[first:last] + 1)[:-1] + 1
        order, common = order[by_symbol], longer
        if column <= most:
            shared = common >= least
            repeated[order[shared[:-1] | shared[1:]], column] = True
    return repeated


def remove_repeats(docs: DataFrame, least: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes``, ``spans`` and ``kept`` of every text without its repeated strings.

    Every byte (of the text in UTF-8) goes that lies in a string of ``least`` bytes which also starts at another place,
    in the same text or another one; no copy stays.  ``spans`` are the removed runs (start and end), ``kept`` is what
    remains, which can break a character apart.  Null counts as empty; rows that are equal in id and text are copies
    of each other like any others.  Other columns are left out.
    """
    packed = pack(docs, text_column, most_bytes=8 << 20, id=F.col(id_column))
    bins = shuffle_parts(docs)

    def texts(packed: pa.Table) -> tuple[pa.Table, bytes, np.ndarray]:
        rows = unpack(packed["rows"])
        rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("text", "ascending")])).combine_chunks()  # rows arrive in any order
        return rows, *text_bytes(rows["text"].combine_chunks())

    def dealt(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
        """An order by bin, the bins that occur, and where each lies."""
        to = (values >> np.uint64(40)) % np.uint64(bins)
        order = np.argsort(to, kind="stable")
        where, first = np.unique(to[order], return_index=True)
        return order, where.astype(np.int32), list(zip(first.tolist(), [*first[1:].tolist(), len(order)]))

    def ask(packed: pa.Table) -> pa.Table:
        """The block's anchors with their surroundings, each pair once."""
        found = [(own.key, own.content) for own in cut_pieces(*texts(packed)[1:], least)] or [(np.zeros(0, np.uint64),) * 2]
        key, content = map(np.concatenate, zip(*found))
        order = np.lexsort((content, key))
        key, content = key[order], content[order]
        new = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(content) != 0))[:len(key)])
        again = np.diff(np.append(new, len(key))) > 1
        key, content = key[new], content[new]
        order, where, spans = dealt(key)
        rows = [(squeeze(key[order[a:b]]), squeeze(content[order[a:b]]), squeeze(again[order[a:b]])) for a, b in spans]
        return pa.table({"bin": where, "block": np.full(len(where), packed["block"][0].as_py(), np.int32),
                         **{name: pa.array([row[i] for row in rows], pa.binary()) for i, name in enumerate(("keys", "contents", "again"))}})

    def match(asked: pa.Table) -> pa.Table:
        """For each block its anchors that stand in several places, and which of them are crowded."""
        keys, contents, again = ([expand(x, kind) for x in asked[name].to_pylist()] for name, kind in (("keys", "<u8"), ("contents", "<u8"), ("again", "?")))
        key, content = np.concatenate(keys), np.concatenate(contents)
        order = np.lexsort((content, key))
        ordered, first = np.unique(key[order], return_index=True)
        fresh = np.append(True, (np.diff(key[order]) != 0) | (np.diff(content[order]) != 0))
        crowded = np.add.reduceat(fresh.astype(np.int64), first) > CROWD
        several = np.diff(np.append(first, len(key))) > 1
        place = np.searchsorted(ordered, key)
        np.logical_or.at(several, place, np.concatenate(again))
        rows, low = [], 0
        for block, own in zip(asked["block"].to_pylist(), keys):
            at = np.unique(place[low:low + len(own)])
            at, low = at[several[at]], low + len(own)
            if len(at):
                rows.append((block, squeeze(ordered[at]), squeeze(crowded[at])))
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in
                         enumerate((("home", pa.int32()), ("keys", pa.binary()), ("crowded", pa.binary())))})

    def numbered(packed: pa.Table, wanted: pa.Table) -> tuple[pa.Table, bytes, np.ndarray, list[Pieces], list[np.ndarray], dict[tuple[int, bytes], int], np.ndarray, np.ndarray]:
        """The block's texts, the pieces that may repeat, each one's number, and of the different ones bytes, key and how often they occur."""
        rows, data, begins = texts(packed)
        if not wanted.num_rows:
            return rows, data, begins, [], [], {}, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, crowded = (np.concatenate([expand(x, kind) for x in wanted[name].to_pylist()]) for name, kind in (("keys", "<u8"), ("crowded", "?")))
        order = np.argsort(keys)
        pieces = list(cut_pieces(data, begins, least, (keys[order], crowded[order])))
        seen: dict[tuple[int, bytes], int] = {}
        numbers = [np.fromiter((seen.setdefault((c - a, data[a:b]), len(seen)) for a, b, c in
                                zip(own.start.tolist(), (own.stop + least - 1).tolist(), own.anchor.tolist())), np.int64, len(own.start)) for own in pieces]
        every = np.concatenate([np.zeros(0, np.int64), *numbers])
        key = np.zeros(len(seen), np.uint64)
        key[every] = np.concatenate([np.zeros(0, np.uint64), *[own.key for own in pieces]])
        return rows, data, begins, pieces, numbers, seen, key, np.bincount(every, minlength=len(seen))

    def show(packed: pa.Table, wanted: pa.Table) -> pa.Table:
        """The block's different pieces, each once."""
        *_, seen, key, times = numbered(packed, wanted)
        before, held = pa.array([before for before, _ in seen], pa.int16()), pa.array([piece for _, piece in seen], pa.large_binary())
        order, where, spans = dealt(key)
        rows = pa.RecordBatch.from_arrays([pa.array(key), before, pa.array(times > 1), held], ["key", "before", "again", "piece"])
        return pa.table({"bin": where, "block": np.full(len(where), packed["block"][0].as_py(), np.int32),
                         "pieces": pa.array([freeze(rows.take(pa.array(order[a:b]))) for a, b in spans], pa.binary())})

    def compare(shown: pa.Table) -> pa.Table:
        """For each block's pieces, which strings in them repeat: a bit for each distance from the anchor."""
        frozen = shown["pieces"]
        rows = unpack(frozen)
        sizes = [unpack(frozen.slice(i, 1)).num_rows for i in range(len(frozen))]
        seen: dict[tuple[int, bytes], int] = {}
        number = np.fromiter((seen.setdefault(own, len(seen)) for own in zip(rows["before"].to_pylist(), rows["piece"].to_pylist())), np.int64, rows.num_rows)
        key = np.zeros(len(seen), np.uint64)
        key[number] = rows["key"].to_numpy()
        times = np.bincount(number, 1 + rows["again"].to_numpy(), len(seen)).astype(np.int64)
        before, pieces = np.array([before for before, _ in seen], np.int64), [piece for _, piece in seen]
        order = np.argsort(key, kind="stable")
        _, first, alike = np.unique(key[order], return_index=True, return_counts=True)
        bits = np.zeros((len(seen), least - ANCHOR + 1), bool)
        total = np.add.reduceat(times[order], first)
        low = 0
        while low < len(first):  # whole anchors at a time; those that occur once have nothing to meet
            high = max(low + 1, int(np.searchsorted(first, first[low] + CROWD, side="right")) - 1)
            chosen = order[first[low]:first[high] if high < len(first) else len(order)]
            chosen = chosen[np.repeat(total[low:high] > 1, alike[low:high])]
            if len(chosen):
                bits[chosen] = repeated_starts([pieces[i] for i in chosen.tolist()], before[chosen], times[chosen] > 1, least)
            low = high
        packed = np.packbits(bits, axis=1)[number]
        ends = np.cumsum([0, *sizes])
        return pa.table({"home": shown["block"], "bin": shown["bin"], "bits": pa.array([squeeze(packed[a:b].ravel()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    def rewrite(packed: pa.Table, answers: pa.Table) -> pa.Table:
        wanted = answers.filter(answers["keys"].is_valid())
        rows, data, begins, pieces, numbers, seen, key, _ = numbered(packed, wanted)
        change = np.zeros(len(data) + 1, np.int32)
        if seen:
            found = answers.filter(answers["bits"].is_valid()).sort_by("bin")
            bits = np.empty((len(seen), least - ANCHOR + 1), bool)
            unpacked = np.concatenate([expand(x, "u1") for x in found["bits"].to_pylist()]).reshape(len(seen), -1)
            bits[dealt(key)[0]] = np.unpackbits(unpacked, axis=1, count=least - ANCHOR + 1)
            for own, number in zip(pieces, numbers):
                piece, distance = np.nonzero(bits[number])
                start = own.anchor[piece] - (least - ANCHOR) + distance
                start = start[(start >= own.start[piece]) & (start < own.stop[piece])]
                change[:-1] += np.bincount(start, minlength=len(data)).astype(np.int32)
                np.subtract.at(change, start + least, 1)
        gone = np.cumsum(change[:-1]) > 0
        left = np.frombuffer(data, np.uint8)[~gone]
        kept = np.concatenate([[0], np.cumsum(~gone)])[begins]
        edge = np.zeros(len(data) + 1, bool)
        edge[begins] = True
        start = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        end = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        text = np.searchsorted(begins, start, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - begins[text]), pa.array(end - begins[text])], ["start", "end"])
        return pa.table({"id": rows["id"], "n_bytes": np.diff(begins), "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, begins), pa.int32()), spans),
                         "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(kept), pa.py_buffer(left.tobytes())]).cast(pa.binary())})

    asked = packed.groupBy("block").applyInArrow(ask, "bin int, block int, keys binary, contents binary, again binary")
    wanted = asked.groupBy("bin").applyInArrow(match, "home int, keys binary, crowded binary")
    shown = packed.groupBy("block").cogroup(wanted.groupBy("home")).applyInArrow(show, "bin int, block int, pieces binary")
    answers = shown.groupBy("bin").applyInArrow(compare, "home int, bin int, bits binary")
    both = wanted.unionByName(answers, allowMissingColumns=True)
    kind = docs.schema[id_column].dataType.simpleString()
    return packed.groupBy("block").cogroup(both.groupBy("home")).applyInArrow(
        rewrite, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_column)
