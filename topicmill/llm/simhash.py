"""SimHash near-duplicates: fingerprints, close pairs by bit-sliced comparison, groups.

Fingerprints that differ in at most ``radius`` bits are linked, and a group is
everything that links connect.  Equal fingerprints are compared once.  The
search is exact: 64 bits are cut into ``radius + 1`` parts, of which close
fingerprints share one, and the other bits are cut again in the same way, so
every close pair meets under a key of 28 bits (at radius 3).  Rows of one key are compared 64 at
a time: bit planes are stored vertically, and carry-save counters add up the
differing bits of all 64 lanes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components
from .ranges import shuffle_parts
from .words import split_words, text_bytes, text_slices
from ..workspace import write_scratch

BITS = 64
LANES = np.uint64(0x0101010101010101)
ONE = np.uint64(1)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces, with each text's offsets."""
    offsets, words = split_words(texts)
    joined, starts = text_bytes(pc.binary_join_element_wise(words, "", " ") if len(words) else words)
    counts = np.diff(offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(offsets[:-1] - out[:-1], shingles) + np.arange(out[-1])
    last = first + np.repeat(np.minimum(counts, size), shingles)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[first].tolist(), (starts[last] - 1).tolist())),
                         np.uint64, len(first))
    return out, hashes


def majority_bits(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per text, the bits that are set in more than half of its hashes (0 without any).

    Eight bits are counted side by side in the bytes of one integer, for at
    most 255 hashes at a time so that no byte overflows.
    """
    counts = np.diff(offsets)
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    runs = -(-counts[full] // 255)
    first_run = np.concatenate([[0], np.cumsum(runs)])[:-1]
    starts = np.repeat(offsets[full] - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        above = 2 * ones > counts[full][:, None]
        for byte in range(8):
            result[full] |= above[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return result


def fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and SimHash fingerprint (a signed long) over its ``words``-word shingles.

    Shorter texts hash whole; texts without words, and null, get 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            bits = majority_bits(*shingle_hashes(part["text"], words))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint long")


def block_keys(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the (radius + 1)^2 keys under which it meets every close one."""
    keys = []
    for outer in np.array_split(np.arange(BITS), radius + 1):
        for inner in np.array_split(np.setdiff1d(np.arange(BITS), outer), radius + 1):
            key = np.full(len(prints), len(keys), np.uint64)
            for bit in np.concatenate([outer, inner]):
                key = (key << ONE) | ((prints >> np.uint64(bit)) & ONE)
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label among them, in place."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parents := labels[labels], labels):
            labels[:] = parents


def close_labels(keys: np.ndarray, prints: np.ndarray, radius: int, at_once: int = 1 << 16) -> np.ndarray:
    """Link rows of equal key whose fingerprints differ in at most ``radius`` bits.

    ``keys`` is sorted.  Returns for each row the first row that links reach.
    """
    n = len(prints)
    labels = np.arange(n)
    ends = np.searchsorted(keys, keys, side="right")
    rows = np.flatnonzero(ends > labels + 1)
    if not len(rows):
        return labels
    blocks = (ends[rows] - 1) // 64 - rows // 64 + 1
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    planes = np.stack([np.packbits(((padded >> np.uint64(bit)) & ONE).astype(np.uint8), bitorder="little").view(np.uint64)
                       for bit in range(BITS)])
    until = np.concatenate([[0], np.cumsum(blocks)])
    low = 0
    while low < len(rows):
        high = max(low + 1, int(np.searchsorted(until, until[low] + at_once, side="right")) - 1)
        row = np.repeat(rows[low:high], blocks[low:high])
        block = row // 64 + np.arange(len(row)) - np.repeat(until[low:high] - until[low], blocks[low:high])
        merge(labels, *compare_blocks(planes, prints, ends, row, block, radius))
        low = high
    return labels


def compare_blocks(planes: np.ndarray, prints: np.ndarray, ends: np.ndarray, row: np.ndarray, block: np.ndarray,
                   radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs (row, later row of its run) among each row and the 64 rows of its block."""
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.clip(row + 1 - 64 * block, 0, 63).astype(np.uint64)
    last = np.clip(64 * block + 64 - ends[row], 0, 63).astype(np.uint64)
    wanted = (ones << first) & (ones >> last)
    wanted[row + 1 >= 64 * block + 64] = 0
    counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
    for bit in range(BITS):
        carry = planes[bit][block] ^ (np.uint64(0) - ((prints[row] >> np.uint64(bit)) & ONE))
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        wanted &= ~carry
        if bit % 8 == 7:
            alive = wanted != 0
            row, block, wanted, counters = row[alive], block[alive], wanted[alive], [c[alive] for c in counters]
    task, lane = np.nonzero(np.unpackbits(wanted.view(np.uint8), bitorder="little").reshape(-1, 64))
    a, b = row[task], 64 * block[task] + lane
    near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
    return a[near], b[near]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within ``radius`` bits of each other.

    Each key gives one link per linked row at most, never all pairs.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            keys = block_keys(own.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(own, keys.shape[1]))], ["key", "fingerprint"])

    def linked(keys: list[np.ndarray], own: list[np.ndarray]) -> pa.RecordBatch:
        key, values = np.concatenate(keys), np.concatenate(own)
        labels = close_labels(key, values.view(np.uint64), radius)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[labels[moved]])], ["a", "b"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own, held = [], [], 0
        for batch in batches:
            key, values = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if held + cut > 500_000 and cut:  # all keys before the last are complete
                yield linked([*keys, key[:cut]], [*own, values[:cut]])
                keys, own, held, key, values = [], [], 0, key[cut:], values[cut:]
            keys.append(key)
            own.append(values)
            held += len(key)
        if held:
            yield linked(keys, own)

    return (prints.mapInArrow(keyed, "key long, fingerprint long")
            .repartition(shuffle_parts(prints), "key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(compared, "a long, b long").distinct())


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Rows with the facts of their key, without one task taking all rows of a common key.

    ``facts`` has one row per key and the number ``n`` of its rows.  Keys that hold over a
    thousandth of all rows, which fewer than a thousand can, are broadcast; the others are shuffled.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * 1000 > total
    few, others = F.broadcast(facts.where(common).drop("n")), facts.where(~common).drop("n")
    return rows.join(few, key).union(rows.join(few, key, "left_anti").join(others, key))


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 3, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all rows that links reach.  Rows
    with a null id take part and get a component like any other; a group with no
    other id has null.  An empty input gives no rows.

    Groups are found among distinct fingerprints, each with its smallest id, so copies
    are combined before anything is shuffled.
    """
    prints = write_scratch(fingerprints(docs, words, id_column, text_column), "simhash")
    distinct = write_scratch(prints.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("n")), "simhash-distinct")
    links = write_scratch(close_links(distinct.select("fingerprint"), radius), "simhash-links")
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    member = write_scratch(distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "simhash-members")
    smallest = write_scratch(member.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n")), "simhash-groups")
    groups = write_scratch(join_facts(member, smallest, "component").select("fingerprint", "component_id", "n"), "simhash-labels")
    return join_facts(prints, groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
