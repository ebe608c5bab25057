"""Document fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer if the smallest of its inner s-mers
is the first or the last one.  Whether a k-mer is chosen depends on nothing
outside it, so a passage has the same anchors in every document.  A fingerprint
keeps the anchors whose hashes are below a fixed limit, so it grows with the text, and
the ``size`` smallest at least, each with its position.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranges import NO_ID, id_cuts, order_id, shuffle_parts
from .words import text_slices

K, S = 12, 4
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
LIMIT = 1 << 27  # of 32-bit hashes: one anchor in 32, about one in 150 characters
Anchors = dict[int, int]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _folded(values: np.ndarray, starts: list[int], length: int) -> np.ndarray:
    """One hash of the values at ``starts`` after each position."""
    total = np.zeros(length, np.uint64)
    for start in starts:
        total = total * FACTOR + values[start:start + length]
    return _mixed(total)


def anchors(texts: list[str], size: int = 64) -> list[Anchors]:
    """Per text, the anchor hashes below ``LIMIT``, the ``size`` smallest at least, with the position of their first occurrence.

    A text shorter than ``K`` characters is one anchor by itself; an empty text has none.
    """
    found: list[Anchors] = [{} for _ in texts]
    for i, text in enumerate(texts):
        if 0 < len(text) < K:
            found[i] = {int.from_bytes(hashlib.blake2b(text.encode(), digest_size=4).digest(), "big"): 0}
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    if begins[-1] < K:
        return found
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    inner = _folded(codes, list(range(S)), len(codes) - S + 1)
    count, window = len(codes) - K + 1, K - S + 1
    smallest, reach = inner, 1
    while reach < window:
        step = min(reach, window - reach)
        smallest = np.minimum(smallest[:len(smallest) - step], smallest[step:])
        reach += step
    chosen = np.flatnonzero((inner[:count] == smallest) | (inner[window - 1:window - 1 + count] == smallest))
    owner = np.searchsorted(begins, chosen, side="right") - 1
    whole = chosen + K <= begins[owner + 1]
    chosen, owner = chosen[whole], owner[whole]
    places = chosen - begins[owner]
    hashes = (_folded(inner, [*range(0, K - S, S), K - S], count)[chosen] >> np.uint64(32)).astype(np.int64)
    order = np.argsort((owner << 32) | hashes, kind="stable")
    owner, hashes, places = owner[order], hashes[order], places[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes, places = owner[new], hashes[new], places[new]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    below = np.bincount(owner[hashes < LIMIT], minlength=len(texts))
    for i in np.unique(owner).tolist():
        own = slice(first[i], min(first[i] + max(size, below[i]), first[i + 1]))
        found[i] = dict(zip(hashes[own].tolist(), places[own].tolist()))
    return found


def likeness(a: Anchors, b: Anchors, size: int = 64) -> float:
    """Share of anchors that two texts have in common and in the same order (0 to 1).

    Estimated from the hashes up to which both are complete; two empty texts are alike.
    """
    if not a or not b:
        return float(not a and not b)
    reach = min((max(LIMIT - 1, max(own)) for own in (a, b) if len(own) >= size), default=1 << 32)
    union = [h for h in a.keys() | b.keys() if h <= reach]
    shared = sorted((a[h], b[h]) for h in union if h in a and h in b)
    chain: list[int] = []  # the smallest last positions of rising runs of each length
    for _, place in shared:
        at = bisect_left(chain, place)
        chain[at:at + 1] = [place]
    return 2 * len(chain) / (len(union) + len(chain))


def written(own: Anchors) -> str:
    """Anchors as text: eight hex digits of hash and of position each."""
    return "".join(f"{h:08x}{place:08x}" for h, place in own.items())


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (part, extra, id, text) sorted so that each row's successor in id order follows it.

    The ids are cut into ranges at ids that occur.  The rows that begin a range are
    also sent, marked ``extra``, to the end of the range before it; the first
    rows of all follow the last range.  Null ids come first; rows of one id are in text order.
    """
    parts = shuffle_parts(docs)
    source = docs.select(order_id(id_column).alias("id"),
                         F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    least, inner = id_cuts(source, "id", parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            part = np.searchsorted(inner, ids, side="right").astype(np.int32)
            for rows, to, extra in ((np.arange(len(ids)), part, False), (np.flatnonzero(np.isin(ids, inner)), part - 1, True),
                                    (np.flatnonzero(ids == least), np.full_like(part, len(inner)), True)):
                if len(rows):
                    kept = batch.take(pa.array(rows)) if extra else batch
                    yield pa.RecordBatch.from_arrays([pa.array(to[rows]), pa.array([extra] * len(rows)), *kept.columns],
                                                     ["part", "extra", "id", "text"])

    return (source.mapInArrow(run, "part int, extra boolean, id long, text string")
            .repartition(parts, "part").sortWithinPartitions("part", "extra", "id", "text"))


def document_fingerprints(docs: DataFrame, size: int = 64, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint, compared with its half-replaced text and with the next document.

    The next document is the one with the next id; the last is followed by the
    first.  Columns: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.  Null texts count as
    empty and have an empty fingerprint; an empty table gives no rows.
    """
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in text_slices(batches, limit=1 << 20):
            rows = list(zip(part["part"].to_pylist(), part["extra"].to_pylist(), part["id"].to_pylist(), part["text"].to_pylist()))
            rows = [last, *rows] if last else rows
            last = rows[-1]
            texts = [row[3] for row in rows]
            pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
            changed = [edited(texts[i], texts[i + 1]) for i in pairs]
            own, other = anchors(texts, size), anchors(changed, size)
            out = [(rows[i][2], len(texts[i]), hashlib.sha256(new.encode()).hexdigest(), written(own[i]), written(sketch),
                    likeness(own[i], sketch, size), likeness(own[i], own[i + 1], size))
                   for i, new, sketch in zip(pairs, changed, other)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names)

    made = with_next(docs, id_column, text_column).mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return made.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_column)
