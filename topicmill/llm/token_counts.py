"""Token counts of a SentencePiece BPE model, without making the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import SPACE, read_model, read_pieces, unit_pattern
from .words import text_slices


def count_merged(text: str, ranks: dict[str, float]) -> int:
    """Symbols left after byte-pair merging: characters first, lowest rank first, then leftmost.

    The symbols form a linked list; a heap holds the adjacent pairs that can
    merge.  A character that is no piece itself counts as its UTF-8 bytes.
    """
    symbols = list(text)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        if symbols[left] is None or right >= n or len(symbols[left]) + len(symbols[right]) != len(pair) \
                or symbols[left] + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, None
        merges += 1
        after[left] = end = after[right]
        if end < n:
            before[end] = left
            if (new := pair + symbols[end]) in ranks:
                heappush(heap, (ranks[new], left, new))
        if (start := before[left]) >= 0 and (new := symbols[start] + pair) in ranks:
            heappush(heap, (ranks[new], start, new))
    spelled = sum(len(s.encode()) - 1 for s in symbols if s is not None and s not in ranks)
    return n - merges + spelled


class UnitCounts(dict):
    """Counts of units seen before; emptied when it holds ``most`` of them, to bound memory."""

    def __init__(self, ranks: dict[str, float], most: int = 1_000_000):
        super().__init__()
        self.ranks, self.most = ranks, most

    def __missing__(self, unit: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[unit] = count = count_merged(unit, self.ranks)
        return count


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the sentencepiece library with its defaults, for BPE
    models with byte fallback, no normalisation and a leading space.  Null
    and empty texts have 0 tokens.  Rows are counted where they lie, without a shuffle.
    """
    pieces = read_pieces(read_model(model_path))
    shared = docs.sparkSession.sparkContext.broadcast(({p: -score for p, (_, score) in pieces.items()}, unit_pattern(pieces)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, pattern = shared.value
        counts, find = UnitCounts(ranks), re.compile(pattern).findall
        for part in text_slices(batches):
            tokens = [sum(map(counts.__getitem__, find(SPACE + text.replace(" ", SPACE)))) if text else 0
                      for text in part["text"].to_pylist()]
            sizes = pc.cast(pc.fill_null(pc.binary_length(part["text"]), 0), pa.int64())
            yield pa.RecordBatch.from_arrays([part["id"], sizes, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
