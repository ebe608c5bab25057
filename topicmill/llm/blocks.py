"""Documents in compressed blocks, for lookups in tables too large to broadcast.

A document's block follows from a hash of its id and text alone.  A block asks
once for each distinct key it holds, and the answers meet the block again, so what is
shuffled grows with distinct keys instead of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranges import shuffle_parts
from .words import text_slices


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of all numbers side by side."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def expand(packed: bytes, kind: str) -> np.ndarray:
    """The numbers of ``squeeze``."""
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def freeze(rows: pa.RecordBatch) -> bytes:
    """Rows as compressed bytes, for ``unpack``."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def pack(docs: DataFrame, text_column: str, per_partition: int = 1, carried: Column | None = None, most_bytes: int | None = None,
         **extra: Column) -> DataFrame:
    """``block`` and ``rows``: the documents' texts (column ``text``) and ``extra`` columns, compressed.

    There are ``per_partition`` blocks for each shuffle partition; smaller blocks need less memory but
    ask more often for the same keys.  With ``most_bytes`` there are so many that a block has about that much text
    at most, however large the corpus.  ``carried`` is one more column of that name, which has no say in the block.
    """
    own = [*[column.alias(name) for name, column in extra.items()], F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")]
    source = docs.select(*own, *([] if carried is None else [carried.alias("carried")]))
    blocks = per_partition * shuffle_parts(docs)
    if most_bytes:
        size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        blocks = max(blocks, math.ceil(size / most_bytes))
    names = source.columns
    placed = source.select(F.pmod(F.xxhash64(*names[:len(own)]), F.lit(blocks)).cast("int").alias("block"), *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=8 << 20):
            part = part.take(pa.array(np.argsort(part["block"].to_numpy(), kind="stable")))
            block, first = np.unique(part["block"].to_numpy(), return_index=True)
            packed = []
            for start, stop in zip(first.tolist(), [*first[1:].tolist(), part.num_rows]):
                packed.append(freeze(part.select(names).take(pa.array(np.arange(start, stop)))))
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(packed, pa.binary())], ["block", "rows"])

    return placed.mapInArrow(run, "block int, rows binary").repartition(shuffle_parts(docs), "block")


def unpack(rows: pa.ChunkedArray) -> pa.Table:
    """All rows of frozen batches, such as the documents of a block."""
    pa.default_memory_pool().release_unused()  # what earlier blocks left, as a Python worker lives on
    return pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in rows).combine_chunks()
