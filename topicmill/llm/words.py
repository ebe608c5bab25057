"""Words of Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, LF, VT, FF, CR).  Only A-Z are lower-cased, so results depend on
no locale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 8 << 20, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text and ``rows`` rows at most, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + limit, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Offsets (one more than texts) into the flat array of all words; null has no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return before[offsets], words.filter(filled)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts end to end as UTF-8, and where each begins (plus the end); null is empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    joined = b"".join(x or b"" for x in texts.cast(pa.binary()).to_pylist())
    return joined, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
