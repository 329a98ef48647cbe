"""Cutting Arrow columns of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cut(batches: Iterable[pa.RecordBatch], texts: int | str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, so that long texts don't add up in memory."""
    for batch in batches:
        for start, part in by_bytes(batch.column(texts), limit):
            yield batch.slice(start, len(part))


def by_bytes(texts: pa.Array, limit: int) -> Iterator[tuple[int, pa.Array]]:
    """(start, slice) of consecutive texts that hold at most ``limit`` bytes together.

    A longer text is a slice of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + limit, side="right")), start + 1)
        yield start, texts.slice(start, end - start)
        start = end
