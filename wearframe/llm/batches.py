"""Cut Arrow batches into blocks of texts, and keep whole numbers small in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``block_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)


def narrow(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max())) if len(values) else np.uint8).tobytes()


def widen(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``narrow`` wrote."""
    return np.frombuffer(data, dtype=f"<u{len(data) // n}").astype(np.int64) if n else np.zeros(0, dtype=np.int64)
