"""A count-min sketch of 16-byte digests that only tells whether a digest may occur more than once.

Each digest has one cell in each row of the sketch, and a cell holds how many digests fell into
it, or 2 for more. The smallest of a digest's cells is never below its true count, so a smallest
cell of 1 proves that it occurs once. A sketch too narrow for its data proves less, but never errs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kyujin.llm.partials import SCHEMA, add_up, batch_of

ROWS = 4
_SLICE = 1 << 16


def cells(digests: pa.Array, width: int) -> np.ndarray:
    """The cell of each digest in each row, as places in the whole sketch."""
    low, high = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2).T
    return np.stack([(low + np.uint64(k) * high) % np.uint64(width) + np.uint64(k * width) for k in range(ROWS)]).astype(np.int64)


def count_digests(digests: DataFrame, n: int, widest: int = 1 << 24) -> np.ndarray:
    """The sketch of about ``n`` digests in a one-column table, at most ROWS x ``widest`` bytes large."""
    width = min(widest, max(_SLICE, 1 << (2 * n).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            if len(batch):
                cell, times = np.unique(cells(batch.column(0), width), return_counts=True)
                sketch[cell] = np.minimum(sketch[cell] + times, 2)
        for part, counts in enumerate(sketch.reshape(-1, _SLICE)):
            if counts.any():
                yield batch_of([part], [counts])

    sketch = np.zeros((ROWS * width // _SLICE, _SLICE), np.uint8)
    for part, counts in add_up(digests.mapInArrow(count, SCHEMA), np.uint8, most=2).items():
        sketch[part] = counts
    return sketch.ravel()


def occurs_once(sketch: np.ndarray, digests: pa.Array) -> np.ndarray:
    """Which digests are proven to occur once."""
    return sketch[cells(digests, len(sketch) // ROWS)].min(axis=0) == 1
