"""Adding up arrays that tasks have made, such as counts or products, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "part long, sums binary"


def batch_of(parts: list[int], arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of SCHEMA: each array under the number of its part."""
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([a.tobytes() for a in arrays], pa.binary())], ["part", "sums"])


def add_up(partials: DataFrame, dtype: type, most: int | None = None) -> dict[int, np.ndarray]:
    """The sum of all arrays of each part, nowhere above ``most`` if that is given.

    A task holds one array of the parts that it adds up, however many there are. What comes
    back is as large as one array for each part.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None
        for batch in batches:
            for p, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                more = np.frombuffer(sums.as_buffer(), dtype)
                if p != part:
                    if total is not None:
                        yield batch_of([part], [total])
                    part, total = p, more.copy()
                elif most is None:
                    total += more
                else:
                    total = np.minimum(total.astype(np.int64) + more, most).astype(dtype)
        if total is not None:
            yield batch_of([part], [total])

    rows = partials.repartition("part").sortWithinPartitions("part").mapInArrow(add, SCHEMA).collect()
    return {r.part: np.frombuffer(r.sums, dtype) for r in rows}
