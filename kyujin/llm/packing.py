"""Packing documents into training sequences by vector best-fit.

Each piece of a document asks for three things of a sequence: tokens, a document slot and
attention cost (the square of its length, as attention does not cross documents). Pieces are
placed from the longest down. Among the sequences that can take a piece under every
capacity, the one with the smallest weighted norm of what would be left is chosen.

Documents are packed in windows of a bounded number of tokens inside each task, so no row
moves between tasks and memory doesn't depend on the input. A window leaves about one
sequence partly filled, of the thousands that it makes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kyujin.llm.tokens import chunk_ids

#: What free tokens, document slots and attention cost count in the norm. Free tokens are what is
#: wasted, so the others only decide between sequences that would be equally full.
WEIGHTS = (1.0, 1e-9, 1e-9)


def longest(tokens: int, cost: int) -> int:
    """The length of a piece that fills a sequence by its tokens or by its attention cost."""
    return min(tokens, math.isqrt(cost))


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: int,
             weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; lengths are 1 to ``longest(tokens, cost)``, sequences count from 0.

    ``cost`` bounds the sum of squared lengths. Ties go to the older sequence; equal lengths
    keep their order.
    """
    n = len(lengths)
    if documents < 1 or n and lengths.max() > longest(tokens, cost):
        raise ValueError("a sequence must have room for each piece")
    sequence, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    room = np.array([tokens, documents, cost], np.float64)
    left, names = np.empty((n, 3)), np.empty(n, np.int64)  # of the sequences that are still open
    scale = np.sqrt(np.array(weights)) / room
    shortest = int(lengths.min()) if n else 0
    n_open = made = 0
    for k, i in enumerate(np.argsort(-lengths, kind="stable")):
        size = int(lengths[i])
        need = np.array([size, 1.0, float(size) * size])
        after = left[:n_open] - need
        fits = (after >= 0).all(axis=1)
        if fits.any():
            norm = np.where(fits, ((after * scale) ** 2).sum(axis=1), np.inf)
            at = int(norm.argmin())
        else:
            at, n_open = n_open, n_open + 1
            left[at], names[at] = room, made
            made += 1
        sequence[i], offset[i] = names[at], tokens - left[at, 0]
        left[at] -= need
        if k % 256 == 255 or left[at, 0] < shortest:  # full ones need no further look
            keep = (left[:n_open] >= (shortest, 1, shortest * shortest)).all(axis=1)
            m = int(keep.sum())
            left[:m], names[:m], n_open = left[:n_open][keep], names[:n_open][keep], m
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: Broadcast, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = 4096, documents: int | None = None, cost: int | None = None,
                   weights: tuple[float, float, float] = WEIGHTS, with_ids: bool = False) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    A document is its text's ids and ``end_id``; a null or empty text leaves the end id alone.
    Only documents longer than a sequence can take are cut, into pieces of ``longest``. Repeated rows are packed as often as they occur,
    ids may be null, and other columns are ignored. An empty table gives no rows.
    ``documents`` and ``cost`` default to what never binds: as many documents as tokens, and
    the cost of one full-length document. ``with_ids`` adds the piece's ids themselves.
    """
    documents, cost = documents or tokens, cost or tokens * tokens
    most = longest(tokens, cost)
    window_tokens = 1 << 22 if with_ids else 1 << 26  # without their ids, pieces are a few numbers each
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
              "`offset` bigint" + ", ids array<int>" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = chunk_ids(tokenizer.value), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 33
        rows, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first, rows, ids, held
            doc, piece, start, length, crc = zip(*rows, strict=True)
            sequence, offset = best_fit(np.array(length), tokens, documents, cost, weights)
            order = np.lexsort((offset, sequence))
            out = [pa.array(doc, doc_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                   pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(sequence + first),
                   pa.array(offset)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            first += int(sequence.max()) + 1
            rows, ids, held = [], [], 0
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
            return pa.RecordBatch.from_arrays(out, names).take(pa.array(order))

        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                whole = memoryview(encoder.encode(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(whole), 4 * most)):
                    part = whole[at: at + 4 * most]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
                    held += len(part) // 4
                    if held >= window_tokens:
                        yield packed()
        if rows:
            yield packed()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
