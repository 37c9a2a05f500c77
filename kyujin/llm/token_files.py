"""Token files: the ids of all documents in order of their ids, as range-coded blocks.

A file row holds whole documents of about ``FILE_TOKENS`` tokens: their ids and lengths, the
tokens before them in their part of the table, and the coded blocks. The parts follow one
another in order of document ids. The rows are stored as Parquet, so any file system that
Spark can write will do, and a lost task is written again as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kyujin.llm.range_coder import decode_ids, encode_ids
from kyujin.llm.tokens import chunk_ids

FILE_TOKENS = 1 << 22


def write_token_files(docs: DataFrame, tokenizer: Broadcast, end_id: int, path: str, id_col: str = "doc_id",
                      text_col: str = "text", block: int = 4096) -> None:
    """Encode every whole text (null: empty) and ``end_id`` after it, in ascending order of ids, to ``path``.

    Rows with a null id come first; rows with the same id are put in order of their texts.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = chunk_ids(tokenizer.value), np.array([end_id], "<u4").tobytes()
        docs, ids, before, held = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            nonlocal docs, ids, before, held
            lengths = [len(x) // 4 for x in ids]
            coded = encode_ids(np.frombuffer(b"".join(ids), "<u4"), block)
            row = [pa.array([TaskContext.get().partitionId()]), pa.array([before]), pa.array([held]),
                   pa.array([docs], pa.list_(doc_type)), pa.array([lengths], pa.list_(pa.int64())), pa.array([coded], pa.binary())]
            before += held
            docs, ids, held = [], [], 0
            return pa.RecordBatch.from_arrays(row, ["part", "before", "tokens", "docs", "lengths", "coded"])

        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                ids.append(encoder.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= FILE_TOKENS:
                    yield packed()
        if docs:
            yield packed()

    ordered = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).repartitionByRange("doc").sortWithinPartitions("doc", "text")
    ordered.mapInArrow(encode, f"part bigint, before bigint, tokens bigint, docs array<{id_type}>, lengths array<bigint>, "
                               "coded binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the decoded files."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # one row for each task that wrote
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    doc_type = files.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, lengths, coded = (batch.column(k)[row] for k in range(4))
                ids = memoryview(decode_ids(coded.as_py()).astype("<u4").tobytes())
                sizes = lengths.values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(ends - sizes + first.as_py()), pa.array(sizes), pa.array(crc, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(F.broadcast(starts), "part").select(F.col("before") + F.col("part_start"), "docs", "lengths", "coded").mapInArrow(
        decode, f"doc_id {doc_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
