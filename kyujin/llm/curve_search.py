"""Nearest neighbours through several shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them, and strings them
up along a Hilbert curve, so that near vectors tend to be near on at least one of the curves.
Spark sorts each curve by ranges. A query meets the stretch of every curve around its own
place; what it finds there is merged and ranked by true distance.

How long the stretches must be depends on the vectors. It is measured, at every size: for a
few sampled queries all rows are searched, and the stretch is what their true neighbours need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kyujin.llm.links import saved, small_side
from kyujin.llm.vectors import matrix, usable
from kyujin.operators.ordering import global_rank, top_k_per_group

_DIRECTIONS, _BITS = 6, 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points (rows) whose coordinates are whole numbers below 2**bits.

    Coordinates are turned into the curve's transposed index from the highest bit down, by
    exchanging or inverting the lower bits of axes, and the index bits are then interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for axis in x:
            swap = np.where(axis & bit, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(axis & bit, lower, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def _nearest(query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, distances) of at least the k nearest rows, ties at the end included."""
    rough = (rows * rows).sum(1) - 2 * (rows @ query) + query @ query
    if len(rows) > k:
        edge = np.partition(rough, k - 1)[k - 1]
        near = np.nonzero(rough <= edge + 1e-9 * (1 + abs(edge)))[0]
    else:
        near = np.arange(len(rows))
    return near, np.sqrt(((rows[near] - query) ** 2).sum(1))


def search(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           curves: int = 12, recall: float = 0.96, sampled: int = 64, block: int = 2048, seed: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other rows by Euclidean distance.

    Ties go to the smaller id; fewer rows give fewer neighbours. Vectors that are null, zero,
    not finite, without an id or not of the most frequent length take no part. Rows with one
    id are one candidate, at their smallest distance. ``sampled`` queries set the stretches
    so that ``recall`` of their true neighbours are on one of them.
    """
    fit = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vec"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    common = fit.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").head()
    empty = vectors.sparkSession.createDataFrame([], f"query_id {vectors.schema[id_col].dataType.simpleString()}, rank int, vec_id {vectors.schema[id_col].dataType.simpleString()}, score double")
    if common is None:
        return empty
    fit = fit.filter(F.size("vec") == common["size"])
    # Equal vectors are one item that carries the smallest ids, as many as could ever be returned.
    few = top_k_per_group(fit.select("id", "vec").distinct(), ["vec"], ["id"], k + 1, salt_col="id")
    items = saved(few.groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("item", F.monotonically_increasing_id()))
    n = items.count()
    asked = saved(fit.filter("asks").select("id", "vec").distinct().join(items.select("vec", "item"), "vec").select(
        F.col("id").alias("query_id"), "vec", "item"))

    stats = items.select(Summarizer.metrics("mean", "std").summary(array_to_vector("vec")).alias("s")).select("s.mean", "s.std").head()
    mean, spread = stats[0].toArray(), float(np.sqrt((stats[1].toArray() ** 2).mean())) or 1.0
    random = np.random.default_rng(seed)
    frames = [(np.linalg.qr(random.normal(size=(len(mean), len(mean))))[0][:, :_DIRECTIONS], random.random(min(_DIRECTIONS, len(mean))))
              for _ in range(curves)]

    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vecs in batches:
            x = (np.stack(vecs.to_numpy()).astype(np.float64) - mean) / spread if len(vecs) else np.zeros((0, len(mean)))
            strung = []
            for turn, shift in frames:
                even = 1 / (1 + np.exp(-1.7 * (x @ turn)))  # about as many vectors in each part of the range
                strung.append(hilbert_keys(((even * 0.8 + shift * 0.2) * ((1 << _BITS) - 1)).astype(np.int64), _BITS))
            yield pd.Series(list(np.stack(strung, axis=1)))

    strung = items.select("item", F.posexplode(keys("vec")).alias("curve", "key"))
    places = saved(global_rank(strung, ["curve", "key", "item"], "place").select(
        "item", "curve", (F.col("place") - 1 - F.col("curve") * F.lit(n)).alias("place")))
    reach = _reach(items, asked, places, k, recall, sampled, n)

    stretches = asked.join(places, "item").select("query_id", F.col("vec").alias("query"), F.col("curve").alias("on_curve"), F.explode(F.sequence(
        F.floor(F.greatest(F.lit(0), F.col("place") - reach) / block), F.floor(F.least(F.lit(n - 1), F.col("place") + reach) / block))).alias("on_block"))
    rows = places.join(items, "item").select("curve", F.floor(F.col("place") / block).alias("block"), "vec", "ids")
    id_type = vectors.schema[id_col].dataType.simpleString()

    def rank(asking: pa.Table, block_rows: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asking.num_rows and block_rows.num_rows:
            x, ids = matrix(block_rows["vec"].combine_chunks()), block_rows["ids"].to_pylist()
            for query_id, query in zip(asking["query_id"].to_pylist(), matrix(asking["query"].combine_chunks()), strict=True):
                near, far = _nearest(query, x, k + 1)
                best = sorted((d, i) for p, d in zip(near.tolist(), far.tolist(), strict=True) for i in ids[p] if i != query_id)[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += [i for _, i in best]
                out["score"] += [d for d, _ in best]
        types = asking.schema.field("query_id").type
        return pa.table([pa.array(out["query_id"], types), pa.array(out["vec_id"], types), pa.array(out["score"], pa.float64())], list(out))

    found = stretches.groupBy("on_curve", "on_block").cogroup(rows.groupBy("curve", "block")).applyInArrow(
        rank, f"query_id {id_type}, vec_id {id_type}, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _reach(items: DataFrame, asked: DataFrame, places: DataFrame, k: int, recall: float, sampled: int, n: int) -> int:
    """How far from a query's place ``recall`` of the sampled queries' true neighbours lie, on their best curve."""
    sample = asked.orderBy(F.xxhash64("query_id"), "query_id").limit(sampled).select("item", "vec").toPandas()
    if not len(sample) or n < 2:
        return n
    queries, own = np.stack(sample["vec"].to_numpy()).astype(np.float64), sample["item"].to_numpy()

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, item = matrix(batch.column(1)), batch.column(0).to_numpy()
            for q, o in zip(queries, own, strict=True):
                near, far = _nearest(q, x, k + 1)
                keep = item[near] != o
                yield pa.RecordBatch.from_arrays([pa.array(np.full(keep.sum(), o)), pa.array(item[near][keep]), pa.array(far[keep])],
                                                 ["query", "item", "far"])

    all_near = items.select("item", "vec").mapInArrow(nearest, "query bigint, item bigint, far double")
    order = Window.partitionBy("query").orderBy("far", "item")
    true = saved(all_near.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k).select("query", "item"))
    here = places.join(small_side(true), "item").select("query", "item", "curve", "place")
    there = places.join(small_side(true.select("query").distinct().withColumnRenamed("query", "item")), "item").select(
        F.col("item").alias("query"), "curve", F.col("place").alias("from"))
    gaps = here.join(there, ["query", "curve"]).groupBy("query", "item").agg(F.min(F.abs(F.col("place") - F.col("from"))).alias("gap"))
    found = gaps.select("gap").toPandas()["gap"]  # at most sampled * k rows
    return int(np.ceil(np.quantile(found, recall))) if len(found) else n
