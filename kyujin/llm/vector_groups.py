"""Near-duplicate vectors of one label, compared tile by tile along their principal axes.

Vectors are turned onto their principal axes, where the first few coordinates hold most of
what tells them apart, and cut into tiles along the first. Tiles too far apart on it can't
hold a link. Inside a pair of tiles, products are summed over the leading axes first; what
the rest can add is at most the product of the remaining lengths, and pairs that cannot reach
the threshold any more are left. What remains is checked on the original vectors.

Equal vectors are one node with a count, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kyujin.llm.links import group_links, saved
from kyujin.llm.vectors import matrix, usable

_AXES = 16  # summed between two looks at the bound


def principal_axes(nodes: DataFrame) -> np.ndarray | None:
    """Axes (columns, most telling first) of unit vectors of the most frequent length; None for fewer than two."""
    common = nodes.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if common is None or common["count"] < 2:
        return None
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    unit = nodes.filter(F.size("vec") == common["size"]).select(
        array_to_vector(F.transform("vec", lambda x: x / length)).alias("unit"))
    return PCA(k=common["size"], inputCol="unit", outputCol="turned").fit(unit).pc.toArray()


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i of a, j of b) whose cosine is at least ``threshold``."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    ta, tb = (a @ axes, b @ axes) if axes is not None and len(axes) == a.shape[1] else (a, b)
    rest = [np.sqrt(np.maximum(np.cumsum((t * t)[:, ::-1], axis=1)[:, ::-1], 0)) for t in (ta, tb)]
    least, done = threshold - 1e-9, min(_AXES, a.shape[1])
    product = ta[:, :done] @ tb[:, :done].T
    bound = product + np.outer(rest[0][:, done], rest[1][:, done]) if done < a.shape[1] else product
    i, j = np.nonzero(bound >= least)
    found = []
    for at in range(0, len(i), 1 << 16):
        p, q = i[at: at + (1 << 16)], j[at: at + (1 << 16)]
        total = product[p, q]
        for axis in range(done, a.shape[1], _AXES):
            until = axis + _AXES
            total = total + np.einsum("nd,nd->n", ta[p, axis:until], tb[q, axis:until])
            more = rest[0][p, until] * rest[1][q, until] if until < a.shape[1] else 0.0
            alive = total + more >= least
            p, q, total = p[alive], q[alive], total[alive]
        exact = np.einsum("nd,nd->n", a[p], b[q]) >= threshold
        found.append((p[exact], q[exact]))
    return (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest place that links can reach from each of ``size`` places."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[i], root[j])
        step = root.copy()
        np.minimum.at(step, i, least)
        np.minimum.at(step, j, least)
        step = step[step]
        if (step == root).all():
            return root
        root = step


def group_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", tile: int = 512) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row: links, smallest id they reach, and whether that is its own.

    Only vectors of one length whose labels are equal and not null are compared. Rows that are
    null, zero or not finite, or lack an id, link with nothing. Each repeated row counts as a
    link of the others; rows that share an id are one node where groups are followed.
    """
    fit = usable(F.col(vector_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(fit, F.col(vector_col)).alias("vec"),
                          F.when(fit, F.col(label_col)).alias("label"))
    nodes = saved(rows.filter(F.col("vec").isNotNull()).groupBy("label", "vec").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    axes = principal_axes(nodes)
    label_type = nodes.schema["label"].dataType.simpleString()
    first = np.ones(1) if axes is None else axes[:, 0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 33
        for batch in batches:
            label, sizes = batch.column(0).to_pylist(), batch.column(4).to_numpy()
            begins = [k for k in range(len(label)) if k == 0 or label[k] != label[k - 1] or sizes[k] != sizes[k - 1]]
            for begin, end in zip(begins, [*begins[1:], len(label)], strict=True):
                for at in range(begin, end, tile):
                    part = batch.slice(at, min(tile, end - at))
                    vec = matrix(part.column(1))
                    unit = vec / np.linalg.norm(vec, axis=1, keepdims=True)
                    along = unit @ first if len(first) == vec.shape[1] else np.zeros(1)
                    made += 1
                    out = [pa.array([x], t) for x, t in (
                        (made, pa.int64()), (label[at], part.schema.field(0).type), (vec.shape[1], pa.int32()), (along.min(), pa.float64()),
                        (along.max(), pa.float64()), (part.column(2).to_pylist(), pa.list_(pa.int64())),
                        (part.column(3).to_pylist(), pa.list_(pa.int64())), (vec.tobytes(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(out, ["tile", "label", "size", "low", "high", "nodes", "copies", "vecs"])

    axis = F.array(*map(F.lit, first.tolist()))
    along = F.aggregate(F.zip_with("vec", axis, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + F.coalesce(x.cast("double"), F.lit(0.0)))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    placed = nodes.select("label", "vec", F.col("node").cast("bigint"), "copies", F.size("vec").alias("size"), (along / length).alias("along"))
    tiles = saved(placed.repartitionByRange("label", "size", "along").sortWithinPartitions("label", "size", "along").drop("along").mapInArrow(
        cut, f"tile bigint, label {label_type}, size int, low double, high double, nodes array<bigint>, copies array<bigint>, vecs binary"))
    gap = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    a, b = (tiles.select("label", "size", *[F.col(c).alias(f"{c}_{s}") for c in ("tile", "low", "high")]) for s in "ab")
    pairs = a.join(b, ["label", "size"]).filter(
        (F.col("tile_a") <= F.col("tile_b")) & (F.col("low_b") <= F.col("high_a") + gap) & (F.col("low_a") <= F.col("high_b") + gap))
    sides = pairs.select("tile_a", "tile_b", F.explode(F.array_distinct(F.array("tile_a", "tile_b"))).alias("tile"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("tile")
        blocks = [np.frombuffer(v.as_py(), np.float64).reshape(-1, n) for v, n in zip(table["vecs"], table["size"].to_pylist(), strict=True)]
        node, copies = (np.concatenate([x.values.to_numpy() for x in table[c]]) for c in ("nodes", "copies"))
        i, j = close_pairs(blocks[0], blocks[-1], axes, threshold)
        if len(blocks) == 1:
            i, j = i[i < j], j[i < j]
        else:
            j = j + len(blocks[0])
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        root, some = _roots(len(node), i, j), links > 0
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": node[root[some]]})

    near = saved(sides.join(tiles.select("tile", "size", "nodes", "copies", "vecs"), "tile").groupBy("tile_a", "tile_b").applyInArrow(
        compare, "node bigint, links bigint, root bigint"))
    roots = group_links(near.filter("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = near.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node", "left")
    found = nodes.join(linked, "node", "left").select(
        F.col("label").alias("of_label"), F.col("vec").alias("of_vec"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    return rows.join(found, (F.col("label") == F.col("of_label")) & (F.col("vec") == F.col("of_vec")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
