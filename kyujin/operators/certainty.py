"""How certain matching scores are, by drawing the companies anew.

Each company's pairs are counted once, without building them. A Poisson bootstrap then gives every
company a weight in each of many draws, and the scores of a draw come from the weighted counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kyujin.operators.resolve import short_id

DRAWS = 2000


def company_pairs(adverts: DataFrame, groupings: list[str], truth: str) -> DataFrame:
    """Per company_key: true pairs, and for each grouping its pairs and those of them that are true.

    A pair belongs to the company of its smaller posting_id. Columns: real, <grouping>, <grouping>_true.
    """
    wanted = {"real": [truth], **{c: [c] for c in groupings}, **{f"{c}_true": [c, truth] for c in groupings}}
    # Rows that lie together by one column needn't move to be counted by that and another.
    in_turn = ["real", *[f"{c}_true" for c in groupings], *groupings]
    out = adverts.select("posting_id", "company_key", *[short_id(c).alias(c) for c in [*groupings, truth]])
    for name, keys in ((name, wanted[name]) for name in in_turn):
        later = Window.partitionBy(*keys).orderBy(F.desc("posting_id"))
        out = out.withColumn(f"n_{name}", F.row_number().over(later) - 1)  # pairs with a larger id
    return out.groupBy("company_key").agg(*[F.sum(f"n_{name}").alias(name) for name in wanted])


def drawn_sums(counts: DataFrame, columns: list[str], draws: int = DRAWS) -> np.ndarray:
    """The sums of the columns (draws x columns) with every company weighed anew; the first row is as counted."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws + 1, len(columns)))
        for batch in batches:
            n = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], 1).astype(np.float64)
            for seed, row in zip(batch.column(0).to_pylist(), n, strict=True):
                weights = np.random.Generator(np.random.PCG64(seed % (1 << 64))).poisson(1.0, draws)
                total += np.outer(np.concatenate([[1], weights]), row)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws + 1)), pa.array(list(total))], ["draw", "sums"])

    some = counts.filter(" + ".join(columns) + " > 0").select(F.xxhash64("company_key"), *columns)
    parts = some.mapInArrow(draw, "draw bigint, sums array<double>").groupBy("draw").agg(
        *[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(len(columns))]).orderBy("draw").collect()
    return np.array([r[1:] for r in parts]) if parts else np.zeros((draws + 1, len(columns)))


def compare_scores(counts: DataFrame, one: str, other: str, draws: int = DRAWS) -> list[tuple]:
    """(measure, score, low, high of one grouping, then of the other, low and high of the other's gain) for precision and recall."""
    columns = ["real", one, f"{one}_true", other, f"{other}_true"]
    real, a, a_true, b, b_true = drawn_sums(counts, columns, draws).T
    rows = []
    for measure, (of_a, of_b) in {"precision": (a, b), "recall": (real, real)}.items():
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = [np.where(n > 0, t / n, np.nan) for t, n in ((a_true, of_a), (b_true, of_b))]
        ends = [x[1:][~np.isnan(x[1:])] for x in (*scores, scores[1] - scores[0])]
        bounds = [np.percentile(x, (2.5, 97.5)).tolist() if len(x) else [None, None] for x in ends]
        whole = [None if np.isnan(x[0]) else float(x[0]) for x in scores]
        rows.append((measure, whole[0], *bounds[0], whole[1], *bounds[1], *bounds[2]))
    return rows
