"""Preferred items that sites word differently, told apart from those that a site leaves out."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

LEAST_SIMILAR = 0.5


def bigrams(text: str) -> set[str]:
    return {text[k: k + 2] for k in range(len(text) - 1)}


def most_pairs(fits: list[list[int]]) -> int:
    """How many items can be paired at most, if item i may take any of ``fits[i]`` and each is taken once."""
    taken: dict[int, int] = {}
    for start in range(len(fits)):
        came_from, queue, end = {}, [start], None
        for i in queue:  # look for a free partner, moving earlier pairs on the way
            for j in fits[i]:
                if j not in came_from:
                    came_from[j] = i
                    if j not in taken:
                        end = j
                        break
                    queue.append(taken[j])
            if end is not None:
                break
        while end is not None:
            i = came_from[end]
            before = next((j for j, k in taken.items() if k == i), None)
            taken[end] = i
            end = before
    return len(taken)


def reworded_pairs(ours: list[dict], theirs: list[dict]) -> int:
    """Pairs of items (item, skills) that say the same: equal skills, or none and similar text."""
    a, b = (Counter(tuple(x["skills"]) for x in items if x["skills"]) for items in (ours, theirs))
    plain = [[bigrams(x["item"]) for x in items if not x["skills"]] for items in (ours, theirs)]
    fits = [[j for j, y in enumerate(plain[1]) if x | y and len(x & y) >= LEAST_SIMILAR * len(x | y)] for x in plain[0]]
    return (a & b).total() + most_pairs(fits)


@F.arrow_udf(IntegerType())
def _reworded(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    return pa.array(map(reworded_pairs, ours.to_pylist(), theirs.to_pylist()), pa.int32())


def find_reworded(adverts: DataFrame) -> DataFrame:
    """(posting_id, reference_id, kept, reworded, omitted, added) of each advert beside its position's fullest one.

    ``adverts`` has posting_id, position_id and items, an array of distinct (item, skills). The
    reference of a position is its advert with most items, ties by the smallest posting_id.
    """
    fullest = adverts.groupBy("position_id").agg(F.min(F.struct(-F.size("items"), "posting_id", "items")).alias("r")).select(
        "position_id", F.col("r.posting_id").alias("reference_id"), F.col("r.items").alias("theirs"))
    both = adverts.join(fullest, "position_id").filter("posting_id != reference_id")
    shared = F.array_intersect("items.item", "theirs.item")
    split = both.select("posting_id", "reference_id", F.size(shared).alias("kept"), *[
        F.filter(side, lambda x: ~F.array_contains(shared, x["item"])).alias(name) for side, name in (("items", "ours"), ("theirs", "left"))])
    return split.withColumn("reworded", _reworded("ours", "left")).select(
        "posting_id", "reference_id", "kept", "reworded", (F.size("left") - F.col("reworded")).alias("omitted"), (F.size("ours") - F.col("reworded")).alias("added"))
