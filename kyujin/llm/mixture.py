"""Mixing sources to target weights by budgets that run down a tree of sources.

The levels of the tree are columns, such as domain, language and source. The token budget is
split among a node's children by weight. A child that has less text than its share gives the
rest to its siblings, and only what a whole subtree cannot use goes up to the siblings of its
parent. Each leaf then reads its documents in a seeded order, epoch after epoch, until its
budget is met: whole epochs first, then a prefix of the next, in whole documents.

The budget is a share of all tokens, or just so large that no document is left out: scarce
leaves are then repeated to reach their weights, and no plentiful one is cut to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kyujin.llm.links import saved, small_side


def _weight(path_levels: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """The weight of the nodes named by these levels; 1 for those that ``weights`` doesn't name."""
    weight = F.lit(1.0)
    for path, w in weights.items():
        if len(path) == len(path_levels):
            same = F.lit(True)
            for level, name in zip(path_levels, path, strict=True):
                same &= F.col(level).eqNullSafe(name)
            weight = F.when(same, F.lit(float(w))).otherwise(weight)
    return weight


def whole_budget(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], max_epochs: int) -> float:
    """The fewest tokens with which ``share_budget`` gives every leaf (levels, supply) its whole supply.

    Nodes that weigh 0 don't count, as no budget reaches them.
    """
    nodes = leaves.select(*levels, F.col("supply").alias("need"), (F.col("supply") * F.lit(float(max_epochs))).alias("capacity"))
    for depth in range(len(levels), 0, -1):
        above = levels[: depth - 1]
        nodes = nodes.withColumn("weight", _weight(levels[:depth], weights))
        # All siblings get the share for a unit of weight that the neediest asks for, or what they can use.
        unit = F.coalesce(F.max(F.col("need") / F.nullif("weight", F.lit(0.0))).over(Window.partitionBy(*above)), F.lit(0.0))
        nodes = nodes.withColumn("share", F.least("capacity", F.col("weight") * unit)).groupBy(*above).agg(
            F.sum("share").alias("need"), F.sum("capacity").alias("capacity"))
    return nodes.head()["need"] or 0.0  # one row


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: Column,
                 max_epochs: int) -> DataFrame:
    """Leaves (levels, supply) with their ``budget`` in tokens.

    ``weights`` holds the weight of a node among its siblings by its path; nodes that it
    doesn't name weigh 1. Null names are nodes like any other and weigh 1.
    """
    named = leaves.withColumn("capacity", F.col("supply") * F.lit(float(max_epochs)))
    total = named.agg(F.sum("capacity").alias("all_capacity"), F.sum("supply").alias("supply"))
    root = total.select(F.least(budget, F.col("all_capacity")).alias("budget"))
    tree = named.join(F.broadcast(root))  # one row
    for depth in range(len(levels)):
        above, here = levels[:depth], levels[: depth + 1]
        nodes = tree.groupBy(*here).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("weight", _weight(here, weights))
        # Children that run dry first come first. The share for a unit of weight peaks at the last of them.
        siblings = Window.partitionBy(*above)
        dry = siblings.orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), *here)
        used = F.coalesce(F.sum("capacity").over(dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(dry.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("unit", F.when(F.col("weight") > 0, F.greatest(F.lit(0.0), F.col("budget") - used) / open_weight))
        nodes = nodes.withColumn("unit", F.max("unit").over(siblings))
        share = F.coalesce(F.least("capacity", F.col("weight") * F.col("unit")), F.lit(0.0))
        parts = nodes.select(*[F.col(c).alias(f"_{c}") for c in here], share.alias("_share"))
        match = F.lit(True)
        for c in here:
            match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        tree = tree.join(parts, match).withColumn("budget", F.col("_share")).drop("_share", *[f"_{c}" for c in here])
    return tree.select(*levels, "supply", "budget")


def _order(seed: int, epoch: Column, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, *parts)


def plan_mixture(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], share: float | None,
                 max_epochs: int, seed: int) -> DataFrame:
    """Per leaf of rows (levels, key, tokens): whole epochs to read, and where the next one's prefix ends.

    The budget is ``share`` of all tokens, or with None that of ``whole_budget``. The prefix takes each document that starts before
    the budget is met. A leaf's order is cut into 4,096 ranges; tokens are summed by range, and
    only the range in which the budget ends is put in order.
    """
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("supply"))
    budget = F.lit(whole_budget(leaves, levels, weights, max_epochs)) if share is None else F.col("supply") * share
    plan = saved(share_budget(leaves, levels, weights, budget, max_epochs).select(
        *[F.col(c).alias(f"leaf_{c}") for c in levels], F.floor(F.col("budget") / F.col("supply") + 1e-9).cast("int").alias("epochs"),
        "supply", "budget").withColumn("rest", F.round(F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("supply")), 3)))
    keys = [F.col(f"leaf_{c}") for c in levels]
    rows = docs.join(small_side(plan), _same_leaf(levels)).select(
        *keys, "rest", "tokens", _order(seed, F.col("epochs"), F.col("key")).alias("place"))
    rows = rows.withColumn("range", F.shiftright("place", 52))
    by_leaf = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*keys, "rest", "range").agg(F.sum("tokens").alias("sum")).withColumn(
        "before", F.coalesce(F.sum("sum").over(by_leaf), F.lit(0)))
    last = saved(ranges.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("sum") >= F.col("rest"))).select(
        *[k.alias(f"last_{c}") for k, c in zip(keys, levels, strict=True)], F.col("range").alias("last_range"), "before"))
    match = F.col("range") == F.col("last_range")
    for c in levels:
        match &= F.col(f"leaf_{c}").eqNullSafe(F.col(f"last_{c}"))
    inside = rows.join(small_side(last), match).groupBy(*keys, "rest", "before", "place").agg(F.sum("tokens").alias("tokens"))
    in_order = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cut = inside.withColumn("at", F.col("before") + F.coalesce(F.sum("tokens").over(in_order), F.lit(0))).filter(
        F.col("at") < F.col("rest")).groupBy(*[k.alias(f"cut_{c}") for k, c in zip(keys, levels, strict=True)]).agg(
        F.max("place").alias("cut"))
    match = F.lit(True)
    for c in levels:
        match &= F.col(f"leaf_{c}").eqNullSafe(F.col(f"cut_{c}"))
    return saved(plan.join(cut, match, "left").select(*keys, "epochs", "cut"))


def _same_leaf(levels: list[str]) -> Column:
    same = F.lit(True)
    for c in levels:
        same &= F.col(c).eqNullSafe(F.col(f"leaf_{c}"))
    return same


def mix_sources(docs: DataFrame, tokens: Column, levels: dict[str, Column], weights: dict[tuple[str, ...], float],
                share: float | None = 1.0, max_epochs: int = 4, seed: int = 7, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(row, level columns, epoch) for each time that a document is read; ``row`` holds the input's columns.

    The budget is ``share`` of all tokens. With None it is as large as it takes to read every
    document at least once, except those of nodes that weigh 0; ``max_epochs`` still holds.
    Documents with the same id and text go together. A leaf without tokens is left out, and an
    empty table gives no rows.
    """
    key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    names = list(levels)
    sized = saved(docs.select(*[e.alias(c) for c, e in levels.items()], key.alias("key"), tokens.alias("tokens")))
    plan = plan_mixture(sized.filter("tokens > 0"), names, weights, share, max_epochs, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"),
                       *[e.alias(c) for c, e in levels.items()])
    placed = rows.join(small_side(plan), _same_leaf(names))
    again = F.when(_order(seed, F.col("epochs"), F.col("key")) <= F.col("cut"), 1).otherwise(0)
    times = placed.withColumn("times", F.col("epochs") + again).filter("times > 0")
    return times.select("row", *names, F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
