"""Small shared steps of the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kyujin.operators.resolve import connected_components
from kyujin.session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's shared folder and read from there after."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """A saved table marked for broadcast if it has at most ``rows`` rows; else left to an ordinary join."""
    return F.broadcast(df) if df.count() <= rows else df


def group_links(links: DataFrame) -> DataFrame:
    """(node, root) of every node in links (a, b): root is the smallest node that can be reached."""
    links = saved(links.distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, links, "node", "a", "b").select("node", F.col("position_id").alias("root"))
