"""Ranking without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single partition.
``global_rank`` instead range-partitions the rows, counts each partition (one small row per
partition), and adds each partition's offset to the row's position inside it.
``top_k_per_group`` ranks within salted sub-groups first, so a group holding a large share
of the rows is cut to ``k`` rows per salt before the final per-group window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kyujin.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based bigint rank in the given total order (ties must be broken by ``order``).

    The sorted rows are checkpointed (reliably, under spark.checkpoint.dir) so that the
    per-partition counts and the final numbering see the same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", 33)).checkpoint()
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    # One row per partition: its size is bounded by the partition count, so broadcasting is safe.
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(name, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint"))
    return ranked.drop("_mid", "_part", "_offset")


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, name: str = "rank",
                    salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in the given order, with their 1-based rank.

    Rows are first ranked inside (group, hash(salt_col) mod salt_buckets) and cut to ``k``;
    the final window then sees at most ``k * salt_buckets`` rows per group.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.struct(*df.columns)), F.lit(salt_buckets))
    pre = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = pre.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(name, F.row_number().over(w2)).filter(F.col(name) <= k)
