"""Reading the landed tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bounded_count(df: DataFrame, limit: int) -> int:
    """Row count, stopping after limit + 1 rows: a cheap size check before inlining a table."""
    return df.limit(limit + 1).count()
