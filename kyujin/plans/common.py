"""Loading the landed tables a job reads, projected to the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kyujin.operators.current import latest_copies
from kyujin.session import ensure_checkpoint_dir
from kyujin.sources.tables import read_table

KEY_AND_ORDER = ["posting_id", "fetched_at", "batch_id"]


def postings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, root, "postings")
    return df if columns is None else df.select(*columns)


def current_postings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Per posting_id the latest fetched copy (ties by larger batch_id), projected before the shuffle."""
    df = read_table(spark, root, "postings")
    if columns is not None:
        df = df.select(*dict.fromkeys(KEY_AND_ORDER + list(columns)))
    return latest_copies(df)


def materialize(df: DataFrame) -> DataFrame:
    """Write a per-advert table once (a reliable checkpoint under spark.checkpoint.dir).

    Used where one expensive table feeds several branches of a job (both sides of a pair
    join, positions and their rows), so the Python and regex work is not repeated per branch,
    and a lost executor recomputes from the checkpoint instead of the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_taxonomy")


def skill_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "skill_aliases")


# SQL of the current copies, for checking jobs against an independent statement of the result.
CURRENT_POSTINGS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY fetched_at DESC, batch_id DESC) AS rn
  FROM postings) WHERE rn = 1
"""
