"""Keyed loads over a data folder: idempotent posting loads and incremental standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin.operators import loads
from kyujin.operators import standardize as std
from kyujin.plans.common import skill_aliases, taxonomy
from kyujin.session import work_path
from kyujin.sources.raw_zone import POSTINGS_SCHEMA
from kyujin.sources.tables import read_table

POSTING_COLUMNS = POSTINGS_SCHEMA.fieldNames()


def load_postings(spark: SparkSession, root: str, table_root: str, runs: int = 4,
                  stop_after: int | None = None) -> DataFrame:
    """Load the landed batches in ascending batch order into a table keyed by posting_id."""
    postings = read_table(spark, root, "postings").select(*POSTING_COLUMNS)
    groups = loads.split_runs(loads.batch_ids(postings), runs)
    return loads.load_runs(spark, postings, table_root, groups, stop_after=stop_after).select(*POSTING_COLUMNS)


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in POSTING_COLUMNS
                      if c not in ("posting_id", "fetched_at", "batch_id"))

# Rows tied on (fetched_at, batch_id) should be identical copies; where they are not, the
# job keeps the row that is greatest column by column (nulls lowest), as stated here.
LOAD_POSTINGS_SQL = rf"""
SELECT {", ".join(POSTING_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY posting_id
                               ORDER BY fetched_at DESC, batch_id DESC, {_TIE_ORDER}) AS rn
  FROM postings) WHERE rn = 1
"""


def load_postings_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table after loading every landing batch: each advert's latest-fetched row."""
    return load_postings(spark, root, work_path(spark, "posting-table"))


STATE_COLUMNS = std.CANONICAL_COLUMNS + ["fetched_at", "reasons"]


def standardized_state(taxonomy_df: DataFrame, aliases_df: DataFrame):
    """Turn a run's current rows into stored canonical rows (rejected ones keep their reasons)."""
    def transform(rows: DataFrame) -> DataFrame:
        e = std.enrich(rows, taxonomy_df, aliases_df)
        return e.select(*[F.col("posted_date").alias("posted_at") if c == "posted_at" else
                          (F.col(c).cast("int").alias(c) if c in ("salary_min", "salary_max") else F.col(c))
                          for c in STATE_COLUMNS])
    return transform


def refresh_canonical(spark: SparkSession, root: str, table_root: str, runs: int = 3,
                      stop_after: int | None = None) -> DataFrame:
    """Standardise newly landed batches run by run and merge them into the canonical state."""
    postings = read_table(spark, root, "postings").select(*POSTING_COLUMNS)
    groups = loads.split_runs(loads.batch_ids(postings), runs)
    transform = standardized_state(taxonomy(spark, root), skill_aliases(spark, root))
    return loads.load_runs(spark, postings, table_root, groups, transform, stop_after, rejects_of_state)


def canonical_of_state(state: DataFrame) -> DataFrame:
    return state.filter(F.size("reasons") == 0).select(*std.CANONICAL_COLUMNS)


def rejects_of_state(state: DataFrame) -> DataFrame:
    return state.filter(F.size("reasons") > 0).select("posting_id", "source_platform", "batch_id", "reasons")


def incremental_canonical_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The canonical table after three incremental runs over the landing batches."""
    state = refresh_canonical(spark, root, work_path(spark, "canonical-table"))
    return canonical_of_state(state).select(
        "posting_id", "source_platform", "company_key", "canonical_title", "job_family_group", "tier",
        "salary_min", "salary_max", "posted_at", "skills", "batch_id")
