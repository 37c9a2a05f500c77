"""Reports on adverts over time, and the table that joins landed adverts with site feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin.operators import history
from kyujin.operators.resolve import short_id
from kyujin.plans.common import materialize, postings
from kyujin.plans.landing import canonical_feed_records
from kyujin.plans.resolution import resolved_adverts
from kyujin.plans.standardize import POSTINGS_COLUMNS, enriched_postings
from kyujin.session import work_path

MERGED_COLUMNS = ["source_platform", "company_key", "canonical_title", "job_family_group", "tier", "salary_min", "salary_max",
                  "salary_type", "skills", "posted_at"]


def track_advert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each advert with the period it was valid, so changed salaries and titles can be traced."""
    return history.advert_versions(postings(spark, root, POSTINGS_COLUMNS))


_CONTENT = sorted(set(POSTINGS_COLUMNS) - set(history.SEEN_COLUMNS))
_DIFFERS = ", ".join(f"CASE WHEN now.{c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in _CONTENT)
ADVERT_VERSIONS_SQL = rf"""
WITH once AS (
  SELECT posting_id, fetched_at, struct_pack({", ".join(f"{c} := {c}" for c in _CONTENT)}) AS now,
         row_number() OVER (PARTITION BY posting_id, fetched_at ORDER BY batch_id DESC) AS rn
  FROM postings),
seen AS (SELECT posting_id, fetched_at, now, lag(now) OVER w AS before, row_number() OVER w AS nth
         FROM once WHERE rn = 1 WINDOW w AS (PARTITION BY posting_id ORDER BY fetched_at)),
begun AS (SELECT *, CASE WHEN nth = 1 THEN [] ELSE list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) END AS changed FROM seen)
SELECT posting_id, row_number() OVER w AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, changed,
       now.company_name, now.raw_title, now.salary_min, now.salary_max, now.salary_type, now.salary_text
FROM begun WHERE nth = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY posting_id ORDER BY fetched_at)
"""


def site_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Days between an advert's posted date and its first fetch, per site, to see which sites land adverts late."""
    return history.site_freshness(postings(spark, root, ["posting_id", "fetched_at", "batch_id", "source_platform", "posted_at"]))


def position_salary_spread(spark: SparkSession, root: str) -> DataFrame:
    """How far the annual salary of a position differs between its sites, and which sites understate it."""
    adverts, positions = resolved_adverts(spark, root)
    several = positions.filter("size > 1").select("posting_id", "position_id")  # a single advert has nothing to differ from
    return history.salary_spread(adverts.select("posting_id", "source_platform", "salary_min").join(several, "posting_id"))


def company_posting_velocity(spark: SparkSession, root: str) -> DataFrame:
    """New positions against reposts per company and month, to separate hiring from advertising again."""
    adverts, positions = resolved_adverts(spark, root)
    fetched = history.first_fetches(postings(spark, root, ["posting_id", "fetched_at"]))
    placed = positions.select("posting_id", short_id("position_id").alias("position_id"))
    return history.posting_velocity(adverts.select("posting_id", "company_key").join(placed, "posting_id").join(fetched, "posting_id"))


def merge_feeds_into_canonical(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One canonical row per advert, whether it was landed or came by a site feed: the one observed later.

    Writes ``out/canonical`` and ``out/quarantine`` (rejected feed records with their reasons);
    ``out`` is a new folder under the shared work folder by default. Returns the table as written.
    """
    out = out or work_path(spark, "merged")
    landed = enriched_postings(spark, root).filter(F.size("reasons") == 0).select(
        "posting_id", F.col("fetched_at").alias("observed_at"),
        *[F.col("posted_date").alias(c) if c == "posted_at" else F.col(c).cast("int").alias(c) if c in ("salary_min", "salary_max")
          else F.col(c) for c in MERGED_COLUMNS])
    feeds = materialize(canonical_feed_records(spark, root))
    feeds.filter(F.size("reasons") > 0).select("record_id", "posting_id", "source_platform", "reasons").write.parquet(f"{out}/quarantine")
    valid = feeds.filter(F.size("reasons") == 0).select(
        "posting_id", F.col("received_at").alias("observed_at"), *[F.col("posted_date").alias(c) if c == "posted_at" else c for c in MERGED_COLUMNS])
    history.latest_records(landed, valid).write.parquet(f"{out}/canonical")
    return spark.read.parquet(f"{out}/canonical")
