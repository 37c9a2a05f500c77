"""Market reports over a data folder: demand, shares, salaries, rankings, overlaps, star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin.operators import marts, resolve
from kyujin.operators import standardize as std
from kyujin.operators.lookups import map_titles, skills_in_text
from kyujin.operators.ordering import global_rank
from kyujin.functions.text import company_key, nfkc
from kyujin.plans.common import CURRENT_POSTINGS_SQL, current_postings, materialize, skill_aliases, taxonomy
from kyujin.plans.resolution import CLUSTER_ORIGIN_LINKS_SQL, positions_from_links
from kyujin.plans.standardize import enriched_postings, standardize_postings
from kyujin.session import work_path

SKILL_COLUMNS = ["raw_title", "requirements_raw", "preferred_raw"]


def _with_skills(spark: SparkSession, root: str, cur: DataFrame) -> DataFrame:
    df = std.skill_text(std.with_nfkc(cur, SKILL_COLUMNS))
    return skills_in_text(df, "_skill_text", skill_aliases(spark, root))


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Current adverts and distinct positions per skill and job family."""
    cur = current_postings(spark, root, SKILL_COLUMNS + ["source_platform", "source_posting_id"])
    df = _with_skills(spark, root, cur).withColumn("title_n", F.lower(F.col("_k_raw_title")))
    df = map_titles(df, "title_n", taxonomy(spark, root))
    pos = positions_from_links(cur.select("posting_id", "source_platform", "source_posting_id"))
    return marts.skill_demand(df.join(pos.select("posting_id", "position_id"), "posting_id"))


def _skills_and_dates(spark: SparkSession, root: str) -> DataFrame:
    cur = current_postings(spark, root, SKILL_COLUMNS + ["posted_at"])
    df = _with_skills(spark, root, cur)
    df = std.posted_fields(df.withColumn("_k_posted_at", nfkc(F.col("posted_at"))))
    return materialize(df.select("posting_id", "skills", "posted_date"))


def skill_mention_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of current adverts naming each skill, per posted month and overall (month null)."""
    return marts.skill_mention_share(_skills_and_dates(spark, root))


def skill_trend_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each skill's mention share over consecutive calendar months."""
    return marts.skill_trend(_skills_and_dates(spark, root))


def market_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Advert counts and salary statistics by family, tier and location with subtotals and a total."""
    cols = ["raw_title", "requirements_raw", "location_raw", "employment_type", "agency", "salary_text",
            "salary_type", "salary_min", "salary_max"]
    cur = std.with_nfkc(current_postings(spark, root, cols),
                        ["raw_title", "requirements_raw", "location_raw", "employment_type", "salary_text", "salary_type"])
    df = std.categories(std.tier_fields(std.salary_fields(cur))).withColumn("title_n", F.lower(F.col("_k_raw_title")))
    df = map_titles(df, "title_n", taxonomy(spark, root))
    return marts.market_salary_summary(df.select("job_family_group", "tier", "location", "salary_min"))


def top_companies_by_family(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with most current adverts in each job family."""
    cur = current_postings(spark, root, ["company_name", "raw_title"])
    df = cur.withColumn("company_key", company_key("company_name")).withColumn("title_n", F.lower(nfkc(F.col("raw_title"))))
    return marts.top_companies(map_titles(df, "title_n", taxonomy(spark, root)))


def repost_lag_days(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the origin advert reposts are posted, per repost site."""
    cur = current_postings(spark, root, ["source_platform", "source_posting_id", "posted_at"])
    dates = std.posted_fields(cur.withColumn("_k_posted_at", nfkc(F.col("posted_at")))).select("posting_id", "posted_date")
    return marts.repost_lag(resolve.link_by_origin_id(cur), dates)


def cross_platform_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Positions (origin-link components) advertised on both sites, per unordered site pair."""
    cur = current_postings(spark, root, ["source_platform", "source_posting_id"])
    pos = positions_from_links(cur)
    return marts.cross_platform_overlap(pos.join(cur.select("posting_id", "source_platform"), "posting_id"))


CROSS_PLATFORM_OVERLAP_SQL = rf"""
WITH p AS ({CLUSTER_ORIGIN_LINKS_SQL}),
c AS ({CURRENT_POSTINGS_SQL}),
s AS (SELECT DISTINCT p.position_id, c.source_platform FROM p JOIN c USING (posting_id)
      WHERE c.source_platform IS NOT NULL)
SELECT a.source_platform AS site_a, b.source_platform AS site_b, count(*) AS positions
FROM s a JOIN s b ON a.position_id = b.position_id AND a.source_platform < b.source_platform
GROUP BY 1, 2
"""


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate annual salary quantiles per job family, with exact group sizes."""
    cols = ["raw_title", "salary_text", "salary_type", "salary_min", "salary_max"]
    cur = std.with_nfkc(current_postings(spark, root, cols), ["raw_title", "salary_text", "salary_type"])
    df = std.salary_fields(cur).withColumn("title_n", F.lower(F.col("_k_raw_title")))
    return marts.salary_quantiles(map_titles(df, "title_n", taxonomy(spark, root)))


DIMENSIONS = {
    "company": ("company_key", "company_sk"),
    "platform": ("source_platform", "platform_sk"),
    "family": ("job_family_group", "family_sk"),
    "location": ("location", "location_sk"),
}


def star_schema(canonical: DataFrame) -> dict[str, DataFrame]:
    """Advert fact plus company, site, family, location and date dimensions.

    Surrogate keys are ranks of the sorted distinct natural keys (computed without a
    single-partition window), so they are unique, stable across reruns of the same input
    and equal for equal natural keys; date_sk is yyyymmdd. Null natural keys get null keys.
    """
    out = {}
    fact = canonical.select("posting_id", "company_key", "source_platform", "job_family_group", "location",
                            "posted_at", "tier", "salary_min", "salary_max", "batch_id")
    for name, (nat, sk) in DIMENSIONS.items():
        keys = fact.select(nat).filter(F.col(nat).isNotNull()).distinct()
        dim = global_rank(keys, [F.col(nat).asc()], name=sk)
        out[f"dim_{name}"] = dim
        fact = fact.join(dim, nat, "left")
    fact = fact.withColumn("date_sk", F.date_format("posted_at", "yyyyMMdd").try_cast("bigint"))
    out["dim_date"] = fact.select("posted_at", "date_sk").filter(F.col("posted_at").isNotNull()).distinct().select(
        "date_sk", F.col("posted_at").alias("date"), F.year("posted_at").alias("year"), F.month("posted_at").alias("month"))
    out["fact_posting"] = fact.select(
        "posting_id", "company_key", "company_sk", "source_platform", "platform_sk", "job_family_group", "family_sk",
        "location", "location_sk", "posted_at", "date_sk", "tier", "salary_min", "salary_max", "batch_id")
    return out


def write_star_schema(tables: dict[str, DataFrame], root: str) -> None:
    """Write each dimension and the fact as its own Parquet table under ``root``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")


def build_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the star schema from canonical adverts; return the fact table as written."""
    out = out or work_path(spark, "star")
    write_star_schema(star_schema(materialize(standardize_postings(spark, root))), out)
    return spark.read.parquet(f"{out}/fact_posting")


def skill_salary_premium(spark: SparkSession, root: str) -> DataFrame:
    """How much more adverts naming a skill pay than comparable ones that don't."""
    return marts.skill_salary_premium(materialize(enriched_postings(spark, root).select("skills", "job_family_group", "tier", "salary_min")))
