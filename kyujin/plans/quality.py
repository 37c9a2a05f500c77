"""Data-quality reports over landed tables: lateness, constraints, coverage, site profiles.

Each report has a SQL statement of the same result beside it (``*_SQL``), written for
DuckDB over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin.functions.dates import utc_date
from kyujin.functions.text import company_key
from kyujin.operators import audit
from kyujin.plans.common import CURRENT_POSTINGS_SQL, current_postings, postings
from kyujin.sources.tables import read_table


def landing_date(batch_id):
    """Landing day encoded in a batch_id (yyyymmdd x 10 + site code)."""
    return F.to_date(F.floor(batch_id / 10).cast("bigint").cast("string"), "yyyyMMdd")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows (two or more days) and the largest lag per site and landing day."""
    df = postings(spark, root, ["source_platform", "fetched_at", "batch_id"])
    df = df.withColumn("landing_date", landing_date(F.col("batch_id"))).withColumn(
        "lag_days", F.datediff("landing_date", utc_date(F.col("fetched_at"))))
    return df.groupBy("source_platform", "landing_date").agg(
        F.count("*").alias("rows"), F.count_if(F.col("lag_days") >= 2).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


LATE_ARRIVAL_SQL = r"""
WITH r AS (
  SELECT source_platform,
         CAST(strptime(CAST(batch_id // 10 AS VARCHAR), '%Y%m%d') AS DATE) AS landing_date,
         CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
  FROM postings)
SELECT source_platform, landing_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', fetch_date, landing_date) >= 2) AS late_rows,
       CAST(max(date_diff('day', fetch_date, landing_date)) AS INTEGER) AS max_lag_days
FROM r GROUP BY source_platform, landing_date
"""


def check_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of unique, not-null, accepted-value and foreign-key constraints, per constraint."""
    return audit.check_constraints(
        read_table(spark, root, "postings"), read_table(spark, root, "answer_key"),
        read_table(spark, root, "role_catalog"), read_table(spark, root, "platform_profiles"))


CHECK_CONSTRAINTS_SQL = r"""
SELECT 'ak_posting_unique' AS constraint_name,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM answer_key WHERE posting_id IS NOT NULL
        GROUP BY posting_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'ak_posting_not_null', (SELECT count(*) FROM answer_key WHERE posting_id IS NULL)
UNION ALL SELECT 'ak_posting_in_postings', (SELECT count(*) FROM answer_key a WHERE a.posting_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM postings p WHERE p.posting_id = a.posting_id))
UNION ALL SELECT 'postings_in_ak', (SELECT count(DISTINCT posting_id) FROM postings p WHERE posting_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM answer_key a WHERE a.posting_id = p.posting_id))
UNION ALL SELECT 'ak_role_in_roles', (SELECT count(*) FROM answer_key a WHERE a.role_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM role_catalog r WHERE r.role_id = a.role_id))
UNION ALL SELECT 'roles_unique', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM role_catalog
        WHERE role_id IS NOT NULL GROUP BY role_id HAVING count(*) > 1))
UNION ALL SELECT 'platform_known', (SELECT count(*) FROM postings p WHERE p.source_platform IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM platform_profiles f WHERE f.source_platform = p.source_platform))
UNION ALL SELECT 'ak_tier_accepted', (SELECT count(*) FROM answer_key WHERE tier IS NULL OR tier NOT IN
        ('junior', 'mid', 'senior', 'lead', 'principal', 'null', 'unknown'))
"""
CHECK_CONSTRAINTS_SQL = f"SELECT constraint_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM ({CHECK_CONSTRAINTS_SQL})"


def audit_answer_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The eleven coverage checks of the answer key, every check reported."""
    return audit.audit_coverage(read_table(spark, root, "answer_key"))


AUDIT_COVERAGE_SQL = r"""
WITH a AS (SELECT * FROM answer_key),
s AS (SELECT count(*) AS n, count(DISTINCT company) AS companies,
  count(DISTINCT job_family_group) FILTER (WHERE job_family_group IN ('software_development',
    'infrastructure_platform', 'data_ai', 'security_qa', 'architecture_consulting', 'corporate_it_support')) AS fams,
  count(DISTINCT source_platform) FILTER (WHERE source_platform IN ('hrmos', 'doda', 'geekly', 'openwork',
    'mid_tenshoku', 'talentio', 'company_site')) AS plats,
  count(DISTINCT tier) FILTER (WHERE tier IN ('junior', 'mid', 'senior', 'lead', 'principal')) AS tiers,
  count(*) FILTER (WHERE tier IN ('null', 'unknown')) AS exc,
  count(DISTINCT salary_type) FILTER (WHERE salary_type IN ('年俸制', '月給+賞与制', '月給制')) AS schemes,
  count(*) FILTER (WHERE tier_blended = 'True') AS blended,
  count(*) FILTER (WHERE is_negative_control = 'True') AS negs
  FROM a),
t AS (SELECT max(c) AS top_n FROM (SELECT count(*) c FROM a WHERE company IS NOT NULL GROUP BY company)),
f AS (SELECT min(c) AS min_titles FROM (SELECT count(DISTINCT title) c FROM a WHERE job_family_group IS NOT NULL
      GROUP BY job_family_group)),
checks AS (
  SELECT 'non_empty' AS "check", CAST(n AS DOUBLE) AS observed, 1.0 AS threshold, n >= 1 AS passed FROM s
  UNION ALL SELECT 'distinct_companies', companies, 20, companies >= 20 FROM s
  UNION ALL SELECT 'top_company_share', CASE WHEN n > 0 THEN coalesce(top_n, 0) / n END, 0.15,
        coalesce(CASE WHEN n > 0 THEN coalesce(top_n, 0) / n END <= 0.15, false) FROM s, t
  UNION ALL SELECT 'family_coverage', fams, 6, fams = 6 FROM s
  UNION ALL SELECT 'titles_per_family', min_titles, 3, coalesce(min_titles >= 3, false) FROM f
  UNION ALL SELECT 'platform_coverage', plats, 7, plats = 7 FROM s
  UNION ALL SELECT 'tier_coverage', tiers, 5, tiers = 5 FROM s
  UNION ALL SELECT 'tier_exceptions', exc, 1, exc >= 1 FROM s
  UNION ALL SELECT 'salary_type_coverage', schemes, 3, schemes = 3 FROM s
  UNION ALL SELECT 'tier_blended_rows', blended, 5, blended >= 5 FROM s
  UNION ALL SELECT 'negative_controls', negs, 10, negs >= 10 FROM s)
SELECT "check", CAST(observed AS DOUBLE) AS observed, CAST(threshold AS DOUBLE) AS threshold, passed FROM checks
"""


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, roles, look-alikes, companies and flag counts per site, plus an overall row."""
    return audit.dataset_summary(read_table(spark, root, "answer_key"))


DATASET_SUMMARY_SQL = r"""
SELECT source_platform, count(*) AS rows, count(DISTINCT role_id) AS roles,
  count(*) FILTER (WHERE is_negative_control = 'True') AS negative_rows,
  count(DISTINCT role_id) FILTER (WHERE is_negative_control = 'True') AS negative_roles,
  count(DISTINCT company) AS companies,
  count(*) FILTER (WHERE tier_blended = 'True') AS blended_rows,
  count(*) FILTER (WHERE coverage_gap_applied = 'True') AS gap_rows,
  count(*) FILTER (WHERE tier IN ('null', 'unknown')) AS exception_rows
FROM answer_key GROUP BY ROLLUP (source_platform)
"""


def platform_profile(spark: SparkSession, root: str) -> DataFrame:
    """Measured blank-salary, dated and agency rates per site beside the configured rates."""
    cur = current_postings(spark, root, ["source_platform", "salary_text", "posted_at", "agency"])

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    measured = cur.groupBy("source_platform").agg(
        F.count("*").alias("postings"),
        share(F.col("salary_text").isNull() | (F.col("salary_text") == "")).alias("salary_blank_rate"),
        share(F.col("posted_at").isNotNull() & (F.col("posted_at") != "")).alias("posted_at_rate"),
        share(F.col("agency").isNotNull() & (F.col("agency") != "")).alias("agency_rate"),
    )
    cfg = read_table(spark, root, "platform_profiles").select(
        "source_platform", F.col("salary_blank_rate").alias("cfg_salary_blank_rate"),
        F.col("posted_at_rate").alias("cfg_posted_at_rate"), F.col("agency_rate").alias("cfg_agency_rate"))
    return measured.join(cfg, measured.source_platform.eqNullSafe(cfg.source_platform), "left").select(
        measured.source_platform, "postings", "salary_blank_rate", "posted_at_rate", "agency_rate",
        "cfg_salary_blank_rate", "cfg_posted_at_rate", "cfg_agency_rate")


PLATFORM_PROFILE_SQL = rf"""
WITH c AS ({CURRENT_POSTINGS_SQL}),
m AS (SELECT source_platform, count(*) AS postings,
  avg(CASE WHEN salary_text IS NULL OR salary_text = '' THEN 1.0 ELSE 0.0 END) AS salary_blank_rate,
  avg(CASE WHEN posted_at IS NOT NULL AND posted_at <> '' THEN 1.0 ELSE 0.0 END) AS posted_at_rate,
  avg(CASE WHEN agency IS NOT NULL AND agency <> '' THEN 1.0 ELSE 0.0 END) AS agency_rate
  FROM c GROUP BY source_platform)
SELECT m.*, p.salary_blank_rate AS cfg_salary_blank_rate, p.posted_at_rate AS cfg_posted_at_rate,
       p.agency_rate AS cfg_agency_rate
FROM m LEFT JOIN platform_profiles p ON m.source_platform IS NOT DISTINCT FROM p.source_platform
"""


def approx_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct companies per site and fetch month (HyperLogLog++, 1% error)."""
    df = postings(spark, root, ["source_platform", "fetched_at", "company_name"])
    df = df.withColumn("month", F.trunc(utc_date(F.col("fetched_at")), "month")).withColumn(
        "company_key", company_key("company_name"))
    return df.groupBy("source_platform", "month").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("company_key", rsd=0.01).alias("companies"))
