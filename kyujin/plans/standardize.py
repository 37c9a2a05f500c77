"""Standardisation reports: each function reads a data folder and returns one table.

Every function takes ``(spark, root)`` where ``root`` holds the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin import rules
from kyujin.functions import dates, ids, salary, tier
from kyujin.functions.text import company_key, company_key_of_nfkc, contains_any, nfkc, normalize_text, strip_label, strip_space, tidy
from kyujin.operators import standardize as std
from kyujin.operators.lookups import map_titles, skills_in_text
from kyujin.operators.ordering import global_rank
from kyujin.plans.common import CURRENT_POSTINGS_SQL, current_postings, materialize, postings, skill_aliases, taxonomy
from kyujin.session import work_path

POSTINGS_COLUMNS = [
    "posting_id", "source_posting_id", "source_platform", "source_url", "company_name", "raw_title",
    "location_raw", "salary_min", "salary_max", "salary_type", "salary_text", "employment_type", "agency",
    "posted_at", "description_raw", "requirements_raw", "preferred_raw", "fetched_at", "batch_id",
]


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every advert row with its six text fields normalised (width, dashes, white space)."""
    cols = ["company_name", "raw_title", "location_raw", "salary_text", "requirements_raw", "preferred_raw"]
    df = postings(spark, root, ["posting_id", "fetched_at"] + cols)
    return df.select("posting_id", "fetched_at", *[normalize_text_col(c) for c in cols])


def normalize_text_col(c: str):
    return normalize_text_expr(c).alias(c)


def normalize_text_expr(c: str):
    return tidy(nfkc(F.col(c)))


def deduplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """One row per advert: its latest fetched copy (ties by the later landing batch)."""
    cols = ["posting_id", "source_posting_id", "source_platform", "company_name", "raw_title",
            "salary_text", "posted_at", "fetched_at", "batch_id"]
    return current_postings(spark, root, cols).select(*cols)


DEDUPLICATE_POSTINGS_SQL = rf"""
SELECT posting_id, source_posting_id, source_platform, company_name, raw_title, salary_text, posted_at,
       fetched_at, batch_id
FROM ({CURRENT_POSTINGS_SQL})
"""


def recompute_posting_ids(spark: SparkSession, root: str) -> DataFrame:
    """Recompute each row's key from site and site ID; flag rows whose stored key disagrees."""
    df = postings(spark, root, ["posting_id", "source_platform", "source_posting_id"])
    expected = ids.posting_key(F.col("source_platform"), F.col("source_posting_id"))
    return df.select("posting_id", "source_platform", "source_posting_id", expected.alias("expected_id")).withColumn(
        "matches", F.when(F.col("expected_id").isNotNull(), F.col("expected_id") == F.col("posting_id")))


RECOMPUTE_POSTING_IDS_SQL = r"""
SELECT posting_id, source_platform, source_posting_id,
       CASE WHEN source_platform IS NOT NULL AND source_posting_id IS NOT NULL
            THEN sha256(source_platform || source_posting_id) END AS expected_id,
       CASE WHEN source_platform IS NOT NULL AND source_posting_id IS NOT NULL
            THEN sha256(source_platform || source_posting_id) = posting_id END AS matches
FROM postings
"""


def extract_labeled_fields(spark: SparkSession, root: str) -> DataFrame:
    """Strip field labels and split the preferred list into items."""
    cols = ["description_raw", "requirements_raw", "location_raw", "preferred_raw"]
    df = std.with_nfkc(current_postings(spark, root, cols), cols)
    return std.labeled_fields(df).select("posting_id", "description", "requirements",
                                         F.col("location_text").alias("location"), "preferred")


def standardize_salary(spark: SparkSession, root: str) -> DataFrame:
    """Annual bounds in man-yen, pay scheme and basis of each current advert."""
    cols = ["salary_text", "salary_type", "salary_min", "salary_max"]
    df = std.with_nfkc(current_postings(spark, root, cols), ["salary_text", "salary_type"])
    return std.salary_fields(df).select("posting_id", "salary_min", "salary_max", "salary_type", "salary_basis")


def standardize_posted_date(spark: SparkSession, root: str) -> DataFrame:
    """Posted date of each current advert; present but unparseable text is flagged."""
    df = std.with_nfkc(current_postings(spark, root, ["posted_at"]), ["posted_at"])
    return std.posted_fields(df).select("posting_id", "posted_date", "bad_date")


def map_job_family(spark: SparkSession, root: str) -> DataFrame:
    """Canonical title and job family by the longest taxonomy alias inside the title."""
    df = current_postings(spark, root, ["raw_title"]).withColumn("title_n", F.lower(nfkc(F.col("raw_title"))))
    return map_titles(df, "title_n", taxonomy(spark, root)).select(
        "posting_id", "raw_title", "canonical_title", "job_family_group")


def map_tier(spark: SparkSession, root: str) -> DataFrame:
    """Seniority tier, required years and blend flag from the requirements text."""
    df = std.with_nfkc(current_postings(spark, root, ["requirements_raw"]), ["requirements_raw"])
    return std.tier_fields(df).select("posting_id", "tier", "min_years", "tier_blended")


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    """Canonical skill set named by each current advert."""
    cols = ["raw_title", "requirements_raw", "preferred_raw"]
    df = std.skill_text(std.with_nfkc(current_postings(spark, root, cols), cols))
    return skills_in_text(df, "_skill_text", skill_aliases(spark, root)).select("posting_id", "skills")


def map_categories(spark: SparkSession, root: str) -> DataFrame:
    """Canonical site, location, employment type and agency flag."""
    cols = ["source_platform", "location_raw", "employment_type", "agency"]
    df = std.with_nfkc(current_postings(spark, root, cols), ["location_raw", "employment_type"])
    return std.categories(df).select(
        "posting_id", std.canonical_platform("source_platform").alias("source_platform"),
        "location", "employment_type", "via_agency")


def normalize_company_key(spark: SparkSession, root: str) -> DataFrame:
    """Company key on which the spellings of one company's name agree."""
    df = current_postings(spark, root, ["company_name"])
    return df.select("posting_id", "company_name", company_key("company_name").alias("company_key"))


def company_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Company keys written in two or more raw spellings, with all rows counted."""
    df = postings(spark, root, ["company_name"]).withColumn("company_key", company_key("company_name"))
    g = df.filter(F.col("company_key").isNotNull()).groupBy("company_key").agg(
        F.array_sort(F.collect_set("company_name")).alias("spellings"), F.count("*").alias("rows"))
    return g.withColumn("n_spellings", F.size("spellings").cast("bigint")).filter(F.col("n_spellings") >= 2).select(
        "company_key", "n_spellings", "spellings", "rows")


def flag_level_markers(spark: SparkSession, root: str) -> DataFrame:
    """Adverts whose title or requirements name a leader or expert level."""
    df = current_postings(spark, root, ["raw_title", "requirements_raw"])
    t = contains_any(nfkc(F.col("raw_title")), rules.LEVEL_MARKERS)
    r = contains_any(nfkc(F.col("requirements_raw")), rules.LEVEL_MARKERS)
    return df.select("posting_id", t.alias("in_title"), r.alias("in_requirements")).withColumn(
        "level_marker", F.col("in_title") | F.col("in_requirements"))


def _validation_input(spark: SparkSession, root: str) -> DataFrame:
    cols = ["source_posting_id", "source_platform", "company_name", "raw_title", "salary_text", "salary_type",
            "salary_min", "salary_max", "posted_at"]
    df = std.with_nfkc(current_postings(spark, root, cols), ["salary_text", "salary_type", "posted_at"])
    df = std.posted_fields(std.salary_fields(df))
    return df.withColumn("reasons", std.rejection_reasons(df))


def validate_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Every reason each current advert breaks the canonical contract; valid when there are none."""
    return _validation_input(spark, root).select(
        "posting_id", "source_platform", "reasons", (F.size("reasons") == 0).alias("valid"))


def quarantine_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The result of ``validate_canonical``, after its rejected adverts were written to a quarantine table.

    The table is a new folder ``quarantine-...`` under the shared work folder for each run.
    """
    checked = materialize(validate_canonical(spark, root))
    checked.filter(~F.col("valid")).drop("valid").write.parquet(work_path(spark, "quarantine"))
    return checked


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected adverts per site and reason, beside the site's current advert count."""
    v = validate_canonical(spark, root)
    per_site = v.groupBy("source_platform").agg(F.count("*").alias("current"))
    rej = v.select("source_platform", F.explode("reasons").alias("reason")).groupBy(
        "source_platform", "reason").agg(F.count("*").alias("rejected"))
    out = rej.join(per_site, rej.source_platform.eqNullSafe(per_site.source_platform)).select(
        rej.source_platform, "reason", "rejected", "current")
    return out


def enriched_postings(spark: SparkSession, root: str) -> DataFrame:
    """Current adverts with every standard field and the validation reasons."""
    return std.enrich(current_postings(spark, root, std.RAW_COLUMNS), taxonomy(spark, root), skill_aliases(spark, root))


def standardize_postings(spark: SparkSession, root: str) -> DataFrame:
    """One canonical row per valid current advert."""
    return std.canonical_rows(enriched_postings(spark, root))


def unmapped_titles_report(spark: SparkSession, root: str) -> DataFrame:
    """Normalised titles that match no taxonomy alias, ranked by advert count."""
    df = current_postings(spark, root, ["raw_title", "source_platform"]).withColumn("_k", nfkc(F.col("raw_title")))
    df = df.withColumn("title", tidy(F.col("_k"))).withColumn("title_n", F.lower(F.col("_k")))
    df = map_titles(df, "title_n", taxonomy(spark, root)).filter(F.col("canonical_title").isNull())
    g = df.groupBy("title").agg(F.count("*").alias("postings"),
                                F.countDistinct("source_platform").alias("platforms"))
    # Titles compare in code-point order: collate the sort key as binary UTF-8 bytes.
    ranked = global_rank(g, [F.col("postings").desc(), F.col("title").asc()])
    return ranked.select("title", "postings", "platforms", "rank")


def publish_standardized(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Standardise the landed adverts and write the results; return the run's counts.

    Writes ``out/canonical`` (partitioned by source_platform), ``out/quarantine`` (rejected
    adverts with their reasons) and ``out/counts`` (input, valid and rejected adverts). The
    enriched rows are checkpointed once so the three outputs share one standardisation pass.
    """
    enriched = materialize(enriched_postings(spark, root).select(
        *std.CANONICAL_COLUMNS_SOURCE, "reasons", "fetched_at"))
    canonical = std.canonical_rows(enriched)
    rejected = std.rejected_rows(enriched)
    canonical.write.mode("errorifexists").partitionBy("source_platform").parquet(f"{out}/canonical")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    counts = enriched.agg(F.count("*").alias("input"), F.count_if(F.size("reasons") == 0).alias("valid"),
                          F.count_if(F.size("reasons") > 0).alias("rejected"))
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def publish_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Write the canonical table, the quarantine and the counts to a new folder; return the canonical table.

    The folder is ``standardized-...`` under the shared work folder, one for each run.
    """
    out = work_path(spark, "standardized")
    publish_standardized(spark, root, out)
    return spark.read.parquet(f"{out}/canonical").select(*std.CANONICAL_COLUMNS)
