"""Coverage audit of the answer key and table-constraint checks.

Each audit is one pass: every scalar check is an aggregate in a single ``agg``, and the
two grouped checks (largest company, titles per family) are small grouped aggregates.
Only partial aggregates cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kyujin import rules

AUDIT_COLUMNS = "check string, observed double, threshold double, passed boolean, detail string"


def _present_count(values_col: str, expected: list[str]):
    """How many of the expected values occur in the column (extra values are ignored).

    Only expected values enter the set, so the aggregate buffer stays as small as the list.
    """
    c = F.col(values_col)
    return F.size(F.collect_set(F.when(c.isin(*expected), c)))


def audit_coverage(labels: DataFrame, thresholds: dict | None = None, families=None, platforms=None,
                   tiers=None, schemes=None) -> DataFrame:
    """The eleven coverage checks over answer-key rows, one row per check, all reported.

    Text is compared exactly; rows are counted, not roles; extra values never fail a check.
    """
    th = {**rules.AUDIT_THRESHOLDS, **(thresholds or {})}
    families = families or rules.JOB_FAMILIES
    platforms = platforms or rules.PLATFORMS
    tiers = tiers or rules.TIERS
    schemes = schemes or rules.PAY_SCHEMES

    overall = labels.agg(
        F.count("*").alias("rows"),
        F.countDistinct("company").alias("companies"),
        _present_count("job_family_group", families).alias("families"),
        _present_count("source_platform", platforms).alias("platforms"),
        _present_count("tier", tiers).alias("tiers"),
        F.count_if(F.col("tier").isin(*rules.TIER_EXCEPTIONS)).alias("exceptions"),
        _present_count("salary_type", schemes).alias("schemes"),
        F.count_if(F.col("tier_blended") == "True").alias("blended"),
        F.count_if(F.col("is_negative_control") == "True").alias("negatives"),
    )
    # Largest company: counts per company (null company kept as its own group so the sum is
    # every row), then the largest non-null group.
    top = (labels.groupBy("company").agg(F.count("*").alias("n"))
           .agg(F.sum("n").alias("rows"),
                F.max(F.when(F.col("company").isNotNull(), F.col("n"))).alias("top_n"),
                F.max_by("company", F.struct(F.when(F.col("company").isNotNull(), F.col("n")), "company"))
                .alias("top_company")))
    per_family = (labels.filter(F.col("job_family_group").isNotNull()).groupBy("job_family_group")
                  .agg(F.countDistinct("title").alias("titles"))
                  .agg(F.min("titles").alias("min_titles"),
                       F.min_by("job_family_group", F.struct("titles", "job_family_group")).alias("thin_family")))

    def row(name, observed, threshold, op, detail):
        obs = observed.cast("double")
        thr = F.lit(float(threshold))
        passed = {">=": obs >= thr, "<=": obs <= thr, "=": obs == thr}[op]
        return F.struct(F.lit(name).alias("check"), obs.alias("observed"), thr.alias("threshold"),
                        F.coalesce(passed, F.lit(False)).alias("passed"), detail.alias("detail"))

    def count_of(c, total):
        return F.format_string("%d of %d", c, F.lit(total))

    scalar = overall.select(F.explode(F.array(
        row("non_empty", F.col("rows"), th["non_empty"], ">=", F.format_string("%d rows", "rows")),
        row("distinct_companies", F.col("companies"), th["distinct_companies"], ">=",
            F.format_string("%d companies", "companies")),
        row("family_coverage", F.col("families"), len(families), "=", count_of("families", len(families))),
        row("platform_coverage", F.col("platforms"), len(platforms), "=", count_of("platforms", len(platforms))),
        row("tier_coverage", F.col("tiers"), len(tiers), "=", count_of("tiers", len(tiers))),
        row("tier_exceptions", F.col("exceptions"), th["tier_exceptions"], ">=", F.format_string("%d rows", "exceptions")),
        row("salary_type_coverage", F.col("schemes"), len(schemes), "=", count_of("schemes", len(schemes))),
        row("tier_blended_rows", F.col("blended"), th["tier_blended_rows"], ">=", F.format_string("%d rows", "blended")),
        row("negative_controls", F.col("negatives"), th["negative_controls"], ">=", F.format_string("%d rows", "negatives")),
    )).alias("c")).select("c.*")
    share = F.when(F.col("rows") > 0, F.coalesce(F.col("top_n"), F.lit(0)) / F.col("rows"))
    top_row = top.select(row("top_company_share", share, th["top_company_share"], "<=",
                             F.concat_ws(" ", F.lit("largest:"), F.col("top_company"),
                                         F.col("top_n").cast("string"))).alias("c")).select("c.*")
    family_row = per_family.select(row("titles_per_family", F.col("min_titles"), th["titles_per_family"], ">=",
                                       F.concat_ws(" ", F.lit("fewest:"), F.col("thin_family"))).alias("c")).select("c.*")
    return scalar.unionByName(top_row).unionByName(family_row)


def raise_on_failure(audit: DataFrame) -> DataFrame:
    """Fail the run when any check failed; the failing checks are named in the error."""
    failed = [r.check for r in audit.filter(~F.col("passed")).select("check").collect()]
    if failed:
        raise AssertionError(f"coverage checks failed: {', '.join(failed)}")
    return audit


def dataset_summary(labels: DataFrame) -> DataFrame:
    """Per-site and overall size of a labelled data set (total row: source_platform null)."""
    neg = F.col("is_negative_control") == "True"
    return labels.rollup("source_platform").agg(
        F.count("*").alias("rows"),
        F.countDistinct("role_id").alias("roles"),
        F.count_if(neg).alias("negative_rows"),
        F.countDistinct(F.when(neg, F.col("role_id"))).alias("negative_roles"),
        F.countDistinct("company").alias("companies"),
        F.count_if(F.col("tier_blended") == "True").alias("blended_rows"),
        F.count_if(F.col("coverage_gap_applied") == "True").alias("gap_rows"),
        F.count_if(F.col("tier").isin(*rules.TIER_EXCEPTIONS)).alias("exception_rows"),
    )


def violations(name: str, count_df: DataFrame) -> DataFrame:
    """One constraint row from a one-row count."""
    return count_df.select(F.lit(name).alias("constraint_name"), F.col("n").cast("bigint").alias("violations"))


def check_constraints(postings: DataFrame, answer_key: DataFrame, roles: DataFrame,
                      profiles: DataFrame, tiers=None) -> DataFrame:
    """Unique, not-null, accepted-value and foreign-key checks, one row per constraint.

    Foreign keys ignore null children; values compare exactly. Anti joins shuffle only keys.
    """
    accepted = (tiers or rules.TIERS) + rules.TIER_EXCEPTIONS
    ak_ids = answer_key.select("posting_id")
    post_ids = postings.select("posting_id").distinct()
    dup_ak = (ak_ids.filter(F.col("posting_id").isNotNull()).groupBy("posting_id").agg(F.count("*").alias("c"))
              .filter(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")))
    dup_roles = (roles.filter(F.col("role_id").isNotNull()).groupBy("role_id").agg(F.count("*").alias("c"))
                 .filter(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")))
    parts = [
        violations("ak_posting_unique", dup_ak),
        violations("ak_posting_not_null", answer_key.agg(F.count_if(F.col("posting_id").isNull()).alias("n"))),
        violations("ak_posting_in_postings", ak_ids.filter(F.col("posting_id").isNotNull())
                   .join(post_ids, "posting_id", "left_anti").agg(F.count("*").alias("n"))),
        violations("postings_in_ak", post_ids.filter(F.col("posting_id").isNotNull())
                   .join(ak_ids.distinct(), "posting_id", "left_anti").agg(F.count("*").alias("n"))),
        violations("ak_role_in_roles", answer_key.select("role_id").filter(F.col("role_id").isNotNull())
                   .join(roles.select("role_id").distinct(), "role_id", "left_anti").agg(F.count("*").alias("n"))),
        violations("roles_unique", dup_roles),
        violations("platform_known", postings.select("source_platform").filter(F.col("source_platform").isNotNull())
                   .join(profiles.select("source_platform").distinct(), "source_platform", "left_anti")
                   .agg(F.count("*").alias("n"))),
        violations("ak_tier_accepted", answer_key.agg(
            F.count_if(F.col("tier").isNull() | ~F.col("tier").isin(*accepted)).alias("n"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)
