"""Raw adverts to canonical adverts: normalise, parse, map and validate.

The NFKC step runs once per text column (one Arrow-batched Python pass per partition);
every rule after it is a built-in expression, so the whole job is narrow except for the
current-copy aggregate that precedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kyujin import rules
from kyujin.functions import dates, ids, salary, tier
from kyujin.functions.text import WHITE_SPACE, company_key_of_nfkc, nfkc, strip_label, strip_space, tidy
from kyujin.operators.lookups import map_titles, skills_in_text

TEXT_COLUMNS = ["company_name", "raw_title", "location_raw", "salary_text", "requirements_raw", "preferred_raw"]


def normalize_columns(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Replace each text column by its normalised form (NFKC, 〜 to '~', white space tidied)."""
    return df.withColumns({c: tidy(nfkc(F.col(c))) for c in columns})


def with_nfkc(df: DataFrame, columns) -> DataFrame:
    """Add ``_k_<col>`` = NFKC(<col>) and ``_n_<col>`` = its normalised text for each column.

    This is the single Python pass of a job; every later rule reads these columns.
    """
    df = df.withColumns({f"_k_{c}": nfkc(F.col(c)) for c in columns})
    return df.withColumns({f"_n_{c}": tidy(F.col(f"_k_{c}")) for c in columns})


def _k(c: str):
    return F.col(f"_k_{c}")


def _n(c: str):
    return F.col(f"_n_{c}")


def labeled_fields(df: DataFrame) -> DataFrame:
    """Add description, requirements, location and preferred from the labelled raw fields.

    Needs ``_k_`` columns for description_raw, requirements_raw, location_raw, preferred_raw.
    """
    pref = strip_label(_n("preferred_raw"))
    items = F.filter(F.transform(F.split(pref, "、"), lambda x: strip_space(x)), lambda x: F.length(x) > 0)
    out = {
        "requirements": strip_label(_n("requirements_raw")),
        "location_text": strip_label(_n("location_raw")),
        "preferred": F.when(pref.isNotNull(), items),
    }
    if "_n_description_raw" in df.columns:
        out["description"] = strip_label(_n("description_raw"))
    return df.withColumns(out)


def canonical_platform(c) -> F.Column:
    """Trimmed, lower-cased, '-' as '_'; null outside the seven known sites."""
    p = F.replace(F.lower(strip_space(c)), F.lit("-"), F.lit("_"))
    return F.when(p.isin(*rules.PLATFORMS), p)


def categories(df: DataFrame) -> DataFrame:
    """Add location, employment_type and via_agency (needs ``_k_location_raw``, ``_k_employment_type``)."""
    loc = F.regexp_replace(_n("location_raw"), "^(?:勤務地・エリア|勤務地): *", "")
    emp = _n("employment_type")
    return df.withColumns({
        "location": F.nullif(loc, F.lit("")),
        "employment_type": F.when(F.startswith(emp, F.lit("正社員")), F.lit("正社員")).otherwise(F.nullif(emp, F.lit(""))),
        "via_agency": F.coalesce(F.length(strip_space("agency")) > 0, F.lit(False)),
    })


def salary_fields(df: DataFrame) -> DataFrame:
    """Add salary_min, salary_max, salary_type and salary_basis (needs ``_k_salary_text``, ``_k_salary_type``)."""
    s = _n("salary_text")
    bounds = salary.salary_bounds(s, F.col("salary_min"), F.col("salary_max"))
    return (
        df.withColumn("_sal", bounds)
        .withColumn("salary_min", F.col("_sal.salary_min"))
        .withColumn("salary_max", F.col("_sal.salary_max"))
        .withColumn("salary_type", salary.pay_scheme(s, _n("salary_type")))
        .withColumn("salary_basis", salary.salary_basis(F.col("_sal")))
        .drop("_sal")
    )


def posted_fields(df: DataFrame) -> DataFrame:
    """Add posted_date and bad_date (needs ``_k_posted_at``)."""
    parsed = dates.parse_posted_date(strip_space(_k("posted_at")))
    return df.withColumn("_d", parsed).withColumn("posted_date", F.col("_d.posted_date")).withColumn(
        "bad_date", F.col("_d.bad_date")).drop("_d")


def tier_fields(df: DataFrame, thresholds=None) -> DataFrame:
    """Add tier, min_years and tier_blended from the label-free requirements text."""
    req = strip_label(_n("requirements_raw"))
    return df.withColumn("_t", tier.tier_from_requirements(req, thresholds)).withColumns({
        "tier": F.col("_t.tier"), "min_years": F.col("_t.min_years"), "tier_blended": F.col("_t.tier_blended"),
    }).drop("_t")


def skill_text(df: DataFrame) -> DataFrame:
    """Add ``_skill_text``: title, requirements and preferred, NFKC and lower case, joined by a space."""
    return df.withColumn("_skill_text", F.concat_ws(
        " ", F.lower(_k("raw_title")), F.lower(_k("requirements_raw")), F.lower(_k("preferred_raw"))))


def rejection_reasons(df: DataFrame) -> F.Column:
    """Sorted distinct reason codes of the canonical contract; empty when the advert is valid.

    Needs the raw key columns plus salary_min, salary_max and bad_date of the standard rules.
    """
    def blank(c):
        return F.col(c).isNull() | (F.length(strip_space(c)) == 0)

    expected = ids.posting_key(F.col("source_platform"), F.col("source_posting_id"))
    codes = F.array(
        F.when(blank("source_posting_id") | blank("source_platform") | blank("company_name") | blank("raw_title"),
               F.lit("missing_required")),
        F.when(~F.coalesce(F.col("source_platform").isin(*rules.PLATFORMS), F.lit(False)), F.lit("bad_platform")),
        F.when(~F.coalesce(F.col("posting_id").rlike(ids.HEX64), F.lit(False))
               | ~F.col("posting_id").eqNullSafe(expected), F.lit("bad_key")),
        F.when(F.coalesce(F.col("salary_min") > F.col("salary_max"), F.lit(False)), F.lit("salary_order")),
        F.when(F.coalesce(F.col("bad_date"), F.lit(False)), F.lit("bad_date")),
    )
    return F.array_sort(F.array_distinct(F.array_compact(codes)))


# What the standard pass reads of an advert. The description is not part of the canonical row.
RAW_COLUMNS = ["posting_id", "source_platform", "source_posting_id", "source_url", "company_name", "raw_title",
               "location_raw", "salary_min", "salary_max", "salary_type", "salary_text", "employment_type", "agency",
               "posted_at", "requirements_raw", "preferred_raw", "fetched_at", "batch_id"]
NFKC_COLUMNS = ["company_name", "raw_title", "location_raw", "salary_text", "salary_type", "employment_type",
                "posted_at", "requirements_raw", "preferred_raw"]


def enrich(current: DataFrame, taxonomy: DataFrame | None = None, aliases: DataFrame | None = None) -> DataFrame:
    """Every standard field of current adverts, plus the validation reasons.

    company_name and raw_title are replaced by their normalised text, salary_min/max,
    salary_type and employment_type by their standard values; the other raw columns stay.
    """
    df = with_nfkc(current, NFKC_COLUMNS)
    df = salary_fields(df)
    df = categories(df)
    df = posted_fields(df)
    df = tier_fields(df)
    df = labeled_fields(df)
    df = df.withColumns({
        "company_key": company_key_of_nfkc(_k("company_name")),
        "title_n": F.lower(_k("raw_title")),
        "company_name": _n("company_name"),
        "raw_title": _n("raw_title"),
    })
    if taxonomy is not None:
        df = map_titles(df, "title_n", taxonomy)
    if aliases is not None:
        df = skill_text(df)
        df = skills_in_text(df, "_skill_text", aliases)
    return df.withColumn("reasons", rejection_reasons(df))


CANONICAL_COLUMNS = [
    "posting_id", "source_platform", "source_posting_id", "source_url", "company_name", "company_key",
    "raw_title", "canonical_title", "job_family_group", "tier", "min_years", "tier_blended", "location",
    "salary_min", "salary_max", "salary_type", "salary_basis", "employment_type", "via_agency",
    "posted_at", "requirements", "preferred", "skills", "batch_id",
]


# Enriched columns the canonical row and the quarantine are built from.
CANONICAL_COLUMNS_SOURCE = [
    "posting_id", "source_platform", "source_posting_id", "source_url", "company_name", "company_key",
    "raw_title", "canonical_title", "job_family_group", "tier", "min_years", "tier_blended", "location",
    "salary_min", "salary_max", "salary_type", "salary_basis", "employment_type", "via_agency",
    "posted_date", "requirements", "preferred", "skills", "batch_id",
]


def canonical_rows(enriched: DataFrame) -> DataFrame:
    """The canonical advert columns of valid enriched rows."""
    return enriched.filter(F.size("reasons") == 0).select(
        "posting_id", "source_platform", "source_posting_id", "source_url", "company_name", "company_key",
        "raw_title", "canonical_title", "job_family_group", "tier", "min_years", "tier_blended", "location",
        F.col("salary_min").cast("int").alias("salary_min"), F.col("salary_max").cast("int").alias("salary_max"),
        "salary_type", "salary_basis", "employment_type", "via_agency",
        F.col("posted_date").alias("posted_at"), "requirements", "preferred", "skills", "batch_id",
    )


def rejected_rows(enriched: DataFrame) -> DataFrame:
    """Rejected adverts with their reasons, for the quarantine table."""
    return enriched.filter(F.size("reasons") > 0).select(
        "posting_id", "source_platform", "source_posting_id", "batch_id", "fetched_at", "reasons")
