"""The hand-annotated golden adverts: typed reading, ID repair, site and agency spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kyujin import rules
from kyujin.functions.text import nfkc, strip_space

GOLDEN_TEXT_COLUMNS = [
    "case_id", "case_type", "company", "platform", "agency", "url", "posting_id", "title",
    "salary_min_man_yen", "salary_max_man_yen", "salary_type", "employment_type",
    "required_experience_summary", "notes",
]
SCIENTIFIC = r"^\d(\.\d+)?E\+\d+$"
DIRECT_MARKERS = ["(direct)", "(自社)"]


def typed_golden(raw: DataFrame) -> DataFrame:
    """Trim every text column (empty becomes null); salaries become int when all ASCII digits.

    Nothing else changes: no case folding and no width change. ``notes`` is a label only.
    """
    trimmed = {c: F.nullif(strip_space(c), F.lit("")) for c in GOLDEN_TEXT_COLUMNS}
    out = raw.select(*[trimmed[c].alias(c) for c in GOLDEN_TEXT_COLUMNS])
    for c in ("salary_min_man_yen", "salary_max_man_yen"):
        out = out.withColumn(c, F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("int")))
    return out


def url_source_id(url) -> F.Column:
    """The URL path segment right after a 'job' or 'jobs' segment; null when there is none."""
    segs = F.split(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")), "/")
    p1 = F.array_position(segs, "job")
    p2 = F.array_position(segs, "jobs")
    pos = F.when((p1 > 0) & ((p2 == 0) | (p1 < p2)), p1).when(p2 > 0, p2)
    nxt = F.when(pos.isNotNull(), F.try_element_at(segs, (pos + 1).cast("int")))
    return F.nullif(nxt, F.lit(""))


def repair_source_ids(golden: DataFrame) -> DataFrame:
    """The true site ID from the URL where the shown ID is in scientific notation or lost leading zeros."""
    df = golden.withColumn("url_id", url_source_id(F.col("url")))
    pid, uid = F.col("posting_id"), F.col("url_id")
    zeros_lost = (pid.rlike("^[0-9]+$") & uid.rlike("^[0-9]+$") & (pid != uid)
                  & (F.regexp_replace(pid, "^0+", "") == F.regexp_replace(uid, "^0+", "")))
    repaired = F.when(uid.isNotNull() & (F.coalesce(pid.rlike(SCIENTIFIC), F.lit(False))
                                         | F.coalesce(zeros_lost, F.lit(False))), uid).otherwise(pid)
    return df.withColumn("repaired_id", repaired).withColumn(
        "damaged", ~F.col("repaired_id").eqNullSafe(pid)).select(
        "case_id", "url", "posting_id", "url_id", "repaired_id", "damaged")


def canonical_golden_platform(platform) -> F.Column:
    """Free site spellings to the canonical list: case, width, '-' and the 自社 / ミドルの転職 forms."""
    p = F.replace(F.lower(strip_space(nfkc(platform))), F.lit("-"), F.lit("_"))
    return (
        F.when(p.isin(*[x for x in rules.PLATFORMS if x != "company_site"]), p)
        .when(p == "ミドルの転職", F.lit("mid_tenshoku"))
        .when(F.startswith(p, F.lit("自社")), F.lit("company_site"))
    )


def agency_flag(agency) -> F.Column:
    """False for a direct marker, null when blank, else true."""
    a = strip_space(agency)
    return F.when(a.isNull() | (a == ""), F.lit(None).cast("boolean")).when(a.isin(*DIRECT_MARKERS), F.lit(False)).otherwise(F.lit(True))


def canonicalize_platforms(golden: DataFrame) -> DataFrame:
    return golden.select("case_id", "url", "platform", canonical_golden_platform(F.col("platform")).alias("source_platform"),
                         "agency", agency_flag(F.col("agency")).alias("via_agency"))
