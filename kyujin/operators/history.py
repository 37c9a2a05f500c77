"""What happened to adverts over time: their versions, first fetches, reposts, and which record of one is the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kyujin.functions.dates import utc_date
from kyujin.functions.text import nfkc
from kyujin.operators.standardize import posted_fields

#: Besides the key, these tell when a copy was seen and landed, not what the advert says.
SEEN_COLUMNS = ("posting_id", "fetched_at", "batch_id")
UNDERSTATED = 6  # man-yen a year that rounding to a monthly figure can take away


def advert_versions(copies: DataFrame) -> DataFrame:
    """One row per version of each advert, with the time from and until which it was valid.

    A copy begins a version if any content column differs from the copy fetched before it;
    of copies fetched at the same time the last landed counts. ``changed`` names the columns.
    """
    content = sorted(c for c in copies.columns if c not in SEEN_COLUMNS)
    once = copies.groupBy("posting_id", "fetched_at").agg(F.max(F.struct("batch_id", F.struct(*content).alias("now"))).alias("copy"))
    in_time = Window.partitionBy("posting_id").orderBy("fetched_at")
    seen = once.select("posting_id", "fetched_at", "copy.now").withColumn("before", F.lag("now").over(in_time))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in content]))
    begun = seen.withColumn("changed", F.when(F.col("before").isNotNull(), differs).otherwise(F.array().cast("array<string>"))).filter(
        F.col("before").isNull() | (F.size("changed") > 0))
    return begun.select(
        "posting_id", F.row_number().over(in_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"), "changed",
        *[f"now.{c}" for c in ("company_name", "raw_title", "salary_min", "salary_max", "salary_type", "salary_text") if c in content])


def first_fetches(copies: DataFrame) -> DataFrame:
    """(posting_id, first_fetch): when the earliest copy of each advert was fetched."""
    return copies.groupBy("posting_id").agg(F.min("fetched_at").alias("first_fetch"))


def site_freshness(copies: DataFrame) -> DataFrame:
    """Per site, the days from an advert's posted date (by its latest copy) to its first fetch.

    The median is the lower one of an even number of adverts. Sites without dated adverts have null lags.
    """
    latest = F.max(F.struct("fetched_at", "batch_id", "source_platform", "posted_at")).alias("latest")
    adverts = copies.groupBy("posting_id").agg(F.min("fetched_at").alias("first_fetch"), latest).select(
        "first_fetch", "latest.source_platform", nfkc(F.col("latest.posted_at")).alias("_k_posted_at"))
    lag = F.date_diff(utc_date(F.col("first_fetch")), F.col("posted_date"))
    return posted_fields(adverts).select("source_platform", lag.alias("lag")).groupBy("source_platform").agg(
        F.count("*").alias("adverts"), F.count("lag").alias("dated_adverts"), F.avg("lag").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_days"), F.max("lag").alias("max_days"))


def salary_spread(adverts: DataFrame) -> DataFrame:
    """Per position with figures from two sites or more, how far they differ and which sites understate.

    ``adverts`` has posting_id, position_id, source_platform and salary_min. A site's figure is
    its smallest; all adverts of the position are listed, those without salary included.
    """
    by_site = adverts.groupBy("position_id", "source_platform").agg(
        F.min("salary_min").cast("int").alias("figure"), F.collect_set("posting_id").alias("ids"))
    stated = F.collect_list(F.when(F.col("figure").isNotNull(), F.struct(F.col("source_platform").alias("site"), "figure")))
    found = by_site.groupBy("position_id").agg(
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("posting_ids"), F.array_sort(stated).alias("stated"),
        F.min("figure").alias("lowest"), F.max("figure").alias("highest")).filter(F.size("stated") > 1)
    low = F.filter("stated", lambda s: s["figure"] < F.col("highest") - UNDERSTATED)
    return found.select("position_id", "posting_ids", F.col("stated.site").alias("sites"), "lowest", "highest",
                        (F.col("highest") - F.col("lowest")).alias("spread"), low["site"].alias("understating_sites"))


def posting_velocity(adverts: DataFrame) -> DataFrame:
    """Per company and month of first fetch: adverts, and how many open a position or repeat one.

    ``adverts`` has posting_id, position_id, company_key and first_fetch. The advert of a
    position that was fetched first is new, all others are reposts.
    """
    nth = F.row_number().over(Window.partitionBy("position_id").orderBy("first_fetch", "posting_id"))
    month = F.trunc(utc_date(F.col("first_fetch")), "month")
    return adverts.withColumn("is_new", F.when(nth == 1, 1)).groupBy("company_key", month.alias("month")).agg(
        F.count("*").alias("adverts"), F.count("is_new").alias("new_positions"),
        (F.count("*") - F.count("is_new")).alias("reposts"))


def latest_records(adverts: DataFrame, feeds: DataFrame) -> DataFrame:
    """One whole row per posting_id of two tables with the same columns: the one observed later, an advert on equal times.

    Both have ``observed_at``; ``record_source`` tells which table a row is from.
    """
    rest = [c for c in adverts.columns if c not in ("posting_id", "observed_at")]
    both = adverts.withColumn("is_advert", F.lit(1)).unionByName(feeds.withColumn("is_advert", F.lit(0)))
    last = both.groupBy("posting_id").agg(F.max(F.struct("observed_at", "is_advert", *rest)).alias("last"))
    return last.select("posting_id", F.when(F.col("last.is_advert") == 1, "advert").otherwise("feed").alias("record_source"),
                       *[f"last.{c}" for c in rest])
