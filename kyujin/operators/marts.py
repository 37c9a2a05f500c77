"""Market marts over canonical adverts: skill demand, shares, salary statistics, rankings.

Grouped statistics are partial aggregates. Exact medians come from value histograms
(one row per distinct salary value and group, built with GROUPING SETS), so no group's
rows are ever collected into one task; only its distinct values are ordered.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kyujin.operators.ordering import top_k_per_group


def skill_demand(df: DataFrame) -> DataFrame:
    """Adverts and distinct positions per (skill, job_family_group); null family is its own group."""
    return df.select("posting_id", "position_id", "job_family_group", F.explode("skills").alias("skill")).groupBy(
        "skill", "job_family_group").agg(F.count("*").alias("postings"),
                                         F.countDistinct("position_id").alias("positions"))


def skill_mention_share(df: DataFrame) -> DataFrame:
    """Mentions, adverts and share per skill and posted month, plus an overall row (month null)."""
    d = df.select("posting_id", "skills", F.trunc("posted_date", "month").alias("month"))
    totals = (d.filter(F.col("month").isNotNull()).groupBy("month").agg(F.count("*").alias("postings"))
              .unionByName(d.agg(F.count("*").alias("postings")).withColumn("month", F.lit(None).cast("date"))))
    ex = d.select("month", F.explode(F.array_distinct("skills")).alias("skill"))
    mentions = (ex.filter(F.col("month").isNotNull()).groupBy("skill", "month").agg(F.count("*").alias("mentions"))
                .unionByName(ex.groupBy("skill").agg(F.count("*").alias("mentions"))
                             .withColumn("month", F.lit(None).cast("date"))))
    t = totals.withColumnRenamed("month", "_m")
    return mentions.join(t, mentions.month.eqNullSafe(t._m)).select(
        "skill", "month", "mentions", "postings", (F.col("mentions") / F.col("postings")).alias("share"))


def skill_trend(df: DataFrame) -> DataFrame:
    """Month-over-month change of each skill's share over every calendar month with dated adverts."""
    d = df.select("skills", F.trunc("posted_date", "month").alias("month")).filter(F.col("month").isNotNull())
    bounds = d.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).collect()[0]
    if bounds.lo is None:
        return df.sparkSession.createDataFrame([], "skill string, month date, share double, prev_share double, change double")
    months = F.sequence(F.lit(bounds.lo), F.lit(bounds.hi), F.expr("INTERVAL 1 MONTH"))
    ex = d.select("month", F.explode(F.array_distinct("skills")).alias("skill"))
    mentions = ex.groupBy("skill", "month").agg(F.count("*").alias("mentions"))
    totals = d.groupBy("month").agg(F.count("*").alias("postings"))
    grid = ex.select("skill").distinct().select("skill", F.explode(months).alias("month"))
    j = grid.join(mentions, ["skill", "month"], "left").join(totals, "month", "left")
    share = F.when(F.col("postings") > 0, F.coalesce("mentions", F.lit(0)) / F.col("postings"))
    w = Window.partitionBy("skill").orderBy("month")
    out = j.withColumn("share", share).withColumn("prev_share", F.lag("share").over(w))
    return out.select("skill", "month", "share", "prev_share", (F.col("share") - F.col("prev_share")).alias("change"))


SUMMARY_KEYS = ["job_family_group", "tier", "location"]


def market_salary_summary(df: DataFrame) -> DataFrame:
    """Counts, mean and exact lower median of salary_min at four rollup levels of family, tier, location."""
    stats = df.rollup(*SUMMARY_KEYS).agg(
        F.count("*").alias("postings"), F.count("salary_min").alias("with_salary"),
        F.avg("salary_min").alias("avg_salary_min"), F.grouping_id().alias("_gid"))
    level = 3 - F.expr("bit_count(_gid)")
    stats = stats.withColumn("level", level.cast("int"))
    vals = df.filter(F.col("salary_min").isNotNull()).select(*SUMMARY_KEYS, "salary_min")
    levels = [[*SUMMARY_KEYS[:k], "salary_min"] for k in (3, 2, 1, 0)]
    hist = vals.groupingSets(levels, *SUMMARY_KEYS, "salary_min").agg(F.count("*").alias("c"), F.grouping_id().alias("_gid"))
    g = ["_gid", *SUMMARY_KEYS]
    w = Window.partitionBy(*g).orderBy("salary_min").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("c").over(w)).withColumn("_n", F.sum("c").over(Window.partitionBy(*g)))
    med = hist.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(*g).agg(
        F.min("salary_min").alias("median_salary_min"))
    # Histogram grouping ids carry salary_min as the last bit; shift it away to align with the rollup.
    med = med.withColumn("_gid", F.shiftright("_gid", 1)).select(*[F.col(c).alias(f"_m{c}") for c in g], "median_salary_min")
    cond = [stats[c].eqNullSafe(med[f"_m{c}"]) for c in g]
    out = stats.join(med, cond, "left")
    return out.select("level", *SUMMARY_KEYS, "postings", "with_salary", "avg_salary_min",
                      F.col("median_salary_min").cast("int").alias("median_salary_min"))


def top_companies(df: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with most adverts in each family (ties by company_key, code-point order)."""
    counts = df.filter(F.col("company_key").isNotNull() & F.col("job_family_group").isNotNull()).groupBy(
        "job_family_group", "company_key").agg(F.count("*").alias("postings"))
    top = top_k_per_group(counts, ["job_family_group"], [F.col("postings").desc(), F.col("company_key").asc()], k,
                          salt_col="company_key")
    return top.select("job_family_group", F.col("rank").cast("int").alias("rank"), "company_key", "postings")


def repost_lag(links: DataFrame, dates: DataFrame) -> DataFrame:
    """Links, dated links and lag statistics (repost date minus origin date) per repost site."""
    o = dates.select(F.col("posting_id").alias("origin_id"), F.col("posted_date").alias("_od"))
    r = dates.select(F.col("posting_id").alias("repost_id"), F.col("posted_date").alias("_rd"))
    j = links.join(o, "origin_id", "left").join(r, "repost_id", "left").withColumn("lag", F.datediff("_rd", "_od"))
    return j.groupBy("repost_platform").agg(
        F.count("*").alias("links"), F.count("lag").alias("dated_links"), F.avg("lag").alias("avg_lag_days"),
        F.min("lag").cast("int").alias("min_lag_days"), F.max("lag").cast("int").alias("max_lag_days"))


def cross_platform_overlap(positions: DataFrame) -> DataFrame:
    """Positions advertised on both sites of each unordered site pair (site_a < site_b).

    A position has at most one entry per site, so the site pairs per position are bounded
    by the number of sites, not by the size of the position.
    """
    sites = positions.select("position_id", "source_platform").filter(F.col("source_platform").isNotNull()).groupBy(
        "position_id").agg(F.array_sort(F.collect_set("source_platform")).alias("s"))
    pairs = sites.select("position_id", F.explode(F.filter(
        F.flatten(F.transform("s", lambda a: F.transform("s", lambda b: F.struct(a.alias("site_a"), b.alias("site_b"))))),
        lambda p: p["site_a"] < p["site_b"])).alias("p"))
    return pairs.groupBy(F.col("p.site_a").alias("site_a"), F.col("p.site_b").alias("site_b")).agg(
        F.count("*").alias("positions"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def salary_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate salary_min quantiles per family (rank error at most n / accuracy), n exact."""
    g = df.filter(F.col("salary_min").isNotNull()).groupBy("job_family_group").agg(
        F.count("*").alias("n"), F.percentile_approx("salary_min", QUANTILES, accuracy).alias("_v"))
    return g.select("job_family_group", F.posexplode("_v").alias("_i", "value"), "n").select(
        "job_family_group", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
        "n", F.col("value").cast("int").alias("value"))


def skill_salary_premium(df: DataFrame) -> DataFrame:
    """How much more adverts naming a skill pay than others of their family and tier.

    ``df`` has skills, job_family_group, tier and salary_min. Groups count only where some adverts
    name the skill and some don't, so a skill common in well-paid tiers gains nothing from that.
    """
    group = ["job_family_group", "tier"]
    paid = df.filter(F.col("salary_min").isNotNull())
    totals = paid.groupBy(*[F.col(c).alias(f"of_{c}") for c in group]).agg(F.count("*").alias("n"), F.sum("salary_min").alias("pay"))
    named = paid.select(*group, "salary_min", F.explode(F.array_distinct("skills")).alias("skill")).groupBy("skill", *group).agg(
        F.count("*").alias("n_with"), F.sum("salary_min").alias("pay_with"))
    same = F.lit(True)
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    both = named.join(totals, same).filter("n > n_with").withColumn("mean_without", (F.col("pay") - F.col("pay_with")) / (F.col("n") - F.col("n_with")))
    adverts = F.sum("n_with")
    return both.groupBy("skill").agg(adverts.alias("adverts"), (F.sum("pay_with") / adverts).alias("avg_with"), (
        F.sum(F.col("mean_without") * F.col("n_with")) / adverts).alias("avg_without")).withColumn("premium", F.col("avg_with") - F.col("avg_without"))
