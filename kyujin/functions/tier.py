"""Seniority tier from a requirements text: the first years figure sets the tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kyujin import rules


def years_to_tier(figure: Column, thresholds: dict | None = None) -> Column:
    """Highest tier whose minimum years the figure reaches; below the lowest gives the lowest.

    ``figure`` is digit text; figures too long for an int reach every threshold.
    """
    th = thresholds or rules.TIER_YEARS
    n = F.when(F.length(figure) > 9, F.lit(10**9)).otherwise(figure.try_cast("int"))
    ordered = sorted(th.items(), key=lambda kv: kv[1], reverse=True)
    expr = None
    for tier, years in ordered:
        expr = F.when(n >= years, F.lit(tier)) if expr is None else expr.when(n >= years, F.lit(tier))
    return expr.otherwise(F.lit(ordered[-1][0]))


def tier_from_requirements(text: Column, thresholds: dict | None = None) -> Column:
    """Struct (tier, min_years, tier_blended) from label-free normalised requirements.

    Empty text gives the tier text 'null'; text without a years figure gives 'unknown'.
    Two figures mapping to different tiers set the blend flag.
    """
    t = F.coalesce(text, F.lit(""))
    figures = F.regexp_extract_all(t, F.lit(rules.YEARS_PATTERN), F.lit(1))
    tiers = F.transform(figures, lambda f: years_to_tier(f, thresholds))
    has = F.size(figures) > 0
    tier = (
        F.when(F.length(t) == 0, F.lit("null"))
        .when(~has, F.lit("unknown"))
        .otherwise(tiers[0])
    )
    min_years = F.when(has, figures[0].try_cast("int"))
    blended = F.when(has, F.size(F.array_distinct(tiers)) >= 2).otherwise(F.lit(False))
    return F.struct(tier.alias("tier"), min_years.alias("min_years"), blended.alias("tier_blended"))
