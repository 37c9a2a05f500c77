"""Salary standardisation: annual bounds in man-yen, pay scheme and basis.

All rules are JVM-side regex expressions over the normalised salary text
(see ``normalize_text``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNUAL_RANGE = r"年収(\d+)万~(\d+)万"
MONTHLY_MAN = r"月給(\d+)万"
MONTHLY_YEN = r"月給([\d,]+)円"
BARE_YEN = r"^\d+$"
YEN_THRESHOLD = 100000


def digits(c: Column) -> Column:
    """Digit text (or a number) as decimal(38,0); null when empty or longer than 30 digits."""
    s = c.cast("string")
    return F.when(F.length(s).between(1, 30), s.try_cast("decimal(38,0)"))


def half_even_div(numer: Column, denom: int) -> Column:
    """numer / denom rounded half to even, as int (null when out of range)."""
    return F.bround(F.try_divide(digits(numer), F.lit(denom)), 0).try_cast("int")


def times(c: Column, k: int) -> Column:
    """Exact digits(c) * k, null on overflow."""
    return F.try_multiply(digits(c), F.lit(k))


def salary_bounds(text: Column, struct_min: Column, struct_max: Column) -> Column:
    """Struct (salary_min, salary_max, basis_rule) from normalised text, else structured fields.

    First rule matching the text wins: annual range; monthly man-yen x 12; monthly yen
    x 12 / 10,000; a bare yen number / 10,000. With no match, structured bounds are used,
    values of 100,000 or more being yen.
    """
    t = F.coalesce(text, F.lit(""))
    annual = t.rlike(ANNUAL_RANGE)
    monthly_man = t.rlike(MONTHLY_MAN)
    monthly_yen = t.rlike(MONTHLY_YEN)
    bare = t.rlike(BARE_YEN)

    def yen_or_man(v: Column) -> Column:
        return F.when(v >= YEN_THRESHOLD, half_even_div(v, 10000)).otherwise(v.try_cast("int"))

    lo = (
        F.when(annual, F.regexp_extract(t, ANNUAL_RANGE, 1).try_cast("int"))
        .when(monthly_man, times(F.regexp_extract(t, MONTHLY_MAN, 1), 12).try_cast("int"))
        .when(monthly_yen, half_even_div(
            times(F.regexp_replace(F.regexp_extract(t, MONTHLY_YEN, 1), ",", ""), 12), 10000))
        .when(bare, half_even_div(t, 10000))
        .when(struct_min.isNotNull(), yen_or_man(struct_min))
    )
    hi = (
        F.when(annual, F.regexp_extract(t, ANNUAL_RANGE, 2).try_cast("int"))
        .when(monthly_man | monthly_yen | bare, F.lit(None).cast("int"))
        .when(struct_min.isNotNull(), yen_or_man(struct_max))
    )
    monthly = ~annual & (monthly_man | monthly_yen)
    return F.struct(lo.alias("salary_min"), hi.alias("salary_max"), monthly.alias("monthly"))


def _scheme_rule(s: Column) -> Column:
    """Tag of the first scheme rule matching s: 'none' (stated unknown), a scheme, or null (no rule)."""
    return (
        F.when(F.contains(s, F.lit("不明")) | F.contains(s, F.lit("記載なし")), F.lit("none"))
        .when(s.rlike("年俸(?!表記なし)"), F.lit("年俸制"))
        .when(F.contains(s, F.lit("月給")) & F.contains(s, F.lit("賞与"))
              & ~F.contains(s, F.lit("賞与なし")), F.lit("月給+賞与制"))
        .when(F.contains(s, F.lit("月給")), F.lit("月給制"))
    )


def pay_scheme(text: Column, scheme_field: Column) -> Column:
    """Pay scheme from the normalised salary text, else from the normalised scheme field."""
    tag = F.coalesce(_scheme_rule(F.coalesce(text, F.lit(""))), _scheme_rule(F.coalesce(scheme_field, F.lit(""))))
    return F.when(tag == "none", F.lit(None).cast("string")).otherwise(tag)


def salary_basis(bounds: Column) -> Column:
    """'missing' without a minimum, 'monthly_x12' for the monthly rules, else 'stated'."""
    return (
        F.when(bounds["salary_min"].isNull(), F.lit("missing"))
        .when(bounds["monthly"], F.lit("monthly_x12"))
        .otherwise(F.lit("stated"))
    )
