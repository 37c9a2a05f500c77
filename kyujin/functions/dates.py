"""Posted-date parsing over normalised text: three layouts, bad text flagged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: YYYY-M-D, YYYY/M/D and YYYY年M月D日, month and day with one or two digits.
DATE_LAYOUTS = [
    r"^(\d{4})-(\d{1,2})-(\d{1,2})$",
    r"^(\d{4})/(\d{1,2})/(\d{1,2})$",
    r"^(\d{4})年(\d{1,2})月(\d{1,2})日$",
]


def _from_parts(t: Column, pattern: str) -> Column:
    y = F.regexp_extract(t, pattern, 1)
    m = F.lpad(F.regexp_extract(t, pattern, 2), 2, "0")
    d = F.lpad(F.regexp_extract(t, pattern, 3), 2, "0")
    return F.when(t.rlike(pattern), F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def parse_posted_date(text: Column) -> Column:
    """Struct (posted_date, bad_date) from NFKC-normalised, trimmed text.

    A valid calendar date in an accepted layout gives the date; any other non-empty
    text gives null and bad_date true; null or empty text gives null and false.
    """
    t = F.coalesce(text, F.lit(""))
    parsed = F.coalesce(*[_from_parts(t, p) for p in DATE_LAYOUTS])
    present = F.length(t) > 0
    return F.struct(parsed.alias("posted_date"), (present & parsed.isNull()).alias("bad_date"))


def local_date_of_offset_timestamp(text: Column) -> Column:
    """Local calendar date of an ISO timestamp with an offset, such as 2026-05-01T09:00:00+09:00; null for other text."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def utc_date(instant: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone is."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
