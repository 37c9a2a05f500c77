"""Credentials in texts, told apart by who owns them across the whole corpus.

A value that turns up with many owners is an example copied from documentation; one that
stays with a few owners looks like a live credential. Candidate values are hashed, the hashes
are counted by distinct owners and repositories, and each find is marked by that count.

Everything is a DataFrame expression, so texts are scanned inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kyujin.llm.links import saved

#: (kind, pattern of a find, pattern whose group 1 is the find's value, least length of that value).
#: The first three are always reported. Issued tokens carry their issuer's prefix.
KINDS = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
     r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA[A-Z0-9]{12,}", r"^(.*)$", 16),
    ("hex", r"[0-9a-f]{32,}", r"^(.*)$", 32),
    ("issued", r"(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|glpat-[A-Za-z0-9_-]{20,})",
     r"^(.*)$", 20),
]
BASE = 3
_SPAN = "struct<start:int,kind:int,end:int,value_start:int,hash:string>"
#: Long texts are cut into parts of so many code points (two to the power of ten) to be read from the middle.
_PART = 1 << 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is needed."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of all numbers up to each one; 0 must change nothing.

    A fold copies its list at every step, so runs of 256 numbers are joined by themselves first.
    """
    def run(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("each"))
        return F.aggregate(part, start, lambda seen, x: F.struct(
            join(seen["all"], x).alias("all"), F.concat(seen["each"], F.array(join(seen["all"], x))).alias("each")))

    def runs(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(whole), 8)), lambda k: run(F.slice(whole, k * 256 + 1, 256)))

    def carried(parts: Column) -> Column:
        return _let(run(parts["all"])["each"], lambda before: F.flatten(F.transform(parts, lambda part, k: _let(
            F.coalesce(F.get(before, k - 1), F.lit(0)), lambda b: F.transform(part["each"], lambda x: join(b, x))))))

    return _let(numbers, lambda whole: _let(runs(whole), carried))


def _finds(text: Column, kind: int) -> Column:
    """All finds of one kind, leftmost first: places in code points, end exclusive, and the value's hash.

    The pieces between the finds give the places: each find ends where the pieces and finds up
    to it end. The last piece has no find after it.
    """
    _, pattern, value, least = KINDS[kind]

    def span(find: Column, end: Column) -> Column:
        secret = F.regexp_extract(find, value, 1)
        return F.struct((end - F.length(find)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        (end - F.length(secret)).alias("value_start"), F.sha2(secret, 256).alias("hash"))

    def spans(found: Column) -> Column:
        lengths = F.zip_with(F.split(text, pattern, -1), found, lambda p, f: F.length(p) + F.coalesce(F.length(f), F.lit(0)))
        ends = F.slice(_running(lengths, lambda a, b: a + b), F.lit(1), F.size(found))
        return F.filter(F.zip_with(found, ends, span), lambda s: s["end"] - s["value_start"] >= least)

    return F.when(text.rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def spans_of(text: Column) -> Column:
    """Finds of all kinds in a whole text (null: none), by start and then kind."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_finds(whole, k) for k in range(len(KINDS))]))


def ownership(found: DataFrame) -> DataFrame:
    """(hash, owners, repositories) of each value in rows (owner, repository, spans).

    Repeats within an owner's repository are merged before the counts, so a value that fills
    a third of the corpus is a few rows when its counts meet.
    """
    each = found.select("owner", "repository", F.explode(F.array_distinct("spans.hash")).alias("hash"))
    by_repository = each.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = by_repository.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def _live(rows: DataFrame, copied_at: int) -> DataFrame:
    """(row_id, live): the finds of each row whose value has fewer than ``copied_at`` owners, by place."""
    hashes = ownership(rows).filter(F.col("owners") < copied_at).select("hash")
    each = rows.select("row_id", F.explode("spans").alias("find")).withColumn("hash", F.col("find.hash"))
    return each.join(hashes, "hash", "left_semi").groupBy("row_id").agg(F.array_sort(F.collect_list("find")).alias("live"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id", text_col: str = "text",
                 copied_at: int = 5) -> DataFrame:
    """Per row: finds by kind, a digest of the three base kinds' places, all places, and how many look live.

    Base finds are always in ``spans``; an issued token is added only while it looks live.
    Null and empty texts have no finds; repeated rows each get their own result.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), spans_of(F.col(text_col)).alias("spans"),
                       F.coalesce(owner, F.lit("")).alias("owner"), F.coalesce(repository, F.lit("")).alias("repository"))
    rows = saved(slim.withColumn("row_id", F.monotonically_increasing_id()))
    live = F.coalesce("live", F.array().cast(f"array<{_SPAN}>"))
    base = F.filter("spans", lambda s: s["kind"] < BASE)
    spans = F.array_sort(F.concat(base, F.filter(live, lambda s: s["kind"] >= BASE)))
    names = F.array(*[F.lit(k[0]) for k in KINDS])

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind][0]}")

    return rows.join(_live(rows, copied_at), "row_id", "left").select(
        "doc_id", *[of_kind(k) for k in range(BASE)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"), F.size(live).cast("bigint").alias("n_live"))


def mask_secrets(docs: DataFrame, owner: Column, repository: Column, text_col: str = "text", copied_at: int = 5,
                 mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with the value of every find that looks live replaced by ``mask``.

    Each text is scanned once. Only rows with finds take part in the counts and the join.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scanned = saved(docs.select(row.alias("row"), spans_of(F.col(f"`{text_col}`")).alias("spans"), F.coalesce(owner, F.lit("")).alias("owner"),
                                F.coalesce(repository, F.lit("")).alias("repository"), F.monotonically_increasing_id().alias("row_id")))
    rows, whole = scanned.filter(F.size("spans") > 0), F.col("row")[text_col]

    def between(parts: Column, start: Column, end: Column) -> Column:
        first = F.shiftright(start, 10)
        near = F.slice(parts, first + 1, F.shiftright(end, 10) - first + 1)
        return F.substring(F.array_join(near, ""), start - first * _PART + 1, end - start)

    def masked(values: Column) -> Column:
        # A find may lie inside another: it begins before all earlier ones have ended, and is not written again.
        ends = F.concat(F.array(F.lit(0)), _running(values["end"], F.greatest))
        gaps = F.zip_with(F.concat(values["value_start"], F.array(F.length(whole))), ends, lambda to, at: F.struct(at.alias("at"), to.alias("to")))
        return _let(F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0)), lambda parts: F.array_join(
            F.transform(F.filter(gaps, lambda g: g["to"] >= g["at"]), lambda g: between(parts, g["at"], g["to"])), mask))

    text = _let(F.array_sort(F.transform("live", lambda s: F.struct(s["value_start"], s["end"]))), masked)
    changed = rows.join(_live(rows, copied_at), "row_id", "left").select(
        F.when(F.col("live").isNull(), F.col("row")).otherwise(F.col("row").withField(f"`{text_col}`", text)).alias("row"))
    return scanned.filter(F.size("spans") == 0).select("row.*").unionByName(changed.select("row.*"))
