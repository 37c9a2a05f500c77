"""Dictionary lookups by substring: title taxonomy and skill aliases.

Both dictionaries are small configuration tables. When a dictionary's size is within
``INLINE_LIMIT`` rows (checked with a bounded count), it is compiled into a literal
expression: one ``contains`` (and, for skills, one boundary regex) per alias, evaluated
inside whole-stage code generation with no join and no shuffle. Beyond the limit, an exact
equi-join on the alias's first character replaces it: each text is exploded into its
distinct characters, joined to the aliases starting with that character, and verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kyujin.functions.text import fold
from kyujin.sources.tables import bounded_count

INLINE_LIMIT = 2000
ALNUM = "a-z0-9"


def java_quote(s: str) -> str:
    """Quote a literal for a Java regex (\\Q...\\E), safe for text containing \\E."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def boundary_pattern(alias: str) -> str:
    """Alias with no ASCII letter or digit directly before or after it (text is lower-cased)."""
    return f"(?<![{ALNUM}]){java_quote(alias)}(?![{ALNUM}])"


def _first_chars(text: Column) -> Column:
    return F.array_distinct(F.split(text, ""))


# ---------------------------------------------------------------- title taxonomy

def folded_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Aliases in comparison form (NFKC, lower case) with their lengths; empty aliases dropped."""
    t = taxonomy.select(fold("alias").alias("alias_n"), "canonical_title", "job_family_group")
    return t.withColumn("alias_len", F.length("alias_n")).filter(F.col("alias_len") > 0)


def map_titles(df: DataFrame, title_col: str, taxonomy: DataFrame, prefix: str = "",
               inline_limit: int = INLINE_LIMIT) -> DataFrame:
    """Add canonical_title and job_family_group by the longest alias contained in the title.

    ``title_col`` must already be in comparison form (see ``fold``). Ties between equally long
    aliases go to the smallest canonical_title. Titles matching nothing get nulls and are kept.
    """
    tax = folded_taxonomy(taxonomy)
    out_canon, out_family = f"{prefix}canonical_title", f"{prefix}job_family_group"
    if bounded_count(tax, inline_limit) <= inline_limit:
        rows = tax.collect()
        title = F.col(title_col)
        candidates = [
            F.when(F.contains(title, F.lit(r.alias_n)),
                   F.struct(F.lit(-r.alias_len).alias("k"), F.lit(r.canonical_title).alias("c"),
                            F.lit(r.job_family_group).alias("f")))
            for r in rows
        ]
        if not candidates:
            return df.withColumn(out_canon, F.lit(None).cast("string")).withColumn(
                out_family, F.lit(None).cast("string"))
        best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
        return df.withColumn("_best", best).withColumn(out_canon, F.col("_best.c")).withColumn(
            out_family, F.col("_best.f")).drop("_best")
    # Exact join path for large dictionaries, run over distinct titles only.
    titles = df.select(F.col(title_col).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    chars = titles.select("_t", F.explode(_first_chars(F.col("_t"))).alias("_ch"))
    keyed = tax.withColumn("_ch", F.substring("alias_n", 1, 1))
    best = (
        chars.join(keyed, "_ch")
        .filter(F.contains(F.col("_t"), F.col("alias_n")))
        .groupBy("_t")
        .agg(F.min(F.struct(-F.col("alias_len"), F.col("canonical_title"), F.col("job_family_group"))).alias("_b"))
        .select("_t", F.col("_b.canonical_title").alias(out_canon), F.col("_b.job_family_group").alias(out_family))
    )
    return df.join(best, df[title_col] == best["_t"], "left").drop("_t")


# ---------------------------------------------------------------- skill aliases

def folded_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.select(fold("alias").alias("alias_n"), "skill").filter(F.length("alias_n") > 0)


def skills_in_text(df: DataFrame, text_col: str, aliases: DataFrame, out: str = "skills",
                   key: str = "posting_id", inline_limit: int = INLINE_LIMIT) -> DataFrame:
    """Add the sorted distinct canonical skills whose aliases occur in the text at word boundaries.

    ``text_col`` must be in comparison form (NFKC, lower case). A boundary is any character
    that is not an ASCII letter or digit, so 'go' is not found in 'google'.
    """
    al = folded_aliases(aliases)
    text = F.col(text_col)
    if bounded_count(al, inline_limit) <= inline_limit:
        rows = al.collect()
        hits = [
            F.when(F.contains(text, F.lit(r.alias_n)) & text.rlike(boundary_pattern(r.alias_n)), F.lit(r.skill))
            for r in rows
        ]
        arr = F.array(*hits) if hits else F.array().cast("array<string>")
        return df.withColumn(out, F.array_sort(F.array_distinct(F.array_compact(arr))))
    # Exact join path: one candidate per (row, alias starting with a character of the text).
    keyed = al.withColumn("_ch", F.substring("alias_n", 1, 1)).withColumn(
        "_pat", F.concat(F.lit(f"(?<![{ALNUM}])\\Q"), F.replace("alias_n", F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                         F.lit(f"\\E(?![{ALNUM}])")))
    chars = df.select(key, text.alias("_t")).select(key, "_t", F.explode(_first_chars(F.col("_t"))).alias("_ch"))
    found = (
        chars.join(keyed, "_ch")
        .filter(F.contains(F.col("_t"), F.col("alias_n")) & F.expr("_t rlike _pat"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("skill")).alias(out))
    )
    return df.join(found, key, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast("array<string>")))
