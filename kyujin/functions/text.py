"""Text normalisation expressions.

NFKC has no Spark built-in, so it is the one vectorised Python step (an Arrow-batched
``pandas_udf``). Everything after it -- wave dashes, white space, labels, company keys --
is JVM-side regex work that stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from kyujin import rules

# Unicode White_Space characters as a Java regex class (U+3000 included).
WHITE_SPACE = "[\\t\\n\\x0B\\f\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def _nfkc_value(value):
    return unicodedata.normalize("NFKC", value) if isinstance(value, str) else None


def _nfkc_batch(values: pd.Series) -> pd.Series:
    """Unicode NFKC of each value; null stays null."""
    return values.map(_nfkc_value)


# Marked non-deterministic only so that the optimizer evaluates it once per row where it is
# written: otherwise a filter on a derived column is pushed below the projection and the
# Python step runs twice. The function itself is pure.
nfkc = pandas_udf(_nfkc_batch, StringType()).asNondeterministic()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def tidy(c) -> Column:
    """The post-NFKC half of normalisation: 〜 to '~', white-space runs to one space, trimmed."""
    x = F.replace(_col(c), F.lit("〜"), F.lit("~"))
    x = F.regexp_replace(x, f"{WHITE_SPACE}+", " ")
    return F.regexp_replace(x, "^ | $", "")


def normalize_text(c) -> Column:
    """NFKC, then U+301C to '~', then each white-space run to one space, then trim.

    Null stays null, empty stays empty and letter case is kept. Idempotent.
    """
    return tidy(nfkc(_col(c)))


def _label_regex(labels) -> str:
    alternatives = "|".join(sorted(labels, key=len, reverse=True))
    return f"^(?:{alternatives}): *"


def strip_label(c, labels=None) -> Column:
    """Remove a leading '<label>:' and the spaces after it; other text is kept whole.

    Expects normalised text (NFKC turns the full-width colon into ':'). Longer labels win.
    """
    return F.regexp_replace(_col(c), _label_regex(labels or rules.ALL_FIELD_LABELS), "")


def company_key(c, forms=None) -> Column:
    """A key on which the spellings of one company's name agree.

    NFKC, remove every legal-form word (㈱ is '(株)' after NFKC), remove all white space,
    lower-case; null when nothing is left.
    """
    return company_key_of_nfkc(nfkc(_col(c)), forms)


def company_key_of_nfkc(x: Column, forms=None) -> Column:
    """``company_key`` for text that is already NFKC-normalised."""
    for form in forms or rules.COMPANY_FORMS:
        x = F.replace(x, F.lit(form), F.lit(""))
    x = F.lower(F.regexp_replace(x, f"{WHITE_SPACE}+", ""))
    return F.nullif(x, F.lit(""))


def fold(c) -> Column:
    """NFKC then lower case: the form in which titles, aliases and skills are compared."""
    return F.lower(nfkc(_col(c)))


def contains_any(c, words) -> Column:
    """True when the text contains any of the words; null text contains nothing."""
    text = F.coalesce(_col(c), F.lit(""))
    hit = F.lit(False)
    for w in words:
        hit = hit | F.contains(text, F.lit(w))
    return hit


def char_bigrams(c) -> Column:
    """Distinct character bigrams of a string (an empty array for strings under two characters)."""
    s = _col(c)
    n = F.length(s)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(s, i, 2)))
    )


# Decoration around a job name: 【...】, ◆...◆ and bracketed notes (full-width brackets
# become ASCII under NFKC).
TITLE_DECORATION = r"【[^】]*】|◆[^◆]*◆|\([^)]*\)|\[[^\]]*\]"


def title_core(folded_title) -> Column:
    """The job name without decoration, white space removed (expects NFKC, lower-case text)."""
    x = F.regexp_replace(_col(folded_title), TITLE_DECORATION, "")
    return F.nullif(F.regexp_replace(x, f"{WHITE_SPACE}+", ""), F.lit(""))
