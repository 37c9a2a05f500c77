"""Reproducible per-row random draws hashed from a seed, a tag and the row key.

``rand()`` depends on partitioning; these draws depend only on (seed, tag, key), so a
generated data set is the same at any parallelism and can be recomputed after a lost task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def uniform(seed, tag: str, *keys) -> Column:
    """u in [0, 1): the first 32 bits of md5('seed|tag|key...') over 2^32."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(TWO_32)


def randint(seed, tag: str, lo: int, hi: int, *keys) -> Column:
    """Uniform integer in [lo, hi], inclusive."""
    return (F.lit(lo) + F.floor(uniform(seed, tag, *keys) * (hi - lo + 1))).cast("int")


def choice(seed, tag: str, values: list, *keys) -> Column:
    """Uniform pick from a literal list."""
    idx = F.floor(uniform(seed, tag, *keys) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted_choice(seed, tag: str, weighted: list, *keys) -> Column:
    """Pick from [(value, weight), ...] by cumulative weights."""
    total = float(sum(w for _, w in weighted))
    u = uniform(seed, tag, *keys) * total
    expr = None
    acc = 0.0
    for value, weight in weighted[:-1]:
        acc += weight
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    last = F.lit(weighted[-1][0])
    return last if expr is None else expr.otherwise(last)
