"""Current copies: one row per advert, its latest fetched copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_copies(df: DataFrame, key: str | tuple[str, ...] = "posting_id",
                  order: tuple[str, ...] = ("fetched_at", "batch_id")) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (latest fetch, then later batch).

    Rows still tied are identical copies; the remaining columns break the tie so the result
    is deterministic. Written as ``max(struct(...))`` so the aggregate is combined map-side:
    a key with many copies is reduced before the shuffle instead of landing whole in one task.
    Idempotent, and independent of input order and partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*order, *[c for c in df.columns if c not in keys and c not in order]).alias("_row")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def is_not_older(new_fetched, new_batch, old_fetched, old_batch):
    """(new_fetched, new_batch) >= (old_fetched, old_batch), compared in that order."""
    return (new_fetched > old_fetched) | ((new_fetched == old_fetched) & (new_batch >= old_batch))
