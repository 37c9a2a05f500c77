"""Holding back landing batches whose quality departs from their site's history.

A site that silently changes its format shows by fields that suddenly can't be read. Each batch is
compared with the site's earlier batches that were let through, so later ones change no verdict.
"""

from __future__ import annotations

from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAULTS = ["blank_salary", "no_date", "no_family", "no_tier"]
BATCH = ["source_platform", "batch_id"]
LEAST_HISTORY = 100  # rows of earlier batches without which nothing is held
DEVIATIONS = 5  # standard errors that a share may be off
SENT_BATCHES = 100_000  # held batches, a short row each, that may be sent to every executor

VERDICT = ("source_platform string, batch_id bigint, rows bigint, history_rows bigint, " + ", ".join(f"{f} double" for f in FAULTS)
           + ", reasons array<string>, held boolean")


def judge_site(batches: pd.DataFrame) -> pd.DataFrame:
    """VERDICT of each batch of one site, from a row with its number of rows and of each fault."""
    history, seen, out = 0, dict.fromkeys(FAULTS, 0), []
    for b in batches.sort_values("batch_id").to_dict("records"):
        shares, reasons = {f: b[f] / b["rows"] for f in FAULTS}, []
        for f in FAULTS:
            usual = (seen[f] + 1) / (history + 2)
            if history >= LEAST_HISTORY and abs(shares[f] - usual) > DEVIATIONS * sqrt(usual * (1 - usual) / b["rows"]):
                reasons.append(f)
        out.append({**b, "history_rows": history, **shares, "reasons": sorted(reasons), "held": bool(reasons)})
        if not reasons:
            history += b["rows"]
            seen = {f: seen[f] + b[f] for f in FAULTS}
    return pd.DataFrame(out, columns=[c.split()[0] for c in VERDICT.split(", ")])


def judge_batches(rows: DataFrame) -> DataFrame:
    """VERDICT of every landing batch; ``rows`` have BATCH and a flag for each of FAULTS."""
    batches = rows.groupBy(*BATCH).agg(F.count("*").alias("rows"), *[F.count_if(f).alias(f) for f in FAULTS])
    return batches.groupBy("source_platform").applyInPandas(judge_site, VERDICT)  # a small row for each batch of a site


def with_reasons(landed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Landed rows with the ``reasons`` why their batch is held, null where it was let through.

    The held batches are sent to the rows, which are many times as large and stay where they are.
    """
    held = verdicts.filter("held").select(*[F.col(c).alias(f"_{c}") for c in BATCH], "reasons")
    same = F.lit(True)
    for c in BATCH:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return landed.join(F.broadcast(held) if held.count() <= SENT_BATCHES else held, same, "left").drop(*[f"_{c}" for c in BATCH])
