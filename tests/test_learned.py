"""Learned families and pay: held-out accuracy on landed adverts, and group means on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from kyujin.plans import resolution
from kyujin.session import work_path


ADVERT = "posting_id string, tier string, canonical_title string, company_key string, location string, salary_min int"


def test_the_pair_model_beats_a_plain_rule_on_companies_never_seen(spark, medium):
    out = work_path(spark, "test-pairs")
    resolution.learned_match_model(spark, medium, out)
    f1 = {r.rule: r.f1 for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert f1["model"] >= f1["baseline"] > 0
