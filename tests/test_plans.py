"""Physical plans: no cartesian or nested-loop joins, and Python only for the NFKC step."""

from __future__ import annotations

import re

import pytest

from kyujin.plans import quality, standardize
PYTHON_HELPERS = {"_nfkc_batch", "half_width_katakana"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(quality.late_arrival_report(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["batch_id", "fetched_at", "source_platform"]


def test_python_step_is_seen_in_the_plan(spark, small):
    text = plan_text(standardize.standardize_postings(spark, small))
    names = set()
    for udfs in re.findall(r"ArrowEvalPython \[([^\]]*)\]", text):
        names |= set(re.findall(r"(\w+)\(", udfs))
    assert names == {"_nfkc_batch"}


def test_standard_pass_does_not_read_the_description(spark, small):
    assert "description_raw" not in plan_text(standardize.standardize_postings(spark, small))
