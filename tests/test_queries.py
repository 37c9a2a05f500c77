"""Each job with a SQL statement of its result agrees with it, on clean and on odd tables."""

from __future__ import annotations

import pytest

from kyujin.plans import  quality
from tests.compare import check_against_sql


def test_audit_matches_sql_on_checked_columns(spark, small):
    df = quality.audit_answer_key_coverage(spark, small)
    check_against_sql(df, small, quality.AUDIT_COVERAGE_SQL, ["check", "observed", "threshold", "passed"])
