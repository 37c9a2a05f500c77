"""Adverts over time: versions, freshness, salary spread, reposts, and the merge with site feeds.

All adverts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kyujin.operators import history, resolve
from kyujin.plans import history as plans
from kyujin.plans import resolution
from kyujin.plans.loads import refresh_canonical, rejects_of_state
from kyujin.session import work_path
from tests.compare import check_against_sql


def day(d: int, hour: int = 1, month: int = 3) -> dt.datetime:
    return dt.datetime(2026, month, d, hour, tzinfo=dt.timezone.utc)


def test_versions_match_sql(spark, small):
    check_against_sql(plans.track_advert_changes(spark, small), small, plans.ADVERT_VERSIONS_SQL)


def test_a_return_to_earlier_content_is_a_new_version(spark):
    rows = [("a", day(3), 1, "x", None), ("a", day(1), 9, "x", None), ("a", day(2), 1, "old", 5), ("a", day(2), 2, "y", None),
            ("a", day(4), 1, "x", None), ("b", day(1), 1, None, None)]
    df = spark.createDataFrame(rows, "posting_id string, fetched_at timestamp, batch_id bigint, raw_title string, salary_min bigint")
    got = [(r.posting_id, r.version, r.valid_to is None, r.changed, r.raw_title)
           for r in history.advert_versions(df).orderBy("posting_id", "version").collect()]
    assert got == [("a", 1, False, [], "x"), ("a", 2, False, ["raw_title"], "y"), ("a", 3, True, ["raw_title"], "x"), ("b", 1, True, [], None)]


def test_freshness_counts_from_the_first_fetch(spark):
    rows = [("a", day(5), 1, "doda", "2026-03-01"), ("a", day(9), 1, "doda", "2026-03-02"), ("b", day(2), 1, "doda", "2026/3/4"),
            ("c", day(2), 1, "doda", None), ("d", day(2), 1, "hrmos", "soon")]
    df = spark.createDataFrame(rows, "posting_id string, fetched_at timestamp, batch_id bigint, source_platform string, posted_at string")
    got = {tuple(r) for r in history.site_freshness(df).collect()}
    assert got == {("doda", 3, 2, 0.5, -2, 3), ("hrmos", 1, 0, None, None, None)}


def test_salary_spread_names_sites_that_understate(spark):
    rows = [("a", "a", "doda", 500), ("b", "a", "hrmos", 494), ("c", "a", "geekly", 493), ("d", "a", "geekly", 600), ("e", "a", "openwork", None),
            ("f", "f", "doda", 400), ("g", "f", "doda", 500)]
    df = spark.createDataFrame(rows, "posting_id string, position_id string, source_platform string, salary_min int")
    assert [tuple(r) for r in history.salary_spread(df).collect()] == [
        ("a", ["a", "b", "c", "d", "e"], ["doda", "geekly", "hrmos"], 493, 500, 7, ["geekly"])]


def test_the_first_fetched_advert_is_new_and_others_are_reposts(spark):
    rows = [("a", "a", "co", day(2)), ("b", "a", "co", day(1)), ("c", "a", "co", day(1, month=4)), ("d", "d", None, day(1))]
    df = spark.createDataFrame(rows, "posting_id string, position_id string, company_key string, first_fetch timestamp")
    got = {tuple(r) for r in history.posting_velocity(df).collect()}
    assert got == {("co", dt.date(2026, 3, 1), 2, 1, 1), ("co", dt.date(2026, 4, 1), 1, 0, 1), (None, dt.date(2026, 3, 1), 1, 1, 0)}


def test_reposts_are_told_without_joining_adverts_to_themselves(spark):
    df = spark.createDataFrame([("a", "a", "co", day(2))], "posting_id string, position_id string, company_key string, first_fetch timestamp")
    assert "Join" not in history.posting_velocity(df)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, module, operator", [
    (plans.position_salary_spread, history, "salary_spread"), (resolution.find_reworded_items, resolution, "find_reworded"),
    (resolution.compare_sources, resolve, "compare_sources")])
def test_adverts_without_another_of_their_position_are_not_moved_to_be_compared(spark, small, monkeypatch, job, module, operator):
    monkeypatch.setattr(module, operator, lambda adverts: adverts)
    sizes = job(spark, small).groupBy("position_id").count()
    assert sizes.agg(F.min("count")).first()[0] == 2


def test_merge_takes_whole_rows_by_time(spark):
    schema = "posting_id string, observed_at timestamp, tier string, salary_min int"
    adverts = spark.createDataFrame([("a", day(1), "mid", None), ("b", day(1), "mid", 1), ("c", day(3), None, 2)], schema)
    feeds = spark.createDataFrame([("a", day(1), "lead", 5), ("b", day(2), None, 6), ("d", day(1), "lead", 7)], schema)
    got = {tuple(r) for r in history.latest_records(adverts, feeds).collect()}
    assert got == {("a", "advert", "mid", None), ("b", "feed", None, 6), ("c", "advert", None, 2), ("d", "feed", "lead", 7)}


def test_merged_table_and_quarantine_are_written(spark, small):
    out = work_path(spark, "test-merge")
    merged = plans.merge_feeds_into_canonical(spark, small, out)
    assert merged.count() == merged.select("posting_id").distinct().count() > 0
    assert {r[0] for r in merged.select("record_source").distinct().collect()} == {"advert", "feed"}
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.filter(F.size("reasons") == 0).isEmpty() and not rejected.isEmpty()
