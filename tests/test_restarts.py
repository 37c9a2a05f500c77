"""Loads and streams that stop and start again, sites nobody listed, and positions that must stay apart.

All adverts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kyujin.functions.dates import utc_date
from kyujin.operators.resolve import firm_positions
from kyujin.session import work_path
from kyujin.sources.raw_zone import POSTINGS_SCHEMA, read_raw_zone
from kyujin.streaming import jobs


def adverts(spark, ids, site="doda", hour=1, **more):
    at = dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)
    rows = [{"posting_id": i, "source_platform": site, "fetched_at": at, "batch_id": 1, **more} for i in ids]
    return spark.createDataFrame([tuple(r.get(c) for c in POSTINGS_SCHEMA.fieldNames()) for r in rows], POSTINGS_SCHEMA)


def test_a_new_checkpoint_on_an_old_table_loses_nothing(spark):
    base = work_path(spark, "test-stream")
    for k, ids in enumerate((["a", "b"], ["c", "d"])):
        adverts(spark, ids).write.parquet(f"{base}/landing{k}")
        table = jobs.ingest_latest_copies(jobs.read_postings_stream(spark, f"{base}/landing{k}"), f"{base}/table", f"{base}/checkpoint{k}")
    assert {r.posting_id for r in table.collect()} == {"a", "b", "c", "d"}


def test_skill_changes_send_no_side_through_the_driver(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "posting_id string, fetched_at timestamp, batch_id bigint, skills array<string>"
    stored = spark.createDataFrame([("a", at, 1, ["go", "sql"]), ("b", at, 3, ["go"])], schema)
    incoming = spark.createDataFrame([("a", at, 2, ["sql", "rust"]), ("b", at, 2, ["sql"]), ("c", at, 2, ["go"])], schema)
    changes = jobs.skill_changes(incoming, stored)
    assert {r.skill: r.change for r in changes.collect()} == {"go": 0, "sql": 0, "rust": 1}
    assert "BroadcastExchange" not in changes._jdf.queryExecution().executedPlan().toString()


def test_running_counts_with_many_aliases(spark):
    base = work_path(spark, "test-stream")
    adverts(spark, ["a", "b"], raw_title="skill7 engineer").write.parquet(f"{base}/landing")
    aliases = spark.createDataFrame([(f"skill{i}", f"skill{i}") for i in range(2001)], "alias string, skill string")
    table = jobs.running_skill_counts(jobs.read_postings_stream(spark, f"{base}/landing"), aliases, f"{base}/table", f"{base}/checkpoint")
    assert {r.skill: r.postings for r in table.collect()} == {"skill7": 2}


def test_every_site_folder_is_read(spark):
    zone = work_path(spark, "test-zone")
    adverts(spark, ["a", "b"], "doda", salary_min=5).drop("source_platform").write.parquet(f"{zone}/source_platform=doda")
    new = adverts(spark, ["c"], "brand_new", salary_min=5).drop("source_platform")
    new.write.parquet(f"{zone}/source_platform=brand_new")
    new.withColumn("posting_id", F.lit("d")).withColumn("salary_type", F.lit(3)).write.mode("append").parquet(f"{zone}/source_platform=brand_new")
    rows, _ = read_raw_zone(spark, zone)
    assert {(r.posting_id, r.source_platform, r.salary_min) for r in rows.collect()} == {
        ("a", "doda", 5), ("b", "doda", 5), ("c", "brand_new", 5), ("d", "brand_new", 5)}


def test_files_of_one_schema_share_a_scan_and_all_drift_is_reported(spark):
    zone = work_path(spark, "test-zone")
    for k in range(6):
        rows = adverts(spark, [f"a{k}"], "doda", salary_min=5, source_url="u").drop("source_platform").coalesce(1)
        rows = rows.drop("source_url") if k == 5 else rows.withColumn("salary_min", F.col("salary_min").cast("double")) if k == 4 else rows
        rows.write.mode("append").parquet(f"{zone}/source_platform={'doda' if k % 2 else 'geekly'}")
    rows, drift = read_raw_zone(spark, zone)
    assert drift == [("doda", "source_url", "missing", "string"), ("geekly", "salary_min", "double", "bigint")]
    assert {(r.posting_id, r.source_platform, r.salary_min, r.source_url) for r in rows.collect()} == {
        (f"a{k}", "doda" if k % 2 else "geekly", 5, None if k == 5 else "u") for k in range(6)}
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 3


def test_a_fraction_of_a_salary_is_never_lost_silently(spark):
    zone = work_path(spark, "test-zone")
    adverts(spark, ["a"]).drop("source_platform").withColumn("salary_min", F.lit(600.5)).write.parquet(f"{zone}/doda")
    with pytest.raises(Exception, match="salary_min holds a fraction: 600.5"):
        read_raw_zone(spark, zone)[0].collect()


def test_utc_day_in_any_session(spark):
    rows = adverts(spark, ["a"], hour=20)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert rows.select(utc_date(F.col("fetched_at"))).head()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


ADVERT_TRAITS = "posting_id string, company_key string, title string, tier string, location string, salary_min int"


def test_an_incomplete_advert_joins_no_two_positions(spark):
    rows = [("a1", "co", "SRE", "mid", "Tokyo", 500), ("a2", "co", "SRE", "mid", "Tokyo", 504), ("b1", "co", "SRE", "mid", "Tokyo", 700),
            ("x", "co", "SRE", "mid", "Tokyo", None), ("y", "co", "SRE", None, "Tokyo", 702), ("z", "co", "SRE", "lead", "Tokyo", None),
            ("r", "co", None, None, None, None), ("n", None, None, None, None, None)]
    df = spark.createDataFrame(rows, ADVERT_TRAITS).withColumns({
        "salary_max": F.lit(None).cast("int"), "title_core": F.col("title")})
    links = spark.createDataFrame([("a2", "r")], "origin_id string, repost_id string")
    got = {r.posting_id: r.position_id for r in firm_positions(df, links).collect()}
    assert got == {"a1": "a1", "a2": "a1", "r": "a1", "b1": "b1", "y": "b1", "x": "x", "z": "z", "n": "n"}


def test_positions_that_start_alike_differ_by_span(spark):
    rows = [("a1", "co", "SRE", "mid", "Tokyo", 500, 600), ("a2", "co", "SRE", "mid", "Tokyo", 520, 620), ("b1", "co", "SRE", "mid", "Tokyo", 500, 700),
            ("m", "co", "SRE", "mid", "Tokyo", 504, None), ("c1", "co", "SRE", "mid", "Osaka", 800, 900), ("c2", "co", "SRE", "mid", "Osaka", 804, None),
            ("c3", "co", "SRE", "mid", "Osaka", None, None), ("c4", "co", None, "mid", "Osaka", 804, None), ("o", "other", "SRE", "mid", "Osaka", 800, 900)]
    df = spark.createDataFrame(rows, f"{ADVERT_TRAITS}, salary_max int").withColumn("title_core", F.lit("sre"))
    links = spark.createDataFrame([("a1", "o")], "origin_id string, repost_id string")  # of another company, so not followed
    got = {r.posting_id: (r.position_id, r.size) for r in firm_positions(df, links).collect()}
    assert got == {"a1": ("a1", 2), "a2": ("a1", 2), "b1": ("b1", 1), "m": ("m", 1), "o": ("o", 1), **{c: ("c1", 4) for c in ("c1", "c2", "c3", "c4")}}
