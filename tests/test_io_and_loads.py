"""Round trips of the sources and sinks, and the load laws (reruns and restarts change nothing)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from kyujin.plans import loads as load_plans
from kyujin.plans import standardize as std_plans
from kyujin.session import work_path
from kyujin.sources import raw_zone
from kyujin.sources.raw_zone import POSTINGS_SCHEMA
from kyujin.sources.tables import read_table
from kyujin.streaming import jobs


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_raw_zone_write_replaces_and_round_trips(spark, small):
    postings = read_table(spark, small, "postings").select(*POSTINGS_SCHEMA.fieldNames())
    path = work_path(spark, "zone-test")
    raw_zone.write_raw_zone(postings.limit(10), path)
    run = raw_zone.write_raw_zone(postings, path)
    back = raw_zone.read_zone_back(spark, path)
    assert bag(back) == bag(postings)
    doda = spark.read.parquet(f"{run}/source_platform=doda")
    assert doda.count() == postings.filter("source_platform = 'doda'").count()
    # The reader of mixed schemas sees the last published run too.
    assert bag(raw_zone.read_raw_zone(spark, path)[0]) == bag(postings)


def test_read_raw_zone_survives_type_drift(spark, small):
    postings = read_table(spark, small, "postings").select(*POSTINGS_SCHEMA.fieldNames())
    zone = work_path(spark, "drift-test")
    doda = postings.filter("source_platform = 'doda'").drop("source_platform")
    doda.withColumn("salary_min", F.col("salary_min").cast("double")).withColumn(
        "salary_max", F.col("salary_max").cast("double")).write.parquet(f"{zone}/source_platform=doda")
    hrmos = postings.filter("source_platform = 'hrmos'").drop("source_platform")
    hrmos.withColumn("agency", F.lit(None).cast("int")).withColumn("salary_min", F.lit(None).cast("int")).drop(
        "source_url").write.parquet(f"{zone}/hrmos")
    df, drift = raw_zone.read_raw_zone(spark, zone, ["doda", "hrmos", "geekly"])
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in POSTINGS_SCHEMA.fields]
    want = postings.filter("source_platform in ('doda', 'hrmos')").withColumn(
        "source_url", F.when(F.col("source_platform") == "doda", F.col("source_url")))
    want = want.withColumn("salary_min", F.when(F.col("source_platform") == "doda", F.col("salary_min")))
    assert bag(df) == bag(want.withColumn("agency", F.when(F.col("source_platform") == "doda", F.col("agency"))))
    assert ("hrmos", "source_url", "missing", "string") in drift
    assert ("doda", "salary_min", "double", "bigint") in drift


def test_incremental_refresh_equals_full_standardisation(spark, small):
    root = work_path(spark, "refresh-test")
    load_plans.refresh_canonical(spark, small, root, runs=3, stop_after=1)
    state = load_plans.refresh_canonical(spark, small, root, runs=3)
    full = std_plans.standardize_postings(spark, small)
    assert bag(load_plans.canonical_of_state(state)) == bag(full)
    rejected = std_plans.validate_canonical(spark, small).filter(~F.col("valid"))
    assert load_plans.rejects_of_state(state).count() == rejected.count()


def land(df, path, groups):
    for g in groups:
        df.filter(F.col("batch_id").isin(g)).coalesce(1).write.mode("append").parquet(path)


def test_skill_counts_correct_when_a_newer_copy_drops_a_skill(spark, tmp_path):
    # Two made-up copies of one advert: the newer one no longer names Python.
    schema = POSTINGS_SCHEMA
    base = {f.name: None for f in schema.fields}
    old = {**base, "posting_id": "a", "raw_title": "Python エンジニア", "requirements_raw": "", "preferred_raw": "",
           "fetched_at": dt.datetime(2026, 1, 1), "batch_id": 1}
    new = {**old, "raw_title": "Go エンジニア", "fetched_at": dt.datetime(2026, 1, 5), "batch_id": 3}
    late = {**old, "batch_id": 4}
    spark_rows = [tuple(r[f.name] for f in schema.fields) for r in (old, new, late)]
    landing = str(tmp_path / "landing")
    for r in spark_rows:
        spark.createDataFrame([r], schema).write.mode("append").parquet(landing)
    aliases = spark.createDataFrame([("Python", "python"), ("Go", "go")], "alias string, skill string")
    root = work_path(spark, "skill-correction")
    s = jobs.running_skill_counts(jobs.read_postings_stream(spark, landing), aliases, root, os.path.join(root, "ck"))
    assert bag(s) == [("go", 1)]


def test_daily_counts_keep_older_files_of_one_landing(spark, tmp_path):
    # Two made-up adverts that land together, fetched five months apart, the newer one's file first.
    base = {f.name: None for f in POSTINGS_SCHEMA.fields} | {"source_platform": "doda", "batch_id": 1}
    for posting_id, fetched in (("new", dt.datetime(2026, 6, 1, 12)), ("old", dt.datetime(2026, 1, 1, 12))):
        row = {**base, "posting_id": posting_id, "fetched_at": fetched}
        spark.createDataFrame([tuple(row[f.name] for f in POSTINGS_SCHEMA.fields)], POSTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing"))
    root = work_path(spark, "daily-one-landing")
    got = jobs.daily_platform_counts(jobs.read_postings_stream(spark, str(tmp_path / "landing")), f"{root}/t", f"{root}/c")
    assert sorted((r["rows"], r.adverts) for r in got.collect()) == [(1, 1), (1, 1)]


def test_publish_standardized_writes_all_outputs(spark, small):
    out = work_path(spark, "publish-test")
    counts = std_plans.publish_standardized(spark, small, out).first()
    canonical = spark.read.parquet(f"{out}/canonical")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct_ids = read_table(spark, small, "postings").select("posting_id").distinct().count()
    assert counts.input == distinct_ids == counts.valid + counts.rejected
    assert canonical.count() == counts.valid and quarantine.count() == counts.rejected
    assert bag(canonical.select(*std_plans.std.CANONICAL_COLUMNS)) == bag(std_plans.standardize_postings(spark, small))


def test_published_canonical_table_and_quarantine_equal_the_plain_results(spark, small):
    assert bag(std_plans.publish_canonical(spark, small)) == bag(std_plans.standardize_postings(spark, small))
    assert bag(std_plans.quarantine_rejected(spark, small)) == bag(std_plans.validate_canonical(spark, small))
