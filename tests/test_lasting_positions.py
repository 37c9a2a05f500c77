"""Positions placed run by run: names that stay, ids that retire, runs that stop.

All adverts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kyujin.operators import resolve
from kyujin.plans import resolution
from kyujin.session import work_path

COPY = ("posting_id string, company_key string, title string, title_core string, tier string, location string, salary_min int, salary_max int, "
        "source_platform string, source_posting_id string, fetched_at timestamp, batch_id bigint")


def copy(name, batch, pay=500, company="co", title="SRE", tier="mid"):
    return (name, company, title, "sre", tier, "Tokyo", pay, None if pay is None else pay + 100, "doda", name, dt.datetime(2026, 3, 1) + dt.timedelta(days=batch), batch)


def test_runs_group_as_one_pass_does(spark, small):
    root = work_path(spark, "test-positions")
    resolution.refresh_positions(spark, small, root, 2, stop_after=1)
    got = resolution.refresh_positions(spark, small, root, 2)
    smallest = got.groupBy("position_id").agg(F.min("posting_id").alias("smallest"))
    whole = resolution.assign_position_ids(spark, small).select("posting_id", F.col("position_id").alias("smallest"))
    assert got.join(smallest, "position_id").select("posting_id", "smallest").exceptAll(whole).isEmpty() and got.count() == whole.count()
    first = spark.read.parquet(f"{small}/postings.parquet").groupBy("posting_id").agg(F.min("batch_id").alias("first"))
    oldest = got.groupBy("position_id").agg(F.min(F.struct("first_batch_id", "posting_id")).alias("o"))
    assert oldest.filter("o.posting_id != position_id").isEmpty() and got.join(first, "posting_id").filter("first != first_batch_id").isEmpty()
    scores = resolve.evaluate_clusters(got, spark.read.parquet(f"{small}/answer_key.parquet")).head()
    assert scores.precision >= 0.85 and scores.recall >= 0.75


def test_adverts_and_their_positions_meet_without_the_driver(spark):
    from kyujin.plans.resolution import POSITION_INPUT, position_rows

    types = {"salary_min": "int", "salary_max": "int", "skills": "array<string>", "preferred": "array<string>", "posted_date": "date", "fetched_at": "timestamp"}
    adverts = spark.createDataFrame([tuple(i if c == "posting_id" else None for c in POSITION_INPUT) for i in "abc"],
                                    ", ".join(f"{c} {types.get(c, 'string')}" for c in POSITION_INPUT))
    rows = position_rows(adverts, spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "posting_id string, position_id string"))
    assert {(r.posting_id, r.position_id) for r in rows.collect()} == {("a", "a"), ("b", "a"), ("c", "c")}
    assert "BroadcastExchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_only_adverts_that_embed_an_origin_are_looked_up_as_reposts(spark):
    """Made-up adverts: a repost that lacks what its origin knows, and two that know the same but lack their tier."""
    from kyujin.operators.resolve import firm_positions

    schema = ("posting_id string, company_key string, location string, title string, title_core string, tier string, "
              "salary_min int, salary_max int, embeds boolean")
    adverts = spark.createDataFrame([("a", "x", "tokyo", "dev", None, "mid", 600, 700, False), ("b", "x", None, None, "dev", None, None, None, True),
                                     ("c", "x", "tokyo", "ops", None, None, 600, 700, False), ("d", "x", "tokyo", "ops", None, None, 600, 700, False),
                                     ("e", "x", "tokyo", "dev", None, None, 600, 700, False)], schema)
    links = spark.createDataFrame([("a", "b", "x"), ("a", "e", "x")], "origin_id string, repost_id string, origin_company string")
    want = {"a": ("a", 3), "b": ("a", 3), "c": ("c", 2), "d": ("c", 2), "e": ("a", 3)}
    assert {r.posting_id: (r.position_id, r.size) for r in firm_positions(adverts, links).collect()} == want
    joined = {r.posting_id: (r.position_id, r.size) for r in firm_positions(adverts.drop("embeds"), links.limit(2)).collect()}
    assert joined == want
