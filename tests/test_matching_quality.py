"""Reworded items, label-free weights, certainty of scores, shared companies and skill premiums against plain versions.

All adverts, roles and names here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kyujin.operators import certainty, gate, items, marts
from kyujin.operators.resolve import BLOCK


def test_as_many_items_pair_as_possible():
    draw = random.Random(4)
    for _ in range(300):
        n, m = draw.randint(0, 5), draw.randint(0, 5)
        fits = [[j for j in range(m) if draw.random() < 0.4] for _ in range(n)]
        most = max((sum(j in fits[i] for i, j in enumerate(p[:n]) if j is not None) for p in permutations([*range(m), *[None] * n], n)), default=0)
        assert items.most_pairs(fits) == most


def test_rewordings_are_no_omissions(spark):
    k8s, none = ["kubernetes"], []
    rows = [("b", "p", [("kubernetes運用経験", k8s), ("英語の技術文書を読む力", none), ("sqlの経験", ["sql"])]), ("a", "p", [("k8sの運用経験", k8s), ("英語の技術文書を読める力", none)]),
            ("c", "p", [("sqlの経験", ["sql"]), ("顧客との調整", none)]), ("d", "p", []), ("alone", "q", [("x", none)])]
    df = spark.createDataFrame(rows, "posting_id string, position_id string, items array<struct<item string, skills array<string>>>")
    got = {tuple(r) for r in items.find_reworded(df).collect()}
    assert got == {("a", "b", 0, 2, 1, 0), ("c", "b", 1, 0, 2, 1), ("d", "b", 0, 0, 3, 0)}


def test_pairs_are_counted_at_the_company_of_the_smaller_id(spark):
    draw = random.Random(8)
    rows = [(f"{k:03}", draw.choice(["co", "co2", None]), draw.choice("ab"), draw.choice("xyz")) for k in range(60)]
    want = {c: Counter() for c in ("co", "co2", None)}
    for x, y in combinations(rows, 2):
        want[x[1]].update(real=x[3] == y[3], guess=x[2] == y[2], guess_true=x[2:] == y[2:])
    got = certainty.company_pairs(spark.createDataFrame(rows, "posting_id string, company_key string, guess string, role string"), ["guess"], "role")
    assert {r.company_key: Counter(real=r.real, guess=r.guess, guess_true=r.guess_true) for r in got.collect()} == want


def test_pairs_by_a_column_and_by_it_and_another_are_counted_in_one_move(spark):
    df = spark.createDataFrame([("a", "co", "x", "y", "r")], "posting_id string, company_key string, one string, other string, role string")
    plan = certainty.company_pairs(df, ["one", "other"], "role")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 4  # by role, by each grouping, and by company


def test_intervals_hold_what_repeated_samples_give(spark):
    random_ = np.random.default_rng(0)
    n = random_.integers(1, 20, 400)
    hit = random_.binomial(n, 0.8)
    rows = [(f"c{k}", int(a), int(a), int(b), int(a), int(a)) for k, (a, b) in enumerate(zip(n, hit, strict=True))]
    counts = spark.createDataFrame(rows, "company_key string, real bigint, one bigint, one_true bigint, two bigint, two_true bigint")
    (_, score, low, high, *_, gain_low, gain_high), _ = certainty.compare_scores(counts, "one", "two")
    draws = random_.integers(0, 400, (20_000, 400))
    want = np.percentile(hit[draws].sum(1) / n[draws].sum(1), [2.5, 97.5])
    assert score == hit.sum() / n.sum() and np.allclose([low, high], want, atol=(want[1] - want[0]) / 10)
    assert 0 < gain_low < gain_high
    assert certainty.compare_scores(counts.limit(0), "one", "two")[0] == ("precision", *[None] * 8)


def test_a_skill_is_compared_within_families_and_tiers(spark):
    rows = [(["go", "go"], "f", "mid", 600), ([], "f", "mid", 500), (["sql"], "f", "mid", 520), (["go"], None, "lead", 1000), ([], None, "lead", 900),
            (["go"], "f", "lead", 2000), (["go"], "f", "mid", None), (["only"], "g", "mid", 1)]
    df = spark.createDataFrame(rows, "skills array<string>, job_family_group string, tier string, salary_min int")
    got = {r.skill: tuple(r)[1:] for r in marts.skill_salary_premium(df).collect()}
    assert got == {"go": (2, 800.0, (510 + 900) / 2, 95.0), "sql": (1, 520.0, 550.0, -30.0)}


def test_a_batch_unlike_its_site_is_held_and_leaves_no_history(spark):
    batches = [(1, 200, 20), (2, 50, 45), (3, 50, 45), (4, 50, 6), (5, 2, 2)]
    rows = [(site, b, k < bad, False, False, False) for site in ("x", None) for b, n, bad in batches if site or b > 1 for k in range(n)]
    df = spark.createDataFrame(rows, "source_platform string, batch_id bigint, " + ", ".join(f"{f} boolean" for f in gate.FAULTS))
    got = {(r.source_platform, r.batch_id): (r.rows, r.history_rows, r.blank_salary, r.reasons, r.held) for r in gate.judge_batches(df).collect()}
    assert [got["x", b] for b in range(1, 6)] == [(200, 0, 0.1, [], False), (50, 200, 0.9, ["blank_salary"], True), (50, 200, 0.9, ["blank_salary"], True),
                                                   (50, 200, 0.12, [], False), (2, 250, 1.0, [], False)]
    assert [got[None, b][1] for b in range(2, 6)] == [0, 50, 100, 100] and got[None, 4][4]


def test_landed_rows_stay_in_place_when_held_batches_are_set_aside(spark, monkeypatch):
    landed = spark.createDataFrame([("x", 1, "a"), ("x", 2, "b"), (None, 2, "c")], "source_platform string, batch_id bigint, posting_id string")
    verdicts = spark.createDataFrame([("x", 1, [], False), ("x", 2, ["no_date"], True), (None, 2, ["no_tier"], True)],
                                     "source_platform string, batch_id bigint, reasons array<string>, held boolean")
    expected = {("x", 1, "a", None), ("x", 2, "b", ("no_date",)), (None, 2, "c", ("no_tier",))}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were too large for Spark to send one unasked
    try:
        for most, kind in ((gate.SENT_BATCHES, "BroadcastHashJoin"), (1, "SortMergeJoin")):
            monkeypatch.setattr(gate, "SENT_BATCHES", most)
            judged = gate.with_reasons(landed, verdicts)
            assert {(*r[:3], r.reasons and tuple(r.reasons)) for r in judged.collect()} == expected
            assert kind in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_golden_look_alikes_at_other_companies_are_compared_and_kept_apart(spark, tmp_path, small):
    """Made-up adverts: one position on two sites, and the same title and pay at two other companies."""
    from kyujin.plans.resolution import golden_pair_evaluation

    golden = spark.read.parquet(f"{small}/golden_postings.parquet")
    rows = [("1", "exact_match_repost", "株式会社あおば", "a"), ("1", "exact_match_repost", "(株)あおば", "b"),
            ("2", "negative_control", "株式会社みどり", "c"), ("2", "negative_control", "株式会社しろ", "d"), ("2", "negative_control", None, "e")]
    made = spark.createDataFrame(rows, "case_id string, case_type string, company string, url string")
    known = {"title": F.lit("データエンジニア"), "salary_min_man_yen": F.lit("600"), "platform": F.lit("doda")}
    made.select(*[(F.col(f.name) if f.name in made.columns else known.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                  for f in golden.schema]).write.parquet(f"{tmp_path}/golden_postings.parquet")
    spark.read.parquet(f"{small}/title_taxonomy.parquet").write.parquet(f"{tmp_path}/title_taxonomy.parquet")
    got = {r.case_type: r for r in golden_pair_evaluation(spark, str(tmp_path)).collect()}
    assert (got["exact_match_repost"].firm_pairs, got["exact_match_repost"].firm_found) == (1, 1)
    look_alikes = got["negative_control"]
    assert (look_alikes.company_pairs, look_alikes.company_alike, look_alikes.company_merged) == (3, 3, 0)
