"""Table jobs against brute-force versions computed in plain Python on built rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kyujin.operators import audit, marts, resolve
from kyujin.operators.current import latest_copies
from kyujin.operators.lookups import map_titles, skills_in_text
from kyujin.operators.ordering import global_rank, top_k_per_group
from kyujin.functions.text import fold

TAXONOMY = [("SRE", "SRE", "infrastructure_platform"), ("Corporate SRE", "Corporate SRE", "infrastructure_platform"),
            ("データエンジニア", "データエンジニア", "data_ai"), ("Data Engineer", "データエンジニア", "data_ai"),
            ("エンジニア", "zz_generic", "software_development")]
ALIASES = [("Python", "python"), ("Go", "go"), ("Golang", "go"), ("Java", "java"), ("SQL", "sql"),
           ("React.js", "react"), ("Amazon Web Services", "aws")]


def test_latest_copies_picks_latest_fetch_then_batch(spark):
    rows = [("a", 1, 10, "old"), ("a", 2, 5, "new"), ("b", 3, 1, "x"), ("b", 3, 2, "y"), ("c", 1, 1, "z"), ("c", 1, 1, "z")]
    df = spark.createDataFrame(rows, "posting_id string, fetched_at int, batch_id int, v string")
    got = {r.posting_id: r.v for r in latest_copies(df).collect()}
    assert got == {"a": "new", "b": "y", "c": "z"}
    again = latest_copies(latest_copies(df.repartition(3)))
    assert sorted(again.collect()) == sorted(latest_copies(df).collect())


def test_map_titles_longest_alias_inline_and_join_agree(spark):
    titles = [("1", "【急募】コーポレートSRE"), ("2", "【急募】Corporate SRE"), ("3", "ｃｏｒｐｏｒａｔｅ ｓｒｅ"),
              ("4", "データエンジニア（Python）"), ("5", "営業"), ("6", None), ("7", "SRE / データエンジニア")]
    df = spark.createDataFrame(titles, "posting_id string, t string").withColumn("tn", fold("t"))
    tax = spark.createDataFrame(TAXONOMY, "alias string, canonical_title string, job_family_group string")
    inline = {r.posting_id: r.canonical_title for r in map_titles(df, "tn", tax).collect()}
    joined = {r.posting_id: r.canonical_title for r in map_titles(df, "tn", tax, inline_limit=0).collect()}
    assert inline == joined
    assert inline["2"] == "Corporate SRE" and inline["3"] == "Corporate SRE"
    assert inline["1"] == "SRE" and inline["4"] == "データエンジニア"
    assert inline["5"] is None and inline["6"] is None
    assert inline["7"] == "データエンジニア"


def test_skills_need_word_boundaries(spark):
    texts = [("1", "google cloud と javascript と mysql"), ("2", "go と java と sql"), ("3", "ＰＹＴＨＯＮ, golang"),
             ("4", "react.js / amazon web services"), ("5", "reactjs"), ("6", "")]
    df = spark.createDataFrame(texts, "posting_id string, t string").withColumn("tn", fold("t"))
    al = spark.createDataFrame(ALIASES, "alias string, skill string")
    inline = {r.posting_id: r.skills for r in skills_in_text(df, "tn", al).collect()}
    joined = {r.posting_id: r.skills for r in skills_in_text(df, "tn", al, inline_limit=0).collect()}
    assert inline == joined
    assert inline == {"1": [], "2": ["go", "java", "sql"], "3": ["go", "python"], "4": ["aws", "react"],
                      "5": [], "6": []}


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(30)]  # a long chain
    edges += [(rnd.choice(nodes[40:]), rnd.choice(nodes[40:])) for _ in range(60)]
    edges += [("n050", "n050"), ("n100", "n060")]
    nd = spark.createDataFrame([(n,) for n in nodes], "posting_id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    want = brute_components(nodes, edges)
    for jump in (True, False):
        got = {r.posting_id: (r.position_id, r.size)
               for r in resolve.connected_components(nd, ed, pointer_jumping=jump).collect()}
        assert got == want


def test_connected_components_fail_loudly_when_not_converged(spark):
    nodes = [f"n{i:02d}" for i in range(20)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(19)]
    nd = spark.createDataFrame([(n,) for n in nodes], "posting_id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    try:
        resolve.connected_components(nd, ed, max_iterations=2)
    except RuntimeError as e:
        assert "did not converge" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_evaluate_clusters_matches_pair_enumeration(spark):
    rnd = random.Random(5)
    ids = [f"p{i:03d}" for i in range(80)]
    role = {i: f"r{rnd.randint(0, 20)}" for i in ids}
    neg = {i: rnd.random() < 0.1 for i in ids}
    pos = {i: f"c{rnd.randint(0, 25)}" for i in ids}
    truth = spark.createDataFrame([(i, role[i], "True" if neg[i] else "False") for i in ids] + [(ids[0], role[ids[0]], "False")],
                                  "posting_id string, role_id string, is_negative_control string")
    pred = spark.createDataFrame([(i, pos[i]) for i in ids[:-5]], "posting_id string, position_id string")
    r = resolve.evaluate_clusters(pred, truth).first()
    p = {i: pos.get(i, i) if i in ids[:-5] else i for i in ids}
    tp = fp = fn = 0
    for a, b in itertools.combinations(ids, 2):
        same_p, same_t = p[a] == p[b], role[a] == role[b]
        tp += same_p and same_t
        fp += same_p and not same_t
        fn += same_t and not same_p
    merged = sum(1 for i in ids if neg[i] and any(p[j] == p[i] and role[j] != role[i] for j in ids))
    assert (r.tp, r.fp, r.fn, r.negatives_merged) == (tp, fp, fn, merged)
    assert abs(r.precision - tp / (tp + fp)) < 1e-12


def test_candidate_pairs_salted_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"p{i:03d}", rnd.choice(["big", "big", "big", "small", None]), rnd.choice(["f1", "f2", None]))
            for i in range(150)]
    df = spark.createDataFrame(rows, "posting_id string, company_key string, job_family_group string")
    got = {(r.left_id, r.right_id) for r in resolve.candidate_pairs(df, rows_per_task=7).collect()}
    want = {(a[0], b[0]) for a, b in itertools.combinations(sorted(rows), 2)
            if a[1] is not None and a[1] == b[1] and a[2] == b[2]}
    assert got == want


def test_rows_of_a_huge_block_are_copied_a_bounded_number_of_times(spark):
    sizes = spark.createDataFrame([(1,), (2001,), (10**6,), (10**9,)], "n bigint")
    assert [r[0] for r in sizes.select(resolve.bucket_count(F.col("n"), 2000)).collect()] == [1, 2, resolve.MOST_BUCKETS, resolve.MOST_BUCKETS]


def test_adverts_are_joined_to_their_roles_only_once(spark):
    pred = spark.createDataFrame([("a", "a"), ("b", "a")], "posting_id string, position_id string")
    truth = spark.createDataFrame([("a", "r", "False"), ("b", "r", "False")], "posting_id string, role_id string, is_negative_control string")
    scores = resolve.evaluate_clusters(pred, truth)
    assert scores.first().tp == 1 and "posting_id" not in scores._jdf.queryExecution().executedPlan().toString()


def bigram_set(s):
    s = s.lower().replace(" ", "")
    return {s[i:i + 2] for i in range(len(s) - 1)}


def test_title_similarity_pairs_against_exact_jaccard(spark):
    rnd = random.Random(11)
    words = ["データ", "エンジニア", "基盤", "クラウド", "SRE", "リーダー", "候補", "(AWS)", "◆急募◆"]
    rows = []
    for i in range(160):
        title = "".join(rnd.sample(words, rnd.randint(1, 4)))
        rows.append((f"p{i:03d}", rnd.choice(["a", "b"]), rnd.choice(["f1", None]), title))
    df = spark.createDataFrame(rows, "posting_id string, company_key string, job_family_group string, t string")
    df = df.withColumn("bigrams", resolve.char_bigrams(F.regexp_replace(F.lower("t"), " ", "")))
    got = {(r.left_id, r.right_id): r.similarity for r in resolve.title_similarity_pairs(df, rows_per_task=5).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        if a[1] == b[1] and a[2] == b[2]:
            sa, sb = bigram_set(a[3]), bigram_set(b[3])
            j = len(sa & sb) / len(sa | sb) if sa | sb else 0.0
            if j >= 0.5:
                want[(a[0], b[0])] = j
    assert set(got) <= set(want) | {k for k in got if got[k] >= 0.5}
    assert len(set(got) & set(want)) >= 0.95 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got if k in want)


def test_title_bands_are_not_sent_to_every_executor(spark):
    df = spark.createDataFrame([(f"p{i}", "a", None, ["ab", "bc"]) for i in range(9)],
                               "posting_id string, company_key string, job_family_group string, bigrams array<string>")
    plan = resolve.title_similarity_pairs(df)._jdf.queryExecution().executedPlan().toString()
    by_band = [line for line in plan.splitlines() if "Join" in line and "_band" in line]
    assert by_band and not any("Broadcast" in line for line in by_band)


def test_set_similarities_are_exact_for_repeated_empty_and_missing_items(spark):
    rows = [(["ab", "bc", "ab"], ["bc", "cd"]), ([], []), (["ab"], []), (None, ["ab"])]
    sets = resolve.numbered_sets(spark.createDataFrame(rows, "l_t array<string>, r_t array<string>"), ["l_t", "r_t"])
    assert [r.same for r in resolve.set_similarities(sets, {"same": "t"}).collect()] == [pytest.approx(1 / 3), 0.0, 0.0, None]


def test_global_rank_and_top_k(spark):
    rnd = random.Random(2)
    rows = [(f"k{i:04d}", rnd.randint(0, 50), rnd.choice("abc")) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, g string").repartition(6)
    ranked = {r.k: r.rank for r in global_rank(df, [F.col("v").desc(), F.col("k")]).collect()}
    expected = {k: i + 1 for i, (k, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert ranked == expected
    top = {(r.g, r.rank): r.k for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 3, salt_buckets=4,
                                                      salt_col="k").collect()}
    for g in "abc":
        best = sorted([r for r in rows if r[2] == g], key=lambda r: (-r[1], r[0]))[:3]
        assert [top[(g, i + 1)] for i in range(3)] == [b[0] for b in best]


def test_market_salary_summary_levels_and_median(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["f1", "f2", None]), rnd.choice(["mid", "lead"]), rnd.choice(["東京都", None]),
             rnd.choice([None, 400, 500, 510, 600, 700])) for _ in range(300)]
    df = spark.createDataFrame(rows, "job_family_group string, tier string, location string, salary_min int")
    out = {(r.level, r.job_family_group, r.tier, r.location): r for r in marts.market_salary_summary(df).collect()}

    def stats(sel):
        vals = sorted(v for v in sel if v is not None)
        med = vals[(len(vals) + 1) // 2 - 1] if vals else None
        return len(sel), len(vals), med
    for key in set((f, t, l) for f, t, l, _ in rows):
        sel = [s for f, t, l, s in rows if (f, t, l) == key]
        r = out[(3, *key)]
        assert (r.postings, r.with_salary, r.median_salary_min) == stats(sel)
    total = out[(0, None, None, None)]
    assert (total.postings, total.with_salary, total.median_salary_min) == stats([s for *_, s in rows])
    for f in {"f1", "f2", None}:
        r = out[(1, f, None, None)]
        assert (r.postings, r.with_salary, r.median_salary_min) == stats([s for ff, _, _, s in rows if ff == f])


def test_audit_boundaries(spark):
    def labels(n_rows, companies, top, titles, blended, negatives, exceptions, drop_platform=False):
        fams = ["software_development", "infrastructure_platform", "data_ai", "security_qa",
                "architecture_consulting", "corporate_it_support"]
        plats = ["hrmos", "doda", "geekly", "openwork", "mid_tenshoku", "talentio", "company_site"]
        if drop_platform:
            plats = plats[:-1]
        tiers = ["junior", "mid", "senior", "lead", "principal"]
        schemes = ["年俸制", "月給+賞与制", "月給制"]
        out = []
        for i in range(n_rows):
            company = "top" if i < top else f"c{i % (companies - 1)}"
            out.append((company, fams[i % 6], f"t{i % titles}", plats[i % len(plats)],
                        "null" if i < exceptions else tiers[i % 5], schemes[i % 3],
                        "True" if i < blended else "False", "True" if i < negatives else "False"))
        return spark.createDataFrame(out, "company string, job_family_group string, title string, source_platform string, "
                                          "tier string, salary_type string, tier_blended string, is_negative_control string")
    ok = {r.check: r.passed for r in audit.audit_coverage(labels(100, 20, 15, 18, 5, 10, 1)).collect()}
    assert all(ok.values()) and len(ok) == 11
    bad = {r.check: r.passed for r in audit.audit_coverage(labels(100, 19, 16, 12, 4, 9, 0, True)).collect()}
    for c in ["distinct_companies", "top_company_share", "titles_per_family", "tier_blended_rows",
              "negative_controls", "tier_exceptions", "platform_coverage"]:
        assert not bad[c], c
    empty = {r.check: (r.passed, r.observed) for r in audit.audit_coverage(labels(0, 20, 0, 3, 0, 0, 0)).collect()}
    assert empty["non_empty"] == (False, 0.0) and empty["top_company_share"] == (False, None)


def test_cross_platform_overlap_counts_positions(spark):
    rows = [("p1", "a", "doda"), ("p2", "a", "geekly"), ("p3", "a", "geekly"), ("p4", "b", "doda"),
            ("p5", "b", "geekly"), ("p6", "c", "hrmos")]
    df = spark.createDataFrame(rows, "posting_id string, position_id string, source_platform string")
    got = {(r.site_a, r.site_b): r.positions for r in marts.cross_platform_overlap(df).collect()}
    assert got == {("doda", "geekly"): 2}


def test_skill_trend_fills_calendar_months(spark):
    import datetime as dt
    rows = [(["python"], dt.date(2026, 1, 5)), (["python", "go"], dt.date(2026, 1, 9)), ([], dt.date(2026, 3, 2)),
            (["go"], None)]
    df = spark.createDataFrame(rows, "skills array<string>, posted_date date")
    got = {(r.skill, r.month.month): (r.share, r.prev_share) for r in marts.skill_trend(df).collect()}
    assert got[("python", 1)] == (1.0, None)
    assert got[("python", 2)] == (None, 1.0)
    assert got[("python", 3)] == (0.0, None)
    assert got[("go", 1)] == (0.5, None)
    assert Counter(k[0] for k in got) == {"python": 3, "go": 3}


def test_match_pairs_skip_missing_fields(spark):
    cols = ["posting_id", "company_key", "job_family_group", "canonical_title", "title_core", "title_bigrams", "tier",
            "tier_blended", "level_marker", "requirements_bigrams", "salary_min", "location", "embedded_id",
            "source_posting_id", "source_platform"]
    # Invented adverts of one company: a and b agree where both have values, c is a leader advert.
    rows = [("a", "k", None, None, "スクラムマスター", ["ab"], "unknown", False, False, [], 690, None, None, "1", "doda"),
            ("b", "k", None, None, "スクラムマスター", ["ab"], "unknown", False, False, [], 690, "東京都", None, "2", "hrmos"),
            ("c", "k", None, None, "スクラムマスター", ["ab"], "unknown", False, True, [], 690, None, None, "3", "talentio")]
    schema = ("posting_id string, company_key string, job_family_group string, canonical_title string, title_core string, "
              "title_bigrams array<string>, tier string, tier_blended boolean, level_marker boolean, "
              "requirements_bigrams array<string>, salary_min int, location string, embedded_id string, "
              "source_posting_id string, source_platform string")
    f = spark.createDataFrame(rows, schema).select(*cols)
    got = {(r.left_id, r.right_id): r.label for r in resolve.scored_candidate_pairs(f).collect()}
    assert got == {("a", "b"): "same", ("a", "c"): "related_tier", ("b", "c"): "related_tier"}


def test_connected_components_long_chain_needs_few_rounds(spark):
    nodes = [f"n{i:03d}" for i in range(256)]
    edges = [(nodes[i + 1], nodes[i]) for i in range(255)]
    nd = spark.createDataFrame([(n,) for n in nodes], "posting_id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.posting_id: (r.position_id, r.size) for r in resolve.connected_components(nd, ed, max_iterations=20).collect()}
    assert set(got.values()) == {("n000", 256)}


def test_agreement_counts_match_pair_enumeration(spark):
    rows = [(f"p{i}", None if i == 9 else f"c{i % 2}", None if i % 5 == 0 else "f", f"r{i % 4}", None if i % 7 == 0 else f"t{i % 3}", i % 2 or None)
            for i in range(40)]
    df = spark.createDataFrame(rows, "posting_id string, company_key string, job_family_group string, role_id string, tier string, salary_min int")
    want = {c: [0, 0, 0, 0] for c in ("tier", "salary_min")}
    for a, b in itertools.combinations(rows, 2):
        for c, k in (("tier", 4), ("salary_min", 5)):
            if a[1] is not None and a[1:3] == b[1:3] and a[k] is not None and b[k] is not None:
                want[c][a[3] != b[3]] += 1
                want[c][2 + (a[3] != b[3])] += a[k] == b[k]
    assert {r[0]: list(r[1:]) for r in resolve.agreement_counts(df, ["tier", "salary_min"]).collect()} == want
