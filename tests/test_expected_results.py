"""Results worked out by hand for a small folder of tables. All its adverts, roles and companies are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from hashlib import sha256

import pytest
from kyujin.functions.text import normalize_text
from kyujin.plans import marts, quality, resolution, standardize
from kyujin.sources.raw_zone import POSTINGS_SCHEMA


def key(site, own):
    return sha256(f"{site}{own}".encode()).hexdigest()


def advert(site, own, day=1, **fields):
    base = {"posting_id": key(site, own), "source_posting_id": own, "source_platform": site, "company_name": "株式会社ミナト", "raw_title": "【急募】ＳＲＥ",
            "location_raw": "勤務地：東京都", "salary_text": "", "description_raw": "仕事内容：SREです", "requirements_raw": "応募資格：経験3年以上",
            "preferred_raw": "歓迎要件：", "fetched_at": dt.datetime(2026, 3, day), "batch_id": 202603000 + day * 10}
    row = {**base, **fields}
    return tuple(row.get(f) for f in POSTINGS_SCHEMA.fieldNames())


ORIGIN, REPOST = ("geekly", "77"), ("openwork", "ab12/77_20260301")
POSTINGS = [
    advert(*ORIGIN, salary_text="年収500万〜700万円（年俸制）", posted_at="2026-02-10", preferred_raw="歓迎要件：Ｐｙｔｈｏｎの経験、 英語力 、、AWS構築", agency=" "),
    advert(*REPOST, day=3, salary_text="月給45万円（賞与なし）", posted_at="2026/3/1", preferred_raw="尚可条件：英語力", requirements_raw="必須要件：経験5年以上",
           location_raw="勤務地・エリア： 大阪府", employment_type="正社員（試用期間あり）", agency="エージェント"),
    advert("doda", "old", raw_title="データエンジニア", preferred_raw="歓迎要件：SQL", posted_at="2026年2月20日"),
    advert("doda", "old", day=2, raw_title="カスタマーサクセス", preferred_raw="歓迎要件：sqlとpython", posted_at="近日", employment_type="契約社員"),
    advert("nowhere", "x", company_name=" 　", posting_id="abc", salary_text="年収900万〜700万円", location_raw="勤務地：", preferred_raw="歓迎要件：, "),
]
KEY = ["role_id", "posting_id", "source_platform", "job_family_group", "title", "tier", "company", "location", "salary_min", "salary_max", "salary_type",
       "is_negative_control", "tier_blended", "coverage_gap_applied"]
LABELS = [("1", key(*ORIGIN), "geekly", "infra", "SRE", "mid", "A", "東京都", "500.0", "700.0", "年俸制", "False", "True", "False"),
          ("1", key(*REPOST), "openwork", "infra", "SRE", "mid", "A", "東京都", "500.0", "700.0", "月給制", "False", "False", "True"),
          ("neg-0", key("doda", "old"), "doda", "infra", "SRE", "null", "B", "東京都", None, None, None, "True", "False", "True"),
          ("gone", "no such advert", "doda", "infra", "SRE", "odd", "B", "東京都", None, None, None, "False", "False", "False")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("made-up"))
    tables = {"postings": (POSTINGS, POSTINGS_SCHEMA), "answer_key": (LABELS, ", ".join(f"{c} string" for c in KEY)),
              "title_taxonomy": ([("SRE", "SRE", "infra"), ("データエンジニア", "データエンジニア", "data")], "alias string, canonical_title string, job_family_group string"),
              "skill_aliases": ([("Python", "python"), ("AWS", "aws"), ("SQL", "sql")], "alias string, skill string"),
              "platform_profiles": ([("geekly", 0.1, 0.2, 0.3)], "source_platform string, salary_blank_rate double, posted_at_rate double, agency_rate double"),
              "role_catalog": ([("1",), ("neg-0",), ("neg-0",)], "role_id string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def by_id(df):
    names = {key(*ORIGIN): "origin", key(*REPOST): "repost", key("doda", "old"): "old", "abc": "bad"}
    return {names[r.posting_id]: tuple(r)[1:] for r in df.collect()}


def test_every_reason_to_reject(spark, folder):
    got = by_id(standardize.validate_canonical(spark, folder).select("posting_id", "reasons", "valid"))
    assert got == {"origin": ([], True), "repost": ([], True), "old": (["bad_date"], False),
                   "bad": (["bad_key", "bad_platform", "missing_required", "salary_order"], False)}


def test_labels_are_stripped_and_items_split(spark, folder):
    got = by_id(standardize.extract_labeled_fields(spark, folder))
    assert got["origin"] == ("SREです", "経験3年以上", "東京都", ["Pythonの経験", "英語力", "AWS構築"])
    assert got["repost"][2:] == ("大阪府", ["英語力"]) and got["bad"][2:] == ("", [","])


def test_categories(spark, folder):
    assert by_id(standardize.map_categories(spark, folder)) == {
        "origin": ("geekly", "東京都", None, False), "repost": ("openwork", "大阪府", "正社員", True), "old": ("doda", "東京都", "契約社員", False), "bad": (None, None, None, False)}


def test_a_position_is_told_by_its_adverts_together(spark, folder):
    got = {r.position_id: tuple(r)[1:] for r in resolution.consolidate_positions(spark, folder).collect()}
    assert got[min(key(*ORIGIN), key(*REPOST))] == (
        2, ["geekly", "openwork"], 500, 700, "SRE", ["aws", "python"], ["AWS構築", "Pythonの経験", "英語力"], dt.date(2026, 2, 10), dt.datetime(2026, 3, 3))
    assert got[key("doda", "old")] == (1, ["doda"], None, None, None, ["python", "sql"], ["sqlとpython"], None, dt.datetime(2026, 3, 2)) and len(got) == 3


def test_sources_that_disagree(spark, folder):
    got = by_id(resolution.compare_sources(spark, folder).drop("position_id"))
    assert got == {"origin": ([], True, True, True), "repost": (["AWS構築", "Pythonの経験"], True, True, True)}


def test_demand_and_share_of_skills(spark, folder):
    demand = {tuple(r) for r in marts.skill_demand(spark, folder).collect()}
    assert demand == {("python", "infra", 1, 1), ("aws", "infra", 1, 1), ("python", None, 1, 1), ("sql", None, 1, 1)}
    shares = {tuple(r) for r in marts.skill_mention_share_monthly(spark, folder).collect()}
    feb = dt.date(2026, 2, 1)
    assert shares == {("python", feb, 1, 1, 1.0), ("aws", feb, 1, 1, 1.0), ("python", None, 2, 4, 0.5), ("aws", None, 1, 4, 0.25), ("sql", None, 1, 4, 0.25)}


def test_star_schema_finds_each_key_once(spark, folder, tmp_path):
    fact = marts.build_star_schema(spark, folder, f"{tmp_path}/star").collect()
    assert {(r.company_key, r.source_platform, r.location, r.posted_at, r.tier, r.salary_min) for r in fact} == {
        ("ミナト", "geekly", "東京都", dt.date(2026, 2, 10), "mid", 500), ("ミナト", "openwork", "大阪府", dt.date(2026, 3, 1), "senior", 540)}
    for name, (natural, surrogate) in marts.DIMENSIONS.items():
        rows = spark.read.parquet(f"{tmp_path}/star/dim_{name}").collect()
        assert Counter((r[natural], r[surrogate]) for r in rows) == Counter({(r[natural], r[surrogate]) for r in fact})


def test_rates_of_each_site(spark, folder):
    got = {r.source_platform: tuple(r)[1:] for r in quality.platform_profile(spark, folder).collect()}
    assert got == {"geekly": (1, 0.0, 1.0, 1.0, 0.1, 0.2, 0.3), "openwork": (1, 0.0, 1.0, 1.0, None, None, None),
                   "doda": (1, 1.0, 1.0, 0.0, None, None, None), "nowhere": (1, 0.0, 0.0, 0.0, None, None, None)}


def test_size_of_the_labelled_data(spark, folder):
    got = {r.source_platform: tuple(r)[1:] for r in quality.dataset_summary(spark, folder).collect()}
    assert got == {"geekly": (1, 1, 0, 0, 1, 1, 0, 0), "openwork": (1, 1, 0, 0, 1, 0, 1, 0), "doda": (2, 2, 1, 1, 1, 0, 1, 1), None: (4, 3, 1, 1, 2, 1, 2, 1)}


def test_violated_constraints(spark, folder):
    got = {r.constraint_name: r.violations for r in quality.check_table_constraints(spark, folder).collect()}
    assert got == {"ak_posting_unique": 0, "ak_posting_not_null": 0, "ak_posting_in_postings": 1, "postings_in_ak": 1, "ak_role_in_roles": 1, "roles_unique": 2,
                   "platform_known": 4, "ak_tier_accepted": 1}


ROLE = "role_id string, job_family_group string, title string, tier string, company string, location string, salary_min int, salary_max int"


def test_positions_store_no_texts_that_they_do_not_compare(spark, folder):
    adverts, _ = resolution.resolved_adverts(spark, folder)
    assert adverts.columns == resolution.TRAIT_INPUT
    assert resolution.resolved_adverts(spark, folder, "preferred")[0].columns == [*resolution.TRAIT_INPUT, "preferred"]
