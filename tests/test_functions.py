"""Column rules: normalisation, salary, tier, dates, keys and hashed draws, on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kyujin.functions import dates, draws, ids, salary, tier
from kyujin.functions.text import company_key, normalize_text, strip_label


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


def test_normalize_text_vector_and_nulls(spark):
    rows = [("ﾃﾞｰﾀ（Ｐｙｔｈｏｎ）㈱　６００万〜～",), (None,), ("",), ("  a　　b  ",)]
    out = [r.o for r in spark.createDataFrame(rows, "v string").select(normalize_text("v").alias("o")).collect()]
    assert out == ["データ(Python)(株) 600万~~", None, "", "a b"]


def test_normalize_text_is_idempotent(spark):
    rows = [("【急募】ﾊﾞｯｸｴﾝﾄﾞ　ｴﾝｼﾞﾆｱ〜",), ("Ｗｅｂ  エンジニア",)]
    df = spark.createDataFrame(rows, "v string").withColumn("once", normalize_text("v"))
    assert all(r.once == r.twice for r in df.withColumn("twice", normalize_text("once")).collect())


@pytest.mark.parametrize("name", ["株式会社ミナトクラウド", "ミナトクラウド株式会社", "ミナトクラウド", "㈱ミナトクラウド",
                                  "(株)ミナトクラウド", " ミナト クラウド 株式会社 "])
def test_company_key_agrees_across_spellings(spark, name):
    assert one(spark, name, company_key) == "ミナトクラウド"


def test_company_key_folds_width_and_case(spark):
    assert one(spark, "株式会社Ｃｏｒｖｉシステムズ", company_key) == one(spark, "CORVIシステムズ", company_key)
    assert one(spark, "株式会社", company_key) is None
    assert one(spark, None, company_key) is None


def test_strip_label_prefers_longer_labels(spark):
    assert one(spark, "勤務地・エリア: 東京都", strip_label) == "東京都"
    assert one(spark, "勤務地:大阪府", strip_label) == "大阪府"
    assert one(spark, "東京都", strip_label) == "東京都"


SALARY_VECTORS = [
    ("年収510万〜700万円（年俸制）", 510, 700, "年俸制", "stated"),
    ("月給42万〜58万円+賞与年2回（予定年収510万〜700万円）", 510, 700, "月給+賞与制", "stated"),
    ("月給42万円（賞与なし）", 504, None, "月給制", "monthly_x12"),
    ("年収４５０万～６５０万円", 450, 650, None, "stated"),
    ("月給250,000円〜(年俸表記なし)", 300, None, "月給制", "monthly_x12"),
    ("4500000", 450, None, None, "stated"),
    ("月給制(手当月3万円)", None, None, "月給制", "missing"),
    ("給与記載なし", None, None, None, "missing"),
    ("年収500万〜600万円、年俸", 500, 600, "年俸制", "stated"),
]


@pytest.mark.parametrize("text,lo,hi,scheme,basis", SALARY_VECTORS)
def test_salary_vectors(spark, text, lo, hi, scheme, basis):
    df = spark.createDataFrame([(text,)], "t string").withColumn("s", normalize_text("t"))
    b = salary.salary_bounds(F.col("s"), F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    r = df.select(b.alias("b"), salary.pay_scheme(F.col("s"), F.lit(None).cast("string")).alias("p")).select(
        "b.salary_min", "b.salary_max", "p", salary.salary_basis(F.col("b")).alias("basis")).first()
    assert (r.salary_min, r.salary_max, r.p, r.basis) == (lo, hi, scheme, basis)


def test_structured_salary_fallback_converts_yen(spark):
    df = spark.createDataFrame([("", 5100000, 7000000), ("当社規定による", 600, 800), ("", None, None)],
                               "t string, lo bigint, hi bigint")
    b = salary.salary_bounds(F.col("t"), F.col("lo"), F.col("hi"))
    got = [(r.b.salary_min, r.b.salary_max) for r in df.select(b.alias("b")).collect()]
    assert got == [(510, 700), (600, 800), (None, None)]


def test_scheme_falls_back_to_site_field(spark):
    df = spark.createDataFrame([("", "月給＋賞与"), ("不明", "年俸制"), ("", "年俸制（12分割）")], "t string, f string")
    got = [r.p for r in df.select(salary.pay_scheme(normalize_text("t"), normalize_text("f")).alias("p")).collect()]
    assert got == ["月給+賞与制", None, "年俸制"]


TIER_VECTORS = [
    ("実務経験3年以上", "mid", 3, False),
    ("実務経験7年以上／実務経験10年以上", "lead", 7, True),
    ("実務経験10年以上／実務経験7年以上", "principal", 10, True),
    ("AWS/GCP経験5年以上", "senior", 5, False),
    ("設計経験3〜5年以上", "mid", 3, False),
    ("運用経験2年程度", "junior", 2, False),
    ("チーム開発経験", "unknown", None, False),
    ("", "null", None, False),
    (None, "null", None, False),
    ("経験0年以上", "junior", 0, False),
]


@pytest.mark.parametrize("text,expected,years,blended", TIER_VECTORS)
def test_tier_vectors(spark, text, expected, years, blended):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(tier.tier_from_requirements(normalize_text("t")).alias("x")).select("x.*").first()
    assert (r.tier, r.min_years, r.tier_blended) == (expected, years, blended)


def test_posted_date_layouts(spark):
    rows = [("2026-03-05",), ("2026/3/5",), ("2026年3月5日",), ("2026-02-30",), ("随時",), ("",), (None,), ("２０２６/０３/０５",)]
    df = spark.createDataFrame(rows, "t string").select(
        dates.parse_posted_date(F.trim(normalize_text("t"))).alias("d")).select("d.*")
    got = [(r.posted_date, r.bad_date) for r in df.collect()]
    d = dt.date(2026, 3, 5)
    assert got == [(d, False), (d, False), (d, False), (None, True), (None, True), (None, False), (None, False), (d, False)]


def test_posting_key_vector(spark):
    df = spark.createDataFrame([("hrmos", "hrmos-0-0"), ("hrmos", None)], "p string, s string")
    got = [r.k for r in df.select(ids.posting_key(F.col("p"), F.col("s")).alias("k")).collect()]
    assert got == ["bb8081f1703847615edc818fb39b37815af605da95e847f5805027fad3941383", None]


def test_embedded_origin_ids(spark):
    rows = [("openwork", "0000000abc/1916_20260121"), ("mid_tenshoku", "j-12 / GKL-35335920260301"),
            ("doda", "0000000abc/1916_20260121"), ("openwork", "1916_20260121")]
    df = spark.createDataFrame(rows, "p string, s string")
    got = [r.e for r in df.select(ids.embedded_origin_id(F.col("p"), F.col("s")).alias("e")).collect()]
    assert got == ["1916", "353359", None, None]


def test_hashed_draw_vector_and_partition_independence(spark):
    raw = spark.range(1).select(F.conv(F.substring(F.md5(F.lit("42|tier|7")), 1, 8), 16, 10).alias("h")).first().h
    assert int(raw) == 1346605240
    a = spark.range(2000).withColumn("k", F.col("id").cast("string")).withColumn("u", draws.uniform(42, "t", "k"))
    b = a.repartition(7).withColumn("u2", draws.uniform(42, "t", "k"))
    assert b.filter(F.col("u") != F.col("u2")).count() == 0
    mean = a.agg(F.avg("u")).first()[0]
    assert 0.45 < mean < 0.55


def test_weighted_choice_frequencies(spark):
    weights = [("a", 45), ("b", 40), ("c", 15)]
    df = spark.range(20000).withColumn("k", F.col("id").cast("string")).withColumn(
        "c", draws.weighted_choice(1, "w", weights, "k"))
    share = {r.c: r["count"] / 20000 for r in df.groupBy("c").count().collect()}
    for v, w in weights:
        assert abs(share[v] - w / 100) < 0.02


@pytest.mark.parametrize("field,scheme", [("年俸", "年俸制"), ("年俸制", "年俸制"), ("年俸表記なし", None), ("月給・年俸表記なし", "月給制"), ("不明", None), (None, None)])
def test_scheme_field_counts_where_the_text_names_none(spark, field, scheme):
    assert one(spark, field, lambda v: salary.pay_scheme(F.lit("4500000"), v)) == scheme


@pytest.mark.parametrize("text,day", [("2026-05-01T23:30:00+09:00", dt.date(2026, 5, 1)), ("2026-05-01T09:00Z", dt.date(2026, 5, 1)),
                                      ("2026-05-01T09:00:00", None), ("2026-05-01Tgarbage", None), ("2026-05-01T25:00:00Z", None), ("2026-02-30T09:00:00Z", None)])
def test_only_whole_timestamps_with_offset_give_a_date(spark, text, day):
    assert one(spark, text, dates.local_date_of_offset_timestamp) == day
