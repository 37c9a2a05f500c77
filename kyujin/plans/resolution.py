"""Entity-resolution jobs over a data folder: links, positions, pairs, scores and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin import rules
from kyujin.functions.ids import embedded_origin_id
from kyujin.functions.text import WHITE_SPACE, char_bigrams, company_key, contains_any, nfkc, title_core
from kyujin.operators import positions, resolve, weights
from kyujin.operators import standardize as std
from kyujin.operators.certainty import company_pairs, compare_scores
from kyujin.operators.current import latest_copies
from kyujin.operators.items import find_reworded
from kyujin.operators.loads import batch_ids, split_runs
from kyujin.operators.lookups import map_titles, skills_in_text
from kyujin.plans.common import CURRENT_POSTINGS_SQL, KEY_AND_ORDER, current_postings, materialize, postings, skill_aliases, taxonomy
from kyujin.plans.standardize import enriched_postings
from kyujin.session import ensure_checkpoint_dir, work_path
from kyujin.sources.tables import read_table

LINK_COLUMNS = ["source_platform", "source_posting_id"]


def link_by_origin_id(spark: SparkSession, root: str) -> DataFrame:
    """Each repost linked to the geekly advert whose site ID it embeds."""
    return resolve.link_by_origin_id(current_postings(spark, root, LINK_COLUMNS))


LINK_BY_ORIGIN_ID_SQL = rf"""
WITH c AS ({CURRENT_POSTINGS_SQL}),
r AS (
  SELECT posting_id AS repost_id, source_platform AS repost_platform,
         CASE WHEN source_platform = 'openwork' AND regexp_full_match(source_posting_id, '[0-9a-f]+/(\d+)_\d{{8}}')
                THEN regexp_extract(source_posting_id, '^[0-9a-f]+/(\d+)_\d{{8}}$', 1)
              WHEN source_platform = 'mid_tenshoku' AND regexp_matches(source_posting_id, 'GKL-(\d+)\d{{8}}$')
                THEN regexp_extract(source_posting_id, 'GKL-(\d+)\d{{8}}$', 1) END AS embedded_id
  FROM c)
SELECT o.posting_id AS origin_id, r.repost_id, r.repost_platform, r.embedded_id
FROM r JOIN c o ON o.source_platform = 'geekly' AND o.source_posting_id = r.embedded_id
"""

CLUSTER_ORIGIN_LINKS_SQL = rf"""
WITH RECURSIVE c AS ({CURRENT_POSTINGS_SQL}),
l AS ({LINK_BY_ORIGIN_ID_SQL}),
e AS (SELECT origin_id AS a, repost_id AS b FROM l UNION SELECT repost_id, origin_id FROM l),
reach(v, w) AS (SELECT posting_id, posting_id FROM c UNION SELECT reach.v, e.b FROM reach JOIN e ON reach.w = e.a),
lab AS (SELECT v AS posting_id, min(w) AS position_id FROM reach GROUP BY v)
SELECT posting_id, position_id, count(*) OVER (PARTITION BY position_id) AS size FROM lab
"""

EVALUATE_ORIGIN_LINK_CLUSTERS_SQL = rf"""
WITH p AS ({CLUSTER_ORIGIN_LINKS_SQL}),
t AS (SELECT DISTINCT ON (posting_id) posting_id, role_id, is_negative_control = 'True' AS neg FROM answer_key),
j AS (SELECT t.posting_id, t.role_id, t.neg, coalesce(p.position_id, t.posting_id) AS pos FROM t LEFT JOIN p USING (posting_id)),
tp AS (SELECT coalesce(sum(n * (n - 1) // 2), 0) AS v FROM (SELECT count(*) n FROM j GROUP BY pos, role_id)),
pp AS (SELECT coalesce(sum(n * (n - 1) // 2), 0) AS v FROM (SELECT count(*) n FROM j GROUP BY pos)),
tt AS (SELECT coalesce(sum(n * (n - 1) // 2), 0) AS v FROM (SELECT count(*) n FROM j GROUP BY role_id)),
mixed AS (SELECT pos FROM j GROUP BY pos HAVING min(role_id) <> max(role_id)),
nm AS (SELECT count(*) AS v FROM j WHERE neg AND pos IN (SELECT pos FROM mixed)),
m AS (SELECT CAST(tp.v AS BIGINT) AS tp, CAST(pp.v - tp.v AS BIGINT) AS fp, CAST(tt.v - tp.v AS BIGINT) AS fn,
             CAST(nm.v AS BIGINT) AS negatives_merged FROM tp, pp, tt, nm),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM m)
SELECT tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, negatives_merged
FROM r
"""


def positions_from_links(current: DataFrame) -> DataFrame:
    """(posting_id, position_id, size) from origin-ID links over the given current adverts."""
    links = resolve.link_by_origin_id(current).select(F.col("origin_id").alias("src"), F.col("repost_id").alias("dst"))
    # Every repost names one origin, so these graphs are stars: two rounds settle them and
    # pointer jumping would only add a join per round.
    return resolve.connected_components(current.select("posting_id"), links, pointer_jumping=False)


def cluster_origin_links(spark: SparkSession, root: str) -> DataFrame:
    """Positions as connected components of origin-ID links, named by their smallest posting_id."""
    return positions_from_links(current_postings(spark, root, LINK_COLUMNS))


def evaluate_origin_link_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise precision, recall and F1 of origin-link positions against the answer key."""
    return resolve.evaluate_clusters(cluster_origin_links(spark, root), read_table(spark, root, "answer_key"))


def blocking_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current adverts with company_key and job_family_group, the blocking columns."""
    cur = current_postings(spark, root, ["company_name", "raw_title"]).withColumn(
        "_kt", nfkc(F.col("raw_title"))).withColumn("title_n", F.lower(F.col("_kt")))
    cur = cur.withColumn("company_key", company_key("company_name"))
    return map_titles(cur, "title_n", taxonomy(spark, root))


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of current adverts with the same company key and job family."""
    return resolve.candidate_pairs(blocking_keys(spark, root))


def block_size_report(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """Adverts and pairs per matching block, with blocks too large to compare flagged."""
    return resolve.block_sizes(blocking_keys(spark, root), limit)


def title_similarity_pairs(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Candidate pairs whose title bigram Jaccard reaches the threshold (MinHash LSH, exact scores)."""
    df = blocking_keys(spark, root).withColumn(
        "bigrams", char_bigrams(F.regexp_replace(F.col("title_n"), f"{WHITE_SPACE}+", "")))
    return resolve.title_similarity_pairs(df, threshold)


def match_features(enriched: DataFrame) -> DataFrame:
    """Per-advert evidence used to score pairs (no answer-key column is read)."""
    no_space = f"{WHITE_SPACE}+"
    return enriched.select(
        "posting_id", "company_key", "job_family_group", "canonical_title", title_core("title_n").alias("title_core"),
        char_bigrams(F.regexp_replace(F.col("title_n"), no_space, "")).alias("title_bigrams"),
        "tier", "tier_blended",
        (contains_any(F.col("_k_raw_title"), rules.LEVEL_MARKERS)
         | contains_any(F.col("_k_requirements_raw"), rules.LEVEL_MARKERS)).alias("level_marker"),
        char_bigrams(F.regexp_replace(F.lower(F.col("requirements")), no_space, "")).alias("requirements_bigrams"),
        "salary_min", "salary_type", "location", "source_posting_id", "source_platform",
        embedded_origin_id(F.col("source_platform"), F.col("source_posting_id")).alias("embedded_id"),
    )


def match_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs scored on title, requirements, tier and salary and labelled."""
    features = materialize(match_features(enriched_postings(spark, root)))
    return resolve.scored_candidate_pairs(features)


def position_traits(enriched: DataFrame, *more: str | Column) -> DataFrame:
    """What tells the positions of one company apart, null where it isn't known, beside ``more`` columns."""
    tier = F.when(~F.col("tier").isin(*rules.TIER_EXCEPTIONS), F.col("tier"))
    return enriched.select("posting_id", "company_key", F.col("canonical_title").alias("title"),
                           F.when(F.col("canonical_title").isNull(), title_core("title_n")).alias("title_core"),
                           tier.alias("tier"), "location", "salary_min", "salary_max", *more)


def current_fields(spark: SparkSession, root: str) -> DataFrame:
    """Standard fields of current adverts; their links, which no position is told by, aren't moved."""
    columns = [c for c in std.RAW_COLUMNS if c != "source_url"]
    return std.enrich(current_postings(spark, root, columns).withColumn("source_url", F.lit(None).cast("string")), taxonomy(spark, root), skill_aliases(spark, root))


def resolved_adverts(spark: SparkSession, root: str, *more: str) -> tuple[DataFrame, DataFrame]:
    """(TRAIT_INPUT and ``more`` standard fields of the adverts, (posting_id, position_id, size)) from origin links and firm agreement."""
    columns = list(dict.fromkeys([*TRAIT_INPUT, *more]))
    unmapped = F.when(F.col("canonical_title").isNull(), F.col("title_n"))  # the only titles that are compared as written
    if "skills" in more:
        enriched = current_fields(spark, root).withColumn("title_n", unmapped).select(*columns)
    else:  # Texts are read before the copies of an advert are compared, so that only what they tell is moved.
        copies = std.enrich(postings(spark, root, std.RAW_COLUMNS), taxonomy(spark, root)).withColumn("title_n", unmapped)
        enriched = latest_copies(copies.select(*dict.fromkeys([*KEY_AND_ORDER, *columns]))).select(*columns)
    enriched = materialize(enriched)
    links = resolve.link_by_origin_id(enriched, with_company=True)
    embeds = embedded_origin_id(F.col("source_platform"), F.col("source_posting_id")).isNotNull().alias("embeds")
    return enriched, materialize(resolve.firm_positions(position_traits(enriched, embeds), links))


def resolve_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each advert's position id beside what its position's adverts tell together.

    One row per advert: the consolidated row of its position carries the sites, salary range,
    title, skills and dates.
    """
    enriched, pos = resolved_adverts(spark, root, *POSITION_INPUT)
    short = {c: F.unhex(F.md5(c)) for c in ("posting_id", "position_id")}  # a quarter of the ids' length
    rows = position_rows(enriched.withColumn("posting_id", short["posting_id"]), pos.withColumns(short))
    known = resolve.consolidate_positions(materialize(rows.drop("posting_id"))).withColumnRenamed("position_id", "_position")
    return pos.select("position_id", "posting_id", short["position_id"].alias("_position")).join(known, "_position").drop("_position")


def assign_position_ids(spark: SparkSession, root: str) -> DataFrame:
    """The id and size of each advert's position, so an opening counts once however many sites carry it."""
    return resolved_adverts(spark, root)[1]


def refresh_positions(spark: SparkSession, root: str, table_root: str, runs: int = 3, stop_after: int | None = None) -> DataFrame:
    """Place the landed batches into the positions stored under ``table_root``, in ``runs`` runs; return all positions.

    Batches that were placed before are skipped. ``stop_after`` ends the job after so many runs, as a stop would.
    """
    landed = read_table(spark, root, "postings").select(*std.RAW_COLUMNS)
    titles = taxonomy(spark, root)

    def traits(copies: DataFrame) -> DataFrame:
        return position_traits(std.enrich(copies, titles), "source_platform", "source_posting_id", "fetched_at", "batch_id")

    placed = 0
    for ids in split_runs(batch_ids(landed), runs):
        placed += positions.place_batches(spark, landed, table_root, ids, traits)
        if placed == stop_after:
            break
    return positions.stored_positions(spark, table_root)


def incremental_position_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Each advert's position after three daily runs, each of which placed only what had landed since.

    Unlike the ids of ``assign_position_ids``, these stay the same from run to run.
    """
    return refresh_positions(spark, root, work_path(spark, "positions"))


def evaluate_resolved_positions(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise precision, recall and F1 of the rule-based positions against the answer key."""
    _, pos = resolved_adverts(spark, root)
    return resolve.evaluate_clusters(pos, read_table(spark, root, "answer_key"))


# What position_traits and the origin links read, and what position_rows and the links do.
TRAIT_INPUT = ["posting_id", "source_platform", "source_posting_id", "company_key", "canonical_title", "title_n", "tier", "location",
               "salary_min", "salary_max"]
POSITION_INPUT = ["posting_id", "source_platform", "source_posting_id", "salary_min", "salary_max", "salary_type",
                  "canonical_title", "tier", "skills", "preferred", "posted_date", "fetched_at"]


def position_rows(enriched: DataFrame, positions: DataFrame) -> DataFrame:
    """Standard fields of each advert with its position_id."""
    return enriched.select("posting_id", "source_platform", "salary_min", "salary_max", "salary_type",
                           "canonical_title", "tier", "skills", "preferred", "posted_date", "fetched_at").hint("merge").join(
        positions.select("posting_id", "position_id"), "posting_id")


def consolidate_positions(spark: SparkSession, root: str) -> DataFrame:
    """One row per origin-link position with the best-known fields of its adverts."""
    enriched = materialize(current_fields(spark, root).select(*POSITION_INPUT))
    pos = positions_from_links(enriched.select("posting_id", "source_platform", "source_posting_id"))
    return resolve.consolidate_positions(materialize(position_rows(enriched, pos)))


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per advert of a multi-site position: omitted items and salary, scheme or tier disagreement."""
    enriched = materialize(current_fields(spark, root).select(*POSITION_INPUT))
    pos = positions_from_links(enriched.select("posting_id", "source_platform", "source_posting_id"))
    return resolve.compare_sources(materialize(position_rows(enriched, pos.filter("size > 1"))))


WEIGHED_FIELDS = ["canonical_title", "tier", "location", "salary_min", "salary_type"]


def estimate_match_weights(spark: SparkSession, root: str) -> DataFrame:
    """Agreement rates among true (m) and false (u) candidate pairs and log2(m/u) weights, per field."""
    tier = F.when(~F.col("tier").isin(*rules.TIER_EXCEPTIONS), F.col("tier"))
    adverts = enriched_postings(spark, root).select("posting_id", *resolve.BLOCK, *WEIGHED_FIELDS).withColumn("tier", tier)
    roles = read_table(spark, root, "answer_key").select("posting_id", "role_id").dropDuplicates(["posting_id"])
    counts = resolve.agreement_counts(adverts.join(roles, "posting_id"), WEIGHED_FIELDS)
    m = F.when(F.col("n_match") > 0, F.col("match_agree") / F.col("n_match"))
    u = F.when(F.col("n_nonmatch") > 0, F.col("nonmatch_agree") / F.col("n_nonmatch"))
    weight = F.when((F.col("m") > 0) & (F.col("u") > 0), F.log2(F.col("m") / F.col("u")))
    return counts.withColumns({"m": m, "u": u}).select("field", "n_match", "n_nonmatch", "m", "u", weight.alias("weight"))


def learn_match_weights(spark: SparkSession, root: str) -> DataFrame:
    """How much each agreeing field speaks for one position, learned without any label."""
    tier = F.when(~F.col("tier").isin(*rules.TIER_EXCEPTIONS), F.col("tier"))
    enriched = std.enrich(current_postings(spark, root, std.RAW_COLUMNS), taxonomy(spark, root))
    adverts = materialize(enriched.select(*resolve.BLOCK, *WEIGHED_FIELDS).withColumn("tier", tier))
    within = weights.agreement_patterns(adverts, WEIGHED_FIELDS, resolve.BLOCK, by_size=True)
    in_all = weights.agreement_patterns(adverts, WEIGHED_FIELDS, weights.SEPARATE)
    rows = []
    for field, pairs, m, u in zip(WEIGHED_FIELDS, *weights.fit_weights(within, in_all, len(WEIGHED_FIELDS)), strict=True):
        rows.append((field, int(pairs), float(m) if pairs else None, float(u) if pairs else None))
    weight = F.when((F.col("m") > 0) & (F.col("u") > 0), F.log2(F.col("m") / F.col("u")))
    return spark.createDataFrame(rows, "field string, pairs bigint, m double, u double").withColumn("weight", weight)


def find_reworded_items(spark: SparkSession, root: str) -> DataFrame:
    """Per advert, how many preferred items of its position's fullest advert it has, words differently, or leaves out."""
    enriched, positions_of = resolved_adverts(spark, root, "preferred")
    lists = enriched.select("posting_id", F.array_distinct(F.transform(F.coalesce("preferred", F.array()), lambda x: F.lower(x))).alias("list"))
    texts = lists.select(F.explode("list").alias("item")).distinct()
    known = skills_in_text(texts, "item", skill_aliases(spark, root), key="item")
    items = lists.select(resolve.short_id("posting_id").alias("_id"), F.explode("list").alias("item")).join(known, "item").groupBy("_id").agg(
        F.collect_list(F.struct("item", "skills")).alias("items"))
    none = F.array().cast(items.schema["items"].dataType)
    several = positions_of.filter("size > 1")  # a single advert has none to be compared with
    adverts = several.select("posting_id", resolve.short_id("position_id").alias("position_id"), resolve.short_id("posting_id").alias("_id")).join(
        items, "_id", "left").drop("_id").withColumn("items", F.coalesce("items", none))
    return find_reworded(materialize(adverts))


def compare_matchers(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of a plain rule and of the positions, each with the interval that other companies might have given."""
    enriched, positions_of = resolved_adverts(spark, root)
    plain = F.when(F.col("company_key").isNull(), F.col("posting_id")).otherwise(F.to_json(F.struct("company_key", "canonical_title", "tier", "location")))
    roles = read_table(spark, root, "answer_key").select("posting_id", "role_id").dropDuplicates(["posting_id"])
    adverts = enriched.select("posting_id", "company_key", resolve.short_id(plain).alias("plain")).join(positions_of.select(
        "posting_id", resolve.short_id("position_id").alias("assigned")), "posting_id").join(roles, "posting_id")
    counts = materialize(company_pairs(adverts, ["plain", "assigned"], "role_id"))
    columns = ["plain", "plain_low", "plain_high", "assigned", "assigned_low", "assigned_high", "gain_low", "gain_high"]
    return spark.createDataFrame(compare_scores(counts, "plain", "assigned"), "measure string, " + ", ".join(f"{c} double" for c in columns))


def golden_pair_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Matching rules scored on the golden adverts: firm same-position pairs found, false merges.

    Expected labels come from the case annotations: adverts of one repost or coverage-gap case
    are the same position; adverts of a blended-tier case differ in level; adverts of a
    negative-control case sit at different companies. The rules see only advert fields, and merge
    within a company alone; ``company_alike`` counts the look-alikes that nothing else keeps apart.
    """
    g = read_table(spark, root, "golden_postings")
    g = g.withColumn("posting_id", F.sha2(F.concat_ws("|", "case_id", "platform", "url", "title"), 256))
    g = g.withColumn("_k_raw_title", nfkc(F.col("title"))).withColumn("_k_requirements_raw", nfkc(
        F.col("required_experience_summary")))
    # The experience column is an annotator's summary ("same as the base advert"), not the
    # advert's text, so it gives no tier: levels come from the title's markers only.
    g = g.withColumn("tier", F.lit("unknown")).withColumn("tier_blended", F.lit(False))
    g = g.withColumn("title_n", F.lower(F.col("_k_raw_title"))).withColumn("company_key", company_key("company"))
    g = map_titles(g, "title_n", taxonomy(spark, root))
    feats = g.select(
        "posting_id", "case_id", "case_type", "company_key", "job_family_group", "canonical_title",
        title_core("title_n").alias("title_core"),
        char_bigrams(F.regexp_replace(F.col("title_n"), f"{WHITE_SPACE}+", "")).alias("title_bigrams"),
        "tier", "tier_blended",
        contains_any(F.col("_k_raw_title"), rules.LEVEL_MARKERS).alias("level_marker"),
        F.array().cast("array<string>").alias("requirements_bigrams"),
        F.col("salary_min_man_yen").try_cast("int").alias("salary_min"), F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("string").alias("embedded_id"), F.col("posting_id").alias("source_posting_id"),
        F.lit(None).cast("string").alias("source_platform"))
    # Adverts meet when they share a company, as in production, or a case, which says what they are.
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("key")) for c in ("company_key", "case_id")]))
    sides = [feats.select(keys.alias("shared"), *[F.col(c).alias(f"{side}_{name}") for c, name in (
        ("posting_id", "id"), ("company_key", "company"), ("case_id", "case"), ("case_type", "type"))]).filter("shared.key is not null") for side in ("left", "right")]
    pairs = sides[0].join(sides[1], "shared").filter("left_id < right_id").drop("shared").distinct()
    scored = resolve.match_pairs(pairs.select("left_id", "right_id"), feats.drop("case_id", "case_type")).select("left_id", "right_id", "label")
    same_case = F.col("left_case") == F.col("right_case")
    kinds = {
        "firm": same_case & F.col("left_type").isin("exact_match_repost", "coverage_gap_and_comp_structure"),
        "level": same_case & (F.col("left_type") == "blended_tier"),
        "company": same_case & (F.col("left_type") == "negative_control"),
        "cross_case": ~same_case,
    }
    alike = F.col("label") == "same"
    merged = alike & (F.col("left_company") == F.col("right_company"))
    results = {"firm": "found", "level": "merged", "company": "merged", "cross_case": "merged"}
    return scored.join(pairs, ["left_id", "right_id"]).groupBy(F.col("left_type").alias("case_type")).agg(
        *[c for kind, is_kind in kinds.items() for c in (
            F.count_if(is_kind).alias(f"{kind}_pairs"), F.count_if(is_kind & merged).alias(f"{kind}_{results[kind]}"))],
        F.count_if(kinds["company"] & alike).alias("company_alike"))


def learned_match_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train a pairwise classifier on answer-key labels and score the held-out companies' pairs.

    Saves the fitted model and a metrics table (test precision, recall and F1 of the model
    and of the baseline rule) under ``out``.
    """
    from kyujin.operators import learn

    out = out or work_path(spark, "match-model")
    ensure_checkpoint_dir(spark)
    roles = read_table(spark, root, "answer_key").select("posting_id", "role_id").dropDuplicates(["posting_id"])
    adverts = materialize(match_features(enriched_postings(spark, root)).join(roles, "posting_id"))
    model = learn.train(learn.training_pairs(adverts).checkpoint())
    model.write().save(f"{out}/model")
    # Kept without the features, which are many times as large.
    scored = learn.score(model, adverts).select("left_id", "right_id", "p_same", "predicted", "is_match", "baseline").checkpoint()
    metrics = (learn.pair_metrics(scored).withColumn("rule", F.lit("model"))
               .unionByName(learn.pair_metrics(scored.withColumn("_b", F.col("baseline") > 0), "_b")
                            .withColumn("rule", F.lit("baseline"))))
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    return scored.select("left_id", "right_id", "p_same", "predicted")
