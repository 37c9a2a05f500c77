"""Entity resolution: which adverts across sites describe one position.

Steps, each a Spark job over the canonical adverts:

* ``link_by_origin_id``   reposts that embed the origin advert's site ID (an equi-join)
* ``connected_components`` positions as components of 'same' edges (iterated min-label
  propagation with reliable checkpoints; fails loudly when it does not converge)
* ``block_sizes`` / ``candidate_pairs``  pairs within (company key, job family) blocks; a
  large block is split into salted sub-blocks so no single task builds all of its pairs
* ``title_similarity_pairs``  MinHash LSH over title bigrams to sub-block large companies
* ``match_pairs``         rule scores labelled same / related_tier / different
* ``consolidate_positions`` / ``compare_sources``  one row per position; per-source gaps
* ``evaluate_clusters``   pairwise precision / recall / F1 from contingency counts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kyujin import rules
from kyujin.functions.ids import embedded_origin_id
from kyujin.functions.text import char_bigrams
from kyujin.session import ensure_checkpoint_dir

# ---------------------------------------------------------------- origin links


def link_by_origin_id(current: DataFrame, origin_platform: str = "geekly", with_company: bool = False) -> DataFrame:
    """(origin_id, repost_id, repost_platform, embedded_id) for reposts naming an origin advert, if asked with origin_company."""
    company = ["origin_company"] if with_company else []
    reposts = current.select(
        F.col("posting_id").alias("repost_id"), F.col("source_platform").alias("repost_platform"),
        embedded_origin_id(F.col("source_platform"), F.col("source_posting_id")).alias("embedded_id"),
    ).filter(F.col("embedded_id").isNotNull())
    origins = current.filter(F.col("source_platform") == origin_platform).select(
        F.col("posting_id").alias("origin_id"), F.col("source_posting_id").alias("embedded_id"), *[F.col("company_key").alias(c) for c in company])
    return origins.join(reposts, "embedded_id").select("origin_id", "repost_id", "repost_platform", "embedded_id", *company)


# ---------------------------------------------------------------- connected components


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "posting_id",
                         src: str = "src", dst: str = "dst", max_iterations: int = 100,
                         pointer_jumping: bool = True) -> DataFrame:
    """(node, position_id, size): each node labelled by the smallest node id of its component.

    Edges are undirected. Only nodes that touch an edge take part in the iterations; each
    round moves every node to the smallest label among itself and its neighbours, then to
    its label's label (pointer jumping, so a chain needs about log2 of its length rounds),
    and is checkpointed (under spark.checkpoint.dir) to cut the lineage. A run that has not
    converged after ``max_iterations`` rounds raises instead of returning partial components.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed(
        "a", "v").checkpoint()
    converged = False
    for _ in range(max_iterations):
        msgs = e.join(labels, e.a == labels.v).select(F.col("b").alias("v"), F.col("label").alias("cand"))
        step = labels.join(msgs.groupBy("v").agg(F.min("cand").alias("cand")), "v", "left").select(
            "v", F.least("label", F.coalesce("cand", "label")).alias("label"), F.col("label").alias("_old"))
        # Pointer jumping: a node also takes its label's label, so long chains shrink by
        # half each round instead of by one edge.
        if pointer_jumping:
            hop = step.select(F.col("v").alias("_lv"), F.col("label").alias("_ll"))
            new = step.join(hop, step.label == hop._lv, "left").select(
                "v", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old")
        else:
            new = step
        new = new.withColumn("_chg", F.col("label") < F.col("_old")).drop("_old").checkpoint()
        changed = new.filter(F.col("_chg")).limit(1).count()
        labels = new.drop("_chg")
        if changed == 0:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")
    ids = nodes.select(F.col(node).alias("v")).distinct()
    out = ids.join(labels, "v", "left").select(F.col("v").alias(node), F.coalesce("label", "v").alias("position_id"))
    sizes = out.groupBy("position_id").agg(F.count("*").alias("size"))
    return out.join(sizes, "position_id").select(node, "position_id", "size")


# ---------------------------------------------------------------- evaluation


def short_id(column: str | F.Column) -> F.Column:
    """16 bytes that stand for an id, a quarter of its length, where ids are only compared."""
    return F.unhex(F.md5(column))


def evaluate_clusters(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Pairwise tp / fp / fn, precision, recall, F1 and wrongly merged negative controls.

    ``predicted``: (posting_id, position_id); ``truth``: (posting_id, role_id, is_negative_control).
    Pairs are counted as n(n-1)/2 over contingency cells; no pair is ever materialised.
    """
    ensure_checkpoint_dir(truth.sparkSession)
    t = truth.select(short_id("posting_id").alias("advert"), "role_id", (F.col("is_negative_control") == "True").alias("neg")).dropDuplicates(["advert"])
    found = predicted.select(short_id("posting_id").alias("advert"), short_id("position_id").alias("position"))
    sets = t.join(found, "advert", "left").groupBy(F.coalesce("position", "advert").alias("position"), "role_id").agg(
        F.count("*").alias("n"), F.count_if("neg").alias("negs")).checkpoint()

    def pairs(n):
        return F.sum(F.expr("n * (n - 1) div 2")).cast("bigint")

    cells = sets.agg(pairs(F.col("n")).alias("v"))
    pos = sets.groupBy("position").agg(F.sum("n").alias("n"), F.min("role_id").alias("lo"),
                                       F.max("role_id").alias("hi"), F.sum("negs").alias("negs"))
    pred_pairs = pos.agg(pairs(F.col("n")).alias("v"))
    merged = pos.agg(F.coalesce(F.sum(F.when(F.col("lo") != F.col("hi"), F.col("negs"))), F.lit(0)).cast("bigint").alias("v"))
    true_pairs = sets.groupBy("role_id").agg(F.sum("n").alias("n")).agg(pairs(F.col("n")).alias("v"))
    m = (cells.select(F.lit("tp").alias("k"), "v")
         .unionByName(pred_pairs.select(F.lit("pred").alias("k"), "v"))
         .unionByName(true_pairs.select(F.lit("true").alias("k"), "v"))
         .unionByName(merged.select(F.lit("neg").alias("k"), "v")))
    one = m.agg(*[F.coalesce(F.max(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).alias(k)
                  for k in ("tp", "pred", "true", "neg")])
    tp, fp, fn = F.col("tp"), F.col("pred") - F.col("tp"), F.col("true") - F.col("tp")
    out = one.select(tp.alias("tp"), fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"), F.col("neg"))
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select("tp", "fp", "fn", "precision", "recall", "f1",
                                           F.col("neg").alias("negatives_merged"))


# ---------------------------------------------------------------- blocking

BLOCK = ["company_key", "job_family_group"]
MOST_BUCKETS = 16  # 256 tasks for one block


def block_sizes(df: DataFrame, limit: int = 1000) -> DataFrame:
    """Adverts and pairs per (company_key, job_family_group) block; blocks over ``limit`` flagged."""
    g = df.filter(F.col("company_key").isNotNull()).groupBy(*BLOCK).agg(F.count("*").alias("postings"))
    return g.withColumn("pairs", F.expr("postings * (postings - 1) div 2")).withColumn(
        "oversized", F.col("postings") > limit).select(*BLOCK, "postings", "pairs", "oversized")


def bucket_count(rows: F.Column, rows_per_task: int) -> F.Column:
    """Into how many buckets a block is dealt. Each row is copied twice as often, so their number is bounded."""
    return F.least(F.ceil(rows / F.lit(rows_per_task)), F.lit(MOST_BUCKETS)).cast("int")


def self_pairs(df: DataFrame, block: list[str], id_col: str, rows_per_task: int = 2000,
                       payload: list[str] | None = None) -> DataFrame:
    """All id pairs (left < right) within each block, with large blocks split over many tasks.

    A block of n rows gets s = ceil(n / rows_per_task) buckets, but no more than MOST_BUCKETS; a row
    in bucket b is sent to the s cells (b, t) on the left and (t, b) on the right, so each pair of
    rows meets in exactly one cell, and what is moved grows with the rows, not with their pairs. ``payload``
    columns travel with each side as ``l_<col>`` and ``r_<col>``, so pairs can be scored in
    the same stage without joining the rows back.
    """
    payload = payload or []
    sizes = df.groupBy(*block).agg(F.count("*").alias("_n")).select(
        *[F.col(c).alias(f"_sz_{c}") for c in block], "_n")
    sized = df.join(sizes, [df[c].eqNullSafe(sizes[f"_sz_{c}"]) for c in block]).select(
        *[df[c] for c in df.columns], bucket_count(F.col("_n"), rows_per_task).alias("_s"))
    sized = sized.withColumn("_b", F.pmod(F.xxhash64(F.col(id_col)), F.col("_s")).cast("int"))
    cells = F.sequence(F.lit(0), F.col("_s") - 1)
    left = sized.select(*[F.col(c).alias(c) for c in block], F.col(id_col).alias("left_id"),
                        *[F.col(c).alias(f"l_{c}") for c in payload],
                        F.col("_b").alias("_i"), F.explode(cells).alias("_j"))
    right = sized.select(*[F.col(c).alias(f"_r_{c}") for c in block], F.col(id_col).alias("right_id"),
                         *[F.col(c).alias(f"r_{c}") for c in payload],
                         F.explode(cells).alias("_ri"), F.col("_b").alias("_rj"))
    cond = [left[c].eqNullSafe(right[f"_r_{c}"]) for c in block] + [left["_i"] == right["_ri"], left["_j"] == right["_rj"],
                                                                 left["left_id"] < right["right_id"]]
    # Spark can't foresee how many rows the cells hold, so no side may go to every executor whole.
    return left.hint("merge").join(right, cond).select("left_id", "right_id", *block,
                                         *[f"l_{c}" for c in payload], *[f"r_{c}" for c in payload])


def candidate_pairs(df: DataFrame, rows_per_task: int = 2000) -> DataFrame:
    """Every pair of adverts sharing a non-null company_key and a job family (nulls equal)."""
    keyed = df.filter(F.col("company_key").isNotNull()).select("posting_id", *BLOCK)
    return self_pairs(keyed, BLOCK, "posting_id", rows_per_task)


# ---------------------------------------------------------------- title similarity


def title_bigrams(title) -> F.Column:
    """Bigram set of a title compared for similarity (NFKC, lower case, no white space)."""
    return char_bigrams(title)


def jaccard(a, b) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def numbered_sets(df: DataFrame, columns: list[str]) -> DataFrame:
    """Array columns as sets of 64-bit hashes, which ``set_similarities`` compares far faster than texts."""
    return df.withColumns({c: F.array_distinct(F.transform(c, lambda x: F.xxhash64(x))) for c in columns})


def set_similarities(pairs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, by new name, the Jaccard similarity of the sets in ``l_<column>`` and ``r_<column>``."""
    shared = pairs.withColumns({f"_{name}": F.size(F.array_intersect(f"l_{c}", f"r_{c}")) for name, c in columns.items()})
    either = {name: F.size(f"l_{c}") + F.size(f"r_{c}") - F.col(f"_{name}") for name, c in columns.items()}
    return shared.withColumns({name: F.when(n == 0, F.lit(0.0)).otherwise(F.col(f"_{name}") / n) for name, n in either.items()})


def title_similarity_pairs(df: DataFrame, threshold: float = 0.5, bands: int = 40, rows: int = 3,
                           seed: int = 7, rows_per_task: int = 2000) -> DataFrame:
    """Pairs in one block whose title-bigram Jaccard reaches ``threshold``, found by MinHash LSH.

    ``df`` needs posting_id, company_key, job_family_group and ``bigrams`` (an array).
    Adverts of a block that share a bigram set form one title group, so LSH runs over the
    distinct titles of each block, not over adverts. With 40 bands of 3 rows a title pair at
    Jaccard 0.5 becomes a candidate with probability 0.995; candidates are then scored
    exactly, so every output pair and its similarity are exact. Pairs inside one title group
    (similarity 1) are built with the salted self-pairing of ``candidate_pairs``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    k = bands * rows
    base = (df.filter(F.col("company_key").isNotNull() & (F.size("bigrams") > 0))
            .select("posting_id", *BLOCK, F.array_sort(F.array_distinct("bigrams")).alias("tb"))).checkpoint()
    seeds = F.array(*[F.lit(seed * 1000 + i) for i in range(k)])
    sig = base.select(*BLOCK, "tb").distinct().select(
        *BLOCK, "tb", F.monotonically_increasing_id().alias("title"), F.transform(
            seeds, lambda sd: F.array_min(F.transform(F.col("tb"), lambda g: F.xxhash64(sd, g)))).alias("_sig")).checkpoint()
    # From here on titles go by number. Spark can't foresee how many rows the bands make, and
    # would send them to every executor through the driver; so the large joins are sorted ones.
    banded = sig.select(*BLOCK, "title", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("_sig"), b * rows + 1, rows)))).alias("_band", "_h"))
    left = banded.withColumnRenamed("title", "lt")
    right = banded.select(*[F.col(c).alias(f"_r_{c}") for c in BLOCK], F.col("title").alias("rt"),
                          F.col("_band").alias("_rband"), F.col("_h").alias("_rh"))
    cond = [left[c].eqNullSafe(right[f"_r_{c}"]) for c in BLOCK] + [
        left["_band"] == right["_rband"], left["_h"] == right["_rh"], left["lt"] < right["rt"]]
    found = left.hint("merge").join(right, cond).select("lt", "rt").distinct()
    lsets, rsets = (sig.select(F.col("title").alias(t), F.col("tb").alias(f"{t}_set")) for t in ("lt", "rt"))
    similar = (found.hint("merge").join(lsets, "lt").hint("merge").join(rsets, "rt")
               .select("lt", "rt", jaccard(F.col("lt_set"), F.col("rt_set")).alias("similarity"))
               .filter(F.col("similarity") >= threshold))
    # Expand title pairs to advert pairs (each advert pair once, left_id < right_id).
    named = sig.select(*[F.col(c).alias(f"_t_{c}") for c in [*BLOCK, "tb"]], "title")
    members = base.hint("merge").join(named, [base[c].eqNullSafe(named[f"_t_{c}"]) for c in [*BLOCK, "tb"]]).select(
        "posting_id", "title").checkpoint()
    across = (similar.hint("merge").join(members.select(F.col("title").alias("lt"), F.col("posting_id").alias("a")), "lt")
              .hint("merge").join(members.select(F.col("title").alias("rt"), F.col("posting_id").alias("b")), "rt")
              .select(F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id"), "similarity"))
    within = self_pairs(members, ["title"], "posting_id", rows_per_task).select("left_id", "right_id", F.lit(1.0).alias("similarity"))
    return across.unionByName(within)


# ---------------------------------------------------------------- pair scoring

MATCH_FEATURES = ["posting_id", "company_key", "job_family_group", "canonical_title", "title_core", "title_bigrams",
                  "tier", "tier_blended", "level_marker", "requirements_bigrams", "salary_min", "location",
                  "embedded_id", "source_posting_id", "source_platform"]
SETS = ["title_bigrams", "requirements_bigrams"]


def _known_tier(c):
    return F.when(~c.isin(*rules.TIER_EXCEPTIONS), c)


def match_pairs(pairs: DataFrame, features: DataFrame | None = None, same_threshold: float = 4.0) -> DataFrame:
    """Score candidate pairs and label them same / related_tier / different.

    Rules, in order: an origin-ID link is 'same'; two known, unblended, different tiers, or an
    unknown tier where only one side carries a level marker, are 'related_tier' if the titles
    agree and 'different' if not; otherwise a weighted sum of field agreements (missing fields skipped)
    decides 'same' at ``same_threshold``. ``pairs`` either carries ``l_``/``r_`` feature
    columns already (see ``scored_candidate_pairs``), sets as ``numbered_sets`` makes them, or is
    joined to ``features`` here.
    """
    if features is not None:
        f = features.select(*MATCH_FEATURES)
        f = numbered_sets(f, SETS)
        lf = f.select(*[F.col(c).alias(f"l_{c}") for c in f.columns])
        rf = f.select(*[F.col(c).alias(f"r_{c}") for c in f.columns])
        p = pairs.select("left_id", "right_id").join(lf, F.col("left_id") == F.col("l_posting_id")).join(
            rf, F.col("right_id") == F.col("r_posting_id"))
    else:
        p = pairs
    p = set_similarities(p, {"title_similarity": "title_bigrams", "requirements_similarity": "requirements_bigrams"})
    origin_link = (
        (F.col("l_source_platform") == "geekly") & (F.col("r_embedded_id") == F.col("l_source_posting_id"))
        | (F.col("r_source_platform") == "geekly") & (F.col("l_embedded_id") == F.col("r_source_posting_id")))
    lt, rt = _known_tier(F.col("l_tier")), _known_tier(F.col("r_tier"))
    tiers_split = (lt.isNotNull() & rt.isNotNull() & (lt != rt) & ~F.col("l_tier_blended") & ~F.col("r_tier_blended"))
    marker_split = ((lt.isNull() | rt.isNull()) & (F.col("l_level_marker") != F.col("r_level_marker")))
    title_sim, req_sim = F.col("title_similarity"), F.col("requirements_similarity")
    same_title = F.col("l_canonical_title") == F.col("r_canonical_title")
    # Monthly salary texts are rounded, so annual figures of one position differ by up to 6.
    sal_close = F.abs(F.col("l_salary_min") - F.col("r_salary_min")) <= 6
    same_location = F.col("l_location") == F.col("r_location")
    same_core = F.col("l_title_core") == F.col("r_title_core")
    score = (
        # Each term is null when a side lacks the field, and a missing field counts as neither.
        F.coalesce(F.when(same_title, 2.5).when(~same_title, -6.0), F.when(same_core, 2.5),
                   F.when(title_sim >= 0.5, 1.0).otherwise(-1.0))
        + F.coalesce(F.when(lt == rt, 2.0).when(lt != rt, -6.0), F.lit(0.0))
        + F.coalesce(F.when(same_location, 2.0).when(~same_location, -3.0), F.lit(0.0))
        + F.coalesce(F.when(sal_close, 3.0).when(~sal_close, -2.0), F.lit(0.0))
        + F.when(req_sim >= 0.6, 1.0).otherwise(0.0)
    )
    titles_agree = F.coalesce(same_title, same_core, F.lit(False))
    label = (F.when(origin_link, F.lit("same"))
             .when((tiers_split | marker_split) & titles_agree, F.lit("related_tier"))
             .when(tiers_split | marker_split, F.lit("different"))
             .when(score >= same_threshold, F.lit("same"))
             .otherwise(F.lit("different")))
    return p.select("left_id", "right_id", F.round(score, 3).alias("score"), title_sim, req_sim, origin_link.alias("origin_link"), label.alias("label"))


def scored_candidate_pairs(features: DataFrame, rows_per_task: int = 2000, same_threshold: float = 4.0) -> DataFrame:
    """Candidate pairs built with their features in one salted self-join, then scored."""
    keyed = numbered_sets(features.filter(F.col("company_key").isNotNull()).select(*MATCH_FEATURES), SETS)
    payload = [c for c in MATCH_FEATURES if c not in ("posting_id",)]
    pairs = self_pairs(keyed, BLOCK, "posting_id", rows_per_task,
                               payload)
    return match_pairs(pairs, None, same_threshold)


def agreement_counts(adverts: DataFrame, fields: list[str]) -> DataFrame:
    """Per field, candidate pairs that know it on both sides and how many agree, by whether their role_id is the same.

    Candidates share a block. Pairs are counted as n(n-1)/2 over groups of adverts, and never built.
    """
    spark = adverts.sparkSession
    ensure_checkpoint_dir(spark)
    known = F.filter(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in fields]),
                     lambda x: x["value"].isNotNull())
    cells = adverts.filter(F.col("company_key").isNotNull() & F.col("role_id").isNotNull()).select(
        *BLOCK, "role_id", F.explode(known).alias("x")).groupBy(*BLOCK, "role_id", "x.field", "x.value").agg(
        F.count("*").alias("n")).checkpoint()
    out = spark.createDataFrame([(c,) for c in fields], "field string")
    for name, keys in {"pairs": [], "n_match": ["role_id"], "agree": ["value"], "match_agree": ["role_id", "value"]}.items():
        groups = cells.groupBy("field", *BLOCK, *keys).agg(F.sum("n").alias("n"))
        out = out.join(groups.groupBy("field").agg(F.sum(F.expr("n * (n - 1) div 2")).alias(name)), "field", "left").fillna(0, [name])
    return out.select("field", "n_match", (F.col("pairs") - F.col("n_match")).alias("n_nonmatch"), "match_agree",
                      (F.col("agree") - F.col("match_agree")).alias("nonmatch_agree"))


# ---------------------------------------------------------------- positions

EMPLOYER = ["company_key", "location"]
TRAITS = ["title", "tier", "month", "span"]
RAISE_STEP = 2  # months' pay, in man-yen, between two versions of a salary whose bounds rose together


def firm_positions(adverts: DataFrame, links: DataFrame) -> DataFrame:
    """(posting_id, position_id, size) of every advert, without comparing adverts pair by pair.

    ``adverts`` has posting_id, company_key, location, title (null outside the taxonomy),
    title_core, tier, salary_min and salary_max, null where unknown; ``links`` names the origin
    advert of each repost, and may have its company as origin_company. If adverts have ``embeds``,
    only those where it is true can be reposts. A repost and its origin at one company are one unit that knows what
    either knows. Sites round the pay of a month, so salaries are compared by it, and by the
    span between their bounds, which tells apart positions that start alike.

    Units that know every trait form groups by them. Those that lack some join the one group
    that fits what they know, from those that lack least on. If several groups fit, the unit
    stays alone, so it can never join two; if none fits, units that know and lack the same form
    a group. Adverts without a company stay alone. Ids are the smallest posting_id.
    """
    if "origin_company" not in links.columns:
        links = links.join(adverts.select(F.col("posting_id").alias("origin_id"), F.col("company_key").alias("origin_company")), "origin_id")
    origin = links.groupBy("repost_id").agg(F.min(F.struct("origin_id", "origin_company")).alias("of"))
    of_origin = F.col("company_key").isNull() | (F.col("company_key") == F.col("of.origin_company"))
    month = F.bround(F.col("salary_min") / 12).cast("bigint")
    unit = F.coalesce(F.when(of_origin, F.col("of.origin_id")), "posting_id")
    may = adverts.filter("embeds") if "embeds" in adverts.columns else adverts
    known = may.join(origin, may.posting_id == origin.repost_id, "left").select(*adverts.columns, "of")
    if "embeds" in adverts.columns:  # the others, which are most, needn't move to find no origin
        known = known.unionByName(adverts.filter("not embeds"), allowMissingColumns=True)
    rows = known.select(
        "posting_id", F.unhex(F.md5(unit)).alias("unit"), "company_key",  # units go by 16 bytes, as every step below moves them
        "location", "title", "title_core", "tier", month.alias("month"),
        (F.col("salary_max") - F.col("salary_min")).cast("bigint").alias("span")).checkpoint()
    units = rows.groupBy("unit").agg(*[F.min(c).alias(c) for c in [*EMPLOYER, *TRAITS, "title_core"]]).filter(
        F.col("company_key").isNotNull()).withColumns({
            "location": F.coalesce("location", F.lit("")),
            "title_core": F.when(F.col("title").isNull(), F.col("title_core"))}).checkpoint()

    like = [*EMPLOYER, "title", "tier", "span"]
    by_pay = Window.partitionBy(*like).orderBy("month")
    runs = units.dropna(subset=TRAITS).groupBy(*like, "month").agg(F.min("unit").alias("first_unit")).withColumn(
        "rise", F.col("month") - F.lag("month").over(by_pay)).withColumn(
        "run", F.count_if(F.coalesce(F.col("rise") > RAISE_STEP, F.lit(False))).over(by_pay))
    groups = runs.withColumn("group", F.min("first_unit").over(Window.partitionBy(*like, "run"))).select(
        *EMPLOYER, *TRAITS, "group").checkpoint()
    joined = units.dropna(subset=TRAITS).join(groups, [*EMPLOYER, *TRAITS]).select("unit", "group")

    pay = [["span"], ["month", "span"]]
    rest = [[*some, *lacking] for some in (["tier"], ["title"], ["title", "tier"]) for lacking in ([], *pay)]
    for lacks in ([pay[0]], [pay[1]], rest):
        placed, formed = _join_groups(units, groups, lacks)
        joined, groups = joined.unionByName(placed), groups.unionByName(formed)
    placed = rows.select("posting_id", "unit").join(joined, "unit", "left").withColumn("group", F.coalesce("group", "unit"))
    together = Window.partitionBy("group")
    return placed.select("posting_id", F.min("posting_id").over(together).alias("position_id"), F.count("*").over(together).alias("size"))


def _join_groups(units: DataFrame, groups: DataFrame, lacks: list[list[str]]) -> tuple[DataFrame, DataFrame]:
    """Place the units that lack exactly one of the given sets of traits: (unit, group), and the groups newly formed."""
    known = [*EMPLOYER, *TRAITS]
    views = F.array(*[_mark([F.when(F.lit(c not in lacking), F.col(c)) for c in known]) for lacking in lacks])
    fits = groups.select("group", F.explode(views).alias("seen")).groupBy("seen.a", "seen.b").agg(
        F.min("group").alias("group"), F.max("group").alias("last"))
    wanted = F.lit(False)
    for lacking in lacks:
        exact = F.lit(True)
        for c in TRAITS:
            exact &= F.col(c).isNull() if c in lacking else F.col(c).isNotNull()
        wanted |= exact
    marked = units.filter(wanted).select("unit", *known, "title_core", _mark([F.col(c) for c in known]).alias("seen")).select("*", "seen.*")
    some = marked.join(fits, ["a", "b"], "left").select("unit", *known, "title_core", "group", "last").checkpoint()
    new = some.filter(F.col("group").isNull()).withColumn("group", F.min("unit").over(Window.partitionBy(*known, "title_core")))
    placed = some.filter(F.col("group") == F.col("last")).select("unit", "group").unionByName(new.select("unit", "group"))
    return placed, new.filter("unit = group").select(*known, "group")


def _mark(values: list[F.Column]) -> F.Column:
    """128 bits that stand for these values, nulls included, to join by where the values themselves would be much to move."""
    nulls = sum((F.when(v.isNull(), 1 << k).otherwise(0) for k, v in enumerate(values)), F.lit(0))  # hashes pass over nulls
    return F.struct(*[F.xxhash64(F.lit(k), nulls, *values).alias(name) for k, name in enumerate("ab")])


def consolidate_positions(df: DataFrame) -> DataFrame:
    """One row per position_id: counts, sites, salary range, commonest title, skills, items, dates.

    Sets are collected from exploded values, so each buffer is bounded by the vocabulary,
    not by the size of the position.
    """
    base = df.groupBy("position_id").agg(
        F.count("*").alias("postings"),
        F.array_sort(F.collect_set("source_platform")).alias("platforms"),
        F.min("salary_min").alias("salary_min"), F.max("salary_max").alias("salary_max"),
        F.mode("canonical_title", True).alias("canonical_title"),  # the smallest of equally common ones
        F.min("posted_date").alias("first_posted"), F.max("fetched_at").alias("last_fetched"))
    skills = (df.select("position_id", F.explode("skills").alias("s")).groupBy("position_id")
              .agg(F.array_sort(F.collect_set("s")).alias("skills")))
    items = (df.select("position_id", F.explode("preferred").alias("s")).groupBy("position_id")
             .agg(F.array_sort(F.collect_set("s")).alias("preferred")))
    empty = F.array().cast("array<string>")
    out = base.join(skills, "position_id", "left").join(items, "position_id", "left")
    return out.select("position_id", "postings", "platforms", "salary_min", "salary_max", "canonical_title",
                      F.coalesce("skills", empty).alias("skills"), F.coalesce("preferred", empty).alias("preferred"),
                      "first_posted", "last_fetched")


def compare_sources(df: DataFrame) -> DataFrame:
    """Per advert of a multi-advert position: omitted items and salary / scheme / tier disagreement."""
    known_tier = _known_tier(F.col("tier"))
    pos = df.groupBy("position_id").agg(
        F.count("*").alias("_n"),
        (F.countDistinct("salary_min") >= 2).alias("salary_differs"),
        (F.countDistinct("salary_type") >= 2).alias("scheme_differs"),
        (F.countDistinct(known_tier) >= 2).alias("tier_differs")).filter(F.col("_n") >= 2)
    items = (df.select("position_id", F.explode("preferred").alias("s")).groupBy("position_id")
             .agg(F.collect_set("s").alias("_items")))
    j = df.select("posting_id", "position_id", "preferred").join(pos, "position_id").join(items, "position_id", "left")
    missing = F.array_sort(F.array_except(F.coalesce("_items", F.array().cast("array<string>")),
                                          F.coalesce("preferred", F.array().cast("array<string>"))))
    return j.select("posting_id", "position_id", missing.alias("missing_items"), "salary_differs",
                    "scheme_differs", "tier_differs")
