"""Licence places, whitening and shared prefixes against plain versions.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kyujin.llm import queries
from kyujin.llm.count_min import cells, count_digests, occurs_once
from kyujin.llm.licenses import LICENSES, index_licenses, words_of
from kyujin.llm.prefix_trie import build_trie, hash_lists
from kyujin.llm.whitening import fit_whitening, principal_axes

WORDS = ["under", "the", "MIT", "License", "mit", "apache", "LICENSE", "version", "2", "cc", "by", "nc", "été", "x"]
MIT = LICENSES[0].text


def found(spark, texts, **more):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "id int, text string, places string")
    index = index_licenses(docs, **more)
    return [r.found.asDict(True) for r in docs.select("id", index.scan(F.col("text")).alias("found")).orderBy("id").collect()]


def test_notices_are_found_wherever_their_words_stand(spark):
    draw = random.Random(5)
    texts = [draw.choice(["", " ", "-"]) + "".join(w + draw.choice([" ", "-", "\n", ", ", "\x00"]) for w in draw.choices(WORDS, k=draw.randint(0, 200))) for _ in range(300)]
    texts += [None, "", "under the mit license " * 30_000]
    for text, got in zip(texts, found(spark, texts), strict=True):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = [(k, n) for k in range(len(words)) for x in LICENSES for n in x.notices if words[k: k + len(n.split())] == n.split()]
        assert got["n_words"] == len(words)
        assert sorted((p["start"], p["notice"]) for p in got["places"] if p["notice"]) == sorted(want)


def test_edited_licence_texts_are_found_and_others_not(spark):
    edited = MIT.replace("modify, merge", "change, merge").replace("furnished", "given, free of cost,")
    scrambled = MIT.split()
    random.Random(1).shuffle(scrambled)
    without_key = MIT.replace("Permission is hereby granted", "You may")
    got = found(spark, ["a b c " + edited + " and then " + MIT, " ".join(scrambled), without_key, "plain words only"])
    places = [[(p["label"], p["start"]) for p in g["places"]] for g in got]
    assert [label for label, _ in places[0]] == ["mit", "mit"] and places[0][0][1] in range(0, 12)
    assert got[0]["places"][1]["score"] == 1.0 and 0.7 < got[0]["places"][0]["score"] < 1
    assert places[1:] == [[], [], []]


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "One two-three é 4four " * 50
    whole = [w for part in words_of(text.encode()) for w in part]
    monkeypatch.setattr("kyujin.llm.licenses._PIECE", 7)
    assert [w for part in words_of(text.encode()) for w in part] == whole and len(whole) == 250


def test_no_documents_have_no_licences(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(index_licenses(docs).scan(F.col("text"))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_axes_are_those_of_the_matrix(size):
    random = np.random.default_rng(size)
    turn, _ = np.linalg.qr(random.normal(size=(size, size)))
    for values in (random.random(size), np.ones(size), np.repeat([4.0, 1.0], size)[::2][:size], 10.0 ** -np.linspace(0, 12, size), np.eye(size)[0]):
        matrix = turn @ np.diag(values) @ turn.T
        got, axes = principal_axes((matrix + matrix.T) / 2)
        assert np.allclose(got, np.sort(values)[::-1], atol=1e-13) and np.allclose(axes.T @ axes, np.eye(size), atol=1e-12)
        assert np.allclose(matrix @ axes, axes * got, atol=1e-12)


def test_whitened_vectors_match_a_plain_version(spark, tmp_path):
    random = np.random.default_rng(3)
    x = (random.normal(size=(700, 40)) @ random.normal(size=(40, 40)) / 7).astype(np.float32)
    x[5] = x[6]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1.0, None] * 20, ""), (902, [float("nan")] * 40, ""), (903, [float("inf")] * 40, ""), (904, [], ""), (905, [1.0], "")]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, x string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whiten_embeddings(spark, str(tmp_path)).collect()
    grid = np.floor(x.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    n, sums = len(grid), grid.sum(0)
    values, axes = np.linalg.eigh(np.cov((grid - grid.mean(0)).T, bias=True))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    want = (grid - grid.mean(0)) @ axes / np.sqrt(values)
    made = np.zeros((n, 32))
    assert len(got) == n * 32
    for r in got:
        made[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9 and abs(r.explained / (values[r.component - 1] / np.trace(np.cov(grid.T, bias=True))) - 1) < 1e-6
        assert r.deviation == ((n * grid[r.vec_id] - sums) ** 2).sum()
    assert np.allclose(made * np.sign((made * want).sum(0)), want, atol=1e-7)


def test_vectors_without_variance_have_no_axes(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 5, "v array<double>")
    model, error = fit_whitening(same, "v")
    assert model.n == 5 and model.axes.shape == (2, 0) and error == 0
    assert same.select(F.size(model.apply(F.col("v"), spark))).distinct().collect()[0][0] == 0
    assert fit_whitening(spark.createDataFrame([], "v array<double>"), "v") is None


def test_sketch_never_takes_a_shared_digest_for_a_single_one(spark):
    digests = [hashlib.md5(str(k % 3000).encode()).digest() for k in range(4000)]
    sketch = count_digests(spark.createDataFrame([(d,) for d in digests], "d binary"), 4000)
    once = occurs_once(sketch, pa.array(digests))
    assert not once[:1000].any() and not once[3000:].any() and once[1000:3000].mean() > 0.9
    narrow = np.minimum(np.bincount(cells(pa.array(digests), 64).ravel(), minlength=256), 2)
    assert not occurs_once(narrow, pa.array(digests)).any()


def plain_trie(talks: dict[int, list]) -> set:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ids that end) of each node."""
    members, kids, leaves, saves = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        kids[node[:-1]] += bool(node)
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += kids[node] == 0
            saves[node[:d]] += (len(m) - 1) * len(node[-1][1].encode()) if node else 0
    return {(m[0], len(k), members[k[:-1]][0] if k else None, len(m), kids[k], leaves[k], saves[k], tuple(c for c in m if len(talks[c]) == len(k)))
            for k, m in members.items()}


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr("kyujin.llm.prefix_trie._STEPS", 3)  # tails of several pieces
    draw = random.Random(2)
    talks = {c: [(draw.choice(["user", ""]), draw.choice(["a", "b", "é"])) for _ in range(draw.choice([0, 1, 3, 5, 12]))] for c in range(200)}
    talks |= {500 + c: [("user", "hello"), ("assistant", "hi")] for c in range(100)}
    rows = [(c, None if t == 0 else t, role or None, text, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", ""))
    nodes, ends = build_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string"),
                             spark.createDataFrame([(c,) for c in talks], "conv_id bigint"))
    ending = defaultdict(list)
    for r in ends.collect():
        ending[bytes(r.node)].append(r.conv_id)
    got = nodes.collect()
    made = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
             tuple(sorted(ending[bytes(r.node)])) if r.node else (r.conv_id,) * (r.n_children == 0)) for r in got}
    assert made == plain_trie(talks) and len(got) == len(made)
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert build_trie(none)[0].count() == 0


def test_lists_are_hashed_in_order(spark):
    lists = {"a": list(range(-5, 5000)), "b": [7], "c": [3, 3, 20, 100]}
    rows = [(k, n) for k, v in lists.items() for n in v]
    random.Random(0).shuffle(rows)
    got = {r.key: r.sha256 for r in hash_lists(spark.createDataFrame(rows, "k string, n int"), "k", "n", piece=64).collect()}
    assert got == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items()}
