"""Vector groups, curve search, URL rules and transcripts against plain versions.

All vectors, addresses and chat turns here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kyujin.llm.curve_search import hilbert_keys, search
from kyujin.llm.transcripts import fit_speakers, format_transcript
from kyujin.llm.url_filter import Trie, judge_urls
from kyujin.llm.vector_groups import group_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, ids string"


def vectors(seed: int, n: int, size: int = 24):
    random = np.random.default_rng(seed)
    middle = random.normal(size=(n // 6, size))
    x = (middle[random.integers(0, len(middle), n)] + random.normal(size=(n, size)) * random.choice([0.0, 0.2, 0.4], (n, 1))).astype(np.float32)
    return [(i, v.tolist(), int(i % 3), "x") for i, v in enumerate(x)]


ODD = [(9001, None, 0, "x"), (9002, [0.0] * 24, 0, "x"), (9003, [float("nan")] * 24, 0, "x"), (9004, [1.0, None] * 12, 0, "x"), (9005, [1.0] * 24, None, "x"),
       (9006, [float("inf")] + [1.0] * 23, 1, "x"), (9007, [], 1, "x"), (9008, [3.0, 4.0], 1, "x"), (9009, [3.0, 4.0], 1, "x"), (None, [1.0] * 24, 1, "x")]


def test_vector_groups_match_all_pairs(spark):
    rows = vectors(0, 900)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_vectors(
        spark.createDataFrame(rows + ODD, SCHEMA), tile=64).collect()}
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    while True:
        step = np.minimum(root, np.where(near, root, len(x)).min(1))
        if (step == root).all():
            break
        root = step
    assert near.sum() > 500
    for i in range(len(x)):
        assert got[i] == (near[i].sum(), root[i], root[i] == i)
    assert got[9001] == (0, 9001, True) and got[9009] == (1, 9008, False) and got[None][0] == 0
    assert group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_nearly_all_neighbours(spark):
    rows = vectors(1, 3000)
    got = search(spark.createDataFrame(rows + ODD, SCHEMA), F.col("vec_id") % 100 == 0, block=256).collect()
    x = np.array([r[1] for r in rows])
    found, want = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}, 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(x)), far)) if i != q][:10]
        mine = [found[q, k] for k in range(1, 11)]
        assert mine == sorted(mine, key=lambda m: (m[1], m[0])) and np.allclose([far[i] for i, _ in mine], [s for _, s in mine])
        want += len({i for i, _ in mine} & set(order))
    assert want >= 0.9 * 300
    few = search(spark.createDataFrame(rows[:4] + rows[:1], SCHEMA), F.col("vec_id") == 0).collect()
    assert [r.rank for r in few] == [1, 2, 3] and {r.vec_id for r in few} == {1, 2, 3}
    assert search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_longest_rule_wins(spark):
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "b.a.com/en/x"), ("block", "net")]
    urls = {"http://A.com/en/1": ("a.com/en/", "block"), "http://a.com/en": ("com/", "allow"), "x://b.a.com/en/xyz/2?q": ("b.a.com/en/x", "allow"),
            "x://b.a.com/en/y": ("a.com/en/", "block"), "x://a.com": (None, "allow"), "x://q.net": ("net", "block"), "x://xcom/": (None, "allow"),
            "x://n.net?a/b": ("net", "block"), "a.com/en/": (None, "allow"), "": (None, "allow")}
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(99, None, "x")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), rules).collect()}
    for i, (url, want) in enumerate(urls.items()):
        assert (got[i].rule, got[i].verdict) == want, url
    assert (got[0].host, got[0].path, got[99].host, got[99].path, got[99].rule) == ("a.com", "/en/1", "", "", None)


def test_trie_agrees_with_trying_every_rule():
    random = np.random.default_rng(4)
    hosts, paths = ["a", "b.a", "c.b.a", "b", "a.b"], ["", "/", "/x", "/x/", "/x/y", "/xy"]
    rules = [("block", h + p) for h in hosts for p in paths if random.random() < 0.5]
    trie = Trie(rules)
    for host in [*hosts, "z", "q.c.b.a", ""]:
        for path in [*paths, "/x/yy/z", "//x"]:
            fits = [r for _, r in rules if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0])) and path.startswith(r[len(r.partition("/")[0]):])]
            best = max(fits, key=lambda r: (r.partition("/")[0].count("."), len(r)), default=None)
            assert (trie.find(host, path) or (None,))[0] == best


def test_speakers_are_recovered(spark):
    talk = [("user", "Where is the station?"), ("assistant", "Two streets down.\nThen turn left."), ("user", "Is it open now?"), ("assistant", "Until midnight.")]
    marks = [{"user": "User: ", "assistant": "Bot: "}, {"user": "[q] ", "assistant": "[a] "}]
    states = [2, 4, 5, 2, 4]
    rows = [(i, "\n\n".join(marks[i % 2][r] + t for r, t in talk), states) for i in range(40)]
    model = fit_speakers(spark.createDataFrame(rows, "id int, transcript string, states array<int>"))
    unmarked = "\n\n".join(t if k == 2 else marks[0][r] + t for k, (r, t) in enumerate(talk))
    asked = spark.createDataFrame([(0, unmarked), (1, None), (2, " \n")], "id int, transcript string")
    got = asked.select("id", format_transcript(F.col("transcript"), model).alias("f")).orderBy("id").collect()
    assert list(zip(got[0].f.roles, got[0].f.texts, strict=True)) == talk
    assert got[0].f.rendered.startswith("<|user|>\nWhere is the station?\n<|end|>\n<|assistant|>\n")
    assert got[1].f.roles == got[2].f.roles == [] and got[1].f.rendered == ""
