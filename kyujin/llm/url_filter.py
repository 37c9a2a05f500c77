"""Allow and block lists for URLs, looked up in a trie of reversed host labels and path segments.

A rule such as ``example.com/en/`` covers the host, all hosts below it, and the paths that
start with its path. Looking a URL up follows its host from the top-level domain down and its
path from the root on, so the work depends on the URL's length and not on the number of
rules. Of the rules that fit, the one with the longest host wins, then that with the longest
path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host after the first ``://`` with A-Z lower-cased, the path up to ``?`` or ``#``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class Trie:
    """Nested dicts: host labels from the right, then under ``/`` the path's whole segments.

    Under the empty key a node keeps the beginnings that its next segment may have, with the
    rule and verdict of each.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, path = rule.partition("/")[0], "".join(rule.partition("/")[1:])
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            *whole, begun = path.split("/")
            node = node.setdefault("/", {})
            for segment in whole:
                node = node.setdefault(("in", segment), {})
            node.setdefault("", {})[begun] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest fit, or None."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self._under(node["/"], path) or best
        return best

    @staticmethod
    def _under(node: dict, path: str) -> tuple[str, str] | None:
        best = None
        for segment in path.split("/"):
            begun = node.get("", {})
            fits = [b for b in begun if segment.startswith(b)] if len(begun) < len(segment) else [
                segment[:n] for n in range(len(segment) + 1) if segment[:n] in begun]
            best = begun[max(fits, key=len)] if fits else best
            node = node.get(("in", segment))
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row; ``rules`` are (allow or block, host/path).

    A URL that no rule fits gets ``default`` and a null rule; so does a null URL or one without
    ``://``, whose host and path are empty. The rules are held by each worker, so their list
    must fit the memory of one.
    """
    trie = pages.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            parts = [split_url(u) for u in urls]
            found = [trie.value.find(*p) or (None, default) for p in parts]
            yield pd.DataFrame([(*p, *f) for p, f in zip(parts, found, strict=True)],
                               columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select(F.col(id_col).alias("page_id"), judge(F.col(url_col)).alias("found")).select("page_id", "found.*")
