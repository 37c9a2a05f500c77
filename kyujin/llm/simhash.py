"""Near-duplicate documents by SimHash, with candidates from a generalised pigeonhole rule.

Two fingerprints within ``bits`` differing bits are found through parts of their bits. If the
parts get thresholds t1, t2, ... with (t1 + 1) + (t2 + 1) + ... = bits + 1, then any such two
agree up to the threshold in at least one part. Bits that are set together tell little more
than one of them, so they share a part; what each part would cost at each threshold is
counted over all fingerprints, and dynamic programming picks the cheapest thresholds. A part
that holds large groups of like fingerprints thereby gets the wider threshold over more bits,
whose probes grow with the number of fingerprints and never with the square of a group.

Equal fingerprints are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import inf

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kyujin.llm.links import group_links, saved

WIDTH = 64
#: A part with more fingerprints than this behind one value is never compared pair by pair.
LARGEST_GROUP = 1000


def fingerprint_of(text: str | None, words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingles' XXH64 values.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer words than a
    shingle has is one shingle; a null text or one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    counts, n = np.zeros(WIDTH, np.int64), len(found) - size + 1
    for at in range(0, n, 1 << 16):  # in slices, so that a huge text needs little memory
        part = found[at: at + (1 << 16) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3, seed: int = 42) -> Column:
    @F.pandas_udf("bigint")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint_of(t, words, seed) for t in texts], dtype="int64")

    return simhash(text)


def _signed(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << WIDTH) if mask >> (WIDTH - 1) else mask


def split_bits(alike: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` parts of near-equal size; each takes the bits most correlated with its own."""
    free, out = list(range(WIDTH)), []
    for k in range(parts):
        size = -(-len(free) // (parts - k))
        part = [max(free, key=lambda b: alike[b, free].sum())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: alike[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest way to give ``total`` shares to the parts; costs[part][shares], none: the part is unused."""
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, shares) in best.items():
            for more, extra in enumerate(part[: total - used + 1]):
                if cost + extra < step.get(used + more, (inf,))[0]:
                    step[used + more] = (cost + extra, [*shares, more])
        best = step
    return best.get(total, (inf, []))


def choose_parts(prints: DataFrame, bits: int) -> list[tuple[list[int], int]]:
    """(bits of a part, its threshold), from counts over all of the distinct fingerprints ``fp``."""
    if bits > 2:
        raise ValueError("fingerprints are compared up to 2 differing bits")
    whole, n = [(list(range(WIDTH)), bits)], prints.count()
    if n < 2:
        return whole
    ones = F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda b: F.getbit("fp", b).cast("double"))
    alike = np.abs(np.nan_to_num(Correlation.corr(prints.select(array_to_vector(ones).alias("v")), "v").head()[0].toArray()))
    plans = [split_bits(alike, m) for m in range(2, bits + 3)]
    parts = [part for plan in plans for part in plan]
    values = prints.select(F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(p))) for p in parts])))
    groups = values.groupBy("pos", "col").count().groupBy("pos").agg(
        F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs"), F.max("count").alias("largest"))
    seen = {r.pos: r for r in groups.collect()}

    def cost(k: int) -> list[float]:
        """Rows and pairs for no share, then thresholds 0, 1 and 2: with 1 or 2, all values at one bit are probed."""
        width, pairs = len(parts[k]), seen[k].pairs
        if seen[k].largest > LARGEST_GROUP:
            return [0.0] + [inf] * (bits + 1)
        return [0.0, n + pairs] + [n * (width + 1) + pairs * width * width] * bits

    best, chosen, k = n * (WIDTH + 1.0), whole, 0
    for plan in plans:
        total, shares = allocate([cost(k + i) for i in range(len(plan))], bits + 1)
        k += len(plan)
        if total < best:
            best, chosen = total, [(part, s - 1) for part, s in zip(plan, shares, strict=True) if s]
    return chosen


def linked_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within ``bits`` differing bits into their groups."""
    links = None
    for part, threshold in choose_parts(prints, bits):
        flips = [0, *(_signed([b]) for b in part)] if threshold else [0]
        probes = prints.select("fp", F.col("fp").bitwiseAND(F.lit(_signed(part))).alias("value")).select(
            "fp", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: flip.bitwiseXOR(F.col("value")))).alias("key"))
        groups = probes.groupBy("key").agg(F.array_sort(F.collect_list("fp")).alias("fps")).filter(F.size("fps") > 1)
        if len(part) == WIDTH and threshold == 2:
            # All members are one bit from the key, so two at most apart: a link to the first joins them.
            found = groups.select(F.col("fps")[0].alias("a"), F.explode(F.slice("fps", 2, WIDTH + 1)).alias("b"))
        else:
            found = groups.select(F.explode("fps").alias("a"), "fps").select("a", F.explode(F.filter(
                "fps", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= bits))).alias("b"))
        links = found if links is None else links.unionByName(found)
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) of every row: the smallest id that links can reach from it.

    Null and empty texts have fingerprint 0 and link like any other. Rows with a null id are
    returned and link others, but never name a group. An empty table gives no rows.
    """
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("fp")))
    prints = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = group_links(linked_fingerprints(prints.select("fp"), bits))
    rooted = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                         bits: int = 2) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, then the smallest text hash.

    Rows that share both are the same document, of which one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    rows = saved(docs.select(key.alias("key"), fingerprint(F.col(text_col), words).alias("fp")))
    prints = saved(rows.groupBy("fp").agg(F.min("key").alias("key")))
    roots = group_links(linked_fingerprints(prints.select("fp"), bits))
    kept = prints.join(roots, prints.fp == roots.node, "left").groupBy(F.coalesce("root", "fp")).agg(
        F.min("key").alias("key")).select("key")
    kept = saved(kept.join(rows.groupBy("key").count(), "key"))
    wanted = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    once = wanted.join(kept.filter("count = 1").select("key"), "key", "left_semi").select("row.*")
    repeated = kept.filter("count > 1").select("key")
    if repeated.isEmpty():
        return once
    return once.unionByName(wanted.join(repeated, "key", "left_semi").groupBy("key").agg(
        F.first("row").alias("row")).select("row.*"))
