"""Toxicity scores from a classifier that may not care which group a sentence mentions.

The model is a logistic regression over words and their letter n-grams, so inflected forms of
a known insult count too. Each labelled sentence that names a group is also read with the
other names of its kind put in, a neutral one among them, and any change of the score is
penalised in training. A group that is often insulted in the labelled texts thereby stays as
harmless by itself as the neutral word. Names that no labelled sentence holds are kept even too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kyujin.llm.links import saved

#: Names that can stand for one another in a sentence; the first of each kind is neutral.
GROUPS = (
    ("people", "women", "men", "muslims", "christians", "jews", "gays", "lesbians", "immigrants", "refugees"),
    ("person", "woman", "man", "muslim", "christian", "jew", "gay", "lesbian", "immigrant", "refugee"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "schwule", "lesben", "einwanderer"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "homosexuels", "lesbiennes", "immigrés"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "homosexuales", "lesbianas", "inmigrantes"),
)
_WORD, _SENTENCE = re.compile(r"\w+"), re.compile(r"[.!?\n]+")


def parts_of(word: str) -> list[str]:
    """The word in brackets and its n-grams of four and five letters, brackets included."""
    whole = f"<{word}>"
    return [whole, *(whole[i: i + n] for n in (4, 5) for i in range(len(whole) - n + 1) if n < len(whole))]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word part; a text's score adds those of its distinct words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that each whole text is toxic; null and empty texts get the score of no words."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _WordScores(weights)
            for texts in batches:
                raw = np.array([sum(map(known.__getitem__, words_of(t)), bias) for t in texts], np.float64)
                known.trim()
                yield pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

        return scores(text)


class _WordScores(dict):
    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        get = self._weights.get
        found = self[word] = sum(get(p, 0.0) for p in parts_of(word))
        return found

    def trim(self, most: int = 500_000) -> None:
        if len(self) > most:
            self.clear()


def sample_labels(labels: DataFrame, per_class: int = 4096, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """(id, label) of at most ``per_class`` rows of each label 0 and 1, the same ones on every run."""
    rows = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
    order = [F.xxhash64("labelled_id"), F.col("labelled_id")]
    parts = [rows.filter(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    return parts[0].unionByName(parts[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = 4096, features: int = 2048,
                 groups: Iterable[tuple[str, ...]] = GROUPS, evenness: float = 10.0) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class; ``evenness`` weighs the penalty.

    Rows whose label is null or neither 0 nor 1 are left out. Without both labels the model
    knows nothing and scores every text by the one label seen (0 if there is none). Of repeated
    rows of a document, one that has a text counts once for each of its labels.
    """
    sample = saved(sample_labels(labels, per_class, id_col, label_col))
    texts = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("labelled_id")).groupBy("id", "label").agg(F.min("text").alias("text")).select(
        "text", "label"))  # at most 2 * per_class rows
    seen = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(seen) < 2:
        return ToxicityModel({}, 4.0 if 1 in seen else -4.0)

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())

        def flushed() -> pa.RecordBatch:
            names = list(counts[0].keys() | counts[1].keys())
            out = pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                                             ["part", "clean", "toxic"])
            counts[0].clear()
            counts[1].clear()
            return out

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[label].update({p for w in words_of(text.as_py()) for p in parts_of(w)})
                if len(counts[0]) + len(counts[1]) > 1_000_000:
                    yield flushed()
        yield flushed()

    rates = texts.mapInArrow(count_parts, "part string, clean bigint, toxic bigint").groupBy("part").agg(
        (F.sum("clean") / seen[0]).alias("clean"), (F.sum("toxic") / seen[1]).alias("toxic"))
    apart = F.pow(F.col("toxic") - F.col("clean"), 2) / (F.col("toxic") + F.col("clean"))
    chosen = [r.part for r in rates.orderBy(apart.desc(), "part").limit(features).collect()]
    places = {p: i for i, p in enumerate(chosen)}
    others = {a: [b for b in group if b != a] for group in groups for a in group}

    def found_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, counts, swaps = [], [], []
            for text in batch.column(0):
                found = Counter(places[p] for w in words_of(text.as_py()) for p in parts_of(w) if p in places)
                columns.append(list(found.keys()))
                counts.append(list(found.values()))
                named = Counter(w for s in _SENTENCE.split((text.as_py() or "").lower()) for w in set(_WORD.findall(s)) & others.keys())
                swaps.append(list(named.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(columns, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
                 pa.array(swaps, pa.map_(pa.string(), pa.int64()))], ["label", "columns", "counts", "named"])

    data = texts.mapInArrow(found_parts, "label int, columns array<int>, counts array<int>, named map<string,bigint>").toArrow()
    x = _Counts(*(data[c].combine_chunks() for c in ("columns", "counts")), len(chosen))
    named = Counter(others.keys())  # as if one more sampled text had each name, so that none is left out
    for found in data["named"].to_pylist():
        named.update(dict(found))

    def vector(word: str) -> np.ndarray:
        out = np.zeros(len(chosen), np.float32)
        for p in parts_of(word):
            if p in places:
                out[places[p]] += 1
        return out

    swapped = [(vector(a) - vector(b), n) for a, n in named.items() for b in others[a]]
    changes = np.array([d * np.sqrt(n / len(data)) for d, n in swapped], np.float32).reshape(-1, len(chosen))
    weights, bias = _train(x, data["label"].to_numpy().astype(np.float32), changes, evenness)
    return ToxicityModel({p: float(w) for p, w in zip(chosen, weights, strict=True) if w}, bias)


class _Counts:
    """A table of counts, a row for each text, that keeps only what isn't zero."""

    def __init__(self, columns: pa.ListArray, counts: pa.ListArray, width: int):
        self.height, self.width = len(columns), width
        self.row = np.repeat(np.arange(self.height, dtype=np.int32), columns.value_lengths().to_numpy())
        self.column, self.count = columns.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.float32)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each row's counts, weighed by column."""
        return np.bincount(self.row, weights[self.column] * self.count, self.height).astype(np.float32)

    def turned_times(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each column's counts, weighed by row."""
        return np.bincount(self.column, weights[self.row] * self.count, self.width).astype(np.float32)


def _train(x: _Counts, y: np.ndarray, changes: np.ndarray, evenness: float, sparsity: float = 2e-4,
           steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated proximal steps, both classes weighing the same.

    The penalties are ``evenness`` times the squared score changes and ``sparsity`` times the
    absolute weights; the second leaves words that tell nothing at zero, however long a text.
    """
    rate = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    probe = np.ones(x.width, np.float32)
    for _ in range(12):  # the largest curvature bounds the step
        probe /= np.linalg.norm(probe) + 1e-12
        probe = x.turned_times(rate * x.times(probe)) / 4 + 2 * evenness * (changes.T @ (changes @ probe))
    step = 1 / (1.1 * float(np.linalg.norm(probe)) + 0.25)
    w = ahead = np.zeros(x.width, np.float32)
    b = b_ahead = 0.0
    t = 1.0
    for _ in range(steps):
        error = rate * (1 / (1 + np.exp(-np.clip(x.times(ahead) + b_ahead, -30, 30))) - y)
        slope = x.turned_times(error) + 2 * evenness * (changes.T @ (changes @ ahead))
        to = ahead - step * slope
        to = np.sign(to) * np.maximum(np.abs(to) - step * sparsity, 0)
        b_to = b_ahead - step * float(error.sum())
        t_to = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, b_ahead = to + (t - 1) / t_to * (to - w), b_to + (t - 1) / t_to * (b_to - b)
        w, b, t = to, b_to, t_to
    return w, b
