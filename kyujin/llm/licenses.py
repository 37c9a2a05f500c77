"""Which licences a text names or quotes, and where, by a positional index of rare licence words.

The words of all licence templates are indexed with their positions, and weighed by how few
documents of the corpus hold them. Of each template only its rarest words are looked up in a
text. A word found at place p that stands at place q of the template puts the template's start
at p - q; a template is there where its words agree on one start.

A notice is a phrase that names a licence by itself: all its words must stand consecutively, so
every place is found by its rarest word. A licence text may have been edited: most of its rare
words must agree on a start within a few words, and its key phrases must all stand there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class License:
    """A licence by its label, the notices that name it, and its text with the phrases that no copy lacks."""

    label: str
    notices: tuple[str, ...] = ()
    text: str = ""
    key_phrases: tuple[str, ...] = ()


#: Common licences: usual notices, and the passages that are copied into files.
LICENSES = [
    License("mit", ("under the mit license", "spdx license identifier mit"), """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
            ("permission is hereby granted free of charge", "this permission notice shall be included")),
    License("apache-2", ("apache license version 2", "spdx license identifier apache 2 0"), """
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
            ("unless required by applicable law or agreed to in writing", "governing permissions and limitations")),
    License("bsd", ("under the bsd license", "bsd 2 clause", "bsd 3 clause"), """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""", ("redistribution and use in source and binary forms", "redistributions in binary form must reproduce")),
    License("isc", ("under the isc license",), """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
            ("for any purpose with or without fee is hereby granted",)),
    License("gpl-2", ("gnu general public license version 2", "spdx license identifier gpl 2 0")),
    License("gpl-3", ("gnu general public license version 3", "spdx license identifier gpl 3 0")),
    License("gpl", ("under the gnu general public license", "under the terms of the gnu general public license"), """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
            ("gnu general public license as published by the free software foundation",)),
    License("lgpl", ("gnu lesser general public license", "gnu library general public license")),
    License("agpl", ("gnu affero general public license",)),
    License("mpl-2", ("mozilla public license version 2", "mozilla public license v 2")),
    License("cc-by-nc", ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial")),
    License("cc-by-sa", ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike")),
    License("cc-by", ("cc by 4 0", "cc by 3 0", "creative commons attribution 4 0", "creative commons attribution 3 0")),
    License("cc0", ("cc0 1 0 universal",)),
    License("unlicense", (), "This is free and unencumbered software released into the public domain.",
            ("free and unencumbered software released into the public domain",)),
]

_RARE_WORDS = 8  # of a licence text that are looked up
_PIECE = 1 << 22  # bytes whose words are held at once
#: A-Z become lower case, all other ASCII characters but digits and letters a space; the rest is kept.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct([
    ("label", pa.string()), ("notice", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("score", pa.float64())])))])
FOUND_TYPE = "struct<n_words bigint, places array<struct<label string, notice string, start bigint, words bigint, score double>>>"


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The lower-cased words of a whole text in order, in lists of bounded size."""
    text, at = (text or b"").translate(_WORD_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Template:
    """The words of a notice or licence text, and where each of them stands in it."""

    def __init__(self, label: str, text: str, notice: str | None = None, key_phrases: tuple[str, ...] = ()):
        self.label, self.notice = label, notice
        self.words = [w for part in words_of(text.encode()) for w in part]
        self.places = {w: np.array([q for q, x in enumerate(self.words) if x == w]) for w in set(self.words)}
        self.key_phrases = [Template(label, p, p) for p in key_phrases]
        self.rare: list[bytes] = []

    def weigh(self, documents_with: dict[bytes, int]) -> None:
        """Choose the words to look up: those that the fewest documents hold, which have the highest inverse document frequency."""
        by_rarity = sorted(self.places, key=lambda w: (documents_with.get(w, 0), w))
        self.rare = by_rarity[: 1 if self.notice else _RARE_WORDS]
        for phrase in self.key_phrases:
            phrase.weigh(documents_with)


def consecutive(template: Template, at: dict[bytes, np.ndarray]) -> np.ndarray:
    """Every start at which all words of the template stand, given the places of each word of a text."""
    none = np.zeros(0, np.int64)
    rare = template.rare[0]
    starts = at.get(rare, none) - template.places[rare][0]
    for q, word in enumerate(template.words):
        if not len(starts):
            break
        starts = starts[np.isin(starts + q, at.get(word, none), assume_unique=True)]
    return starts


def near(points: np.ndarray, places: np.ndarray, slack: int) -> np.ndarray:
    """Which points have one of the ascending places within ``slack``."""
    if not len(places):
        return np.zeros(len(points), bool)
    first = np.minimum(np.searchsorted(places, points - slack), len(places) - 1)
    return np.abs(places[first] - points) <= slack


def aligned(template: Template, at: dict[bytes, np.ndarray], least: float) -> list[tuple[int, float]]:
    """(start, share of the template's words found in their places) of each edited copy of a licence text."""
    slack, none = max(2, len(template.words) // 10), np.zeros(0, np.int64)
    votes = [np.unique(at.get(w, none)[:, None] - template.places[w]) for w in template.rare]
    starts = np.unique(np.concatenate(votes))
    starts = starts[2 * sum(near(starts, v, slack).astype(int) for v in votes) >= len(votes)]
    for phrase in template.key_phrases:
        starts = starts[near(starts + consecutive(phrase, template.places)[0], consecutive(phrase, at), slack)]
    if not len(starts):
        return []
    share = sum(near(starts + q, at.get(w, none), slack).astype(int) for q, w in enumerate(template.words)) / len(template.words)
    starts, share = starts[share >= least], share[share >= least]
    copies = np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > slack) + 1)
    best = [c[np.argmax(share[c])] for c in copies if len(c)]
    return [(max(int(starts[k]), 0), float(share[k])) for k in best]


class LicenseIndex:
    """Templates whose rare words are known; made by ``index_licenses``."""

    def __init__(self, templates: list[Template], documents_with: dict[bytes, int], least: float):
        self.templates, self.least = templates, least
        self.by_word: dict[bytes, list[int]] = {}
        for k, template in enumerate(templates):
            template.weigh(documents_with)
            for word in template.rare:
                self.by_word.setdefault(word, []).append(k)

    def find(self, text: bytes | None) -> dict:
        """Number of words of a whole text, and the places of all licences in it by their start."""
        n, looked_up = 0, set()
        for words in words_of(text):
            n += len(words)
            looked_up |= self.by_word.keys() & set(words)
        agreeing = Counter(k for w in looked_up for k in self.by_word[w])
        possible = [self.templates[k] for k in sorted(agreeing) if 2 * agreeing[k] >= len(self.templates[k].rare)]
        if not possible:
            return {"n_words": n, "places": []}
        wanted, at, before = {w for t in possible for w in t.words}, {}, 0
        for words in words_of(text):
            for p, word in enumerate(words, before):
                if word in wanted:
                    at.setdefault(word, []).append(p)
            before += len(words)
        at = {w: np.array(p) for w, p in at.items()}
        places = [{"label": t.label, "notice": t.notice, "start": int(s), "words": len(t.words), "score": float(score)} for t in possible
                  for s, score in (((s, 1.0) for s in consecutive(t, at)) if t.notice else aligned(t, at, self.least))]
        return {"n_words": n, "places": sorted(places, key=lambda p: (p["start"], p["label"], p["notice"] or ""))}

    def scan(self, text: Column) -> Column:
        """``find`` as a column: struct (n_words, places of label, notice, start, words, score); a null text counts as empty."""

        @arrow_udf(FOUND_TYPE)
        def scan_texts(texts: pa.Array) -> pa.Array:
            return pa.array([self.find(t) for t in texts.to_pylist()], FOUND)

        return scan_texts(text.cast("binary"))


def index_licenses(texts: DataFrame, text_col: str = "text", licenses: list[License] | None = None, least: float = 0.7) -> LicenseIndex:
    """An index of the licences whose word weights are counted over all ``texts``.

    A copy of a licence text counts if at least the share ``least`` of its words stand in their
    places. A table without rows gives all words the same weight, which changes no result.
    """
    templates = [Template(x.label, n, n) for x in licenses or LICENSES for n in x.notices]
    templates += [Template(x.label, x.text, None, x.key_phrases) for x in licenses or LICENSES if x.text]
    known = {w for t in templates for w in t.words}

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(set().union(*(known & set(words) for words in words_of(text))))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "documents"])

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count_documents, "word binary, documents bigint")
    # At most one row for each word of the templates.
    totals = counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()
    return LicenseIndex(templates, {bytes(r.word): r.documents for r in totals}, least)
