"""Token ids of whole texts, exactly as a ``tokenizers`` file defines them, at reading speed.

A byte-pair tokenizer never merges across the start of a white-space run, nor from a letter
or digit into punctuation. So the ids of a text are the ids of the chunks between those
places, put end to end. Texts repeat their chunks, so each distinct chunk is encoded once and
its ids are kept as bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: White space and its complement; Python also counts \x1c-\x1f as white space, Unicode doesn't.
#: The dotted capital I stays with what follows it, as its lower case ends in a combining dot.
_WHITE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_CHUNK = re.compile(rf"{_WHITE}*(?:[^\w\s]*[^\W_]+(?<!\u0130)(?=[\s!-/:-@\[-`{{-~]|$)|{_INK}+)|{_WHITE}+")
_LONG_TEXT = 1 << 22


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class ChunkIds(dict):
    """Little-endian unsigned 32-bit ids by chunk, filled on demand.

    Once ``limit`` chunks have been added, those not used since the last time are forgotten.
    """

    def __init__(self, definition: str, limit: int = 300_000):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        split = self._tokenizer.pre_tokenizer
        alone = [piece for piece, _ in split.pre_tokenize_str(" ab")] if split else []
        plain = " abcdefghijklmnopqrstuvwxyz"
        self._plain_stays = not self._normalizer or self._normalizer.normalize_str(plain) == plain
        self._letters = _byte_letters()
        self._space_stays = alone == [self._letters[32] + "ab"]
        self._words_alone = self._space_stays or alone == ["ab"]
        self._older: dict[str, bytes] = {}
        self._limit = limit

    def _ids(self, chunk: str) -> list[int]:
        if self._words_alone and chunk[chunk[0] == " ":].isalpha():  # one piece: the splitting steps can be left out
            plain = self._plain_stays and chunk.isascii() and chunk.islower() and chunk[0] in " abcdefghijklmnopqrstuvwxyz"
            text = chunk if plain or not self._normalizer else self._normalizer.normalize_str(chunk)
            word = text[text[0] == " ":]
            if word.isalpha():
                piece = (text if self._space_stays else word).encode().decode("latin-1").translate(self._letters)
                return [t.id for t in self._model.tokenize(piece)]
        return self._tokenizer.encode(chunk, add_special_tokens=False).ids

    def _value(self, ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        found = self._older.get(chunk)
        if found is None:
            found = self._value(self._ids(chunk))
        self[chunk] = found
        return found

    def _values(self, text: str) -> Iterator[bytes]:
        """What is kept of each chunk of a text, in order."""
        if any(s in text for s in self._special):
            return iter([self._value(self._tokenizer.encode(text, add_special_tokens=False).ids)])
        if len(self) > self._limit:
            self._older = dict(self)
            self.clear()
        if len(text) > _LONG_TEXT:  # a list of all chunks of a huge text would outgrow the text
            return (self[m[0]] for m in _CHUNK.finditer(text))
        return map(self.__getitem__, _CHUNK.findall(text))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as bytes; a null text counts as empty."""
        return b"".join(self._values(text)) if text else b""


class ChunkCounts(ChunkIds):
    """Numbers of ids by chunk. They take less room than the ids, so more of them are kept."""

    def __init__(self, definition: str, limit: int = 700_000):
        super().__init__(definition, limit)

    def _value(self, ids: list[int]) -> int:
        return len(ids)

    def count(self, text: str | None) -> int:
        return sum(self._values(text)) if text else 0


@lru_cache(maxsize=2)
def chunk_ids(definition: str) -> ChunkIds:
    """One encoder per definition and Python worker, shared by the tasks that the worker runs."""
    return ChunkIds(definition)


@lru_cache(maxsize=2)
def chunk_counts(definition: str, limit: int = 700_000) -> ChunkCounts:
    return ChunkCounts(definition, limit)


def ship_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The definition file ``name`` (a few MB) of ``folder``, by default of $TOKENIZER_DIR, for all workers."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_count(text: Column, definition: Broadcast, kept_chunks: int = 700_000) -> Column:
    """Number of ids of each whole text (null: 0). A worker keeps the counts of up to twice ``kept_chunks`` chunks in memory."""

    @F.arrow_udf("bigint")
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = chunk_counts(definition.value, kept_chunks)
        for texts in parts:
            yield pa.array(map(counts.count, texts.to_pylist()), pa.int64())

    return count(text)
