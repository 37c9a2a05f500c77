"""Plain-text transcripts to role-tagged turns by a hidden Markov model over lines.

A line's hidden state is its speaker and whether it begins a turn. What shows is the word in
front of a colon or bracket (``User:``, ``[bot]``, ``Q:``), whether a blank line comes before,
whether it asks something and how long it is. Viterbi finds the likeliest run of states, so
turns whose marker is missing or unknown get their speaker from the lines around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
_MARK = re.compile(r"^\s*[\[<(*#]*\s*([^\W\d_]{1,20})\s*(?:[\])>*]+\s*:?|:)\s*")


def clues_of(line: str, after_blank: bool, first: bool) -> tuple[str, ...]:
    """What shows of a line, one value for each kind of clue."""
    mark = _MARK.match(line)
    size = min(len(line).bit_length(), 8)
    return (f"mark {mark[1].lower()}" if mark else "no mark", f"blank {after_blank}", f"first {first}",
            f"asks {line.rstrip().endswith('?')}", f"size {size}")


def lines_of(text: str | None) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Lines that aren't blank, with their clues."""
    blank, first = False, True
    for line in (text or "").split("\n"):
        if line.strip():
            yield line, clues_of(line, blank, first)
            blank = first = False
        else:
            blank = True


@dataclass(frozen=True)
class SpeakerModel:
    """Log-probabilities. State 2r begins a turn of role r, state 2r + 1 goes on with it."""

    clues: dict[str, np.ndarray]
    unseen: np.ndarray
    moves: np.ndarray
    start: np.ndarray

    def states(self, clues: list[tuple[str, ...]]) -> list[int]:
        """The likeliest states by Viterbi; ties go to the lower state."""
        if not clues:
            return []
        back, best = np.zeros((len(clues), len(self.start)), np.int8), self.start
        for k, seen in enumerate(clues):
            if k:
                ways = best[:, None] + self.moves
                back[k] = ways.argmax(0)
                best = ways.max(0)
            best = best + sum(self.clues.get(c, self.unseen) for c in seen)
        path = [int(best.argmax())]
        for k in range(len(clues) - 1, 0, -1):
            path.append(int(back[k, path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn; markers are taken off the lines that begin turns."""
        lines = list(lines_of(text))
        out: list[tuple[str, list[str]]] = []
        for (line, clues), state in zip(lines, self.states([c for _, c in lines]), strict=True):
            role = ROLES[state // 2]
            if state % 2 == 0 or not out or out[-1][0] != role:
                known = clues[0] in self.clues
                out.append((role, [_MARK.sub("", line, count=1) if known else line]))
            else:
                out[-1][1].append(line)
        return [(role, "\n".join(parts).strip()) for role, parts in out]


def fit_speakers(turns: DataFrame, text_col: str = "transcript", states_col: str = "states") -> SpeakerModel:
    """Count clues and moves over all labelled transcripts; ``states`` has one for each line that isn't blank.

    Tasks send counts by clue and state, so what comes together grows with the number of
    different markers alone; markers seen fewer than five times are left out.
    """
    n = 2 * len(ROLES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, states in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                before = -1
                for (_, clues), state in zip(lines_of(text.as_py()), states or [], strict=False):
                    seen.update((c, state) for c in clues)
                    seen[(f"from {before}", state)] += 1
                    before = state
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in seen], pa.string()), pa.array([s for _, s in seen], pa.int32()),
                                          pa.array(list(seen.values()), pa.int64())], ["clue", "state", "n"])

    counts = turns.select(text_col, states_col).mapInArrow(count, "clue string, state int, n bigint").groupBy("clue", "state").agg(
        F.sum("n").alias("n"))
    common = counts.groupBy("clue").agg(F.sum("n").alias("all")).filter((F.col("all") >= 5) | ~F.col("clue").startswith("mark ")).select("clue")
    table: dict[str, np.ndarray] = {}
    for r in counts.join(common, "clue").collect():
        table.setdefault(r.clue, np.full(n, 0.5))[r.state] += r.n
    total = sum((v for c, v in table.items() if c.startswith("blank ")), np.full(n, 0.5))
    moves = np.stack([table.pop(f"from {s}", np.full(n, 0.5)) for s in range(n)])
    start = table.pop("from -1", np.full(n, 0.5))
    return SpeakerModel({c: np.log(v / total) for c, v in table.items()}, np.log(0.5 / total),
                        np.log(moves / moves.sum(1, keepdims=True)), np.log(start / start.sum()))


def render(turns: list[tuple[str, str]]) -> str:
    """One canonical text: a role tag, the turn and an end tag for each turn."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcript(text: Column, model: SpeakerModel) -> Column:
    """Struct (roles, texts, rendered) of each transcript; null and blank ones have no turns and render as ''."""

    @F.pandas_udf("roles array<string>, texts array<string>, rendered string")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.turns(t) for t in texts]
            yield pd.DataFrame({"roles": [[r for r, _ in t] for t in found], "texts": [[x for _, x in t] for t in found],
                                "rendered": [render(t) for t in found]})

    return parse(text)
