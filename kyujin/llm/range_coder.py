"""Token ids as compact bytes: adaptive predictions of three orders drive a range coder.

Ids are cut into blocks that start from nothing, so any block can be read alone. Within a
block, each id is foretold in three ways: by what followed the last two ids before, by what
followed the last id, and by how often ids have occurred so far. Each way gets a share of the
coder's range that follows how often it has been right in this block; ids not seen before
share a rest. A range coder then writes about as many bits as the ids were surprising.

All blocks of a call advance together, one id at a time, as lanes of numpy arrays.

Layout, little-endian: 4-byte mark, ids in all, ids a block, vocabulary size; then for each
block the number of its 16-bit words and their CRC-32; then the words. Fields are unsigned
32-bit integers.
"""

from __future__ import annotations

import zlib

import numpy as np

MARK = b"IDR1"
_TABLE = 1 << 12
_TOP, _LEAST = np.uint64(1 << 48), np.uint64(1 << 32)
_WORD, _SHIFT = np.uint64(16), np.uint64(48)
#: Share of an id for each time that it occurred, where an unseen one has 1.
_SEEN = 64
#: The times that occurrences are counted anew: after so many ids of a block.
_COUNTED = (64, 256, 1024, 4096, 16384)


class _Contexts:
    """What followed the last one and two ids in each lane, and how often that was right."""

    def __init__(self, lanes: int):
        self.rows = np.arange(lanes)
        self.after = np.full((2, lanes, _TABLE), -1, np.int32)
        self.tries, self.hits = np.zeros((2, lanes), np.int64), np.zeros((2, lanes), np.int64)
        self.last = np.zeros((2, lanes), np.int64)

    def foretell(self, n: int, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first n lanes: the two foretold ids (-1: none), and the ends of their shares."""
        one, two = self.last[0, :n], self.last[1, :n]
        self.slots = one & (_TABLE - 1), (two * 40503 + one * 30011) & (_TABLE - 1)
        ids = np.stack([self.after[k, self.rows[:n], self.slots[k]] for k in (0, 1)])
        tries, hits = self.tries[:, :n], self.hits[:, :n]
        odds = np.minimum((2 * hits + 1) / (2 * (tries - hits) + 1), 64.0)  # one division of whole numbers: the same everywhere
        share = np.maximum((odds * base).astype(np.int64), 1) * (ids >= 0)  # without a share, an id couldn't be written
        self.known = ids
        return ids[1], ids[0], np.stack([share[1], share[1] + share[0]])

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        self.tries[:, :n] += self.known >= 0
        self.hits[:, :n] += self.known == ids
        for k in (0, 1):
            self.after[k, self.rows[:n], self.slots[k]] = ids
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids


def _lanes(count: int, block: int) -> np.ndarray:
    """Ids in each block: all full but the last."""
    sizes = np.full(-(-count // block), block)
    if count % block:
        sizes[-1] = count % block
    return sizes


def _occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of each lane: how many smaller and how many equal ones had occurred when last counted."""
    order = np.argsort(ids, axis=1, kind="stable")
    ranked = np.take_along_axis(ids, order, 1)
    first = np.ones(ids.shape, bool)
    first[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
    at = np.broadcast_to(np.arange(ids.shape[1]), ids.shape)
    begins = np.maximum.accumulate(np.where(first, at, 0), axis=1)
    last = np.roll(first, -1, axis=1)
    last[:, -1] = True
    ends = np.minimum.accumulate(np.where(last, at, ids.shape[1])[:, ::-1], axis=1)[:, ::-1]
    below, equal = np.zeros(ids.shape, np.int64), np.zeros(ids.shape, np.int64)
    for since, until in zip(_COUNTED, (*_COUNTED[1:], ids.shape[1]), strict=True):
        if since >= ids.shape[1]:
            break
        upto = np.zeros((len(ids), ids.shape[1] + 1), np.int64)
        np.cumsum(order < since, axis=1, out=upto[:, 1:])
        lower, upper = np.take_along_axis(upto, begins, 1), np.take_along_axis(upto, ends + 1, 1)
        now = (order >= since) & (order < until)
        row = np.nonzero(now)[0]
        below[row, order[now]], equal[row, order[now]] = lower[now], (upper - lower)[now]
    return below, equal


def _settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose top word is final; a width grown too small is cut so that it becomes so."""
    ready = (low ^ (low + width)) < _TOP
    small = ~ready & (width < _LEAST)
    width[small] = (~low[small] + np.uint64(1)) & (_LEAST - np.uint64(1))
    return np.nonzero(ready | small)[0]


def encode_ids(ids: np.ndarray, block: int = 4096) -> bytes:
    """Ids (whole numbers below 2**24) as bytes that ``decode_ids`` gives back; ``block`` is at most 65,536."""
    ids = np.asarray(ids, np.int64)
    vocabulary = int(ids.max()) + 1 if len(ids) else 0
    if len(ids) and (ids.min() < 0 or vocabulary > 1 << 24) or not 0 < block <= 1 << 16:
        raise ValueError("ids must lie in 0 to 2**24 - 1, blocks in 1 to 65,536")
    sizes = _lanes(len(ids), block)
    lanes = len(sizes)
    words, filled = np.zeros((lanes, 2 * min(block, max(len(ids), 1)) + 8), np.uint16), np.zeros(lanes, np.int64)
    if lanes:
        padded = np.zeros((lanes, int(sizes[0])), np.int64)
        padded.reshape(-1)[: len(ids)] = ids
        below, equal = _occurrences(padded)
        if sizes[-1] < sizes[0]:  # the filling isn't part of the last block
            below[-1, : sizes[-1]], equal[-1, : sizes[-1]] = (x[0] for x in _occurrences(padded[-1:, : sizes[-1]]))
        columns, below, equal = (np.ascontiguousarray(x.T) for x in (padded, below, equal))
        low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
        contexts, counted = _Contexts(lanes), 0
        for step in range(int(sizes[0])):
            counted = step if step in _COUNTED else counted
            n = lanes if step < sizes[-1] else lanes - 1
            now, base = columns[step, :n], _SEEN * counted + vocabulary
            two, one, ends = contexts.foretell(n, base)
            seen = equal[step, :n] > 0
            start = ends[1] + np.where(seen, below[step, :n] * _SEEN, counted * _SEEN + now)
            size = np.where(seen, equal[step, :n] * _SEEN, 1)
            by_one, by_two = now == one, now == two
            start, size = np.where(by_one, ends[0], start), np.where(by_one, ends[1] - ends[0], size)
            start, size = np.where(by_two, 0, start), np.where(by_two, ends[0], size)
            unit = width[:n] // (ends[1] + base).astype(np.uint64)
            low[:n] += unit * start.astype(np.uint64)
            width[:n] = unit * size.astype(np.uint64)
            while len(out := _settled(low[:n], width[:n])):
                words[out, filled[out]] = low[out] >> _SHIFT
                filled[out] += 1
                low[out] <<= _WORD
                width[out] <<= _WORD
            contexts.learn(now)
        for _ in range(4):
            words[np.arange(lanes), filled] = low >> _SHIFT
            filled += 1
            low <<= _WORD
    parts = [w[:k].astype("<u2").tobytes() for w, k in zip(words, filled, strict=True)]
    heads = np.array([[len(p) // 2, zlib.crc32(p)] for p in parts], "<u4").reshape(-1, 2)
    return MARK + np.array([len(ids), block, vocabulary], "<u4").tobytes() + heads.tobytes() + b"".join(parts)


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of ``encode_ids``; a block whose checksum differs raises ValueError and names the block."""
    if data[:4] != MARK:
        raise ValueError("not a file of coded ids")
    count, block, vocabulary = (int(x) for x in np.frombuffer(data, "<u4", 3, 4))
    sizes = _lanes(count, block)
    lanes = len(sizes)
    if not lanes:
        return np.zeros(0, np.int64)
    heads = np.frombuffer(data, "<u4", 2 * lanes, 16).reshape(-1, 2).astype(np.int64)
    words, at = np.zeros((lanes, int(heads[:, 0].max()) + 4), np.uint64), 16 + 8 * lanes
    for k, (n, check) in enumerate(heads):
        part = data[at: at + 2 * n]
        if len(part) != 2 * n or zlib.crc32(part) != check:
            raise ValueError(f"block {k} is damaged")
        words[k, :n] = np.frombuffer(part, "<u2")
        at += 2 * n
    rows, read = np.arange(lanes), np.full(lanes, 4)
    code = words[:, 0] << np.uint64(48) | words[:, 1] << np.uint64(32) | words[:, 2] << np.uint64(16) | words[:, 3]
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out = np.zeros((int(sizes[0]), lanes), np.int64)
    contexts, counted = _Contexts(lanes), 0
    history = begins = runs = np.zeros((lanes, 1), np.int64)
    for step in range(int(sizes[0])):
        if step in _COUNTED:
            counted = step
            history = np.sort(out[:step].T, axis=1)
            first = np.ones(history.shape, bool)
            first[:, 1:] = history[:, 1:] != history[:, :-1]
            places = np.broadcast_to(np.arange(step), history.shape)
            begins = np.maximum.accumulate(np.where(first, places, 0), axis=1)
            last = np.roll(first, -1, axis=1)
            last[:, -1] = True
            runs = np.minimum.accumulate(np.where(last, places, step)[:, ::-1], axis=1)[:, ::-1] + 1 - begins
        n = lanes if step < sizes[-1] else lanes - 1
        base = _SEEN * counted + vocabulary
        two, one, ends = contexts.foretell(n, base)
        total = ends[1] + base
        unit = width[:n] // total.astype(np.uint64)
        target = np.minimum(((code[:n] - low[:n]) // unit).astype(np.int64), total - 1)
        rest = target - ends[1]
        slot = np.clip(rest // _SEEN, 0, max(counted - 1, 0))
        seen = rest < counted * _SEEN
        row = rows[:n]
        now = np.where(seen, history[row, slot], rest - counted * _SEEN)
        start = ends[1] + np.where(seen, begins[row, slot] * _SEEN, rest)
        size = np.where(seen, runs[row, slot] * _SEEN, 1)
        by_one, by_two = target < ends[1], target < ends[0]
        now, start, size = np.where(by_one, one, now), np.where(by_one, ends[0], start), np.where(by_one, ends[1] - ends[0], size)
        now, start, size = np.where(by_two, two, now), np.where(by_two, 0, start), np.where(by_two, ends[0], size)
        out[step, :n] = now
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)
        while len(ready := _settled(low[:n], width[:n])):
            code[ready] = code[ready] << _WORD | words[ready, np.minimum(read[ready], words.shape[1] - 1)]
            read[ready] += 1
            low[ready] <<= _WORD
            width[ready] <<= _WORD
        contexts.learn(now)
    return out.T.reshape(-1)[:count]
