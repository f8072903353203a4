"""Words and shingles of whole texts as 64-bit hashes, a block of texts at a time.

A word is a run of bytes without white space ``[\\x20\\x09-\\x0D]``.  Those six are
single bytes in UTF-8, so splitting bytes splits the text exactly.  Everything
runs over the joined bytes of many texts in numpy, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowage.llm.kept import leave_earlier_stages

BLOCK_BYTES = 1 << 19
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grow(n: int) -> None:
    """Have the powers of the base, and of its inverse, up to ``n``."""
    global _powers, _inverse
    if len(_powers) < n:
        up = np.full(n, _BASE, dtype=np.uint64)
        down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        _powers, _inverse = np.cumprod(up), np.cumprod(down)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts as joined bytes, about ``size`` at a time and never a part of a text.

    Yields the first row, the bytes and each text's start among them (with the end last).
    A null text is an empty one.
    """
    leave_earlier_stages()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def _spans(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """The bytes in spans of about ``BLOCK_BYTES`` that cut no word, unless a single word is longer."""
    start = 0
    while start < len(data):
        stop = start + BLOCK_BYTES
        while stop < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[start:stop]])
            ends = bounds[(bounds > start) & (bounds <= stop)]
            if len(spaces) or len(ends):
                stop = max(start + int(spaces[-1]) + 1 if len(spaces) else 0, int(ends[-1]) if len(ends) else 0)
                break
            stop += stop - start
        yield start, min(stop, len(data))
        start = stop


def hashed_words(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of each text.

    Beyond the hashes, memory is bounded by the longest word, not by the longest text.
    """
    global _powers, _inverse
    hashes, counts = [np.zeros(0, dtype=np.uint64)], np.zeros(len(bounds) - 1, dtype=np.int64)
    for begin, stop in _spans(data, bounds):
        some, own = data[begin:stop], np.clip(bounds, begin, stop) - begin
        word = np.concatenate(([False], ~_IS_SPACE[some], [False]))
        cut = np.zeros(len(some) + 1, dtype=bool)
        cut[own] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        _grow(len(some) + 1)
        sums = np.zeros(len(some) + 1, dtype=np.uint64)
        values = (_LOWER[some] if lower else some).astype(np.uint64)
        values += np.uint64(1)
        values *= _powers[:len(some)]
        np.cumsum(values, out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _inverse[starts] + (ends - starts).astype(np.uint64)))
        counts += np.diff(np.searchsorted(starts, own))
    if len(_powers) > 2 * BLOCK_BYTES:  # kept by the worker, so what a very long word needed is let go
        _powers, _inverse = _powers[:BLOCK_BYTES].copy(), _inverse[:BLOCK_BYTES].copy()
    return np.concatenate(hashes), counts


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for _, data, bounds in blocks(texts):
        words, counts = hashed_words(data, bounds)
        last = np.cumsum(counts)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_BASE) + words[k:k + len(rolled)]
        rolled = mix(rolled)
        for end, n in zip(last.tolist(), counts.tolist(), strict=True):
            if n >= width:
                own = np.sort(rolled[end - n:end - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif n:
                short = np.uint64(n)
                with np.errstate(over="ignore"):
                    for h in words[end - n:end]:
                        short = short * np.uint64(_BASE) + h
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
