"""Packing of tokenised documents into sequences of one length, with next to no padding.

Documents longer than a sequence are cut into full sequences and a rest.  Rests are
packed by a plan made from their length histogram alone: combinations of a few lengths
that fill a sequence exactly are listed, non-negative least squares finds how often to
use each, and the rounded counts are applied.  What is left is packed greedily: more
combinations while they fit, then end to end, cutting a document where a sequence is full.

The plan names ranks, not documents: "the 5th to 90th rest of length 700".  Each rest
gets its rank from counts per written part, so no length is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.word_bpe import word_tokenizer
from stowage.session import Stager, new_work_dir

DEPTH = 8
GRID = 32
_RANKS = 44
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Plan(NamedTuple):
    """Runs of equal rests, sorted by ``key`` (length and first rank), and where they go.

    A run in a combination advances one sequence per rest; a run packed end to end
    (``step`` above 0) advances ``step`` tokens per rest, from ``offset`` of ``sequence``.
    """

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    step: np.ndarray


def combinations(lengths: np.ndarray, size: int) -> np.ndarray:
    """Combinations of up to ``DEPTH`` of the given lengths that sum to ``size``, padded with zeros.

    These are repeats of one length with one that fills up, and triples with one length on a grid.
    """
    rows = []
    for k in range(1, DEPTH):
        fill = size - k * lengths
        ok = fill > 0
        rows.append(np.hstack([np.repeat(lengths[ok, None], k, 1), fill[ok, None], np.zeros((ok.sum(), DEPTH - k - 1), np.int64)]))
    on_grid = lengths[lengths % GRID == 0]
    a, b = (x.ravel() for x in np.meshgrid(lengths, on_grid))
    c = size - a - b
    ok = c >= a
    rows.append(np.hstack([np.stack([a, b, c], 1)[ok], np.zeros((ok.sum(), DEPTH - 3), np.int64)]))
    found = np.unique(np.sort(np.concatenate(rows), axis=1)[:, ::-1], axis=0)
    there = np.zeros(size + 1, bool)
    there[lengths] = there[0] = True
    return found[there[found].all(1)]


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to use up the histogram."""
    def used(x):
        out = np.bincount(combos.ravel(), np.repeat(x, DEPTH), len(histogram))
        out[0] = 0
        return out

    def back(r):
        return r[combos].sum(1)

    v = np.ones(len(combos))
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(used(v))
        largest = np.linalg.norm(v)
        v /= largest
    x = ahead = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - back(used(ahead) - histogram) / (1.05 * largest))
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, x = new + (last - 1) / t * (new - x), new
    return x


def plan(histogram: np.ndarray, size: int) -> Plan:
    """Where the rests of each length go; ``histogram[n]`` rests have length ``n``."""
    left, taken = histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
    left[0] = 0
    runs: list[tuple[int, int, int, int]] = []
    sequence = 0

    def use(combo: np.ndarray, most: int) -> None:
        nonlocal sequence
        lengths, times = np.unique(combo[combo > 0], return_counts=True)
        n = int(min(most, (left[lengths] // times).min()))
        if n <= 0:
            return
        at = 0
        for length in combo[combo > 0].tolist():
            runs.append((length << _RANKS | int(taken[length]), sequence, at, 0))
            taken[length] += n
            left[length] -= n
            at += length
        sequence += n

    combos = combinations(np.flatnonzero(left), size)
    if len(combos):
        counts = np.floor(repeat_counts(combos, left.astype(float))).astype(np.int64)
        for k in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
            use(combos[k], int(counts[k]))
        for combo in combos[(left[combos] > 0)[:, 0]]:
            use(combo, 1 << 62)
    at = 0
    for length in np.flatnonzero(left)[::-1].tolist():
        runs.append((length << _RANKS | int(taken[length]), sequence + at // size, at % size, length))
        at += length * int(left[length])
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def _tokenised(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Ids of every document, with its rest's length and the rest's rank among equals in the same part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_tokenizer(tokenizer_file).encode, TaskContext.get().partitionId()
        seen, windows = np.zeros(size, np.int64), 0
        for batch in batches:
            for k in range(0, len(batch), 1024):
                rows, out = batch.slice(k, 1024), []
                for text in rows.column(1):
                    ids = encode(text.as_py())
                    ids = np.append(ids, ids.dtype.type(end_id))
                    rest = len(ids) % size
                    out.append((ids.tobytes(), len(ids), part, windows, rest, seen[rest]))
                    seen[rest] += 1
                    windows += len(ids) // size
                kinds = (pa.binary(), *[pa.int64()] * 5)
                yield pa.RecordBatch.from_arrays([rows.column(0), *[pa.array(c, t) for c, t in zip(zip(*out), kinds)]],
                                                 ["id", "ids", "doc_tokens", "part", "windows", "rest", "rank"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, ids binary, doc_tokens long, part long, windows long, rest long, rank long")


def _placed(where: Plan, size: int, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
    """First token, length, sequence and offset of the one or two pieces of a rest."""
    key = length << _RANKS | rank
    k = int(np.searchsorted(where.key, key, side="right")) - 1
    ahead, step = key - int(where.key[k]), int(where.step[k])
    sequence, offset = int(where.sequence[k]), int(where.offset[k])
    if step:
        more, offset = divmod(offset + ahead * step, size)
        sequence += more
    else:
        sequence += ahead
    first = min(length, size - offset)
    yield 0, first, sequence, offset
    if first < length:
        yield first, length - first, sequence + 1, 0


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents: ``id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``end_id`` closes each document, so null and empty texts have one token.  Pieces of a
    sequence follow each other from offset 0; only the last sequence may have room left.
    ``ids`` are little-endian 32-bit.  An empty table gives no pieces.
    """
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "packing"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = stage(_tokenised(rows, tokenizer_file, size, end_id), "tokens")
    counts = stage(tokens.groupBy("part", "rest").count(), "counts")
    histogram = np.zeros(size, np.int64)
    for r in counts.groupBy("rest").agg(F.sum("count").alias("n")).collect():  # one row per length
        histogram[r["rest"]] = r["n"]
    where = plan(histogram, size)
    width = word_tokenizer(tokenizer_file).encode("").dtype
    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "rest", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1024):
                rows, source, out = batch.slice(k, 1024), [], []
                columns = [rows.column(c).to_pylist() for c in ("ids", "doc_tokens", "part", "windows", "rest", "rank")]
                for row, (ids, n, part, windows, rest, rank) in enumerate(zip(*columns)):
                    ids = np.frombuffer(ids, width).astype("<u4")
                    full = n - rest
                    pieces = [(s, size, (part + 1 << 40) + windows + s // size, 0) for s in range(0, full, size)]
                    if rest:
                        pieces += [(full + s, m, q, o) for s, m, q, o in _placed(where, size, rest, rank)]
                    for start, length, sequence, offset in pieces:
                        source.append(row)
                        out.append((start, length, n, sequence, offset, ids[start:start + length].tobytes()))
                if out:
                    kinds = (*[pa.int64()] * 5, pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id").take(pa.array(source)), *[pa.array(c, t) for c, t in zip(zip(*out), kinds)]],
                        ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    ranked = tokens.join(first, ["part", "rest"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before")
    return ranked.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")
