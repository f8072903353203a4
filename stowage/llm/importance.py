"""Importance resampling: draw the documents that look most like a target distribution.

A document's features are its runs of one to three words, hashed into buckets.  A bucket's
gain is the logarithm of its share among the target's features over its share among all
documents' features, and a document weighs as much as its features gain.  Gumbel noise from
a hash of the identifier turns the highest scores into a weighted draw without replacement.

Documents repeat many lines, so the corpus is counted by segments.  Newlines cut texts into
lines; equal lines meet in one aggregate, each distinct line's features are computed once
and count as often as the line occurs.  Runs that reach across a newline are added apart,
from the two words on either side.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.session import Stager, new_work_dir

BUCKETS = 10_000
PIECE_BYTES = 1 << 16
# Bytes that words are made of stay, capitals become small, all others are blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_BLANK = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")


def line_words(line: bytes) -> Iterator[list[bytes]]:
    """The words of a line in order, a bounded number at a time."""
    start = 0
    while start < len(line):
        stop = start + PIECE_BYTES
        piece = line[start:stop].translate(_WORD_BYTES)
        if stop < len(line) and (cut := piece.rfind(b" ")) >= 0:
            stop, piece = start + cut + 1, piece[:cut]
        elif stop < len(line):  # a word longer than a piece is taken whole
            end = _BLANK.search(line, stop)
            stop = end.start() if end else len(line)
            piece = line[start:stop].translate(_WORD_BYTES)
        start = stop
        if words := piece.split():
            yield words


def crossing(before: list[bytes], words: list[bytes]) -> list[int]:
    """Hashes of runs that begin in the up to two words ``before`` and end in ``words``."""
    if not before or not words:
        return []
    found = [before[-1] + b" " + words[0]]
    if len(before) > 1:
        found.append(before[-2] + b" " + found[0])
    if len(words) > 1:
        found.append(found[0] + b" " + words[1])
    return list(map(crc32, found))


def inner(words: list[bytes]) -> list[int]:
    """Hashes of all runs of one to three of the words."""
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    return one + two + list(map(crc32, spaced[2:], two))


def text_hashes(text: bytes) -> Iterator[list[int]]:
    """Hashes of all features of a text, or of one line, a bounded number at a time."""
    before: list[bytes] = []
    for words in line_words(text):
        yield crossing(before, words) + inner(words)
        before = (before + words[-2:])[-2:]


def _edges(line: bytes) -> tuple[list[bytes], list[bytes]]:
    """The first two and the last two words of a line."""
    def first(some: bytes) -> list[bytes]:
        size = 64
        while True:
            words = some[:size].translate(_WORD_BYTES).split(None, 2)
            if len(words) > 2 or size >= len(some):
                return words[:2]
            size *= 8

    return first(line), [w[::-1] for w in first(line[::-1])[::-1]]


def _tally(counts: np.ndarray, hashes: list[int], times: int | np.ndarray = 1) -> None:
    at = np.array(hashes, np.int64) % BUCKETS
    if isinstance(times, int):
        counts += np.bincount(at, minlength=BUCKETS) * times
    else:
        np.add.at(counts, at, times)


def _as_rows(counts: np.ndarray) -> pa.RecordBatch:
    held = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of distinct lines' own features, times the lines' occurrences."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        hashes, sizes, times = [], [], []
        for line, n in zip(batch.column(0).cast(pa.large_binary()), batch.column(1).to_pylist(), strict=True):
            for own in text_hashes(line.as_py()):
                hashes += own
                sizes.append(len(own))
                times.append(n)
            if len(hashes) > 1 << 19:
                _tally(counts, hashes, np.repeat(times, sizes))
                hashes, sizes, times = [], [], []
        if hashes:
            _tally(counts, hashes, np.repeat(times, sizes))
    yield _as_rows(counts)


def _count_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of runs that reach across a newline."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        hashes: list[int] = []
        for text in batch.column(0).cast(pa.large_binary()):
            before: list[bytes] = []
            for line in text.as_py().split(b"\n"):
                first, last = _edges(line)
                hashes += crossing(before, first)
                before = (before + last)[-2:] if len(last) < 2 else last
            if len(hashes) > 1 << 19:
                _tally(counts, hashes)
                hashes = []
        if hashes:
            _tally(counts, hashes)
    yield _as_rows(counts)


def feature_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none."""
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    found = (lines.mapInArrow(_count_lines, "bucket long, n long")
             .unionByName(texts.where(F.contains("text", F.lit("\n"))).mapInArrow(_count_crossings, "bucket long, n long"))
             .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every row; a text without words has weight 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).cast(pa.large_binary()):
                n_features = weight = 0
                for hashes in text_hashes(text.as_py() or b""):
                    n_features += len(hashes)
                    weight += int(gains[np.array(hashes, np.int64) % BUCKETS].sum())
                # w words make w, w - 1 and w - 2 runs of one, two and three words
                n_words = n_features // 3 + 1 if n_features >= 3 else n_features
                out.append((n_words, n_features, weight))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in zip(*out)]],
                                                 ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(identifier: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, from a hash of the identifier."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(identifier.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln((h + F.lit(0.5)) / F.lit(4294967296.0))))


def _ranked(scored: DataFrame, drawn: int, stage: Stager) -> DataFrame:
    """The rows with ``rank`` 1 to ``drawn`` by falling score, null beyond.

    Rows are dealt out by ranges of the score and numbered within each range, after
    the number of rows in the ranges before it.
    """
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("id").asc_nulls_last()]
    ranges = stage(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").count()
    ahead = sizes.select("range", F.coalesce(F.sum("count").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))  # one row per range
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("ahead")
    return (ranges.join(F.broadcast(ahead), "range").withColumn("place", place)
            .withColumn("rank", F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    ``percent`` of the rows with at least ``least_words`` words are drawn; their ``rank`` counts
    from 1 by falling score, then rising identifier, and is null for all others.  Null and
    blank texts have no features, weigh 0 and are never drawn.  An empty target makes rare
    buckets gain most.  Rows that repeat an identifier share its noise and are ranked in turn.
    """
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "importance"))
    gains = bucket_gains(feature_counts(docs, text_col), feature_counts(target, target_col))
    scored = stage(weigh(docs, gains, id_col, text_col)
                   .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
                   .withColumn("eligible", F.col("n_words") >= least_words), "scored")
    drawn = percent * scored.where("eligible").count() // 100
    return _ranked(scored, drawn, stage).select("id", "n_words", "n_features", "weight", "score", "rank")
