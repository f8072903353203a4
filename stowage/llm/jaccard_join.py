"""Similarity join on word shingles: all texts whose sets overlap by a Jaccard share.

Shingles are ordered rare ones first.  Two sets that are similar enough must share one of
the first ``n // 4 + 1`` shingles in that order, so only these prefixes are joined, and
a text whose prefix holds no shingle of any other text is settled at once.

1. Texts with one set are one class, known by a digest of the set.
2. Shingles meet by hash, which counts the classes that hold each; those of one class are dropped.
3. Classes that share a prefix shingle are chained into groups, which no similar pair leaves.
4. In each group, prefixes are joined again with length, positional and suffix filters, and a
   pair that passes is verified once.  A pair already linked through others needs no check.
   Large groups are split into blocks, and every pair of blocks is one task.
5. Links give connected components.

The order uses counts for half of the hash space and puts the other half last, in hash
order.  Any order that all texts share gives the same result; this one halves the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.components import connected_components
from stowage.llm.exact_dedup import rows_that_stay
from stowage.llm.words import shingle_sets
from stowage.session import Stager, new_work_dir

WIDTH = 5
COUNTED = np.uint64(1 << 63)
COMMON = 1 << 16
BLOCK_SHINGLES = 1 << 21
FILTER_BITS = 1 << 25


def _digest(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class, set size and number of counted shingles of each text."""
    for batch in batches:
        out = [(_digest(s), len(s), int(np.searchsorted(s, COUNTED))) for s in shingle_sets(batch.column(1), WIDTH)]
        if out:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *[pa.array(c, pa.int64()) for c in zip(*out)]],
                                             ["id", "row_hash", "class", "n", "counted"])


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted shingles of each class, and as many later ones as its prefix may need.

    A class that this task has just posted isn't posted again, so copies add little.
    """
    posted: set[int] = set()
    for batch in batches:
        hashes, owners, late = [], [], []
        for s in shingle_sets(batch.column(0), WIDTH):
            key = _digest(s)
            if not len(s) or key in posted:
                continue
            if len(posted) >= 1 << 20:
                posted.clear()
            posted.add(key)
            counted = int(np.searchsorted(s, COUNTED))
            own = s[:max(counted, len(s) // 4 + 1)]
            hashes.append(own)
            owners.append(np.full(len(own), key))
            late.append(np.maximum(np.arange(1, len(own) + 1) - counted, 0))
        if hashes:
            columns = np.concatenate(hashes).view(np.int64), np.concatenate(owners), np.concatenate(late).astype(np.int32)
            for k in range(0, len(columns[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[k:k + (1 << 16)]) for c in columns], ["hash", "class", "late"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings, sorted by hash and class, of shingles that several classes hold, with how many.

    Counts stop at ``COMMON``, so a shingle of very many texts streams through.
    """
    open_run, common = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.int32)], None

    def made(rows: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(np.minimum(counts, COMMON).astype(np.int32))], ["hash", "class", "late", "held_by"])

    for batch in batches:
        rows = [np.concatenate([a, b.to_numpy(zero_copy_only=False)]) for a, b in zip(open_run, batch.columns)]
        new = np.ones(len(rows[0]), bool)
        new[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
        rows = [r[new] for r in rows]
        if common is not None:
            same = int(np.searchsorted(rows[0] != common, True))
            if same:
                yield made([r[:same] for r in rows], np.full(same, COMMON))
            if same == len(rows[0]):
                open_run = [r[:0] for r in rows]
                continue
            rows, common = [r[same:] for r in rows], None
        if not len(rows[0]):
            continue
        starts = np.flatnonzero(np.concatenate(([True], rows[0][1:] != rows[0][:-1])))
        last = int(starts[-1])
        open_run = [r[last:] for r in rows]
        counts = np.repeat(np.diff(starts), np.diff(starts))
        if (counts > 1).any():
            yield made([r[:last][counts > 1] for r in rows], counts[counts > 1])
        if len(open_run[0]) >= COMMON:
            common = open_run[0][0]
            yield made(open_run, np.full(len(open_run[0]), COMMON))
            open_run = [r[:0] for r in open_run]
    if len(open_run[0]) > 1:
        yield made(open_run, np.full(len(open_run[0]), len(open_run[0])))


def similar_links(sets: list[np.ndarray], blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is 0.75 or more.

    ``blocks`` holds one or two numbers; with two, only pairs across them count.
    Returned are index pairs; pairs that others connect already are left out.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ends = np.cumsum(sizes)
    ordered = [np.sort(rank[tokens[e - n:e]]) for e, n in zip(ends, sizes)]
    joined, starts = np.concatenate(ordered), ends - sizes
    # Suffix filter: overlap is at most the sum, over parts of the vocabulary, of the smaller count.
    parts = np.stack([np.bincount(s % 16, minlength=16) for s in ordered])
    first_common = int((counts == 1).sum())
    across = len(np.unique(blocks)) > 1
    order = np.argsort(sizes, kind="stable").tolist()
    # Prefix shingles that others hold too, by shingle and then set size: what a set meets stands before it.
    prefixes = [ordered[x][np.searchsorted(ordered[x][:sizes[x] // 4 + 1], first_common):sizes[x] // 4 + 1] for x in order]
    lengths = np.array([len(p) for p in prefixes])
    held, holder = np.concatenate(prefixes), np.repeat(order, lengths)
    place = np.concatenate([np.arange(sizes[x] // 4 + 1 - k, sizes[x] // 4 + 1) for x, k in zip(order, lengths)])
    by_shingle = np.argsort(held, kind="stable")
    own_at = np.empty(len(held), np.int64)
    own_at[by_shingle] = np.arange(len(held))
    run_at = np.searchsorted(held[by_shingle], held)
    holder, place_of = holder[by_shingle], place[by_shingle]
    label, marked, links = np.arange(len(sets)), np.zeros(len(counts), bool), []
    first_own, first_other = np.full(len(sets), -1), np.zeros(len(sets), np.int64)
    end = 0
    for x, k in zip(order, lengths.tolist()):
        begin, end = end, end + k
        own, n = ordered[x], int(sizes[x])
        runs = [(e, slice(run_at[e], own_at[e])) for e in range(begin, end) if run_at[e] < own_at[e]]
        if runs:
            for e, run in reversed(runs):  # the first shared shingle of each pair is written last
                first_own[holder[run]], first_other[holder[run]] = place[e], place_of[run]
            y = np.flatnonzero(first_own >= 0)
            i, j, m = first_own[y], first_other[y], sizes[y]
            first_own[y] = -1
            need = -(-3 * (n + m) // 7)
            passed = (m * 100 >= 75 * n) & (np.minimum(n - i, m - j) >= need) & (label[y] != label[x])
            if across:
                passed &= blocks[y] != blocks[x]
            y, need = y[passed], need[passed]
            passed = np.minimum(parts[y], parts[x]).sum(1) >= need
            y, need, step = y[passed], need[passed], 8
            marked[own] = True
            while len(y):
                some, least, y, need = y[:step], need[:step], y[step:], need[step:]
                spans = np.concatenate([joined[starts[k]:ends[k]] for k in some])
                overlap = np.add.reduceat(marked[spans].astype(np.int64), np.concatenate(([0], np.cumsum(sizes[some])[:-1])))
                for k in some[overlap >= least].tolist():
                    if label[k] != label[x]:
                        links.append((x, k))
                        label[label == label[k]] = label[x]
                apart = label[y] != label[x]
                y, need, step = y[apart], need[apart], min(step * 4, 512)
            marked[own] = False
    return links


def _link_group(table: pa.Table) -> pa.Table:
    rows = dict(zip(table.column("class").to_pylist(), zip(table.column("shingles").to_pylist(), table.column("block").to_pylist())))
    keys = list(rows)
    links = similar_links([np.frombuffer(s, np.uint64) for s, _ in rows.values()], np.array([b for _, b in rows.values()]))
    return pa.table({"a": pa.array([keys[x] for x, _ in links], pa.int64()), "b": pa.array([keys[y] for _, y in links], pa.int64())})


def _bits_of(classes: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` with the bit of each class set; its size doesn't depend on the table's."""
    bit = F.pmod("class", F.lit(FILTER_BITS))
    found = (classes.select(F.floor(bit / 64).alias("word"), F.expr("shiftleft(1L, cast(pmod(class, 64) as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    words = np.zeros(FILTER_BITS // 64, np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return words


def _sets_in(bitmap: np.ndarray):
    """Sets of the texts whose class may be wanted, once for each task that meets the class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            keys, data = [], []
            for s in shingle_sets(batch.column(0), WIDTH):
                key = _digest(s)
                bit = key % FILTER_BITS
                if int(bitmap[bit // 64]) >> bit % 64 & 1 and key not in given:
                    if len(given) >= 1 << 20:
                        given.clear()
                    given.add(key)
                    keys.append(key)
                    data.append(s.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(data, pa.binary())], ["class", "shingles"])

    return run


def _components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, row_hash, n`` (shingles) and ``root`` of every row; linked texts have one root."""
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard-join"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row_hash"))
    described = stage(rows.mapInArrow(_describe, "id long, row_hash long, class long, n long, counted long"), "classes")
    classes = described.where("n > 0").groupBy("class").agg(F.first("n").alias("n"), F.first("counted").alias("counted"))

    postings = rows.select("text").mapInArrow(_post, "hash long, class long, late int")
    shared = postings.repartition("hash").sortWithinPartitions("hash", "class").mapInArrow(_shared, "hash long, class long, late int, held_by int")
    own = Window.partitionBy("class")
    placed = (shared.withColumn("among", F.row_number().over(own.orderBy("late", "held_by", "hash")))
              .withColumn("n_shared", F.count(F.when(F.col("late") == 0, 1)).over(own))
              .join(classes, "class")
              .withColumn("place", F.when(F.col("late") == 0, F.col("counted") - F.col("n_shared") + F.col("among") - 1)
                          .otherwise(F.col("counted") + F.col("late") - 1)))
    prefixes = stage(placed.where("place < floor(n / 4) + 1").select("hash", "class"), "prefixes")
    least = prefixes.groupBy("hash").agg(F.min("class").alias("a"), F.count("*").alias("held")).where("held > 1")
    groups = connected_components(prefixes.join(least, "hash").select("a", F.col("class").alias("b")), stage, "groups")

    members = stage(groups.join(classes, F.col("node") == F.col("class")).select("class", "n", F.col("root").alias("group")), "members")
    large = members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sets = (rows.select("text").mapInArrow(_sets_in(_bits_of(members)), "class long, shingles binary")
            .join(members.join(large, "group").select("class", "group", "blocks"), "class"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    paired = (sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = paired.groupBy("group", "low", "high").applyInArrow(_link_group, "a long, b long")
    linked = connected_components(links, stage, "links")

    return described.join(linked, F.col("class") == F.col("node"), "left").select("id", "row_hash", "n", F.coalesce("root", "class").alias("root"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row; ids are whole numbers.

    Two texts are linked when their sets of five-word shingles overlap by 0.75 or more of
    their union.  ``component_id`` is the smallest id that links reach.  A text of one to four
    words has one shingle.  Texts without words, nulls among them, are linked with nothing.
    Rows without an id take part, but are never a component's id unless it has no other.
    """
    known = _components(docs, id_col, text_col)
    smallest = known.where("n > 0").groupBy("root").agg(F.min("id").alias("smallest"), F.count("*").alias("size")).where("size > 1")
    return (known.join(smallest.withColumnRenamed("root", "of"), (F.col("root") == F.col("of")) & (F.col("n") > 0), "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id, with all its columns.

    Rows are told apart by identifier and text.  Those without an identifier yield to rows that have one.
    """
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "near-copies"))
    known = stage(_components(docs, id_col, text_col).where("n > 0"), "known")
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_hash")
    groups = (known.groupBy(F.col("root").alias("of")).agg(F.min(rank).alias("keep"), F.count("*").alias("size")).where("size > 1"))
    found = known.join(groups, F.col("root") == F.col("of")).select("id", "row_hash", rank.eqNullSafe(F.col("keep")).alias("kept"))
    return rows_that_stay(docs, stage(found, "found"), id_col, text_col)
