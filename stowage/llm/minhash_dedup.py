"""Near duplicates by SuperMinHash signatures, banding, verification and union-find grouping.

1. Texts with one set of shingles are one node, known by a 128-bit digest.
2. Signatures are cut into bands, and nodes with an equal band share a bucket.
3. Every node is compared with the smallest node that it shares a bucket with.  That is one
   comparison per node, however large a bucket is, and settles most groups of copies.
4. Buckets that still hold several groups are searched in full: a union-find over their nodes
   skips pairs that are connected already.  Large buckets are split into blocks of bounded
   size, and each pair of blocks is one task.
5. Verified links give connected components.

All comparisons are made on full sets.  With ``BANDS`` bands of ``ROWS`` slots, a pair of
similarity 0.85 has no band in common once in a hundred million times, and more alike pairs
less often still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.components import connected_components
from stowage.llm.super_minhash import band_keys, signatures
from stowage.llm.words import shingle_sets
from stowage.session import Stager, new_work_dir

WIDTH = 3
PERCENT = 85
BANDS = 32
ROWS = 5
BLOCK_SHINGLES = 1 << 20
_AT_ONCE = 1 << 16
_TASK_ROWS = 40


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    found = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    return int.from_bytes(found[:8], "little", signed=True), int.from_bytes(found[8:], "little", signed=True)


def _banded(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Band keys of each set; none for an empty one.  Large sets are signed apart to bound memory."""
    keys: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sets)
    batch: list[int] = []
    size = 0

    def sign() -> None:
        if batch:
            signed = signatures(np.concatenate([sets[k] for k in batch]), np.array([len(sets[k]) for k in batch]), BANDS * ROWS)
            for k, own in zip(batch, band_keys(signed, ROWS).view(np.int64), strict=True):
                keys[k] = own

    for k, shingles in enumerate(sets):
        if len(shingles) > _AT_ONCE:  # the least values of parts are those of the whole
            parts = [signatures(shingles[a:a + _AT_ONCE], np.array([len(shingles[a:a + _AT_ONCE])]), BANDS * ROWS)
                     for a in range(0, len(shingles), _AT_ONCE)]
            keys[k] = band_keys(np.minimum.reduce(parts), ROWS)[0].view(np.int64)
        elif len(shingles):
            batch.append(k)
            size += len(shingles)
        if size > _AT_ONCE:
            sign()
            batch, size = [], 0
    sign()
    return keys


def _lists(values: list[np.ndarray | None]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([0 if v is None else len(v) for v in values])))
    held = [v for v in values if v is not None]
    flat = np.concatenate(held) if held else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)), mask=pa.array([v is None for v in values]))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row number, digest and size of each text's set, with its band keys where the task first meets the set."""
    row = TaskContext.get().partitionId() << _TASK_ROWS
    met: set[tuple[int, int]] = set()
    for batch in batches:
        for k in range(0, len(batch), 512):
            some = batch.slice(k, 512)
            sets = list(shingle_sets(some.column(1), WIDTH))
            digests = [_digest(s) for s in sets]
            new = []
            for d, s in zip(digests, sets, strict=True):
                new.append(len(s) > 0 and d not in met)
                if len(met) >= 1 << 20:
                    met.clear()
                met.add(d)
            keys = _banded([s if n else s[:0] for s, n in zip(sets, new, strict=True)])
            low, high = zip(*digests)
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(2), pa.array(np.arange(row, row + len(some))), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), _lists([b if n else None for b, n in zip(keys, new, strict=True)])],
                ["id", "row_hash", "row", "low", "high", "n", "bands"])
            row += len(some)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 512):
            some = batch.slice(k, 512)
            yield pa.RecordBatch.from_arrays([some.column(0), _lists(list(shingle_sets(some.column(1), WIDTH)))], ["node", "shingles"])


def alike(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` elements, ``shared`` of them in both, are similar enough."""
    return 100 * shared >= PERCENT * (n + m - shared)


def links_within(sets: list[np.ndarray], labels: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all groups with similar sets; ``labels`` names the groups known so far.

    ``blocks`` holds one or two numbers; with two, only pairs across them count.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    joined, sizes, labels, blocks = np.concatenate([sets[k] for k in order]), sizes[order], labels[order], blocks[order]
    _, joined = np.unique(joined, return_inverse=True)
    ends, across = np.cumsum(sizes), len(np.unique(blocks)) > 1
    marked, links = np.zeros(int(joined.max()) + 1, bool), []
    for x in range(1, len(sizes)):
        first = int(np.searchsorted(sizes[:x] * 100, PERCENT * sizes[x]))  # smaller sets can't be similar
        others = first + np.flatnonzero((labels[first:x] != labels[x]) & ((blocks[first:x] != blocks[x]) | (not across)))
        if not len(others):
            continue
        marked[joined[ends[x] - sizes[x]:ends[x]]] = True
        step = 8
        while len(others):
            some, others = others[:step], others[step:]
            spans = np.concatenate([joined[ends[k] - sizes[k]:ends[k]] for k in some])
            shared = np.add.reduceat(marked[spans].astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for k in some[100 * shared >= PERCENT * (sizes[some] + sizes[x] - shared)].tolist():
                if labels[k] != labels[x]:
                    links.append((int(order[x]), int(order[k])))
                    labels[labels == labels[k]] = labels[x]
            others, step = others[labels[others] != labels[x]], min(4 * step, 512)
        marked[joined[ends[x] - sizes[x]:ends[x]]] = False
    return links


def _search_bucket(table: pa.Table) -> pa.Table:
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    sets = [s.values.to_numpy() for s in table.column("shingles")]
    _, labels = np.unique(table.column("root").to_numpy(), return_inverse=True)
    links = links_within(sets, labels, table.column("block").to_numpy())
    return pa.table({"a": pa.array([nodes[x] for x, _ in links], pa.int64()), "b": pa.array([nodes[y] for _, y in links], pa.int64())})


def _first_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified links ``a, b`` of nodes with the smallest node of all their buckets."""
    least = members.groupBy("key").agg(F.min(F.struct("node", "n")).alias("least"))
    pairs = (members.join(least, "key").groupBy("node").agg(F.first("n").alias("n"), F.min("least").alias("least"))
             .select("node", "n", F.col("least.node").alias("other"), F.col("least.n").alias("m"))
             .where("other < node").where(alike(F.least("n", "m"), F.col("n"), F.col("m"))))
    both = (pairs.join(sets, "node").withColumnRenamed("shingles", "own")
            .join(sets.select(F.col("node").alias("other"), "shingles"), "other"))
    return (both.where(alike(F.size(F.array_intersect("own", "shingles")), F.col("n"), F.col("m")))
            .select(F.col("node").alias("a"), F.col("other").alias("b")))


def _further_links(members: DataFrame, sets: DataFrame, known: DataFrame, stage: Stager) -> DataFrame:
    """Links ``a, b`` between groups that meet in a bucket but aren't connected by the first links."""
    labelled = stage(members.join(known, "node", "left").withColumn("root", F.coalesce("root", "node")), "labelled")
    mixed = (labelled.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.sum("n").alias("shingles"),
                                         F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("held"))
             .where("least < most")
             .groupBy("held", "shingles").agg(F.min("key").alias("key"))  # buckets of the same nodes are searched once
             .select("key", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (labelled.join(mixed, "key").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "node", "root", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    return paired.join(sets, "node").groupBy("key", "first", "second").applyInArrow(_search_bucket, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row; ids are whole numbers.

    Texts are linked when their sets of three-word shingles, letters A to Z in lower case, overlap
    by 0.85 or more of their union.  ``component_id`` is the smallest id that links reach.  A text
    of one or two words has one shingle.  Texts without words, nulls among them, are linked with
    nothing.  Rows without an id take part, but are no component's id unless it has no other.
    """
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "minhash-dedup"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row_hash"))
    described = stage(rows.mapInArrow(_describe, "id long, row_hash long, row long, low long, high long, n long, bands array<long>"), "described")
    nodes = stage(described.where("n > 0").groupBy("low", "high").agg(F.min("row").alias("node")), "nodes")

    banded = described.where("bands is not null").join(nodes.select("node"), F.col("row") == F.col("node"))
    entries = banded.select(F.explode("bands").alias("key"), "node", "n")
    shared = entries.groupBy("key").agg(F.count("*").alias("held")).where("held > 1").select("key")
    members = stage(entries.join(shared, "key"), "members")
    wanted = (banded.join(members.select("node").distinct(), "node", "left_semi")
              .select("node", F.col("id").alias("of_id"), F.col("row_hash").alias("of_hash")))
    sets = stage(rows.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("row_hash") == F.col("of_hash")))
                 .select("node", "text").mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"]), "sets")

    links = stage(_first_links(members, sets), "first-links")
    known = connected_components(links, stage, "first")
    links = links.unionByName(_further_links(members, sets, known, stage))
    linked = connected_components(links, stage, "all")

    rooted = stage(described.select("id", "n", "low", "high", "row").join(nodes, ["low", "high"], "left").join(linked, "node", "left")
                   .select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "node", "row").alias("root")), "rooted")
    smallest = stage(rooted.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("smallest"), F.count("*").alias("size")).where("size > 1"), "smallest")
    return (rooted.join(smallest.select(F.col("root").alias("of"), "smallest"), (F.col("root") == F.col("of")) & (F.col("n_shingles") > 0), "left")
            .select("id", "n_shingles", F.coalesce("smallest", "id").alias("component_id")))
