"""Admission where a request's effect depends on what earlier requests did.

Two logs need more than a per-key scan:

* Pair requests add a new file and a new disk together, so a request loses
  only to an earlier *accepted* request sharing its file or its disk.  That
  is greedy matching in seq order.  It runs in rounds: a candidate holding
  the lowest seq among the remaining candidates of both its file and its
  disk is accepted, candidates sharing a key with an accepted one are
  dropped, and the rest go to the next round.  Each round is a pair of
  aggregates and anti-joins, and every accepted request is exactly one the
  sequential order accepts (Blelloch, Fineman and Shun, SPAA 2012).

* Placement adds are admitted only if the file fits the disk's free space
  at that moment, and a rejected add uses no space, so a disk's adds depend
  on each other in order.  Everything that does not depend on free space is
  decided in parallel first (null ids, missing files or disks, which file a
  remove takes off every disk and when).  Then each disk's requests are
  folded in seq order, with disks in parallel and one disk's state at a
  time.  On a disk with very many requests, running totals first bound the
  free space that it can have at each: a file larger than the upper bound
  is refused, one within the lower bound fits.  Each round of this settles
  more requests and narrows the bounds, and only what is left is folded;
  that is little unless the disk's room is scarce all along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.rules import DISK_RULES, FILE_RULES, distinct_requests, first_broken_rule
from stowage.functions.scan import first_after, order_bounds, prefix_max_before, running_totals
from stowage.inventory import Inventory
from stowage.operators.mutations import unique_by_key
from stowage.schema import ALREADY_EXISTS, BAD_PARAMS, ERROR, NOT_EXISTS, OK


# Pair requests

def _cut_lineage(df: DataFrame, folder: str, round_no: int) -> DataFrame:
    """Write a round's survivors to the shared work folder and read them back."""
    path = f"{folder}/round-{round_no}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def greedy_pair_matching(candidates: DataFrame, work_dir: str) -> DataFrame:
    """Seqs of the candidates (seq, file_id, disk_id) that sequential greedy
    admission accepts: each accepted one shares no key with an earlier one."""
    accepted: list[DataFrame] = []
    remaining = _cut_lineage(candidates.select("seq", "file_id", "disk_id"), work_dir, 0)
    round_no = 0
    while remaining.limit(1).count() > 0:
        round_no += 1
        by_file = remaining.groupBy("file_id").agg(F.min("seq").alias("_mf"))
        by_disk = remaining.groupBy("disk_id").agg(F.min("seq").alias("_md"))
        winners = (remaining.join(by_file, "file_id").join(by_disk, "disk_id")
                   .where((F.col("seq") == F.col("_mf")) & (F.col("seq") == F.col("_md")))
                   .select("seq", "file_id", "disk_id"))
        winners = _cut_lineage(winners, work_dir, round_no * 2 - 1)
        accepted.append(winners)
        remaining = (remaining.join(winners.select("file_id"), "file_id", "left_anti")
                     .join(winners.select("disk_id"), "disk_id", "left_anti"))
        remaining = _cut_lineage(remaining, work_dir, round_no * 2)
    if not accepted:
        return candidates.select("seq", "file_id", "disk_id").limit(0)
    out = accepted[0]
    for w in accepted[1:]:
        out = out.unionByName(w)
    return out


def apply_pair_log(inv: Inventory, log: DataFrame, work_dir: str) -> tuple[DataFrame, Inventory]:
    """Pair requests: add a new file and a new disk together, both or neither.

    Status, first match wins: ERROR for a broken file rule, ALREADY_EXISTS
    when the file id is stored or taken by an earlier accepted request, then
    the same two checks for the disk half, else OK.
    """
    file_attrs = [c for c, _ in FILE_RULES]
    disk_attrs = [c for c, _ in DISK_RULES]
    reqs = distinct_requests(log).select(
        "seq", *file_attrs, *disk_attrs,
        first_broken_rule(FILE_RULES).alias("_file_rule"),
        first_broken_rule(DISK_RULES).alias("_disk_rule"))
    files = unique_by_key(inv.files.select("file_id"), ["file_id"]).withColumn("_file_stored", F.lit(True))
    disks = unique_by_key(inv.disks.select("disk_id"), ["disk_id"]).withColumn("_disk_stored", F.lit(True))
    reqs = reqs.join(files, "file_id", "left").join(disks, "disk_id", "left")
    candidates = reqs.where(F.col("_file_rule").isNull() & F.col("_disk_rule").isNull()
                            & F.col("_file_stored").isNull() & F.col("_disk_stored").isNull())
    accepted = greedy_pair_matching(candidates, work_dir)

    file_taken = accepted.select("file_id", F.col("seq").alias("_file_at"))
    disk_taken = accepted.select("disk_id", F.col("seq").alias("_disk_at"))
    labelled = reqs.join(file_taken, "file_id", "left").join(disk_taken, "disk_id", "left")
    taken_file = F.col("_file_stored").isNotNull() | (F.col("_file_at") < F.col("seq"))
    taken_disk = F.col("_disk_stored").isNotNull() | (F.col("_disk_at") < F.col("seq"))
    status = (F.when(F.col("_file_rule").isNotNull(), F.lit(ERROR))
              .when(F.coalesce(taken_file, F.lit(False)), F.lit(ALREADY_EXISTS))
              .when(F.col("_disk_rule").isNotNull(), F.lit(ERROR))
              .when(F.coalesce(taken_disk, F.lit(False)), F.lit(ALREADY_EXISTS))
              .otherwise(F.lit(OK)))
    outcomes = labelled.select("seq", status.alias("status"))

    won = reqs.join(accepted.select("seq"), "seq", "left_semi")
    new_files = inv.files.unionByName(won.select(*inv.files.columns))
    new_disks = inv.disks.unionByName(won.select(*inv.disks.columns))
    return outcomes, inv.with_(files=new_files, disks=new_disks)


# Placement requests

_FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("disk_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("delta", T.LongType()),
    T.StructField("placed", T.BooleanType()),
])

ADD, REMOVE = 0, 1
NEVER = -2        # no remove of the file yet
FROM_SNAPSHOT = -1  # placed before the log started


ROUNDS = 2
HOT_REQUESTS = 100_000


def _fold_disks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold each disk's open requests in seq order; rows arrive sorted by (disk_id, epoch, seq).

    A disk that was deleted and inserted again starts over in a new ``epoch``.
    Per row: ``kind`` (add/remove), ``size``, ``free0`` (the disk's stored
    free space), ``known`` (what settled requests before it changed), ``snap``
    (the pair was in the snapshot) and ``last_remove`` (seq of the latest
    earlier remove of the file on any disk).  A pair is on the disk when its
    latest placing (snapshot or accepted add) is later than the file's latest
    remove.  Rows with a ``status`` are settled adds that open requests of the
    same file depend on; they aren't returned.
    """
    disk = epoch = None
    moved = 0
    placed_at: dict[int, int] = {}
    for pdf in batches:
        answers, deltas = [], []
        columns = ["disk_id", "epoch", "seq", "file_id", "kind", "size", "free0", "known", "snap", "last_remove", "status"]
        for d, e, seq, f, kind, size, free0, known, snap, last_remove, settled in zip(*[pdf[c].tolist() for c in columns], strict=True):
            if d != disk or e != epoch:
                disk, epoch, moved, placed_at = d, e, 0, {}
            if settled is not None:
                placed_at[f] = seq
                continue
            latest = placed_at.get(f, FROM_SNAPSHOT if snap else None)
            on_disk = latest is not None and latest > last_remove
            status, delta = OK, 0
            if kind == REMOVE:
                delta = size if on_disk else 0
            elif size > free0 + known + moved:
                status = BAD_PARAMS
            elif on_disk:
                status = ALREADY_EXISTS
            else:
                delta, placed_at[f] = -size, seq
            moved += delta
            answers.append(status)
            deltas.append(delta)
        out = pdf.loc[pdf["status"].isna(), ["seq", "disk_id", "epoch", "file_id", "kind"]].assign(status=answers, delta=deltas)
        yield out.assign(placed=(out["kind"] == ADD) & (out["status"] == OK))


def settle_clear_cases(rows: DataFrame, bounds: list[int]) -> DataFrame:
    """Add ``status`` and ``delta`` (change of free space) to requests whose outcome bounds of the free space show.

    ``status`` stays null for the others.  Whether a file is on the disk is known
    unless an earlier add since its last remove may have put it there.
    """
    disk, size, is_add = ["disk_id", "epoch"], F.col("size"), F.col("kind") == ADD
    rows = prefix_max_before(rows, [*disk, "file_id"], {"_added": F.when(is_add, F.col("seq"))}, bounds)
    on_disk = (F.when(F.col("snap") & (F.col("last_remove") == NEVER), True)
               .when(F.coalesce(F.col("_added") > F.col("last_remove"), F.lit(False)), None).otherwise(False))
    rows = rows.withColumn("_on", on_disk).drop("_added").withColumns({
        "status": F.when(~is_add & F.col("_on").isNotNull(), OK),
        "delta": F.when(~is_add & F.col("_on"), size).otherwise(0).cast("long")})
    for _ in range(ROUNDS):
        is_open, on = F.col("status").isNull(), F.coalesce("_on", F.lit(False))
        least = F.when(is_open & is_add & ~on, -size).otherwise(F.col("delta"))
        most = F.when(is_open & ~is_add, size).otherwise(F.col("delta"))
        rows = running_totals(rows, disk, {"_least": least, "_most": most}, bounds)
        # Free space never falls below zero, so neither does its lower bound.
        floor = F.least("free0", F.lit(0))
        low = F.col("free0") + F.col("_least") - F.least(F.lit(0), F.col("free0") + F.col("_least_low") - floor)
        fits = is_open & is_add & (size <= low) & F.col("_on").isNotNull()
        refused = is_open & is_add & (size > F.col("free0") + F.col("_most"))
        rows = rows.withColumns({
            "status": F.when(refused, BAD_PARAMS).when(fits, F.when(on, ALREADY_EXISTS).otherwise(OK)).otherwise(F.col("status")),
            "delta": F.when(fits & ~on, -size).otherwise(F.col("delta"))}).drop("_least", "_least_low", "_most", "_most_low")
    return rows.drop("_on")


def fold_placements(rows: DataFrame, bounds: list[int], stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Status, change of free space and placing of each row, as if applied one at a time.

    The ``rows`` are read several times, so they should be stored.
    Disks with up to ``HOT_REQUESTS`` rows are folded as they are.  On hotter ones, clear cases are settled first.
    """
    disk, pair = ["disk_id", "epoch"], ["disk_id", "epoch", "file_id"]
    hot = stage(rows.groupBy(*disk).count().where(F.col("count") > HOT_REQUESTS).select(*disk), "hot-disks")
    done = None
    if not hot.isEmpty():
        settled = stage(settle_clear_cases(rows.join(hot, disk, "left_semi"), bounds), "placements-settled")
        still_open = settled.where("status is null")
        placing = (F.col("kind") == ADD) & (F.col("status") == OK)
        totals = running_totals(settled, disk, {"known": F.col("delta")}, bounds)
        needed = (rows.join(hot, disk, "left_anti").unionByName(totals.where("status is null"), allowMissingColumns=True)
                  .unionByName(totals.where(placing).join(still_open.select(*pair).distinct(), pair, "left_semi"), allowMissingColumns=True))
        done = settled.where("status is not null").withColumn("placed", placing).select(*_FOLD_SCHEMA.fieldNames())
    else:
        needed = rows.withColumns({"known": F.lit(0), "status": F.lit(None).cast("string")})
    folded = (needed.withColumn("known", F.coalesce("known", F.lit(0))).repartition(*disk).sortWithinPartitions(*disk, "seq")
              .mapInPandas(_fold_disks, _FOLD_SCHEMA))
    return stage(folded.unionByName(done) if done else folded, "placement-fold")


class Placements(NamedTuple):
    """A replayed placement log.

    ``decided`` (seq, status) are requests that touch no disk, ``folded`` all others.
    ``stays`` (file_id, disk_id, ended_at) are all placements there have been, with the
    seq of the remove that ended each; ``final`` (file_id, disk_id) those that none ended.
    """

    decided: DataFrame
    folded: DataFrame
    stays: DataFrame
    final: DataFrame


def _with_sizes(reqs: DataFrame, files: DataFrame, values: dict[str, Column], bounds: list[int]) -> DataFrame:
    """``prefix_max_before`` per file, and the stored ``size`` of each request's file.

    The files take part in the scan, ahead of all requests, so the requests aren't moved again to look them up.
    Of copies of a file the smallest size counts, and none if one has no size.
    """
    stored = files.where(F.col("file_id").isNotNull()).select(
        "file_id", F.lit(-(1 << 63)).cast("long").alias("seq"), F.lit(True).alias("_stored"), "size")
    both = reqs.withColumn("_stored", F.lit(False)).unionByName(stored, allowMissingColumns=True)
    # The complement of a number falls as the number rises, and never overflows.
    sizes = {"_most": F.when(F.col("_stored"), F.bitwise_not("size")), "_blank": F.when(F.col("_stored") & F.col("size").isNull(), 1)}
    return (prefix_max_before(both, ["file_id"], values | sizes, bounds).where(~F.col("_stored"))
            .withColumn("size", F.when(F.col("_blank").isNull(), F.bitwise_not("_most"))).drop("_stored", "_most", "_blank"))


def replay_placements(inv: Inventory, log: DataFrame, action: str | None, stage: Callable[[DataFrame, str], DataFrame]) -> Placements:
    """Apply a placement log's requests in seq order; with ``action``, only those."""
    # Without text, copies are dropped by hashing; with it, they would be sorted first.
    kind = F.when(F.col("action") == "add", ADD).when(F.col("action") == "remove", REMOVE).cast("int")
    log = log if action is None else log.where(F.col("action") == action)
    reqs = stage(distinct_requests(log.select("seq", kind.alias("kind"), "file_id", "disk_id")), "requests")
    disks = unique_by_key(inv.disks.select("disk_id", F.col("free_space").alias("free0")), ["disk_id"])
    snap_pairs = unique_by_key(inv.placements.select("file_id", "disk_id"), ["file_id", "disk_id"])

    is_remove = (F.col("kind") == REMOVE) & F.col("file_id").isNotNull()
    bounds = order_bounds(reqs)
    scanned = _with_sizes(reqs, inv.files, {"_lr": F.when(is_remove, F.col("seq"))}, bounds)
    scanned = (scanned.join(disks, "disk_id", "left")
               .join(snap_pairs.withColumn("snap", F.lit(True)), ["file_id", "disk_id"], "left"))
    scanned = stage(scanned, "placement-rows")
    is_add = F.col("kind") == ADD
    live = (F.col("file_id").isNotNull() & F.col("disk_id").isNotNull() & F.col("size").isNotNull() & F.col("free0").isNotNull()
            & F.col("kind").isNotNull())

    # Only requests that can move free space are folded; the rest are decided here.
    folded = fold_placements(
        scanned.where(live).select(
            "seq", "disk_id", F.lit(NEVER).cast("long").alias("epoch"), "file_id", "kind", "size", "free0",
            F.coalesce("snap", F.lit(False)).alias("snap"), F.coalesce("_lr", F.lit(NEVER)).alias("last_remove")), bounds, stage)
    decided = scanned.where(~live).select(
        "seq", F.when(is_add & (F.col("file_id").isNull() | F.col("disk_id").isNull()), F.lit(BAD_PARAMS))
        .when(is_add, F.lit(NOT_EXISTS)).otherwise(F.lit(OK)).alias("status"))

    def made(snapshot: DataFrame) -> DataFrame:
        return (snapshot.select("file_id", "disk_id", F.lit(FROM_SNAPSHOT).cast("long").alias("_at"))
                .unionByName(folded.where("placed").select("file_id", "disk_id", F.col("seq").alias("_at"))))

    removes = reqs.where(is_remove)
    stays = first_after(made(snap_pairs), removes.select("seq", "file_id"), "file_id", "_at", bounds).drop("_at")
    # What is left follows from each file's last remove, without a scan of all removes.  Copies of a
    # stored placement are dropped last, where the rows of a file are together already.
    links = inv.placements.where(F.col("file_id").isNotNull() & F.col("disk_id").isNotNull())
    final = (made(links).join(removes.groupBy("file_id").agg(F.max("seq").alias("_off")), "file_id", "left")
             .where(F.col("_at") > F.coalesce("_off", F.lit(NEVER))).select("file_id", "disk_id").dropDuplicates(["file_id", "disk_id"]))
    return Placements(decided, folded, stays, final)


def apply_place_log(inv: Inventory, log: DataFrame, action: str | None = None,
                    stage=None) -> tuple[DataFrame, Inventory]:
    """Add and remove requests for placements, keeping free space in step.

    add: BAD_PARAMS with a null id; NOT_EXISTS when the file or disk is not
    stored; BAD_PARAMS when the stored size exceeds the free space at that
    moment; ALREADY_EXISTS when the file is on the disk; else OK, and the
    free space drops by the size.  remove: always OK; the named disk gets
    the size back if the file is on it; the file leaves every disk.

    Outcomes: (seq, status, refunded, links_removed).
    """
    done = replay_placements(inv, log, action, stage or (lambda df, name: df))
    refunded = F.when(F.col("kind") == REMOVE, F.col("delta")).otherwise(0).cast("long")
    links = done.stays.where("ended_at is not null").groupBy(F.col("ended_at").alias("seq")).agg(F.count("*").alias("_links"))
    outcomes = (done.decided.withColumn("refunded", F.lit(0).cast("long"))
                .unionByName(done.folded.select("seq", "status", refunded.alias("refunded")))
                .join(links, "seq", "left")
                .select("seq", "status", "refunded", F.coalesce("_links", F.lit(0)).cast("long").alias("links_removed")))

    moved = done.folded.groupBy("disk_id").agg(F.sum("delta").alias("_delta"))
    new_disks = (inv.disks.join(moved, "disk_id", "left")
                 .withColumn("free_space", F.col("free_space") + F.coalesce("_delta", F.lit(0)))
                 .select(inv.disks.columns))
    return outcomes, inv.with_(placements=done.final.select(inv.placements.columns), disks=new_disks)


def disk_space_ledger(inv: Inventory, log: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """What a placement log did to each disk's free space, one row per disk.

    ``taken`` by accepted adds, ``refunded`` by removes that named the disk, ``lost`` with files
    that removes naming another disk, or none, took off it.  ``lowest_free`` is the least
    free space at any moment, and ``refused_adds`` counts adds of stored files that didn't fit.
    """
    done = replay_placements(inv, log, None, stage)
    is_add = F.col("kind") == ADD
    moves = running_totals(done.folded, ["disk_id"], {"before": F.col("delta")}, order_bounds(log))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    moved = moves.groupBy("disk_id").agg(
        total(F.when(is_add, -F.col("delta"))).alias("taken"), total(F.when(~is_add, F.col("delta"))).alias("refunded"),
        F.least(F.lit(0), F.min(F.col("before") + F.col("delta"))).alias("lowest"),
        F.count(F.when(is_add & (F.col("status") == BAD_PARAMS), 1)).alias("refused"))
    sizes = unique_by_key(inv.files.select("file_id", "size"), ["file_id"])
    off = done.stays.where("ended_at is not null").join(sizes, "file_id").groupBy("disk_id").agg(F.sum("size").alias("off"))
    disks = unique_by_key(inv.disks.select("disk_id", "free_space"), ["disk_id"]).join(moved, "disk_id", "left").join(off, "disk_id", "left")
    value = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return disks.select(
        "disk_id", F.col("free_space").alias("opening_free"), value("taken").alias("taken"), value("refunded").alias("refunded"),
        (value("off") - value("refunded")).alias("lost"),
        (F.col("free_space") - value("taken") + value("refunded")).alias("closing_free"),
        (F.col("free_space") + value("lowest")).alias("lowest_free"), value("refused").alias("refused_adds"))
