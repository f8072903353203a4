"""Replay all request logs together, in one arrival order, over one shared inventory.

A file inserted by one log can be placed by another, and a deleted disk takes with it
what other logs put there.  The work splits by what depends on what:

1. A key's *epoch* is the ``seq`` of its latest earlier delete.  Within an epoch a file,
   disk or module appears at most once and then stays, so ``(key, epoch)`` names one stored
   row, and a scan per key tells every request which row it meets.
2. Pair requests compete only for keys that are absent, so they are matched greedily on
   ``(key, epoch)``.  Accepted ones then count as inserts.
3. Attachments follow from the latest attach, detach and deletes before a request.
4. Placements are folded per ``(disk, epoch)``.  A file's delete joins the fold as a removal
   from each disk that may hold the file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions.rules import DISK_RULES, FILE_RULES, RAM_RULES, distinct_requests, first_broken_rule
from stowage.functions.scan import first_after, order_bounds, prefix_max_before
from stowage.inventory import Inventory
from stowage.operators.admission import ADD, FROM_SNAPSHOT, NEVER, REMOVE, fold_placements, greedy_pair_matching
from stowage.operators.mutations import unique_by_key
from stowage.schema import ALREADY_EXISTS, BAD_PARAMS, ERROR, NOT_EXISTS, OK
from stowage.session import Stager

ENTITIES = {"file": FILE_RULES, "disk": DISK_RULES, "ram": RAM_RULES}


def merged_log(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct request of all logs.

    ``log``, ``seq``, ``action``, the ids, and for each entity that a request would insert
    its ``<entity>_row`` and whether that is ``<entity>_valid``.
    """
    inserts = {"file_requests": ["file"], "disk_requests": ["disk"], "ram_requests": ["ram"],
               "pair_requests": ["file", "disk"], "place_requests": [], "link_requests": []}
    merged = None
    for name, entities in inserts.items():
        log = distinct_requests(logs[name])
        ids = [c for c in ("action", "file_id", "disk_id", "ram_id") if c in log.columns]
        rows = [F.struct(*[c for c, _ in ENTITIES[e] if c != f"{e}_id"]).alias(f"{e}_row") for e in entities]
        valid = [first_broken_rule(ENTITIES[e]).isNull().alias(f"{e}_valid") for e in entities]
        part = log.select(F.lit(name).alias("log"), "seq", *ids, *rows, *valid)
        merged = part if merged is None else merged.unionByName(part, allowMissingColumns=True)
    return merged


def _inserts(entity: str) -> Column:
    own = (F.col("log") == f"{entity}_requests") & (F.col("action") == "insert") & F.col(f"{entity}_valid")
    return F.coalesce(own, F.lit(False)) | F.col("accepted")


def _deletes(entity: str) -> Column:
    return (F.col("log") == f"{entity}_requests") & F.col("action").eqNullSafe("delete")


def _meet(requests: DataFrame, entity: str, stored: DataFrame, bounds: list[int]) -> DataFrame:
    """Add ``<entity>_epoch`` and ``<entity>_present``: what each request finds at its key."""
    key = f"{entity}_id"
    # A stored row counts as an insert before the first request.
    known = stored.select(key, F.lit(FROM_SNAPSHOT).cast("long").alias("seq"), F.lit(True).alias("_stored"))
    both = requests.withColumn("_stored", F.lit(False)).unionByName(known, allowMissingColumns=True)
    events = {"_came": F.when(F.col("_stored") | _inserts(entity), F.col("seq")), "_went": F.when(_deletes(entity), F.col("seq"))}
    epoch = F.coalesce("_went", F.lit(NEVER))
    return (prefix_max_before(both, [key], events, bounds).where(~F.col("_stored"))
            .withColumns({f"{entity}_epoch": epoch.cast("long"), f"{entity}_present": F.coalesce(F.col("_came") > epoch, F.lit(False))})
            .drop("_came", "_went", "_stored"))


def _accepted_pairs(merged: DataFrame, stored: dict[str, DataFrame], bounds: list[int], stage: Stager) -> DataFrame:
    """``seq`` of the pair requests that add their file and disk."""
    rivals = merged.where(F.col("log").isin("file_requests", "disk_requests", "pair_requests")).withColumn("accepted", F.lit(False))
    met = _meet(_meet(rivals, "file", stored["file"], bounds), "disk", stored["disk"], bounds)
    free = met.where((F.col("log") == "pair_requests") & F.col("file_valid") & F.col("disk_valid")
                     & ~F.col("file_present") & ~F.col("disk_present"))
    keys = free.select("seq", *[F.struct(f"{e}_id", f"{e}_epoch").alias(f"{e}_id") for e in ("file", "disk")])
    return greedy_pair_matching(keys, f"{stage.folder}/matching").select("seq", F.lit(True).alias("accepted"))


def _stored_rows(met: DataFrame, entity: str, stored: DataFrame) -> DataFrame:
    """Every row that was stored at some time: ``<entity>_id, <entity>_epoch`` and its values."""
    key, epoch = f"{entity}_id", f"{entity}_epoch"
    values = [c for c in stored.columns if c != key]
    added = met.where(F.col(key).isNotNull() & _inserts(entity) & ~F.col(f"{entity}_present"))
    return (stored.select(key, F.lit(NEVER).cast("long").alias(epoch), *values)
            .unionByName(added.select(key, epoch, *[F.col(f"{entity}_row.{c}").alias(c) for c in values])))


def _last_epochs(met: DataFrame, entity: str) -> DataFrame:
    return (met.where(_deletes(entity) & F.col(f"{entity}_id").isNotNull())
            .groupBy(f"{entity}_id").agg(F.max("seq").alias("_last")))


def _current(rows: DataFrame, met: DataFrame, entity: str) -> DataFrame:
    """Rows whose ``<entity>_epoch`` is still open after the whole log."""
    return (rows.join(_last_epochs(met, entity), f"{entity}_id", "left")
            .where(F.col(f"{entity}_epoch") == F.coalesce("_last", F.lit(NEVER))).drop("_last"))


def _entity_status(entity: str) -> Column:
    present = F.col(f"{entity}_present")
    deleted = F.lit(OK) if entity == "file" else F.when(present, OK).otherwise(NOT_EXISTS)
    return (F.when(F.col("action") == "delete", deleted).when(~F.col(f"{entity}_valid"), BAD_PARAMS)
            .when(present, ALREADY_EXISTS).otherwise(OK))


def _replay_links(met: DataFrame, snapshot: DataFrame, bounds: list[int]) -> tuple[DataFrame, DataFrame]:
    """Statuses of attach and detach requests, and the attachments after the log."""
    keys = ["ram_id", "disk_id"]
    requests = met.where(F.col("log") == "link_requests")
    has_ids = F.col("ram_id").isNotNull() & F.col("disk_id").isNotNull()
    both = F.col("ram_present") & F.col("disk_present")
    attach = F.when((F.col("action") == "attach") & both, F.col("seq"))
    detach = F.when(F.col("action") == "detach", F.col("seq"))
    scanned = (prefix_max_before(requests, keys, {"_on": attach, "_off": detach}, bounds)
               .join(snapshot.withColumn("_snap", F.lit(FROM_SNAPSHOT)), keys, "left"))
    attached = F.coalesce(F.coalesce("_on", "_snap") > F.greatest(F.coalesce("_off", F.lit(NEVER)), "ram_epoch", "disk_epoch"), F.lit(False))
    status = (F.when(F.col("action") == "detach", F.when(attached, OK).otherwise(NOT_EXISTS))
              .when(~has_ids, ERROR).when(~both, NOT_EXISTS).when(attached, ALREADY_EXISTS).otherwise(OK))

    last = requests.where(has_ids).groupBy(*keys).agg(F.max(attach).alias("_on"), F.max(detach).alias("_off"))
    final = snapshot.withColumn("_snap", F.lit(FROM_SNAPSHOT)).join(last, keys, "full")
    for entity in ("ram", "disk"):
        final = final.join(_last_epochs(met, entity).withColumnRenamed("_last", f"_{entity}_went"), f"{entity}_id", "left")
    # greatest() skips nulls, so a pair that nothing has ended compares with NEVER.
    ended = F.greatest("_off", "_ram_went", "_disk_went", F.lit(NEVER))
    return scanned.select("log", "seq", status.alias("status")), final.where(F.coalesce("_on", "_snap") > ended).select(*keys)


def _replay_placements(met: DataFrame, files: DataFrame, disks: DataFrame, snapshot: DataFrame,
                       bounds: list[int], stage: Stager) -> DataFrame:
    """The fold of all placement requests and file deletes that may move a disk's free space."""
    placing, pair = F.col("log") == "place_requests", ["file_id", "file_epoch", "disk_id", "disk_epoch"]
    off = placing & (F.col("action") == "remove") | _deletes("file")
    moves = met.where(placing | _deletes("file")).select(
        "seq", *pair, "file_present", "disk_present", placing.alias("placing"), F.when(off, F.col("seq")).alias("off"),
        F.when(placing & (F.col("action") == "add"), ADD).otherwise(REMOVE).cast("int").alias("kind"))
    moves = prefix_max_before(moves, ["file_id"], {"_off": F.col("off")}, bounds)
    moves = moves.withColumn("last_remove", F.coalesce("_off", F.lit(NEVER)).cast("long"))
    named = moves.where(F.col("placing") & F.col("file_present") & F.col("disk_present"))
    never = F.lit(NEVER).cast("long")
    placed = snapshot.select("file_id", never.alias("file_epoch"), "disk_id", never.alias("disk_epoch"))
    # Only the disks of deleted files are made distinct, not those of all files.
    deletes = moves.where(~F.col("placing") & F.col("file_present")).select("seq", "file_id", "file_epoch", "kind", "last_remove")
    ends = (placed.unionByName(named.where(F.col("kind") == ADD).select(*pair)).join(deletes, ["file_id", "file_epoch"])
            .select("seq", *pair, "kind", "last_remove").distinct())
    rows = (named.select("seq", *pair, "kind", "last_remove").unionByName(ends)
            .join(files.select("file_id", "file_epoch", "size"), ["file_id", "file_epoch"])
            .join(disks.select("disk_id", "disk_epoch", F.col("free_space").alias("free0")), ["disk_id", "disk_epoch"])
            .join(snapshot.select("file_id", "disk_id", never.alias("disk_epoch"), F.lit(True).alias("snap")),
                  ["file_id", "disk_id", "disk_epoch"], "left"))
    return fold_placements(stage(rows.select(
        "seq", "disk_id", F.col("disk_epoch").alias("epoch"), "file_id", "kind", "size", "free0",
        F.coalesce("snap", F.lit(False)).alias("snap"), "last_remove"), "placement-rows"), bounds, stage)


def _with_ends(stays: DataFrame, met: DataFrame, bounds: list[int]) -> DataFrame:
    """Add ``to_seq`` and ``ended_by``: the first request that ended each stay, and its kind."""
    leaving = {"removed": (F.col("log") == "place_requests") & (F.col("action") == "remove"), "file_deleted": _deletes("file")}
    stays = first_after(stays, met.where(leaving["removed"] | leaving["file_deleted"]), "file_id", "_at", bounds, leaving)
    # A disk's delete still belongs to the epoch that it ends.
    gone = met.where(_deletes("disk")).select("disk_id", "disk_epoch", F.col("seq").alias("disk_deleted"))
    stays = stays.join(gone, ["disk_id", "disk_epoch"], "left")
    kinds = [*leaving, "disk_deleted"]
    to_seq = F.least(*kinds)
    ended_by = F.coalesce(*[F.when(F.col(kind) == to_seq, kind) for kind in kinds])
    return stays.withColumns({"to_seq": to_seq, "ended_by": ended_by}).drop(*kinds)


class Replay(NamedTuple):
    """What the merged logs did.

    ``outcomes`` (log, seq, status) of every distinct request, the ``inventory`` after the
    last one, and ``stays``: every time that a file was on a disk, with what began and ended it.
    """

    outcomes: DataFrame
    inventory: Inventory
    stays: DataFrame


def replay_all(inv: Inventory, logs: dict[str, DataFrame], stage: Stager) -> Replay:
    """Apply all logs, merged by ``seq``, to one inventory.

    Each request has the effect and status that its own log's job gives it, met by the
    inventory as all earlier requests of all logs left it.
    """
    stored = {"file": unique_by_key(inv.files, ["file_id"]), "disk": unique_by_key(inv.disks, ["disk_id"]),
              "ram": unique_by_key(inv.rams, ["ram_id"])}
    merged = stage(merged_log(logs), "merged")
    bounds = order_bounds(merged)
    merged = merged.join(_accepted_pairs(merged, stored, bounds, stage), "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    met = merged
    for entity, table in stored.items():
        met = stage(_meet(met, entity, table, bounds), f"met-{entity}")
    rows = {entity: _stored_rows(met, entity, table) for entity, table in stored.items()}

    placements = unique_by_key(inv.placements.select("file_id", "disk_id"), ["file_id", "disk_id"])
    attachments = unique_by_key(inv.attachments.select("ram_id", "disk_id"), ["ram_id", "disk_id"])
    link_outcomes, linked = _replay_links(met, attachments, bounds)
    folded = _replay_placements(met, rows["file"], rows["disk"], placements, bounds, stage)

    pair_status = (F.when(~F.col("file_valid"), ERROR).when(F.col("file_present"), ALREADY_EXISTS)
                   .when(~F.col("disk_valid"), ERROR).when(F.col("disk_present"), ALREADY_EXISTS).otherwise(OK))
    adds = folded.where(F.col("kind") == ADD).select("seq", F.col("status").alias("_folded"))
    place_status = (F.when(F.col("action") == "remove", OK).when(F.col("file_id").isNull() | F.col("disk_id").isNull(), BAD_PARAMS)
                    .otherwise(F.coalesce("_folded", F.lit(NOT_EXISTS))))
    outcomes = link_outcomes.unionByName(
        met.where(F.col("log") == "place_requests").join(adds, "seq", "left").select("log", "seq", place_status.alias("status")))
    for log, status in [("pair_requests", pair_status), *[(f"{e}_requests", _entity_status(e)) for e in ENTITIES]]:
        outcomes = outcomes.unionByName(met.where(F.col("log") == log).select("log", "seq", status.alias("status")))

    final = {entity: _current(table, met, entity) for entity, table in rows.items()}
    moved = folded.groupBy("disk_id", F.col("epoch").alias("disk_epoch")).agg(F.sum("delta").alias("_delta"))
    disks = (final["disk"].join(moved, ["disk_id", "disk_epoch"], "left")
             .withColumn("free_space", F.col("free_space") + F.coalesce("_delta", F.lit(0))))
    off = (met.where((F.col("log") == "place_requests") & (F.col("action") == "remove") | _deletes("file"))
           .groupBy("file_id").agg(F.max("seq").alias("_off")))
    # An accepted add takes the file's size from the disk's free space.
    made = (placements.join(stored["file"].select("file_id", "size"), "file_id", "left")
            .select("file_id", "disk_id", F.lit(NEVER).cast("long").alias("disk_epoch"), F.lit(FROM_SNAPSHOT).cast("long").alias("_at"), "size")
            .unionByName(folded.where("placed").select(
                "file_id", "disk_id", F.col("epoch").alias("disk_epoch"), F.col("seq").alias("_at"), (-F.col("delta")).alias("size"))))
    placed = (_current(made, met, "disk").join(off, "file_id", "left")
              .where(F.col("_at") > F.coalesce("_off", F.lit(NEVER))).select("file_id", "disk_id"))
    inventory = Inventory(
        files=final["file"].select(inv.files.columns), disks=disks.select(inv.disks.columns),
        rams=final["ram"].select(inv.rams.columns), placements=placed.select(inv.placements.columns),
        attachments=linked.select(inv.attachments.columns))
    return Replay(outcomes, inventory, _with_ends(made, met, bounds))


def placement_history(inv: Inventory, logs: dict[str, DataFrame], stage: Stager) -> DataFrame:
    """Every stay of a file on a disk, numbered per file and disk in order of time.

    ``from_seq`` is null for placements of the snapshot, ``to_seq`` and ``ended_by`` for those that last.
    """
    pair = Window.partitionBy("file_id", "disk_id").orderBy("_at")
    return replay_all(inv, logs, stage).stays.select(
        "file_id", "disk_id", F.row_number().over(pair).cast("long").alias("stay"), "size",
        F.when(F.col("_at") != FROM_SNAPSHOT, F.col("_at")).alias("from_seq"), "to_seq", "ended_by")
