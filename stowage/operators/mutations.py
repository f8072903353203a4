"""Apply request logs to an inventory, with the outcome of every request.

Requests take effect one at a time in ascending ``seq``; the result here is
the one that sequential application gives, computed for the whole log at
once.  For the file, disk and RAM logs and the link log, the effect of a
request on its key does not depend on the state it meets:

* a valid insert leaves the key present (added if absent, unchanged if not);
* a delete leaves the key absent;
* a valid attach leaves the pair attached, a detach leaves it detached.

So the state a request meets is decided by the latest earlier insert and the
latest earlier delete on the same key, which a per-key prefix scan finds in
parallel (see :mod:`stowage.functions.scan`); no request waits for another.
Statuses, final rows and cascades then follow from joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.rules import DISK_RULES, FILE_RULES, RAM_RULES, distinct_requests, first_broken_rule
from stowage.functions.scan import order_bounds, prefix_max_before
from stowage.inventory import Inventory
from stowage.schema import ALREADY_EXISTS, BAD_PARAMS, ERROR, NOT_EXISTS, OK

# State of a key when a request meets it.
SNAPSHOT = "snapshot"   # present, the row of the starting inventory
ADDED = "added"         # present, added by an earlier request of the log
ABSENT = "absent"


def unique_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-null key, the smallest by its other columns.

    Snapshot tables promise unique keys; this keeps joins exact when a copy
    breaks that promise, without depending on row order.
    """
    others = [c for c in df.columns if c not in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    if not others:
        return df.where(has_key).dropDuplicates(keys)
    return (df.where(has_key).groupBy(*keys).agg(F.min(F.struct(*others)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


@dataclass(frozen=True)
class EntityReplay:
    """Outcome of replaying an insert/delete log over one entity table.

    ``requests``: one row per distinct request with ``seq``, ``action``, the
    key, ``rule`` (first broken rule of an insert, else null), ``state`` (what
    the request met) and ``stored`` columns of the snapshot row.
    ``table``: the entity table after the whole log.
    ``removed``: keys of snapshot rows deleted by the log.
    """

    requests: DataFrame
    table: DataFrame
    removed: DataFrame


def replay_entity_log(log: DataFrame, table: DataFrame, key: str, rules) -> EntityReplay:
    attrs = [c for c, _ in rules if c != key]
    reqs = distinct_requests(log).select("seq", "action", key, *attrs).withColumn(
        "rule", F.when(F.col("action") == "insert", first_broken_rule(rules)))
    valid_insert = (F.col("action") == "insert") & F.col("rule").isNull()
    delete = (F.col("action") == "delete") & F.col(key).isNotNull()
    reqs = reqs.withColumn("_vi", F.when(valid_insert, F.col("seq"))).withColumn(
        "_vd", F.when(delete, F.col("seq")))

    stored = unique_by_key(table, [key])
    snap = stored.select(key, F.lit(True).alias("_snap"),
                         *[F.col(a).alias(f"stored_{a}") for a in attrs])

    scanned = prefix_max_before(reqs, [key], {"_li": F.col("_vi"), "_ld": F.col("_vd")},
                                order_bounds(reqs))
    scanned = scanned.join(snap, key, "left")
    li, ld, in_snap = F.col("_li"), F.col("_ld"), F.coalesce(F.col("_snap"), F.lit(False))
    state = (F.when(li.isNotNull() & (ld.isNull() | (li > ld)),
                    F.when(ld.isNull() & in_snap, F.lit(SNAPSHOT)).otherwise(F.lit(ADDED)))
             .when(ld.isNotNull(), F.lit(ABSENT))
             .when(in_snap, F.lit(SNAPSHOT))
             .otherwise(F.lit(ABSENT)))
    requests = scanned.withColumn("state", state).drop("_li", "_ld", "_snap", "_vi", "_vd")

    # Final state per key: the last delete, then the first valid insert after it.
    per_key = reqs.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_vd").alias("_last_del"))
    revived = (reqs.where(F.col("_vi").isNotNull()).join(per_key, key)
               .where(F.col("_last_del").isNull() | (F.col("seq") > F.col("_last_del")))
               .groupBy(key).agg(F.min_by(F.struct(*attrs), F.col("seq")).alias("_row")))
    removed = per_key.where(F.col("_last_del").isNotNull()).select(key).join(
        stored.select(key), key, "left_semi")
    kept = stored.join(removed, key, "left_anti")
    added = (revived.join(kept.select(key), key, "left_anti")
             .select(key, *[F.col(f"_row.{a}").alias(a) for a in attrs]))
    return EntityReplay(requests=requests, table=kept.unionByName(added).select(table.columns),
                        removed=removed)


def _only(log: DataFrame, action: str | None) -> DataFrame:
    return log if action is None else log.where(F.col("action") == action)


def insert_status(rule: Column, state: Column) -> Column:
    return F.when(rule.isNotNull(), BAD_PARAMS).when(state != ABSENT, ALREADY_EXISTS).otherwise(OK)


# Files

def apply_file_log(inv: Inventory, log: DataFrame, action: str | None = None) -> tuple[DataFrame, Inventory]:
    """Inserts and deletes of files.  A delete refunds the stored size to every
    disk holding the file and removes its placements; it is always OK.

    Outcomes: (seq, status, refunded) with ``refunded`` the stored size times
    the disks holding the file at that moment.
    """
    rep = replay_entity_log(_only(log, action), inv.files, "file_id", FILE_RULES)
    placements = unique_by_key(inv.placements.select("file_id", "disk_id"), ["file_id", "disk_id"])
    copies = placements.groupBy("file_id").agg(F.count("*").alias("_copies"))
    reqs = rep.requests.join(copies, "file_id", "left")
    refunded = F.when((F.col("action") == "delete") & (F.col("state") == SNAPSHOT),
                      F.col("stored_size") * F.coalesce("_copies", F.lit(0))).otherwise(F.lit(0))
    outcomes = reqs.select(
        "seq",
        F.when(F.col("action") == "insert", insert_status(F.col("rule"), F.col("state")))
        .otherwise(F.lit(OK)).alias("status"),
        refunded.cast("long").alias("refunded"))

    gone = placements.join(rep.removed, "file_id", "left_semi")
    sizes = unique_by_key(inv.files.select("file_id", "size"), ["file_id"])
    refunds = gone.join(sizes, "file_id").groupBy("disk_id").agg(F.sum("size").alias("_refund"))
    disks = (inv.disks.join(refunds, "disk_id", "left")
             .withColumn("free_space", F.col("free_space") + F.coalesce("_refund", F.lit(0)))
             .select(inv.disks.columns))
    new_placements = inv.placements.join(rep.removed, "file_id", "left_anti")
    return outcomes, inv.with_(files=rep.table, disks=disks, placements=new_placements)


# Disks

def apply_disk_log(inv: Inventory, log: DataFrame, action: str | None = None) -> tuple[DataFrame, Inventory]:
    """Inserts and deletes of disks.  A delete of a present disk removes it with
    its placements and attachments (no space moves); of an absent one it is
    NOT_EXISTS."""
    rep = replay_entity_log(_only(log, action), inv.disks, "disk_id", DISK_RULES)
    outcomes = rep.requests.select(
        "seq",
        F.when(F.col("action") == "insert", insert_status(F.col("rule"), F.col("state")))
        .when(F.col("state") == ABSENT, F.lit(NOT_EXISTS)).otherwise(F.lit(OK)).alias("status"))
    return outcomes, inv.with_(
        disks=rep.table,
        placements=inv.placements.join(rep.removed, "disk_id", "left_anti"),
        attachments=inv.attachments.join(rep.removed, "disk_id", "left_anti"))


# RAM modules

def apply_ram_log(inv: Inventory, log: DataFrame, action: str | None = None) -> tuple[DataFrame, Inventory]:
    """Inserts and deletes of RAM modules; a delete removes the module's attachments."""
    rep = replay_entity_log(_only(log, action), inv.rams, "ram_id", RAM_RULES)
    outcomes = rep.requests.select(
        "seq",
        F.when(F.col("action") == "insert", insert_status(F.col("rule"), F.col("state")))
        .when(F.col("state") == ABSENT, F.lit(NOT_EXISTS)).otherwise(F.lit(OK)).alias("status"))
    return outcomes, inv.with_(
        rams=rep.table, attachments=inv.attachments.join(rep.removed, "ram_id", "left_anti"))


# RAM attachments

def apply_link_log(inv: Inventory, log: DataFrame, action: str | None = None) -> tuple[DataFrame, Inventory]:
    """Attach and detach requests over (ram_id, disk_id) pairs.

    attach: ERROR with a null id, NOT_EXISTS when the module or disk is not
    stored, ALREADY_EXISTS when attached at that moment, else OK.  detach: OK
    when attached at that moment, else NOT_EXISTS.
    """
    keys = ["ram_id", "disk_id"]
    reqs = distinct_requests(_only(log, action)).select("seq", "action", *keys)
    rams = unique_by_key(inv.rams.select("ram_id"), ["ram_id"]).withColumn("_ram", F.lit(True))
    disks = unique_by_key(inv.disks.select("disk_id"), ["disk_id"]).withColumn("_disk", F.lit(True))
    reqs = reqs.join(rams, "ram_id", "left").join(disks, "disk_id", "left")
    has_ids = F.col("ram_id").isNotNull() & F.col("disk_id").isNotNull()
    exists = F.col("_ram").isNotNull() & F.col("_disk").isNotNull()
    attach = (F.col("action") == "attach") & has_ids & exists
    detach = (F.col("action") == "detach") & has_ids
    reqs = reqs.withColumn("_va", F.when(attach, F.col("seq"))).withColumn("_vd", F.when(detach, F.col("seq")))

    links = unique_by_key(inv.attachments.select(*keys), keys)
    snap = links.withColumn("_snap", F.lit(True))
    scanned = prefix_max_before(reqs, keys, {"_la": F.col("_va"), "_ld": F.col("_vd")},
                                order_bounds(reqs)).join(snap, keys, "left")
    la, ld = F.col("_la"), F.col("_ld")
    attached = (F.when(la.isNotNull() & (ld.isNull() | (la > ld)), F.lit(True))
                .when(ld.isNotNull(), F.lit(False))
                .otherwise(F.coalesce(F.col("_snap"), F.lit(False))))
    status = (F.when(F.col("action") == "attach",
                     F.when(~has_ids, F.lit(ERROR)).when(~exists, F.lit(NOT_EXISTS))
                     .when(attached, F.lit(ALREADY_EXISTS)).otherwise(F.lit(OK)))
              .otherwise(F.when(has_ids & attached, F.lit(OK)).otherwise(F.lit(NOT_EXISTS))))
    outcomes = scanned.select("seq", status.alias("status"))

    last = (reqs.where(F.col("_va").isNotNull() | F.col("_vd").isNotNull()).groupBy(*keys)
            .agg(F.max("_va").alias("_la"), F.max("_vd").alias("_ld")))
    final = (snap.join(last, keys, "full")
             .where(F.when(la.isNotNull() & (ld.isNull() | (la > ld)), F.lit(True))
                    .when(ld.isNotNull(), F.lit(False))
                    .otherwise(F.coalesce(F.col("_snap"), F.lit(False))))
             .select(*keys))
    return outcomes, inv.with_(attachments=final.select(inv.attachments.columns))
