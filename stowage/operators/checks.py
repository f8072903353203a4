"""Constraint checks over request logs and snapshots.

The inventory's rules (not null, ranges, unique keys, references, cascading
deletes) are declared once and applied as DataFrame operators, so they can
screen a whole log before it is applied and explain each rejection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.rules import DISK_RULES, FILE_RULES, RAM_RULES, distinct_requests, first_broken_rule
from stowage.inventory import Inventory

INSERT_RULES = {"file_requests": FILE_RULES, "disk_requests": DISK_RULES, "ram_requests": RAM_RULES}
LOG_KEYS = {"file_requests": "file_id", "disk_requests": "disk_id", "ram_requests": "ram_id"}


def pair_rule() -> "F.Column":
    """First broken rule of a pair request: the whole file half, then the disk half."""
    return F.coalesce(first_broken_rule(FILE_RULES), first_broken_rule(DISK_RULES))


def insert_rule_violations(log: DataFrame, rules) -> DataFrame:
    """(seq, rule) for each distinct insert request breaking a null or range rule."""
    inserts = distinct_requests(log.where(F.col("action") == "insert"))
    return inserts.select("seq", first_broken_rule(rules).alias("rule")).where(F.col("rule").isNotNull())


def pair_rule_violations(log: DataFrame) -> DataFrame:
    """(seq, rule) for each distinct pair request breaking a rule, file half first."""
    return distinct_requests(log).select("seq", pair_rule().alias("rule")).where(F.col("rule").isNotNull())


def key_conflicts(log: DataFrame, rules, key: str, existing: DataFrame, log_name: str) -> DataFrame:
    """Valid inserts whose id exists already (``exists``) or repeats an earlier
    valid insert of the same log (``repeat``).

    The first valid request per id is found with a map-side-combined min, and
    marked by a join on seq, which is unique, so a hot id is never one task.
    """
    valid = (distinct_requests(log.where(F.col("action") == "insert"))
             .where(first_broken_rule(rules).isNull()).select("seq", F.col(key).alias("id")))
    firsts = valid.groupBy("id").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_first"))
    stored = existing.select(F.col(key).alias("id")).distinct().withColumn("_exists", F.lit(True))
    return (valid.join(firsts, "seq", "left").join(stored, "id", "left")
            .select(F.lit(log_name).alias("log_name"), "seq", "id",
                    F.when(F.col("_exists"), "exists").when(F.col("_first").isNull(), "repeat").alias("conflict"))
            .where(F.col("conflict").isNotNull()))


def insert_key_conflicts(logs: dict[str, DataFrame], inv: Inventory) -> DataFrame:
    """Key conflicts of the file, disk and RAM insert logs, in one table."""
    existing = {"file_requests": inv.files, "disk_requests": inv.disks, "ram_requests": inv.rams}
    parts = [key_conflicts(logs[name], INSERT_RULES[name], LOG_KEYS[name], existing[name], name)
             for name in ("file_requests", "disk_requests", "ram_requests")]
    return reduce(DataFrame.unionByName, parts)


def dangling_references(requests: DataFrame, a_key: str, a_table: DataFrame, a_name: str,
                        b_key: str, b_table: DataFrame, b_name: str) -> DataFrame:
    """(seq, missing) for requests naming a non-null id absent from its table.

    ``missing`` is ``a_name``, ``b_name`` or ``both``.
    """
    reqs = distinct_requests(requests).select("seq", a_key, b_key)
    a_ids = a_table.select(a_key).distinct().withColumn("_a", F.lit(True))
    b_ids = b_table.select(b_key).distinct().withColumn("_b", F.lit(True))
    marked = reqs.join(a_ids, a_key, "left").join(b_ids, b_key, "left")
    a_missing = F.col(a_key).isNotNull() & F.col("_a").isNull()
    b_missing = F.col(b_key).isNotNull() & F.col("_b").isNull()
    return (marked.select("seq", F.when(a_missing & b_missing, "both").when(a_missing, a_name)
                          .when(b_missing, b_name).alias("missing"))
            .where(F.col("missing").isNotNull()))


def dangling_place_requests(place_requests: DataFrame, inv: Inventory) -> DataFrame:
    return dangling_references(place_requests, "file_id", inv.files, "file", "disk_id", inv.disks, "disk")


def dangling_link_requests(link_requests: DataFrame, inv: Inventory) -> DataFrame:
    return dangling_references(link_requests, "ram_id", inv.rams, "ram", "disk_id", inv.disks, "disk")


def deleted_ids(log: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Distinct non-null ids named by the log's delete rows that exist in ``table``."""
    named = log.where((F.col("action") == "delete") & F.col(key).isNotNull()).select(key).distinct()
    return named.join(table.select(key), key, "left_semi")


def cascade(links: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """The links naming a deleted id: what an ON DELETE CASCADE removes."""
    return links.join(deleted, key, "left_semi")


def cascade_deleted_disks(disk_requests: DataFrame, inv: Inventory) -> DataFrame:
    """(link_kind, item_id, disk_id) of every link that deleting the logged disks removes."""
    gone = deleted_ids(disk_requests, "disk_id", inv.disks)
    placements = cascade(inv.placements, gone, "disk_id").select(
        F.lit("placement").alias("link_kind"), F.col("file_id").alias("item_id"), "disk_id")
    attachments = cascade(inv.attachments, gone, "disk_id").select(
        F.lit("attachment").alias("link_kind"), F.col("ram_id").alias("item_id"), "disk_id")
    return placements.unionByName(attachments).distinct()


def cascade_deleted_rams(ram_requests: DataFrame, inv: Inventory) -> DataFrame:
    """(ram_id, disk_id) of every attachment that deleting the logged modules removes."""
    gone = deleted_ids(ram_requests, "ram_id", inv.rams)
    return cascade(inv.attachments, gone, "ram_id").select("ram_id", "disk_id").distinct()


def delete_impact_counts(logs: dict[str, DataFrame], inv: Inventory) -> DataFrame:
    """Dry run of all delete requests: requests, rows and links they would remove.

    Every measure is a global count (one row even on empty input); the
    measures are stacked and folded into one row per entity.  Nothing is
    written.
    """
    def measure(df: DataFrame, entity: str, name: str, distinct_col: str | None = None) -> DataFrame:
        value = F.countDistinct(distinct_col) if distinct_col else F.count("*")
        return df.agg(value.cast("long").alias("value")).select(
            F.lit(entity).alias("entity"), F.lit(name).alias("measure"), "value")

    def deletes(log: DataFrame) -> DataFrame:
        return log.where(F.col("action") == "delete")

    gone_files = deleted_ids(logs["file_requests"], "file_id", inv.files)
    gone_disks = deleted_ids(logs["disk_requests"], "disk_id", inv.disks)
    gone_rams = deleted_ids(logs["ram_requests"], "ram_id", inv.rams)
    placements = inv.placements.select("file_id", "disk_id").distinct()
    attachments = inv.attachments.select("ram_id", "disk_id").distinct()
    disk_links = cascade(placements, gone_disks, "disk_id").select("disk_id").unionAll(
        cascade(attachments, gone_disks, "disk_id").select("disk_id"))
    stacked = reduce(DataFrame.unionByName, [
        measure(deletes(logs["file_requests"]), "file", "requests", "seq"),
        measure(gone_files, "file", "rows_deleted"),
        measure(cascade(placements, gone_files, "file_id"), "file", "links_removed"),
        measure(deletes(logs["disk_requests"]), "disk", "requests", "seq"),
        measure(gone_disks, "disk", "rows_deleted"),
        measure(disk_links, "disk", "links_removed"),
        measure(deletes(logs["ram_requests"]), "ram", "requests", "seq"),
        measure(gone_rams, "ram", "rows_deleted"),
        measure(cascade(attachments, gone_rams, "ram_id"), "ram", "links_removed"),
    ])
    return stacked.groupBy("entity").agg(*[
        F.sum(F.when(F.col("measure") == m, F.col("value"))).cast("long").alias(m)
        for m in ("requests", "rows_deleted", "links_removed")])
