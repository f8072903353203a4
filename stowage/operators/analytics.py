"""Fleet-wide analytic queries: one row per disk, file or type for the whole fleet.

Every aggregate starts from the link tables and is keyed by disk or file.
Link rows are deduplicated by aggregating on the full link key first, which
Spark combines map-side, so a disk holding a large share of all placements
never reaches one task as raw rows.  Joins against the entity tables are left
to the planner; adaptive execution turns them into broadcasts only after it
has measured the smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.inventory import Inventory


def distinct_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link once; repeated link rows count once everywhere."""
    return links.select(a, b).where(F.col(a).isNotNull() & F.col(b).isNotNull()).dropDuplicates([a, b])


def files_on_disks(inv: Inventory) -> DataFrame:
    """(disk_id, file_id, size) for each distinct placement of an existing file."""
    return distinct_links(inv.placements, "file_id", "disk_id").join(
        inv.files.select("file_id", "size"), "file_id")


def disk_file_stats(inv: Inventory) -> DataFrame:
    """Per disk with files: file_count, used_space, avg_size."""
    return files_on_disks(inv).groupBy("disk_id").agg(
        F.count("*").alias("file_count"),
        F.sum("size").alias("used_space"),
        F.avg("size").alias("avg_size"))


def avg_file_size(inv: Inventory) -> DataFrame:
    """Mean stored size of the distinct files on each disk; 0.0 for a disk with none."""
    stats = disk_file_stats(inv).select("disk_id", "avg_size")
    return (inv.disks.select("disk_id").join(stats, "disk_id", "left")
            .select("disk_id", F.coalesce("avg_size", F.lit(0.0)).cast("double").alias("avg_size")))


def ram_per_disk(inv: Inventory) -> DataFrame:
    """Total size of the distinct existing modules attached to each disk that has any."""
    return (distinct_links(inv.attachments, "ram_id", "disk_id")
            .join(inv.rams.select("ram_id", "size"), "ram_id")
            .groupBy("disk_id").agg(F.sum("size").alias("total_ram")))


def total_ram(inv: Inventory, missing: int = -1) -> DataFrame:
    """Attached RAM per disk of the fleet, ``missing`` (-1) when it has none."""
    return (inv.disks.select("disk_id").join(ram_per_disk(inv), "disk_id", "left")
            .select("disk_id", F.coalesce("total_ram", F.lit(missing)).cast("long").alias("total_ram")))


def company_exclusive(inv: Inventory) -> DataFrame:
    """Whether every attached module's company equals the disk's, byte for byte.

    A disk with no attached module is exclusive.  String equality in Spark
    compares bytes, so case, spaces, accents and widths all count.
    """
    disks = inv.disks.select("disk_id", "company")
    mixed = (distinct_links(inv.attachments, "ram_id", "disk_id")
             .join(inv.rams.select("ram_id", F.col("company").alias("ram_company")), "ram_id")
             .join(disks, "disk_id")
             .groupBy("disk_id")
             .agg(F.bool_and(F.col("ram_company") == F.col("company")).alias("all_same")))
    return (disks.join(mixed, "disk_id", "left")
            .select("disk_id", F.coalesce("all_same", F.lit(True)).alias("is_exclusive")))


def cost_by_type(inv: Inventory) -> DataFrame:
    """Sum of disk cost times file size over every copy, per file type.

    Costs are first summed per file (cost of all disks holding it), so the
    per-type aggregate sees one row per file.  Every type in the file table
    appears, with 0 when none of its files is placed on an existing disk.
    """
    per_file = (distinct_links(inv.placements, "file_id", "disk_id")
                .join(inv.disks.select("disk_id", "cost"), "disk_id")
                .groupBy("file_id").agg(F.sum("cost").alias("disk_cost")))
    return (inv.files.select("file_id", "file_type", "size")
            .join(per_file, "file_id", "left")
            .groupBy("file_type")
            .agg(F.sum(F.coalesce(F.col("size") * F.col("disk_cost"), F.lit(0))).cast("long")
                 .alias("total_cost")))


def conflicting_disks(placements: DataFrame) -> DataFrame:
    """Disks holding a file that is also on another disk.

    A file is on two disks exactly when its smallest and largest disk ids
    differ, which a map-side-combined min/max finds without deduplicating.
    """
    spread = (placements.where(F.col("file_id").isNotNull() & F.col("disk_id").isNotNull())
              .groupBy("file_id").agg(F.min("disk_id").alias("lo"), F.max("disk_id").alias("hi"))
              .where(F.col("lo") != F.col("hi")).select("file_id"))
    return placements.join(spread, "file_id", "left_semi").select("disk_id").distinct()


def unplaced_files(inv: Inventory) -> DataFrame:
    """Stored files that appear in no placement."""
    return inv.files.join(inv.placements.select("file_id"), "file_id", "left_anti")


def file_copy_report(inv: Inventory) -> DataFrame:
    """Per stored file: copies on existing disks, their storage cost, replicated flag."""
    per_file = (distinct_links(inv.placements, "file_id", "disk_id")
                .join(inv.disks.select("disk_id", "cost"), "disk_id")
                .groupBy("file_id").agg(F.count("*").alias("n"), F.sum("cost").alias("disk_cost")))
    copies = F.coalesce("n", F.lit(0)).cast("long")
    return (inv.files.join(per_file, "file_id", "left")
            .select("file_id", "file_type", "size",
                    copies.alias("copies"),
                    (F.col("size") * F.coalesce("disk_cost", F.lit(0))).cast("long").alias("storage_cost"),
                    (copies >= 2).alias("replicated")))
