"""Read-only jobs over a folder of inventory tables and request logs.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
files, and returns the result as a lazy DataFrame.  No table is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.rules import DISK_RULES, FILE_RULES, RAM_RULES
from stowage.operators import analytics, capacity, checks, inquiries, lookups, overlap, rehoming
from stowage.session import Stager, new_work_dir
from stowage.sources.parquet import load_inventory, load_log


def _logs(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: load_log(spark, folder, n) for n in names}


# Fleet analytics

def avg_file_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean size of the files on each disk, 0 for an empty disk."""
    return analytics.avg_file_size(load_inventory(spark, folder))


def total_ram(spark: SparkSession, folder: str) -> DataFrame:
    """Attached RAM per disk, -1 for a disk without RAM."""
    return analytics.total_ram(load_inventory(spark, folder))


def ram_per_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Attached RAM per disk that has any."""
    return analytics.ram_per_disk(load_inventory(spark, folder))


def cost_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Storage cost per file type over every copy."""
    return analytics.cost_by_type(load_inventory(spark, folder))


def company_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Whether all RAM on a disk comes from the disk's company."""
    return analytics.company_exclusive(load_inventory(spark, folder))


def conflicting_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Disks holding a file that is also on another disk."""
    return analytics.conflicting_disks(load_inventory(spark, folder).placements)


def unplaced_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files on no disk."""
    return analytics.unplaced_files(load_inventory(spark, folder))


def file_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Copies, storage cost and replication per stored file."""
    return analytics.file_copy_report(load_inventory(spark, folder))


def fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per disk: use, average file size, RAM, exclusivity and fitting files."""
    inv = load_inventory(spark, folder)
    stats = analytics.disk_file_stats(inv)
    ram = analytics.ram_per_disk(inv)
    excl = analytics.company_exclusive(inv)
    fits = capacity.fitting_file_counts(inv)
    return (inv.disks.select("disk_id", "company")
            .join(stats, "disk_id", "left").join(ram, "disk_id", "left")
            .join(excl, "disk_id", "left").join(fits, "disk_id", "left")
            .select("disk_id", "company",
                    F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
                    F.coalesce("used_space", F.lit(0)).cast("long").alias("used_space"),
                    F.coalesce("avg_size", F.lit(0.0)).cast("double").alias("avg_file_size"),
                    F.coalesce("total_ram", F.lit(-1)).cast("long").alias("total_ram"),
                    "is_exclusive",
                    F.coalesce("fitting_files", F.lit(0)).cast("long").alias("fitting_files")))


# Capacity

def fitting_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of files fitting each disk's free space."""
    return capacity.fitting_file_counts(load_inventory(spark, folder))


def approx_fitting_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of files fitting each disk, within 1% of the file count."""
    return capacity.approx_fitting_file_counts(load_inventory(spark, folder))


def most_available_disks(spark: SparkSession, folder: str) -> DataFrame:
    """The five disks that could take the most files."""
    return capacity.most_available_disks(load_inventory(spark, folder))


def files_fitting_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Per disk, the five highest file ids that fit its free space."""
    return capacity.files_fitting_disk(load_inventory(spark, folder))


def files_fitting_disk_and_ram(spark: SparkSession, folder: str) -> DataFrame:
    """Per disk with RAM, the five lowest file ids fitting free space and RAM."""
    return capacity.files_fitting_disk_and_ram(load_inventory(spark, folder))


def fit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (disk, file) pair where the file fits the disk's free space."""
    return capacity.fit_pairs(load_inventory(spark, folder))


# Co-location and closeness

def colocated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of different files on the same disk, with the disk."""
    return overlap.colocated_files(load_inventory(spark, folder).placements)


def shared_disk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of disks each ordered file pair shares."""
    return overlap.shared_disk_counts(load_inventory(spark, folder).placements)


def shared_vs_total(spark: SparkSession, folder: str) -> DataFrame:
    """Shared disks of file pairs with the first file's disk count."""
    return overlap.shared_vs_total(load_inventory(spark, folder).placements)


def file_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Closeness verdict for file pairs, unplaced files close to all."""
    inv = load_inventory(spark, folder)
    return overlap.file_closeness(inv.files, inv.placements)


def close_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the ten lowest ids of files close to it."""
    inv = load_inventory(spark, folder)
    return overlap.close_files(inv.files, inv.placements)


def close_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the number of close files and of sharing-but-far files."""
    inv = load_inventory(spark, folder)
    return overlap.close_file_counts(inv.files, inv.placements)


def close_files_hot_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Close files of every file, marking the files on the fullest disk."""
    inv = load_inventory(spark, folder)
    return overlap.close_files_hot_disk(inv.files, inv.placements)


# Lookups

def disk_inquiry(spark: SparkSession, folder: str) -> DataFrame:
    """Everything known about each disk that the disk log asks to delete."""
    asked = load_log(spark, folder, "disk_requests").where("action = 'delete'")
    return inquiries.disk_inquiry(asked, load_inventory(spark, folder))


def file_inquiry(spark: SparkSession, folder: str) -> DataFrame:
    """The record and the close files of each file that the file log asks to delete."""
    asked = load_log(spark, folder, "file_requests").where("action = 'delete'")
    return inquiries.file_inquiry(asked, load_inventory(spark, folder))


def lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored record of each file the placement log names."""
    return lookups.lookup_files(load_log(spark, folder, "place_requests"), load_inventory(spark, folder).files)


def lookup_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored record of each disk the placement log names."""
    return lookups.lookup_disks(load_log(spark, folder, "place_requests"), load_inventory(spark, folder).disks)


def lookup_rams(spark: SparkSession, folder: str) -> DataFrame:
    """Stored record of each RAM module the link log names."""
    return lookups.lookup_rams(load_log(spark, folder, "link_requests"), load_inventory(spark, folder).rams)


# Request screening

def file_request_checks(spark: SparkSession, folder: str) -> DataFrame:
    """First broken rule of each file insert request."""
    return checks.insert_rule_violations(load_log(spark, folder, "file_requests"), FILE_RULES)


def disk_request_checks(spark: SparkSession, folder: str) -> DataFrame:
    """First broken rule of each disk insert request."""
    return checks.insert_rule_violations(load_log(spark, folder, "disk_requests"), DISK_RULES)


def ram_request_checks(spark: SparkSession, folder: str) -> DataFrame:
    """First broken rule of each RAM insert request."""
    return checks.insert_rule_violations(load_log(spark, folder, "ram_requests"), RAM_RULES)


def pair_request_checks(spark: SparkSession, folder: str) -> DataFrame:
    """First broken rule of each pair request, file half first."""
    return checks.pair_rule_violations(load_log(spark, folder, "pair_requests"))


def insert_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid inserts whose id exists or repeats an earlier valid insert."""
    logs = _logs(spark, folder, "file_requests", "disk_requests", "ram_requests")
    return checks.insert_key_conflicts(logs, load_inventory(spark, folder))


def dangling_place_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Placement requests naming a file or disk that is not stored."""
    return checks.dangling_place_requests(load_log(spark, folder, "place_requests"), load_inventory(spark, folder))


def dangling_link_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Link requests naming a module or disk that is not stored."""
    return checks.dangling_link_requests(load_log(spark, folder, "link_requests"), load_inventory(spark, folder))


def cascade_deleted_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Links removed when the logged disk deletes are applied."""
    return checks.cascade_deleted_disks(load_log(spark, folder, "disk_requests"), load_inventory(spark, folder))


def cascade_deleted_rams(spark: SparkSession, folder: str) -> DataFrame:
    """Attachments removed when the logged module deletes are applied."""
    return checks.cascade_deleted_rams(load_log(spark, folder, "ram_requests"), load_inventory(spark, folder))


def delete_impact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run counts of what the delete requests would remove."""
    logs = _logs(spark, folder, "file_requests", "disk_requests", "ram_requests")
    return checks.delete_impact_counts(logs, load_inventory(spark, folder))


# Planning

def rehome_files(spark: SparkSession, folder: str) -> DataFrame:
    """A new disk for every file that has no copy outside the disks asked to be deleted."""
    stage = Stager(spark, new_work_dir(spark, "rehome-files"))
    return rehoming.rehome_files(load_inventory(spark, folder), load_log(spark, folder, "disk_requests"), stage)
