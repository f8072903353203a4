"""Every question about chosen disks or files, answered in one row per id.

The tables are cut down to the ids asked about before anything is joined or
aggregated, so the work follows the question and not the fleet.  Ids that are
not stored get set defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.inventory import Inventory
from stowage.operators import analytics, capacity, lookups, overlap
from stowage.operators.mutations import unique_by_key


def _listed(ranked: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """Ranked rows as one list per key."""
    pairs = F.array_sort(F.collect_list(F.struct("rank", item)))
    return ranked.groupBy(key).agg(F.transform(pairs, lambda r: r[item]).alias(name))


def _or_empty(name: str) -> Column:
    return F.coalesce(name, F.array().cast("array<bigint>")).alias(name)


def disk_inquiry(ids: DataFrame, inv: Inventory) -> DataFrame:
    """Per distinct ``disk_id`` of ``ids``: its record, mean file size, RAM, exclusivity and fitting files.

    An id that is not stored has a null record, 0.0, -1, false and empty lists.
    """
    wanted = ids.select("disk_id").where(F.col("disk_id").isNotNull()).distinct()
    part = inv.with_(disks=unique_by_key(inv.disks, ["disk_id"]).join(wanted, "disk_id", "left_semi"),
                     placements=inv.placements.join(wanted, "disk_id", "left_semi"),
                     attachments=inv.attachments.join(wanted, "disk_id", "left_semi"))
    fitting = _listed(capacity.files_fitting_disk(part), "disk_id", "file_id", "fitting_files")
    both = _listed(capacity.files_fitting_disk_and_ram(part), "disk_id", "file_id", "fitting_files_and_ram")
    return (lookups.lookup(wanted, "disk_id", part.disks)
            .join(analytics.avg_file_size(part), "disk_id", "left").join(analytics.total_ram(part), "disk_id", "left")
            .join(analytics.company_exclusive(part), "disk_id", "left")
            .join(fitting, "disk_id", "left").join(both, "disk_id", "left")
            .select("disk_id", "found", "company", "speed", "free_space", "cost",
                    F.coalesce("avg_size", F.lit(0.0)).alias("avg_file_size"),
                    F.coalesce("total_ram", F.lit(-1)).cast("long").alias("total_ram"),
                    F.coalesce("is_exclusive", F.lit(False)).alias("is_exclusive"),
                    _or_empty("fitting_files"), _or_empty("fitting_files_and_ram")))


def file_inquiry(ids: DataFrame, inv: Inventory) -> DataFrame:
    """Per distinct ``file_id`` of ``ids``: its record and the ten lowest ids of files close to it.

    An id that is not stored has a null record and an empty list.
    """
    wanted = ids.select("file_id").where(F.col("file_id").isNotNull()).distinct()
    close = _listed(overlap.close_files(inv.files, inv.placements, ids=wanted), "file_id", "other_file_id", "close_files")
    return (lookups.lookup(wanted, "file_id", unique_by_key(inv.files, ["file_id"])).join(close, "file_id", "left")
            .select("file_id", "found", "file_type", "size", _or_empty("close_files")))
