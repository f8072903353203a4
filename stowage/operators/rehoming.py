"""New disks for files that would lose their last copy.

The files form one queue, smallest first, and the disks that stay are filled
from it in order of cost.  A disk takes files until the next one doesn't fit,
so everything later in the queue is too large for what room it has left.  No
file could therefore move to a cheaper disk, and a file without a disk fits
nowhere.

Files of one size are interchangeable, so the queue is planned from the number
of files of each size.  A plan row gives a disk a run of ranks among the files
of one size, and each file then looks up its own rank.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.scan import order_bounds, prefix_max_before, running_totals
from stowage.inventory import Inventory
from stowage.operators.mutations import unique_by_key

_PLAN = "size long, first long, last long, disk_id long"


def fill_disks(sizes: np.ndarray, counts: np.ndarray, disk_ids: np.ndarray, rooms: np.ndarray) -> pd.DataFrame:
    """Runs of ranks (from ``first``, up to but not including ``last``) that each disk takes of each size.

    ``sizes`` rise, and disks come in the order in which they are filled.
    """
    total = np.concatenate(([0], np.cumsum(sizes * counts)))
    found: list[tuple[np.ndarray, ...]] = []
    run, used = 0, 0  # the queue's head: files of sizes[run], after the first ``used``
    for disk, room in zip(disk_ids.tolist(), rooms.tolist(), strict=True):
        if run == len(sizes):
            break
        if room < sizes[run]:
            continue
        # The last run of files that fit whole, from the head on.
        stop = int(np.searchsorted(total, total[run] + used * sizes[run] + room, side="right")) - 1
        taken = np.arange(run, stop)
        first, last = np.zeros(len(taken), np.int64), counts[run:stop].copy()
        if len(taken):
            first[0] = used
            room -= int(total[stop] - total[run] - used * sizes[run])
            run, used = stop, 0
        if run < len(sizes) and room >= sizes[run]:  # part of the next run
            more = room // int(sizes[run])
            taken, first, last = np.append(taken, run), np.append(first, used), np.append(last, used + more)
            used += more
        found.append((sizes[taken], first, last, np.full(len(taken), disk)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return pd.DataFrame(dict(zip(("size", "first", "last", "disk_id"), columns)))


def _plan(runs: pd.DataFrame, disks: pd.DataFrame) -> pd.DataFrame:
    runs, disks = runs.sort_values("size"), disks.sort_values(["cost", "disk_id"])
    return fill_disks(*[c.to_numpy(np.int64) for c in (runs["size"], runs["count"], disks["disk_id"], disks["free_space"])])


def rehome_files(inv: Inventory, disk_requests: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``file_id, size, disk_id``: a staying disk for every file without a copy on one.

    Disks that a delete request names retire.  ``disk_id`` is null where a file fits on no
    disk.  The plan itself sees one row per file size and per disk, never the files.
    """
    retired = disk_requests.where("action = 'delete'").select("disk_id").distinct()
    disks = unique_by_key(inv.disks.select("disk_id", "free_space", "cost"), ["disk_id"]).join(retired, "disk_id", "left_anti")
    safe = inv.placements.join(disks.select("disk_id"), "disk_id", "left_semi").select("file_id").distinct()
    files = stage(unique_by_key(inv.files.select("file_id", "size"), ["file_id"]).join(safe, "file_id", "left_anti"), "homeless")

    one = F.lit(1).alias("all")
    runs = files.groupBy("size").count()
    plan = stage(runs.select(one, "size", "count").groupBy("all")
                 .cogroup(disks.select(one, "disk_id", "free_space", "cost").groupBy("all")).applyInPandas(_plan, _PLAN), "plan")

    ranked = running_totals(files, ["size"], {"rank": F.lit(1)}, order_bounds(files, "file_id"), "file_id").select("file_id", "size", "rank")
    # Each file's run is the last one that begins at its rank or before.
    queue = ranked.select("size", "file_id", "rank", (2 * F.col("rank") + 1).alias("at"), F.lit(None).cast("long").alias("begins")).unionByName(
        plan.select("size", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("rank"),
                    (2 * F.col("first")).alias("at"), F.col("first").alias("begins")))
    placed = prefix_max_before(queue, ["size"], {"run": F.col("begins")}, order_bounds(queue, "at"), "at").where("begins is null")
    found = placed.join(plan.withColumnRenamed("first", "run"), ["size", "run"], "left")
    return found.select("file_id", "size", F.when(F.col("rank") < F.col("last"), F.col("disk_id")).alias("disk_id"))
