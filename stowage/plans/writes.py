"""Write jobs: apply a request log to the inventory stored in a folder.

Each job reads the five snapshot tables and one log from ``folder``, applies
the requests in arrival order, writes the changed tables and the outcome of
every request to an output folder, and returns the outcomes.  The output
folder defaults to a fresh folder on the shared checkpoint storage.

The outcome of a job is a pure function of the snapshot and the log, so a
restart recomputes the same result from the same inputs; the output is
marked committed only after every table is written, and a job given the
folder of a committed run returns that run's outcomes without applying any
request again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.inventory import Inventory
from stowage.operators import admission, analytics, labels, mutations, replay
from stowage.schema import SNAPSHOT_SCHEMAS
from stowage.session import Stager, new_work_dir, path_exists, touch
from stowage.sources.parquet import load_inventory, load_log

COMMITTED = "_COMMITTED"


def run_write(spark: SparkSession, name: str,
              apply: Callable[[Stager], tuple[DataFrame, Inventory]],
              tables: list[str], columns: list[str], out_dir: str | None = None) -> DataFrame:
    """Run ``apply`` once, write ``tables`` of its inventory and its outcomes.

    Returns the outcomes (``columns``) read back from the output folder.
    """
    out = out_dir or new_work_dir(spark, name)
    if not path_exists(spark, f"{out}/{COMMITTED}"):
        outcomes, inv = apply(Stager(spark, out))
        outcomes.select(*columns).write.mode("overwrite").parquet(f"{out}/outcomes")
        stored = inv.tables()
        for t in tables:
            stored[t].select(*SNAPSHOT_SCHEMAS[t].fieldNames()).write.mode("overwrite").parquet(f"{out}/{t}")
        touch(spark, f"{out}/{COMMITTED}")
    return spark.read.parquet(f"{out}/outcomes")


def _job(name: str, log_name: str, apply_log, action: str | None, tables: list[str],
         columns: list[str], doc: str):
    def job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
        def apply(stage: Stager):
            inv = load_inventory(spark, folder)
            log = load_log(spark, folder, log_name)
            return apply_log(inv, log, action)
        return run_write(spark, name, apply, tables, columns, out_dir)
    job.__name__ = name
    job.__doc__ = doc
    return job


_FILES = ["stored_files", "disks", "file_placements"]
_DISKS = ["disks", "file_placements", "ram_attachments"]
_RAMS = ["ram_modules", "ram_attachments"]
_STATUS = ["seq", "status"]

apply_file_requests = _job(
    "apply_file_requests", "file_requests", mutations.apply_file_log, None, _FILES, _STATUS,
    "Apply the file insert and delete log, refunding disk space on deletes.")
insert_files = _job(
    "insert_files", "file_requests", mutations.apply_file_log, "insert", ["stored_files"], _STATUS,
    "Insert the files asked for by the insert rows of the file log.")
delete_files = _job(
    "delete_files", "file_requests", mutations.apply_file_log, "delete", _FILES,
    ["seq", "status", "refunded"],
    "Delete the files named by the delete rows of the file log, refunding each copy's space.")
apply_disk_requests = _job(
    "apply_disk_requests", "disk_requests", mutations.apply_disk_log, None, _DISKS, _STATUS,
    "Apply the disk insert and delete log; a deleted disk takes its links with it.")
insert_disks = _job(
    "insert_disks", "disk_requests", mutations.apply_disk_log, "insert", ["disks"], _STATUS,
    "Insert the disks asked for by the insert rows of the disk log.")
delete_disks = _job(
    "delete_disks", "disk_requests", mutations.apply_disk_log, "delete", _DISKS, _STATUS,
    "Delete the disks named by the delete rows of the disk log, with their links.")
apply_ram_requests = _job(
    "apply_ram_requests", "ram_requests", mutations.apply_ram_log, None, _RAMS, _STATUS,
    "Apply the RAM module insert and delete log; a deleted module loses its attachments.")
insert_rams = _job(
    "insert_rams", "ram_requests", mutations.apply_ram_log, "insert", ["ram_modules"], _STATUS,
    "Insert the RAM modules asked for by the insert rows of the RAM log.")
delete_rams = _job(
    "delete_rams", "ram_requests", mutations.apply_ram_log, "delete", _RAMS, _STATUS,
    "Delete the RAM modules named by the delete rows of the RAM log, with their attachments.")
apply_link_requests = _job(
    "apply_link_requests", "link_requests", mutations.apply_link_log, None, ["ram_attachments"], _STATUS,
    "Apply the attach and detach log of RAM modules and disks.")
attach_rams = _job(
    "attach_rams", "link_requests", mutations.apply_link_log, "attach", ["ram_attachments"], _STATUS,
    "Attach RAM modules to disks as asked by the attach rows of the link log.")
detach_rams = _job(
    "detach_rams", "link_requests", mutations.apply_link_log, "detach", ["ram_attachments"], _STATUS,
    "Detach RAM modules from disks as asked by the detach rows of the link log.")


def _place_job(name: str, action: str | None, columns: list[str], doc: str):
    def job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
        def apply(stage: Stager):
            inv = load_inventory(spark, folder)
            return admission.apply_place_log(inv, load_log(spark, folder, "place_requests"), action, stage)
        return run_write(spark, name, apply, ["disks", "file_placements"], columns, out_dir)
    job.__name__ = name
    job.__doc__ = doc
    return job


apply_place_requests = _place_job(
    "apply_place_requests", None, _STATUS,
    "Apply the add and remove placement log, keeping disk free space in step.")
place_files = _place_job(
    "place_files", "add", _STATUS,
    "Put files on disks as asked by the add rows, admitting each only if it fits.")
unplace_files = _place_job(
    "unplace_files", "remove", ["seq", "status", "refunded", "links_removed"],
    "Take files off disks as asked by the remove rows of the placement log.")


def apply_pair_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Add a new file and a new disk together, both or neither, per pair request."""
    def apply(stage: Stager):
        inv = load_inventory(spark, folder)
        return admission.apply_pair_log(inv, load_log(spark, folder, "pair_requests"),
                                        f"{stage.folder}/matching")
    return run_write(spark, "apply_pair_requests", apply, ["stored_files", "disks"], _STATUS, out_dir)


def disk_space_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Account for each disk's free space over the placement log."""
    stage = Stager(spark, new_work_dir(spark, "disk-space-ledger"))
    return admission.disk_space_ledger(load_inventory(spark, folder), load_log(spark, folder, "place_requests"), stage)


def cost_by_type_after_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Storage cost per file type after the whole placement log is applied."""
    stage = Stager(spark, new_work_dir(spark, "cost-after-placements"))
    inv = load_inventory(spark, folder)
    _, after = admission.apply_place_log(inv, load_log(spark, folder, "place_requests"), None, stage)
    placed = stage(after.placements, "placements")
    disks = stage(after.disks, "disks")
    return analytics.cost_by_type(after.with_(placements=placed, disks=disks))


LOGS = ["file_requests", "disk_requests", "ram_requests", "pair_requests", "place_requests", "link_requests"]


def replay_all_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply all six logs, merged into one arrival order, to one shared inventory.

    Writes the five final tables and returns ``log, seq, status`` of every request.
    """
    def apply(stage: Stager):
        done = replay.replay_all(load_inventory(spark, folder), {name: load_log(spark, folder, name) for name in LOGS}, stage)
        return done.outcomes, done.inventory
    return run_write(spark, "replay_all_requests", apply, list(SNAPSHOT_SCHEMAS), ["log", *_STATUS], out_dir)


def placement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay of a file on a disk over the merged logs, with the requests that began and ended it."""
    logs = {name: load_log(spark, folder, name) for name in LOGS}
    for name in ("ram_requests", "link_requests"):  # these never move a file
        logs[name] = logs[name].where(F.lit(False))
    return replay.placement_history(load_inventory(spark, folder), logs, Stager(spark, new_work_dir(spark, "placement-history")))


def request_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes per log and status after all logs are applied in one arrival order."""
    outcomes = replay_all_requests(spark, folder)
    return outcomes.groupBy(F.col("log").alias("log_name"), "status").agg(F.count("*").alias("requests"))


# Key of each table, and its other columns under the names that the change report gives them.
_REPORTED = {
    "stored_files": (["file_id"], {"label": "file_type", "size": "size"}),
    "disks": (["disk_id"], {"label": "company", "speed": "speed", "free_space": "free_space", "cost": "cost"}),
    "ram_modules": (["ram_id"], {"label": "company", "size": "size"}),
    "file_placements": (["file_id", "disk_id"], {}),
    "ram_attachments": (["ram_id", "disk_id"], {}),
}


def inventory_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that the merged logs add to, remove from or alter in the inventory.

    One row per changed key, with the final values; a key deleted and inserted again
    with the same values has not changed.
    """
    out = new_work_dir(spark, "inventory-changes")
    replay_all_requests(spark, folder, out)
    before, report = load_inventory(spark, folder).tables(), None
    for name, (keys, values) in _REPORTED.items():
        def shaped(table: DataFrame, side: str) -> DataFrame:
            fields = [(F.col(values[c]) if c in values else F.lit(None)).cast("string" if c == "label" else "long").alias(c)
                      for c in ("label", "size", "speed", "free_space", "cost")]
            link = F.col("disk_id") if len(keys) == 2 else F.lit(0).cast("long")
            return table.select(F.col(keys[0]).alias("item_id"), link.alias("link_disk_id"), F.struct(*fields).alias(side))
        old = shaped(mutations.unique_by_key(before[name], keys), "old")
        both = old.join(shaped(spark.read.parquet(f"{out}/{name}"), "new"), ["item_id", "link_disk_id"], "full")
        change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
        part = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.lit(name).alias("table_name"), "item_id", "link_disk_id", change.alias("change"), "new.*")
        report = part if report is None else report.unionByName(part)
    return report


def unify_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Give file types and companies one spelling each, and report every spelling's new form."""
    return run_write(spark, "unify_labels", lambda stage: labels.unify_labels(load_inventory(spark, folder), stage),
                     ["stored_files", "disks", "ram_modules"], ["domain", "label", "unified", "row_count"], out_dir)
