"""The inventory that a stream keeps: whole tables now and then, changed rows in between.

A batch writes only the rows that it added, altered or removed, so its output
grows with its requests and not with the inventory.  Readers lay the changes
over the last whole tables, the newest batch first.  After ``COMPACT_AFTER``
batches of changes the tables are written whole again, which bounds what a
reader has to merge.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.inventory import Inventory
from stowage.operators.mutations import unique_by_key
from stowage.schema import SNAPSHOT_KEYS, SNAPSHOT_SCHEMAS
from stowage.session import path_exists, touch
from stowage.sources.parquet import load_inventory

COMPACT_AFTER = 16


class Commit(NamedTuple):
    """A finished batch, the highest seq applied by then, the batch that last changed the
    tables, and the one whose tables those changes belong on; -1 is the snapshot."""

    batch: int
    high: int
    state: int
    base: int


SNAPSHOT = Commit(-1, -(1 << 63), -1, -1)


def touched(inv: Inventory, requests: DataFrame) -> Inventory:
    """The rows of ``inv`` that placement, file or link requests can read or change.

    These are the rows named by the requests, all placements of named files and the disks
    that hold them.  Tables that such requests never use stay as they are.
    """
    disks = requests.select("disk_id") if "disk_id" in requests.columns else None
    if "file_id" in requests.columns:
        named = requests.select("file_id")
        placements = inv.placements.join(named, "file_id", "left_semi")
        holders = placements.select("disk_id")
        disks = disks.unionByName(holders) if disks else holders
        inv = inv.with_(files=inv.files.join(named, "file_id", "left_semi"), placements=placements)
    if "ram_id" in requests.columns:
        named = requests.select("ram_id")
        inv = inv.with_(rams=inv.rams.join(named, "ram_id", "left_semi"),
                        attachments=inv.attachments.join(named, "ram_id", "left_semi"))
    return inv.with_(disks=inv.disks.join(disks, "disk_id", "left_semi"))


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``after`` that are new or altered, and with ``deleted`` set the keys that only ``before`` has."""
    row = F.struct(*before.columns)
    both = (before.select(*keys, row.alias("old"), F.lit(None).cast(before.schema).alias("new"))
            .unionByName(after.select(*keys, F.lit(None).cast(before.schema).alias("old"), row.alias("new"))))
    return (both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*keys, F.col("new").isNull().alias("deleted"), *[F.col(f"new.{c}").alias(c) for c in before.columns if c not in keys]))


class StateTables:
    """The tables that a stream with the output folder ``out_dir`` has made of a snapshot."""

    def __init__(self, spark: SparkSession, snapshot_folder: str, out_dir: str):
        self.spark = spark
        self.snapshot_folder = snapshot_folder
        self.out_dir = out_dir

    def _names(self, folder: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.out_dir}/{folder}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []

    def commits(self) -> list[Commit]:
        """The snapshot and all finished batches, in order."""
        return [SNAPSHOT, *sorted(Commit(*map(int, name.split("_"))) for name in self._names("commits"))]

    def commit(self, commit: Commit) -> None:
        touch(self.spark, f"{self.out_dir}/commits/{'_'.join(map(str, commit))}")

    def _layers(self, state: int) -> tuple[int, list[int]]:
        """The batch with the whole tables below ``state``, and the batches of changes to lay over them."""
        bases = {c.batch: c.base for c in self.commits()}
        whole = {SNAPSHOT.state, *map(int, self._names("compacted"))}
        changes = []
        while state not in whole:
            changes.append(state)
            state = bases[state]
        return state, changes

    def inventory(self, commit: Commit | None = None) -> Inventory:
        """The inventory after ``commit``, by default the last one."""
        whole, changes = self._layers((commit or self.commits()[-1]).state)
        tables = load_inventory(self.spark, self.snapshot_folder).tables()
        for name, keys in SNAPSHOT_KEYS.items():
            if whole >= 0 and path_exists(self.spark, f"{self.out_dir}/whole/{name}"):
                tables[name] = self.spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(f"{self.out_dir}/whole/{name}/batch={whole}")
            if changes and path_exists(self.spark, f"{self.out_dir}/changes/{name}"):
                tables[name] = self._merged(tables[name], name, keys, changes)
        return Inventory.from_tables(tables)

    def _merged(self, table: DataFrame, name: str, keys: list[str], batches: list[int]) -> DataFrame:
        folder = f"{self.out_dir}/changes/{name}"
        changes = self.spark.read.option("basePath", folder).parquet(*[f"{folder}/batch={b}" for b in batches])
        row = F.struct("deleted", *[c for c in table.columns if c not in keys])
        latest = changes.groupBy(*keys).agg(F.max_by(row, "batch").alias("row")).select(*keys, "row.*")
        kept = table.join(latest.select(*keys), keys, "left_anti").select(*table.columns)
        return kept.unionByName(latest.where("not deleted").select(*table.columns))

    def write_changes(self, batch: int, before: Inventory, after: Inventory, names: list[str]) -> None:
        old, new = before.tables(), after.tables()
        for name in names:
            changed_rows(old[name], new[name].select(*old[name].columns), SNAPSHOT_KEYS[name]).write.mode("overwrite").parquet(
                f"{self.out_dir}/changes/{name}/batch={batch}")

    def compact(self, names: list[str]) -> None:
        """Write whole tables if enough batches of changes have gathered since the last ones."""
        last = self.commits()[-1]
        if len(self._layers(last.state)[1]) < COMPACT_AFTER:
            return
        tables = self.inventory(last).tables()
        for name in names:
            unique_by_key(tables[name], SNAPSHOT_KEYS[name]).select(*SNAPSHOT_SCHEMAS[name].fieldNames()).write.mode(
                "overwrite").parquet(f"{self.out_dir}/whole/{name}/batch={last.state}")
        touch(self.spark, f"{self.out_dir}/compacted/{last.state}")
