"""Load a snapshot: check every rule, write the clean inventory, quarantine the rest.

Rules, first failure names a row's rule:

1. ``null``: any column is null;
2. ``range``: an id <= 0, file size < 0, speed or cost <= 0, free space < 0,
   RAM size <= 0;
3. ``key``: two or more different rows share a key (the entity id, or the
   pair of a link table); all such rows fail;
4. ``reference``: a link whose file, disk or module is not among the clean
   rows of its parent table.

Exact repeats of a row count as one row.  Each table is grouped once by all
of its columns, which yields the distinct rows with their repeat counts in a
single map-side-combined shuffle; the key check is a second aggregate on the
key.  Parents are written before links, so the reference check joins the
links with the clean parent tables as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.rules import RULES_BY_TABLE, row_rule_class
from stowage.schema import SNAPSHOT_KEYS, SNAPSHOT_SCHEMAS
from stowage.session import new_work_dir, path_exists, touch
from stowage.sources.parquet import read_table

PARENTS = ["stored_files", "disks", "ram_modules"]
LINKS = {"file_placements": {"file_id": "stored_files", "disk_id": "disks"},
         "ram_attachments": {"ram_id": "ram_modules", "disk_id": "disks"}}


def classify(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``table`` with ``_copies`` (times read) and ``rule``
    (null, range or key; null when the row passes these three)."""
    cols = SNAPSHOT_SCHEMAS[table].fieldNames()
    keys = SNAPSHOT_KEYS[table]
    distinct = (df.groupBy(*cols).agg(F.count("*").alias("_copies"))
                .withColumn("rule", row_rule_class(RULES_BY_TABLE[table])))
    # Only rows that are sound by themselves compete for a key.
    rows_per_key = distinct.where("rule is null").groupBy(*keys).agg(F.count("*").alias("_rows"))
    return (distinct.join(rows_per_key, keys, "left")
            .withColumn("rule", F.coalesce("rule", F.when(F.col("_rows") > 1, F.lit("key"))))
            .drop("_rows"))


def _summary(classified: DataFrame, table: str) -> DataFrame:
    return classified.agg(
        F.sum("_copies").alias("rows_read"),
        (F.sum("_copies") - F.count("*")).alias("repeats"),
        F.count_if(F.col("rule").isNull()).alias("rows_written"),
        F.count_if(F.col("rule").isNotNull()).alias("rows_quarantined"),
    ).select(F.lit(table).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("rows_read", "repeats", "rows_written", "rows_quarantined")])


def load_snapshot(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Check and load the five snapshot tables of ``folder`` into ``out_dir``.

    Writes ``clean/<table>``, ``quarantine`` (table_name, rule, row as JSON
    text, byte for byte) and ``summary``; returns the summary.  Source tables
    are only read.  A run whose output is committed is not repeated.
    """
    if path_exists(spark, f"{out_dir}/_COMMITTED"):
        return spark.read.parquet(f"{out_dir}/summary")
    checked: dict[str, DataFrame] = {}
    for table in [*PARENTS, *LINKS]:
        df = read_table(spark, f"{folder}/{table}.parquet", table)
        classified = classify(df, table)
        if table in LINKS:
            for col, parent in LINKS[table].items():
                ids = spark.read.parquet(f"{out_dir}/clean/{parent}").select(
                    F.col(SNAPSHOT_KEYS[parent][0]).alias(col)).withColumn(f"_has_{col}", F.lit(True))
                classified = classified.join(ids, col, "left").withColumn(
                    "rule", F.coalesce("rule", F.when(F.col(f"_has_{col}").isNull(), F.lit("reference"))))
            classified = classified.select(*SNAPSHOT_SCHEMAS[table].fieldNames(), "_copies", "rule")
        path = f"{out_dir}/checked/{table}"
        classified.write.mode("overwrite").parquet(path)
        classified = spark.read.parquet(path)
        checked[table] = classified
        cols = SNAPSHOT_SCHEMAS[table].fieldNames()
        classified.where(F.col("rule").isNull()).select(*cols).write.mode("overwrite").parquet(
            f"{out_dir}/clean/{table}")
    quarantine = reduce(DataFrame.unionByName, [
        checked[t].where(F.col("rule").isNotNull()).select(
            F.lit(t).alias("table_name"), "rule",
            F.to_json(F.struct(*SNAPSHOT_SCHEMAS[t].fieldNames()), {"ignoreNullFields": "false"}).alias("row"))
        for t in checked])
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    reduce(DataFrame.unionByName, [_summary(checked[t], t) for t in checked]).coalesce(1).write.mode(
        "overwrite").parquet(f"{out_dir}/summary")
    touch(spark, f"{out_dir}/_COMMITTED")
    return spark.read.parquet(f"{out_dir}/summary")


def inventory_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the snapshot of ``folder`` into a fresh folder on the shared storage."""
    return load_snapshot(spark, folder, out_dir or new_work_dir(spark, "inventory-load"))
