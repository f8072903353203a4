"""The inventory as catalog tables, with its derived views.

``create_inventory_tables`` creates the five tables, empty, and the derived
relations as views over them, so any SQL client of the catalog can query them;
where they exist, it changes nothing.  ``load_inventory_tables`` adds rows.  ``clear_inventory`` empties the tables but keeps schemas and
views; ``drop_inventory`` drops the views, then the tables, and is safe to
run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stowage.schema import SNAPSHOT_SCHEMAS
from stowage.session import checkpoint_root
from stowage.sources.parquet import read_table

TABLES = list(SNAPSHOT_SCHEMAS)

# The range of a size, four to each doubling.  It never falls as sizes grow, so a file that
# fits a disk lies in the range of the disk's free space or in an earlier one.
SIZE_RANGE = "CAST(FLOOR(4 * LOG2(GREATEST({0}, 0) + 1D)) AS INT)"

# Derived relations over the five tables, in Spark SQL; {db} is the database.
VIEWS = {
    "ram_per_disk": """
        SELECT a.disk_id, SUM(r.size) AS total_ram
        FROM (SELECT DISTINCT ram_id, disk_id FROM {db}.ram_attachments) a
        JOIN {db}.ram_modules r ON r.ram_id = a.ram_id
        GROUP BY a.disk_id""",
    "fit_pairs": f"""
        SELECT d.disk_id, f.file_id
        FROM (SELECT disk_id, free_space, EXPLODE(SEQUENCE(0, {SIZE_RANGE.format("free_space")})) AS size_range
              FROM {{db}}.disks WHERE free_space IS NOT NULL) d
        JOIN (SELECT file_id, size, {SIZE_RANGE.format("size")} AS size_range
              FROM {{db}}.stored_files WHERE size IS NOT NULL) f
          ON f.size_range = d.size_range AND f.size <= d.free_space""",
    "colocated_files": """
        SELECT DISTINCT a.file_id, b.file_id AS other_file_id, a.disk_id
        FROM {db}.file_placements a JOIN {db}.file_placements b
          ON a.disk_id = b.disk_id AND a.file_id <> b.file_id""",
    "shared_disk_counts": """
        SELECT file_id, other_file_id, COUNT(*) AS shared_disks
        FROM {db}.colocated_files GROUP BY file_id, other_file_id""",
    "shared_vs_total": """
        SELECT s.file_id, s.other_file_id, s.shared_disks, t.total_disks
        FROM {db}.shared_disk_counts s
        JOIN (SELECT file_id, COUNT(DISTINCT disk_id) AS total_disks
              FROM {db}.file_placements GROUP BY file_id) t ON t.file_id = s.file_id""",
    "file_closeness": """
        SELECT file_id, other_file_id, 2 * shared_disks >= total_disks AS is_close FROM {db}.shared_vs_total
        UNION ALL
        SELECT lone.file_id, f.file_id AS other_file_id, TRUE AS is_close
        FROM (SELECT s.file_id FROM {db}.stored_files s LEFT ANTI JOIN {db}.file_placements p ON p.file_id = s.file_id) lone
        JOIN {db}.stored_files f ON f.file_id <> lone.file_id""",
}
# Views that read other views are dropped first.
DROP_ORDER = ["file_closeness", "shared_vs_total", "shared_disk_counts", "colocated_files",
              "fit_pairs", "ram_per_disk"]


def create_inventory_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` with five empty tables and the views; existing ones stay as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for t, schema in SNAPSHOT_SCHEMAS.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{t} ({columns}) USING parquet")
    for name, sql in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {sql.format(db=database)}")


def load_inventory_tables(spark: SparkSession, folder: str, database: str) -> None:
    """Add the rows of the tables in ``folder`` to those of ``database``."""
    for t, schema in SNAPSHOT_SCHEMAS.items():
        read_table(spark, f"{folder}/{t}.parquet", t).select(schema.fieldNames()).write.insertInto(f"{database}.{t}")


def install_inventory(spark: SparkSession, folder: str, database: str, location: str) -> None:
    """Create ``database`` at ``location`` and load the tables of ``folder`` into it."""
    create_inventory_tables(spark, database, location)
    load_inventory_tables(spark, folder, database)


def clear_inventory_tables(spark: SparkSession, database: str) -> DataFrame:
    """Delete every row of the five tables; schemas and views stay.

    Returns (table_name, row_count) after the job.
    """
    counts = []
    for t in TABLES:
        spark.sql(f"TRUNCATE TABLE {database}.{t}")
        counts.append((t, spark.table(f"{database}.{t}").count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def drop_inventory_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the views, then the five tables; returns (table_name, existed)."""
    present = spark.catalog.databaseExists(database)
    existed = [(t, present and bool(spark.catalog.tableExists(f"{database}.{t}"))) for t in TABLES]
    if present:
        for v in DROP_ORDER:
            spark.sql(f"DROP VIEW IF EXISTS {database}.{v}")
        for t in TABLES:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{t}")
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("existed", T.BooleanType())])
    return spark.createDataFrame(existed, schema)


def _fresh_name(spark: SparkSession) -> tuple[str, str]:
    """A database name that is not in use, and its folder."""
    name = f"inventory_{uuid.uuid4().hex[:12]}"
    return name, f"{checkpoint_root(spark)}/stowage/catalog/{name}"


def create_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Create an inventory in a fresh database, load ``folder`` into it and create it again.

    Returns (table_name, rows_created, rows_kept): rows after the first and the second creation.
    The database stays.
    """
    database, location = _fresh_name(spark)
    create_inventory_tables(spark, database, location)
    created = {t: spark.table(f"{database}.{t}").count() for t in TABLES}
    load_inventory_tables(spark, folder, database)
    create_inventory_tables(spark, database, location)
    return spark.createDataFrame([(t, created[t], spark.table(f"{database}.{t}").count()) for t in TABLES],
                                 "table_name string, rows_created bigint, rows_kept bigint")


def clear_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Install the tables of ``folder`` in a fresh database, clear them, and remove that database."""
    database, location = _fresh_name(spark)
    install_inventory(spark, folder, database, location)
    cleared = clear_inventory_tables(spark, database)
    drop_inventory_tables(spark, database)
    spark.sql(f"DROP DATABASE {database}")
    return cleared


def drop_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Install the tables of ``folder`` in a fresh database, then drop it all."""
    database, location = _fresh_name(spark)
    install_inventory(spark, folder, database, location)
    dropped = drop_inventory_tables(spark, database)
    spark.sql(f"DROP DATABASE {database}")
    return dropped
