"""Snapshot loading and the catalog jobs."""

from __future__ import annotations

import uuid

import pytest

from stowage.plans import catalog, load, reference_sql
from stowage.sources.parquet import SchemaMismatch, read_table
from stowage.testing import duckdb_over, frames_equal, sql_result
from stowage.plans.load import load_snapshot
from stowage.schema import SNAPSHOT_SCHEMAS


def test_load_matches_sql(spark, odd_dir, scratch):
    got = load.inventory_load(spark, odd_dir, f"{scratch}/load")
    ok, msg = frames_equal(got, sql_result(duckdb_over(odd_dir), reference_sql("inventory_load")))
    assert ok, msg
    for row in got.collect():
        assert row.rows_read == row.repeats + row.rows_written + row.rows_quarantined


def test_mistyped_column_fails(spark, small_dir):
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{small_dir}/disks.parquet", "stored_files")


def test_each_rule_quarantines_its_rows(spark, scratch):
    tables = {  # invented rows: the second file 5 breaks a range rule, so the first keeps its key
        "stored_files": [(5, "wav", 1), (5, "wav", -1), (6, None, 1), (7, "a", 1), (7, "b", 1), (8, "c", 1), (8, "c", 1)],
        "disks": [(1, "x", 1, 0, 1), (2, "x", 0, 0, 1)],
        "ram_modules": [(1, "x", 1), (1, "y", 1)],
        "file_placements": [(5, 1), (7, 1), (8, 2), (None, 1)],
        "ram_attachments": [(1, 1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SNAPSHOT_SCHEMAS[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    got = {r[0]: tuple(r)[1:] for r in load_snapshot(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert got == {"stored_files": (7, 1, 2, 4), "disks": (2, 0, 1, 1), "ram_modules": (2, 0, 0, 2),
                   "file_placements": (4, 0, 1, 3), "ram_attachments": (1, 0, 0, 1)}
    broken = spark.read.parquet(f"{scratch}/out/quarantine").where("rule = 'null' and table_name = 'stored_files'").first()
    assert broken["row"] == '{"file_id":6,"file_type":null,"size":1}'
