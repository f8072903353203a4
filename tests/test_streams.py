"""Streams over a log that arrives in several files, with copies and a restart.

The log of the small tables is cut into files in seq order; rows of the
first file are sent again in the last one.  The stream processes the first
two files, stops, and resumes when the rest arrive.  The statuses must equal
the batch job's over the whole log, one per request.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stowage.plans import reports, writes
from stowage.streaming import jobs, state
from stowage.streaming.quarantine import stream_request_quarantine
from stowage.streaming.state import StateTables


def _split(src: str, log: str, dest: str, parts: int = 4) -> list[pa.Table]:
    table = pq.read_table(f"{src}/{log}.parquet")
    table = table.take(pc.sort_indices(table, [("seq", "ascending")]))
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 25)])
    os.makedirs(dest, exist_ok=True)
    return chunks


def _arrive(chunks: list[pa.Table], log: str, dest: str, which: range) -> None:
    """Write the files in order, each with a later modification time: the
    file source takes files in the order they arrived."""
    base = time.time()
    for i in which:
        path = f"{dest}/{log}-{i}.parquet"
        pq.write_table(chunks[i], path)
        os.utime(path, (base + i, base + i))


@pytest.mark.parametrize("stream,batch,log", [
    ("stream_place_requests", "apply_place_requests", "place_requests"),
    ("stream_file_requests", "apply_file_requests", "file_requests"),
    ("stream_link_requests", "apply_link_requests", "link_requests"),
])
def test_stream_matches_batch(spark, small_dir, scratch, stream, batch, log):
    logs = f"{scratch}/logs"
    chunks = _split(small_dir, log, logs)
    run = getattr(jobs, stream)
    _arrive(chunks, log, logs, range(2))
    run(spark, small_dir, f"{scratch}/out", logs, 1)
    _arrive(chunks, log, logs, range(2, len(chunks)))
    got = run(spark, small_dir, f"{scratch}/out", logs, 1).collect()
    assert len(got) == len({r.seq for r in got})
    expected = {tuple(r) for r in getattr(writes, batch)(spark, small_dir).collect()}
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("stream,batch,log,table", [
    ("stream_place_requests", "apply_place_requests", "place_requests", "disks"),
    ("stream_link_requests", "apply_link_requests", "link_requests", "ram_attachments"),
])
def test_files_in_reverse_order_give_the_same_result(spark, small_dir, scratch, stream, batch, log, table):
    logs, out = f"{scratch}/logs", f"{scratch}/out"
    chunks = _split(small_dir, log, logs, 3)[::-1]
    run = getattr(jobs, stream)
    _arrive(chunks, log, logs, range(2))
    run(spark, small_dir, out, logs, 1)
    _arrive(chunks, log, logs, range(2, 3))
    got = sorted(map(tuple, run(spark, small_dir, out, logs, 1).collect()))
    assert got == sorted(map(tuple, getattr(writes, batch)(spark, small_dir, f"{scratch}/whole").collect()))
    kept = StateTables(spark, small_dir, out).inventory().tables()[table]
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, spark.read.parquet(f"{scratch}/whole/{table}").collect()))


def test_small_batches_write_few_rows_and_whole_tables_now_and_then(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_AFTER", 2)
    logs, out = f"{scratch}/logs", f"{scratch}/out"
    log = pq.read_table(f"{small_dir}/file_requests.parquet")
    log = log.take(pc.sort_indices(log, [("seq", "ascending")])).slice(0, 40)
    os.makedirs(logs)
    _arrive([log.slice(i * 10, 10) for i in range(4)], "file_requests", logs, range(4))
    jobs.stream_file_requests(spark, small_dir, out, logs, 1)
    os.makedirs(f"{scratch}/whole")
    for table in state.SNAPSHOT_SCHEMAS:
        os.symlink(f"{small_dir}/{table}.parquet", f"{scratch}/whole/{table}.parquet")
    pq.write_table(log, f"{scratch}/whole/file_requests.parquet")
    writes.apply_file_requests(spark, f"{scratch}/whole", f"{scratch}/batch")
    tables = StateTables(spark, small_dir, out).inventory().tables()
    assert len(os.listdir(f"{out}/compacted")) > 0
    for table in ("stored_files", "disks", "file_placements"):
        expected = sorted(map(tuple, spark.read.parquet(f"{scratch}/batch/{table}").collect()))
        assert sorted(map(tuple, tables[table].collect())) == expected
    changed = spark.read.parquet(f"{out}/changes/stored_files").groupBy("batch").count().collect()
    assert changed and all(r["count"] <= 10 for r in changed)


def test_quarantine_matches_checks(spark, small_dir, scratch):
    logs = f"{scratch}/logs"
    for log in ("file_requests", "disk_requests", "ram_requests", "pair_requests",
                "place_requests", "link_requests"):
        chunks = _split(small_dir, log, logs, 3)
        _arrive(chunks, log, logs, range(3))
    got = stream_request_quarantine(spark, small_dir, f"{scratch}/out", logs, 1).collect()
    assert len(got) == len({(r.log_name, r.seq) for r in got})
    checks = {"file_requests": reports.file_request_checks, "disk_requests": reports.disk_request_checks,
              "ram_requests": reports.ram_request_checks, "pair_requests": reports.pair_request_checks}
    for log, check in checks.items():
        expected = {tuple(r) for r in check(spark, small_dir).collect()}
        assert {(r.seq, r.rule) for r in got if r.log_name == log} == expected
    place = pq.read_table(f"{small_dir}/place_requests.parquet").to_pylist()
    nulls = {r["seq"]: ("null_file_id" if r["file_id"] is None else "null_disk_id")
             for r in place if r["file_id"] is None or r["disk_id"] is None}
    assert {(r.seq, r.rule) for r in got if r.log_name == "place_requests"} == set(nulls.items())


def test_log_stored_as_part_files(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/link_requests.parquet").repartition(3).write.parquet(f"{scratch}/logs/link_requests.parquet")
    got = jobs.stream_link_requests(spark, small_dir, f"{scratch}/out", f"{scratch}/logs").collect()
    assert got and {tuple(r) for r in got} == {tuple(r) for r in writes.apply_link_requests(spark, small_dir).collect()}
