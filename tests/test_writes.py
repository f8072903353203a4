"""Write jobs against the sequential model, on small and odd tables.

For every job: each request's outcome, and every table the job writes.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from sequential_model import Model
from stowage.plans import writes

# job, model method, action, tables written, outcome columns beyond status
CASES = [
    ("apply_file_requests", "file_log", None, ["stored_files", "disks", "file_placements"], []),
    ("insert_files", "file_log", "insert", ["stored_files"], []),
    ("delete_files", "file_log", "delete", ["stored_files", "disks", "file_placements"], ["refunded"]),
    ("apply_disk_requests", "disk_log", None, ["disks", "file_placements", "ram_attachments"], []),
    ("insert_disks", "disk_log", "insert", ["disks"], []),
    ("delete_disks", "disk_log", "delete", ["disks", "file_placements", "ram_attachments"], []),
    ("apply_ram_requests", "ram_log", None, ["ram_modules", "ram_attachments"], []),
    ("insert_rams", "ram_log", "insert", ["ram_modules"], []),
    ("delete_rams", "ram_log", "delete", ["ram_modules", "ram_attachments"], []),
    ("apply_link_requests", "link_log", None, ["ram_attachments"], []),
    ("attach_rams", "link_log", "attach", ["ram_attachments"], []),
    ("detach_rams", "link_log", "detach", ["ram_attachments"], []),
    ("apply_pair_requests", "pair_log", None, ["stored_files", "disks"], []),
    ("apply_place_requests", "place_log", None, ["disks", "file_placements"], []),
    ("place_files", "place_log", "add", ["disks", "file_placements"], []),
    ("unplace_files", "place_log", "remove", ["disks", "file_placements"], ["refunded", "links_removed"]),
]


def _expected_outcomes(model: Model, method: str, action, extra: list[str]) -> set:
    raw = getattr(model, method)() if action is None else getattr(model, method)(action)
    out = set()
    for seq, v in raw.items():
        if isinstance(v, tuple):
            status, *rest = v
            values = {"refunded": rest[0] if rest else 0, "links_removed": rest[1] if len(rest) > 1 else 0}
            out.add((seq, status, *[values[c] for c in extra]))
        else:
            out.add((seq, v))
    return out


def _check(spark, folder, scratch, job, method, action, tables, extra):
    out_dir = f"{scratch}/{job}"
    got = getattr(writes, job)(spark, folder, out_dir)
    assert got.columns == ["seq", "status", *extra]
    model = Model(folder)
    expected = _expected_outcomes(model, method, action, extra)
    rows = {tuple(r) for r in got.collect()}
    assert len(rows) == got.count()
    assert rows == expected
    for t in tables:
        written = {tuple(r.values()) for r in pq.read_table(f"{out_dir}/{t}").to_pylist()}
        assert written == model.table(t), t


@pytest.mark.parametrize("job,method,action,tables,extra", CASES)
def test_write_small(spark, small_dir, scratch, job, method, action, tables, extra):
    _check(spark, small_dir, scratch, job, method, action, tables, extra)


@pytest.mark.parametrize("job,method,action,tables,extra", CASES)
def test_write_odd(spark, odd_dir, scratch, job, method, action, tables, extra):
    _check(spark, odd_dir, scratch, job, method, action, tables, extra)


def test_restart_returns_committed_run(spark, small_dir, scratch):
    first = {tuple(r) for r in writes.apply_place_requests(spark, small_dir, scratch).collect()}
    again = {tuple(r) for r in writes.apply_place_requests(spark, small_dir, scratch).collect()}
    assert first == again
