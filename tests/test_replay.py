"""All logs replayed together, against the sequential model of their merged requests."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from sequential_model import Model
from stowage.plans import writes
from stowage.schema import SNAPSHOT_SCHEMAS


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_matches_sequential_model(spark, data_root, scratch, name):
    folder = f"{data_root}/{name}"
    got = [tuple(r) for r in writes.replay_all_requests(spark, folder, scratch).collect()]
    model = Model(folder)
    expected = model.all_logs()
    assert len(got) == len(set(got))
    assert set(got) == expected
    for table in SNAPSHOT_SCHEMAS:
        written = [tuple(r.values()) for r in pq.read_table(f"{scratch}/{table}").to_pylist()]
        assert Counter(written) == Counter(model.table(table)), table


def test_changes_lead_from_snapshot_to_final_tables(spark, small_dir):
    before, after = Model(small_dir), Model(small_dir)
    after.all_logs()
    changes = [r.asDict() for r in writes.inventory_changes(spark, small_dir).collect()]
    for table in SNAPSHOT_SCHEMAS:
        keys = 2 if table in ("file_placements", "ram_attachments") else 1
        old, new = ({r[:keys]: r for r in m.table(table)} for m in (before, after))
        expected = {(*k, 0)[:2]: "inserted" if k not in old else "deleted" if k not in new else "updated"
                    for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        assert {(c["item_id"], c["link_disk_id"]): c["change"] for c in changes if c["table_name"] == table} == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_placement_history_matches_sequential_model(spark, data_root, name):
    model = Model(f"{data_root}/{name}")
    open_stays = {f: {d: (model.files[f][1] if f in model.files else None, None) for d in ds} for f, ds in model.disks_of.items()}
    expected, numbers = [], Counter()

    def close(f: int, d: int, seq: int | None, reason: str | None) -> None:
        size, since = open_stays[f].pop(d)
        numbers[f, d] += 1
        expected.append((f, d, numbers[f, d], size, since, seq, reason))

    def watch(log: str, r: dict) -> None:
        if log in ("place_requests", "file_requests"):
            f = r["file_id"]
            held, now = open_stays.setdefault(f, {}), model.disks_of.get(f, set())
            for d in held.keys() - now:
                close(f, d, r["seq"], "removed" if log == "place_requests" else "file_deleted")
            held.update({d: (model.files[f][1], r["seq"]) for d in now - held.keys()})
        elif log == "disk_requests" and r["action"] == "delete":
            for f in [f for f, held in open_stays.items() if r["disk_id"] in held and r["disk_id"] not in model.disks_of[f]]:
                close(f, r["disk_id"], r["seq"], "disk_deleted")

    model.all_logs(watch)
    for f, held in open_stays.items():
        for d in list(held):
            close(f, d, None, None)
    got = Counter(map(tuple, writes.placement_history(spark, f"{data_root}/{name}").collect()))
    assert {row[6] for row in got} == {None, "removed", "file_deleted", "disk_deleted"}
    assert got == Counter(expected)
