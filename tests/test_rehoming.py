"""Plans for files whose disks retire: no room below zero, none without need on a dear disk or on none."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sequential_model import Model
from stowage.operators.rehoming import fill_disks
from stowage.plans import reports


def check_laws(planned: dict[int, tuple[int, int | None]], disks: dict[int, tuple[int, int]]) -> None:
    """``planned`` maps files to size and disk, ``disks`` maps disks to free space and cost."""
    room = {d: free for d, (free, _) in disks.items()}
    for size, d in planned.values():
        if d is not None:
            room[d] -= size
    assert min(room.values(), default=0) >= 0
    most_room, widest = {}, -1
    for cost in sorted({c for _, c in disks.values()}):
        most_room[cost] = widest  # of all cheaper disks
        widest = max(widest, *(room[d] for d, (_, c) in disks.items() if c == cost))
    for size, d in planned.values():
        assert size > (widest if d is None else most_room[disks[d][1]])


def test_disks_are_filled_in_order():
    rng = random.Random(5)
    for _ in range(300):
        sizes = sorted(rng.sample(range(60), rng.randint(0, 12)))
        counts = [rng.randint(1, 9) for _ in sizes]
        rooms = [rng.choice([0, 0, rng.randint(0, 40), rng.randint(0, 900)]) for _ in range(rng.randint(0, 9))]
        plan = fill_disks(np.array(sizes, np.int64), np.array(counts, np.int64), np.arange(len(rooms)), np.array(rooms, np.int64))
        found = {(s, k): d for s, a, b, d in plan.itertuples(index=False) for k in range(a, b)}
        assert len(found) == (plan["last"] - plan["first"]).sum()
        check_laws({n: (s, found.get((s, k))) for n, (s, k) in enumerate((s, k) for s, c in zip(sizes, counts) for k in range(c))},
                   {d: (room, d // 2) for d, room in enumerate(rooms)})


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_plan_keeps_its_laws(spark, data_root, name):
    model = Model(f"{data_root}/{name}")
    retired = {r["disk_id"] for r in model.requests("disk_requests", "delete")}
    disks = {d: (free, cost) for d, (_, _, free, cost) in model.disks.items() if d not in retired}
    homeless = {f: size for f, (_, size) in model.files.items() if not model.disks_of[f] & disks.keys()}
    rows = reports.rehome_files(spark, f"{data_root}/{name}").collect()
    planned = {r["file_id"]: (r["size"], r["disk_id"]) for r in rows}
    assert len(rows) == len(planned) and {f: size for f, (size, _) in planned.items()} == homeless
    check_laws(planned, disks)


def test_full_disks_and_repeated_rows(spark, tmp_path):
    tables = {
        "stored_files": ([(1, "a", 0), (2, "a", 7), (2, "a", 7), (3, "b", 7), (4, "b", 99)], "file_id long, file_type string, size long"),
        "disks": ([(1, "x", 1, 0, 1), (2, "x", 1, 7, 5), (2, "x", 1, 7, 5), (3, "x", 1, 500, 1)], "disk_id long, company string, speed long, free_space long, cost long"),
        "file_placements": ([(2, 3)], "file_id long, disk_id long"),
        "ram_modules": ([], "ram_id long, company string, size long"),
        "ram_attachments": ([], "ram_id long, disk_id long"),
        "disk_requests": ([(1, "delete", 3), (2, "delete", None)], "seq long, action string, disk_id long"),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "disk_requests":
            table = table.selectExpr("*", "string(null) company", *[f"bigint(null) {c}" for c in ("speed", "free_space", "cost")], "timestamp(null) requested_at")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["file_id"]: r["disk_id"] for r in reports.rehome_files(spark, str(tmp_path)).collect()}
    assert got[1] == 1 and got[4] is None and sorted([got[2], got[3]], key=str) == [2, None]
