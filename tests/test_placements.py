"""Placement requests on one disk: what bounds of the free space settle, and the space ledger."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F
from sequential_model import Model
from stowage.functions import scan
from stowage.functions.scan import first_after, prefix_max_before, running_totals
from stowage.inventory import Inventory
from stowage.operators import admission
from stowage.plans import writes
from stowage.session import Stager
from stowage.sources.parquet import load_inventory, load_log

ROWS = "seq long, disk_id long, epoch long, file_id long, kind int, size long, free0 long, snap boolean, last_remove long"


def one_hot_disk(n: int, free: int) -> list[tuple]:
    """Invented requests for a disk: adds and removes of files, some on it from the start."""
    rng = random.Random(7)
    sizes = {f: int(rng.lognormvariate(7, 2)) * (f % 30 > 0) for f in range(3 * n)}  # most are small, some are very large or 0
    rows, last = [], {}
    for seq in range(n):
        kind = admission.REMOVE if rng.random() < 0.3 else admission.ADD
        f = rng.randrange(3 * n) if rng.random() < 0.9 else rng.randrange(9)  # a few files come up again and again
        rows.append((seq, 1, admission.NEVER, f, kind, sizes[f], free, f % 9 == 0, last.get(f, admission.NEVER)))
        if kind == admission.REMOVE:
            last[f] = seq
    return rows


def folded_in_order(rows: list[tuple]) -> dict[int, tuple[str, int]]:
    free, held, out = rows[0][6], {r[3] for r in rows if r[7]}, {}
    for seq, _, _, f, kind, size, *_ in rows:
        if kind == admission.REMOVE:
            out[seq] = "OK", size if f in held else 0
            held.discard(f)
        elif size > free:
            out[seq] = "BAD_PARAMS", 0
        elif f in held:
            out[seq] = "ALREADY_EXISTS", 0
        else:
            held.add(f)
            out[seq] = "OK", -size
        free += out[seq][1]
    return out


@pytest.mark.parametrize(("free", "share"), [(-5, 0.3), (0, 0.3), (300_000, 0.3), (10 ** 9, 0.85)])
def test_bounds_settle_requests_of_a_hot_disk(spark, monkeypatch, free, share):
    monkeypatch.setattr(admission, "HOT_REQUESTS", 1000)
    rows = one_hot_disk(3000, free)
    table, bounds = spark.createDataFrame(rows, ROWS), [300, 900, 1500, 2400]
    expected = folded_in_order(rows)
    settled = [r for r in admission.settle_clear_cases(table, bounds).collect() if r["status"] is not None]
    assert all((r["status"], r["delta"]) == expected[r["seq"]] for r in settled)
    assert len(settled) > share * len(rows), len(settled)
    done = admission.fold_placements(table, bounds, lambda df, name: df).collect()
    assert {r["seq"]: (r["status"], r["delta"]) for r in done} == expected and len(done) == len(rows)
    assert all(r["placed"] == (r["kind"] == admission.ADD and r["status"] == "OK") for r in done)


def test_running_totals_over_ranges(spark):
    rng = random.Random(2)
    rows = [(k, seq, rng.randint(-9, 9)) for k in range(3) for seq in rng.sample(range(1000), 200)]
    got = running_totals(spark.createDataFrame(rows, "k long, seq long, v long"), ["k"], {"total": F.col("v")}, [100, 450, 451, 800]).collect()
    sums = {k: (0, 0) for k in range(3)}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        row = next(r for r in got if (r["k"], r["seq"]) == (k, seq))
        assert (row["total"], row["total_low"]) == sums[k]
        total, low = sums[k]
        sums[k] = total + v, min(low, total + v)


@pytest.mark.parametrize("hot", [scan.HOT_ROWS, 90, 0])
def test_first_remove_after_each_placement(spark, monkeypatch, hot):
    monkeypatch.setattr(scan, "HOT_ROWS", hot)
    rng = random.Random(4)
    placed = [(f, at) for f in range(4) for at in [-1, -1, *rng.sample(range(0, 1000, 2), 60)]]
    removes = [(f, seq) for f in range(3) for seq in rng.sample(range(1, 1000, 2), 50)]
    got = first_after(spark.createDataFrame(placed, "file_id long, at long"), spark.createDataFrame(removes, "file_id long, seq long"),
                      "file_id", "at", [200, 500, 700]).collect()
    expected = [(f, at, min((s for g, s in removes if g == f and s > at), default=None)) for f, at in placed]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))


@pytest.mark.parametrize("hot", [scan.HOT_ROWS, 50])
def test_only_hot_keys_are_cut_into_ranges(spark, monkeypatch, hot):
    monkeypatch.setattr(scan, "HOT_ROWS", hot)
    rng = random.Random(6)
    keys = [None if n % 10 == 0 else 1 if n % 2 else rng.randrange(2, 60) for n in range(400)]  # key 1 is hot
    table = spark.createDataFrame(list(zip(keys, range(400), strict=True)), "k long, seq long")
    event = F.when(F.col("seq") % 7 == 0, F.col("seq"))
    scanned = prefix_max_before(table, ["k"], {"last": event}, [100, 200, 300])
    expected = {(k, n, max((m for m in range(0, n, 7) if keys[m] == k), default=None) if k else None) for n, k in enumerate(keys)}
    assert {(r["k"], r["seq"], r["last"]) for r in scanned.collect()} == expected and scanned.count() == 400


def test_scan_joins_only_small_summaries(spark, capsys):
    table = spark.range(50).selectExpr("id % 9 as k", "id as seq")
    prefix_max_before(table, ["k"], {"last": F.col("seq")}, [20]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize(("name", "hot"), [("sf0.001", admission.HOT_REQUESTS), ("odd", 20)])
def test_ledger_equals_sequential_model(spark, data_root, monkeypatch, name, hot):
    monkeypatch.setattr(admission, "HOT_REQUESTS", hot)
    model = Model(f"{data_root}/{name}")
    model.place_log()
    rows = writes.disk_space_ledger(spark, f"{data_root}/{name}").collect()
    got = {r["disk_id"]: r.asDict() for r in rows}
    assert len(rows) == len(got) == len(model.disks)
    for d, (_, _, closing, _) in model.disks.items():
        entries = ("opening_free", "taken", "refunded", "lost", "lowest_free", "refused_adds")
        assert got[d] == {"disk_id": d, "closing_free": closing} | {e: model.ledger[d][e] for e in entries}
        assert closing == got[d]["opening_free"] - got[d]["taken"] + got[d]["refunded"]
        assert 0 <= got[d]["lowest_free"] <= closing


def test_final_placements_need_no_scan_of_all_stays(spark, small_dir, scratch, capsys):
    written, stager = [], Stager(spark, scratch)

    def stage(df, name):
        written.append(name)
        return stager(df, name)

    log = load_log(spark, small_dir, "place_requests")
    _, after = admission.apply_place_log(load_inventory(spark, small_dir), log, None, stage)
    after.placements.explain()
    assert "Window" not in capsys.readouterr().out and "stays" not in written
    model = Model(small_dir)
    model.place_log()
    assert sorted(map(tuple, after.placements.select("file_id", "disk_id").collect())) == sorted(
        (f, d) for f, disks in model.disks_of.items() for d in disks)


def test_requests_are_scanned_once(spark, scratch):
    files = spark.createDataFrame([(1, "a", 5), (1, "a", 3), (2, "a", None), (3, "a", 9), (None, "a", 1)], "file_id long, file_type string, size long")
    disks = spark.createDataFrame([(7, "c", 1, 10, 1)], "disk_id long, company string, speed long, free_space long, cost long")
    links = spark.createDataFrame([(3, 7), (3, 7)], "file_id long, disk_id long")
    log = spark.createDataFrame([(s, "add", f, 7) for s, f in enumerate([1, 2, 3, 4, None, 1])], "seq long, action string, file_id long, disk_id long")
    outcomes, after = admission.apply_place_log(Inventory(files, disks, None, links, None), log, None, Stager(spark, scratch))
    statuses = {r["seq"]: r["status"] for r in outcomes.collect()}
    assert statuses == {0: "OK", 1: "NOT_EXISTS", 2: "BAD_PARAMS", 3: "NOT_EXISTS", 4: "BAD_PARAMS", 5: "ALREADY_EXISTS"}
    assert sorted(map(tuple, after.placements.collect())) == [(1, 7), (3, 7)]
    assert spark.read.parquet(f"{scratch}/stage/placement-rows").count() == log.count()
