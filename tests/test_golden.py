"""Hand-built cases for the order-dependent rules, on tiny DataFrames."""

from __future__ import annotations


from stowage.inventory import Inventory
from stowage.operators import admission, mutations
from stowage.schema import (DISKS, FILE_PLACEMENTS, PAIR_REQUESTS, PLACE_REQUESTS, RAM_ATTACHMENTS,
                            RAM_MODULES, STORED_FILES, FILE_REQUESTS, LINK_REQUESTS)


def _inv(spark, files=(), disks=(), placements=(), rams=(), attachments=()) -> Inventory:
    return Inventory(
        files=spark.createDataFrame(list(files), STORED_FILES),
        disks=spark.createDataFrame(list(disks), DISKS),
        rams=spark.createDataFrame(list(rams), RAM_MODULES),
        placements=spark.createDataFrame(list(placements), FILE_PLACEMENTS),
        attachments=spark.createDataFrame(list(attachments), RAM_ATTACHMENTS))


def _statuses(df) -> list:
    return [r.status for r in df.orderBy("seq").collect()]


def test_rejected_add_uses_no_space(spark, scratch):
    inv = _inv(spark, files=[(1, "wav", 6), (2, "wav", 6), (3, "wav", 3)],
               disks=[(10, "acme", 1, 10, 2)])
    log = spark.createDataFrame([(1, "add", 1, 10, None), (2, "add", 2, 10, None),
                                 (3, "add", 3, 10, None)], PLACE_REQUESTS)
    outcomes, after = admission.apply_place_log(inv, log)
    assert _statuses(outcomes) == ["OK", "BAD_PARAMS", "OK"]
    assert after.disks.first().free_space == 1
    assert {tuple(r) for r in after.placements.collect()} == {(1, 10), (3, 10)}


def test_size_checked_before_already_placed(spark):
    inv = _inv(spark, files=[(1, "wav", 8)], disks=[(10, "acme", 1, 5, 2)], placements=[(1, 10)])
    log = spark.createDataFrame([(1, "add", 1, 10, None)], PLACE_REQUESTS)
    outcomes, _ = admission.apply_place_log(inv, log)
    assert _statuses(outcomes) == ["BAD_PARAMS"]


def test_remove_takes_file_off_every_disk_refunding_only_the_named(spark):
    inv = _inv(spark, files=[(1, "wav", 4)], disks=[(10, "a", 1, 0, 1), (11, "b", 1, 0, 1)],
               placements=[(1, 10), (1, 11)])
    log = spark.createDataFrame([(5, "remove", 1, 10, None)], PLACE_REQUESTS)
    outcomes, after = admission.apply_place_log(inv, log)
    row = outcomes.first()
    assert (row.status, row.refunded, row.links_removed) == ("OK", 4, 2)
    assert {(r.disk_id, r.free_space) for r in after.disks.collect()} == {(10, 4), (11, 0)}
    assert after.placements.count() == 0


def test_pair_loses_only_to_an_accepted_pair(spark, scratch):
    inv = _inv(spark)
    rows = [(s, f, "wav", 1, d, "acme", 1, 1, 1, None) for s, (f, d) in enumerate([(1, 1), (1, 2), (2, 2)], 1)]
    log = spark.createDataFrame(rows, PAIR_REQUESTS)
    outcomes, after = admission.apply_pair_log(inv, log, f"{scratch}/matching")
    assert _statuses(outcomes) == ["OK", "ALREADY_EXISTS", "OK"]
    assert sorted(r.file_id for r in after.files.collect()) == [1, 2]
    assert sorted(r.disk_id for r in after.disks.collect()) == [1, 2]


def test_delete_refunds_every_disk_and_reinsert_is_new(spark):
    inv = _inv(spark, files=[(1, "wav", 3)], disks=[(10, "a", 1, 1, 1), (11, "b", 1, 2, 1)],
               placements=[(1, 10), (1, 11)])
    log = spark.createDataFrame([(1, "delete", 1, None, None, None), (2, "delete", 1, None, None, None),
                                 (3, "insert", 1, "mp3", 9, None), (4, "insert", 1, "ogg", 2, None),
                                 (5, "insert", -1, "ogg", 2, None)], FILE_REQUESTS)
    outcomes, after = mutations.apply_file_log(inv, log)
    assert [(r.status, r.refunded) for r in outcomes.orderBy("seq").collect()] == [
        ("OK", 6), ("OK", 0), ("OK", 0), ("ALREADY_EXISTS", 0), ("BAD_PARAMS", 0)]
    assert {tuple(r) for r in after.files.collect()} == {(1, "mp3", 9)}
    assert {(r.disk_id, r.free_space) for r in after.disks.collect()} == {(10, 4), (11, 5)}
    assert after.placements.count() == 0


def test_attach_detach_sequence(spark):
    inv = _inv(spark, disks=[(10, "a", 1, 1, 1)], rams=[(7, "a", 4)])
    log = spark.createDataFrame([(1, "attach", 7, 10, None), (2, "attach", 7, 10, None),
                                 (3, "detach", 7, 10, None), (4, "detach", 7, 10, None),
                                 (5, "attach", 8, 10, None), (6, "attach", None, 10, None)], LINK_REQUESTS)
    outcomes, after = mutations.apply_link_log(inv, log)
    assert _statuses(outcomes) == ["OK", "ALREADY_EXISTS", "OK", "NOT_EXISTS", "NOT_EXISTS", "ERROR"]
    assert after.attachments.count() == 0


def test_hot_key_spread_over_ranges(spark):
    """Many requests on one id give the same answer as one at a time."""
    inv = _inv(spark, disks=[(10, "a", 1, 1, 1)], rams=[(7, "a", 4)])
    rows = [(s, "attach" if s % 3 else "detach", 7, 10, None) for s in range(1, 400)]
    outcomes, _ = mutations.apply_link_log(inv, spark.createDataFrame(rows, LINK_REQUESTS))
    attached, expected = False, []
    for s, action, *_ in rows:
        if action == "attach":
            expected.append("ALREADY_EXISTS" if attached else "OK")
            attached = True
        else:
            expected.append("OK" if attached else "NOT_EXISTS")
            attached = False
    assert _statuses(outcomes) == expected
