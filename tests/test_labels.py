"""Unified spellings against a plain version, and the tables written with them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stowage.operators.labels import LABELS, folded
from stowage.plans import writes


def test_folding():
    same = [["wav", "WAV", " wav\t", "ｗａｖ", "wav　", "\xa0Wav"], ["a", "\u1680a\u2028\x85"], ["straße", "STRASSE"], ["", " ", " "], ["ﬁle", "FILE"]]
    apart = ["wáv", "w av", "wav", "wav\x1c", "wave"]
    assert all(len({folded(x) for x in group}) == 1 for group in same)
    assert len({folded(x) for x in apart}) == len(apart)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_unified_labels_and_tables(spark, data_root, scratch, name):
    folder = f"{data_root}/{name}"
    got = {(r["domain"], r["label"]): (r["unified"], r["row_count"]) for r in writes.unify_labels(spark, folder, scratch).collect()}
    rows = {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t, _, _ in LABELS}
    counts = Counter((domain, r[c]) for t, c, domain in LABELS for r in rows[t] if r[c] is not None)
    groups = defaultdict(list)
    for (domain, label), n in counts.items():
        groups[domain, folded(label)].append((-n, label.encode()))
    assert got == {(d, label): (min(groups[d, folded(label)])[1].decode(), n) for (d, label), n in counts.items()}
    assert any(label != unified for (_, label), (unified, _) in got.items())
    for t, c, domain in LABELS:
        written = Counter(tuple(r.items()) for r in pq.read_table(f"{scratch}/{t}").to_pylist())
        assert written == Counter(tuple((r | {c: got[domain, r[c]][0] if r[c] is not None else None}).items()) for r in rows[t])
