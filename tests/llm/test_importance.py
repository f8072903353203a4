"""Importance resampling against a plain version over whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from stowage.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, rank long, id string, line long"


def made_up_texts() -> list[str | None]:
    """Invented texts: null, blank, repeated lines, lines of one word, long words and very long lines."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(1, 7))) for _ in range(90)] + ["Straße", "日本", "A1", "É"]
    line = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=n))
    lines = [line(n) for n in (0, 1, 1, 2, 3, 9, 9, 30)]
    some = ["\n".join(rng.choices([*lines, line(rng.randint(0, 12))], k=rng.randint(1, 9))) for _ in range(80)]
    long = " ".join(rng.choices(words, k=40_000))
    return [None, "", "\n\n", "one", "a\nb\nc\nd", "  A b\r\nc", *some, *some[:9], long, "x" * 200_000 + " y " + "日" * 70_000 + "\nz"]


def plain_features(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain_resample(rows: list[tuple[int, str | None]], target: list[str | None], percent: int) -> dict[int, tuple]:
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(plain_features(text))
    for text in target:
        wanted.update(plain_features(text))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    scored, long_enough = {}, []
    for i, text in rows:
        found = plain_features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        if len(found) >= 57:  # 20 words
            long_enough.append(i)
    best = sorted(long_enough, key=lambda i: (-scored[i][2], i))[:percent * len(long_enough) // 100]
    return {i: (*s, best.index(i) + 1 if i in best else None) for i, s in scored.items()}


def test_draw_equals_the_plain_version(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "w", 1, "i", 2) for i, t in rows], SCHEMA).repartition(5)
    target = [rows[7][1], rows[30][1], None, "", "one\ntwo three"]
    wanted = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    got = {r["id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in importance.resample(docs, wanted, percent=40).collect()}
    expected = plain_resample(rows, target, 40)
    assert got == expected
    assert sum(r[3] is not None for r in got.values()) > 15


def test_counts_of_lines_and_crossings_add_up(spark):
    texts = made_up_texts()
    counts = importance.feature_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = Counter(b for t in texts for b in plain_features(t))
    assert {b: n for b, n in enumerate(counts.tolist()) if n} == dict(expected)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    assert importance.resample(empty, docs).count() == 0
    found = importance.resample(docs, empty, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [r["weight"] for r in found if r["id"] == 2] == [0]
