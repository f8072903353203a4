"""Near duplicates and their signatures against plain versions, on small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from stowage.llm import minhash_dedup
from stowage.llm.super_minhash import band_keys, signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node long, root long, n long, key long, id string, row string"


def made_up_texts() -> list[str | None]:
    """Invented texts: odd ones, copies, chains of ever more different copies, and pairs near the limit."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    out: list[str | None] = [None, None, "", " \n", "one", "ONE", "one two", "One\ttwo", "one two three", "é 日本 one", "É 日本 one"]
    for _ in range(6):
        text = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(14):
            out.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(1, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
    passage = rng.choices(words, k=80)
    out += [" ".join(passage + rng.choices(words, k=rng.randint(5, 90))) for _ in range(60)]
    long = rng.choices(words, k=90_000)
    return [*out, *out[20:30], " ".join(long), " ".join(long[:-900])]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def plain_components(texts: list[str | None], ids: list[int]) -> list[int]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            if sets[x] and sets[y] and root[x] != root[y] and 100 * len(sets[x] & sets[y]) >= 85 * len(sets[x] | sets[y]):
                a, b = root[x], root[y]
                root = [a if r == b else r for r in root]
    return [min(i for i, r in zip(ids, root) if r == own) for own in root]


@pytest.mark.parametrize("block", [minhash_dedup.BLOCK_SHINGLES, 500])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", block)  # small blocks split even small buckets
    texts = made_up_texts()
    ids = random.Random(1).sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 1, 2, 3, 4, "i", "r") for i, t in zip(ids, texts)], SCHEMA).repartition(6)
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in minhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(shingles(t)), c) for i, t, c in zip(ids, texts, plain_components(texts, ids))}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "x y z"), (None, "q"), (None, None)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 2, 4), (4, 2, 4), (4, 2, 4), (4, 1, 4), (None, 1, None), (None, 0, None)]))


def test_signatures_estimate_similarity_better_than_independent_hashes():
    rng = np.random.default_rng(2)
    seen = []
    for _ in range(150):
        a = rng.integers(0, 1 << 63, 300).astype(np.uint64)
        b = np.concatenate([a[:200], rng.integers(0, 1 << 63, 100).astype(np.uint64)])
        one, two = signatures(np.concatenate([a, b]), np.array([300, 300]), 160)
        seen.append((one == two).mean())
    assert abs(np.mean(seen) - 0.5) < 0.01
    assert np.std(seen) < 0.9 * (0.25 / 160) ** 0.5


def test_signature_of_parts_and_bands():
    elements = np.random.default_rng(3).integers(0, 1 << 63, 50).astype(np.uint64)
    whole = signatures(elements, np.array([50]), 40)
    parts = signatures(elements, np.array([3, 47]), 40)
    assert (np.minimum(*parts) == whole[0]).all()
    assert len(np.unique(band_keys(np.zeros((1, 40), np.uint64), 5))) == 8
