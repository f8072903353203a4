"""Corpus operators against plain versions of what they compute, on small invented rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stowage.llm import (exact_dedup, jaccard_join, license_scan, packing, pu_learning, quality_rules, secret_scan,
                         sentencepiece_bpe, url_filters, word_bpe)

SCHEMA = "doc_id long, text string, class string, n long, group string, rest long, spans string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented texts: null, blank, very long, copies, near copies and odd characters."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    long = " ".join(rng.choices(words, k=30_000))
    near = [" ".join(w if k % 97 != j else "x" for k, w in enumerate(long.split()[:300])) for j in range(12)]
    odd = [None, None, "", "  ", "\n", "one", "One", "a b c d", "a  b\tc d", "é▁ 日本 😀\x00", "same same same same " * 30, "line\nline\nline"]
    return [*odd, *prose, *prose[:5], prose[0].replace(" ", "\n"), long, *near]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows with further columns whose names clash with those the operators use themselves."""
    return spark.createDataFrame([(i, t, "c", 1, "g", 2, "s") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies_keep_the_longest_original(docs, empty, texts):
    groups: dict[str, list[tuple[int, int]]] = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join(WORD.findall(t or "")), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.find_exact_copies(docs).collect()}
    assert got == expected
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(min(g)[1] for g in groups.values())
    assert exact_dedup.drop_exact_copies(empty).count() == 0


def test_rows_repeated_in_full_leave_one(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab"), (3, "c"), (3, "c")]
    left = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, "a b"), (3, "c")]


def test_text_measures(docs, empty, texts):
    for r in quality_rules.apply_rules(docs).collect():
        t, m = texts[r["doc_id"]] or "", r["measures"]
        words = WORD.findall(t)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert m["n_dup_lines"] == len(lines) - len(set(lines))
        assert m["n_symbols"] == len(re.findall(r"[#*$%&|<>]", t))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.apply_rules(empty).count() == 0


def test_repeats_are_exact_when_few_bits_of_the_hash_remain(spark, monkeypatch, texts):
    monkeypatch.setattr(quality_rules, "position_bits", lambda n: F.lit(56))  # leaves 8 bits, as in an endless text
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, measures int")
    for r in quality_rules.apply_rules(rows).collect():
        words = WORD.findall(texts[r["doc_id"]] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert r["measures"]["n_repeat_words"] == len(repeated)


def test_sentencepiece_equals_the_library(docs, empty, texts):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in sentencepiece_bpe.decode_ids(sentencepiece_bpe.encode_texts(docs, model), model).collect():
        ids = library.encode(texts[r["id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["text"] == library.decode(ids)
    assert sentencepiece_bpe.encode_texts(empty, model).count() == 0


def test_sentencepiece_on_random_characters():
    import sentencepiece

    model, rng = tokenizer("piece_bpe_32k.model"), random.Random(1)
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), sentencepiece_bpe.codec(model)
    for _ in range(4000):
        text = "".join(rng.choices("aaeehhtinrs  \n▁.,01=-éß日😀\t", k=rng.randint(1, 40)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_word_tokenizer_equals_the_library():
    from tokenizers import Tokenizer

    file, rng = tokenizer("word_bpe_49k.json"), random.Random(2)
    library, own = Tokenizer.from_file(file), word_bpe.word_tokenizer(file)
    for _ in range(4000):
        text = "".join(rng.choices("aaeehhtTIN'smdvé ßÄ \n\t.,;01_()日😀<|>\x85\xa0Ω²", k=rng.randint(1, 40)))
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size", [64, 2048])
def test_packing_places_every_token_once(docs, empty, texts, size):
    file = tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, file, size).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*word_bpe.word_tokenizer(file).encode(text).tolist(), 1]
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
    filled = [sum(p["length"] for p in own) for own in by_sequence.values()]
    assert max(filled) <= size and sum(f < size for f in filled) <= 1
    assert packing.pack_documents(empty, file, size).count() == 0


def test_licenses(spark, docs, empty):
    mit = ":\n".join(license_scan.SENTENCES["mit_grant"] + license_scan.SENTENCES["mit_keep_notice"]).replace("obtaining a copy", "obtaining\na copy")
    rows = [("Text.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]), (mit + ".", ["MIT"]),
            ("word word\nReleased under the MIT License.\nword", ["MIT"]), ("The license of a driver.", []), (None, []), ("", [])]
    found = license_scan.find_licenses(spark.createDataFrame([(t,) for t, _ in rows], "text string")).collect()
    assert [r["licenses"] for r in found] == [x for _, x in rows]
    assert license_scan.find_licenses(empty).count() == 0


# Usual notices of each licence as they stand in files, with made-up holders.
NOTICES = {
    "Apache-2.0": """Copyright 2020 A. Holder

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language.""",
    "MIT": """Copyright (c) 2020 A. Holder
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY.""",
    "GPL-3.0": "This work is licensed under the GNU General\nPublic License, version 3.",
    "BSD-2-Clause": """Copyright (c) 2020, A. Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "ISC": """Copyright (c) 2020 A. Holder
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one.""",
    "CC-BY-NC-4.0": "This work is licensed under\nCC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under\nCC BY-SA 4.0.",
    "CC-BY-4.0": "This work is licensed under\nCC BY 4.0.",
    "Proprietary": "Copyright 2020 A. Holder. All rights\nreserved.",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


@pytest.mark.parametrize("wrap", ["{}", "/*\n * {}\n */", ";; {}", "({})"])
def test_every_licence_in_its_usual_wrapped_text(spark, wrap):
    assert set(NOTICES) == {licence for licence, _ in license_scan.RULES}
    lead = {"/": "\n * ", ";": "\n;; "}.get(wrap[0], "\n")
    texts = {k: wrap.format(t.replace("\n", lead)) if wrap[0] != "(" else re.sub(r"(\d)\. (?=[RN])", r"(\1) ", t) for k, t in NOTICES.items()}
    found = license_scan.find_licenses(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {r["name"]: r["licenses"] for r in found} == {k: [k] for k in texts}


def test_all_notices_of_one_text(spark):
    # Made-up texts: one notice ends with its line, the next is wrapped.
    mixed = "Released under the MIT License\nOther words. This work is licensed under\nCC BY 4.0."
    everything = "\n\nOther words\n\n".join(NOTICES.values())
    found = license_scan.find_licenses(spark.createDataFrame([(mixed,), (everything,)], "text string")).collect()
    assert found[0]["licenses"] == ["MIT", "CC-BY-4.0"]
    assert set(found[1]["licenses"]) == set(NOTICES) - {"BSD-2-Clause"}


def test_classifier_finds_the_marked_class(spark, empty):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeilnorst", k=5)) for _ in range(200)]
    rows = []
    for i in range(1200):  # invented: every fifth text holds a telling word
        text = rng.choices(words, k=60)
        rows.append((i, " ".join([*text, "zork"] if i % 5 == 0 else text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "id long, text string, label int")
    model = pu_learning.learn(table.where("id < 800").select("id", "text"), table.where("id < 800").select("id", "label"))
    scores = {r["id"]: r["score"] for r in pu_learning.score_texts(table, model, "id").collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 800]
    assert np.mean(right) > 0.97
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "a" * 100_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in pu_learning.score_texts(odd, model).collect())
    nothing = pu_learning.learn(empty.select("n", "text").toDF("id", "text"), empty.select("n", "n").toDF("id", "label"))
    assert pu_learning.score_texts(empty, nothing).count() == 0


@pytest.mark.parametrize(("junk", "labelled_good"), [(0.0, 0.5), (0.0, 0.7), (0.05, 0.7), (0.3, 0.7)])
def test_classifier_rejects_junk_alone(junk, labelled_good):
    """Invented texts, where the labels' share of good texts isn't that of the documents."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilnorst", k=5)) for _ in range(300)]
    good = lambda: " ".join(rng.choices(words, k=60))
    bad = lambda: " ".join(rng.choices([*words[:40], "###", "!!", "|"], k=60))
    features = lambda texts: list(pu_learning.text_features(pa.array(texts)))
    n = 600
    model = pu_learning.fit(features([good() for _ in range(int(n * labelled_good))]), features([bad() for _ in range(int(n * (1 - labelled_good)))]),
                            features([bad() if rng.random() < junk else good() for _ in range(2 * n)]))
    assert np.mean(model.logits(features([good() for _ in range(500)])) >= 0) > 0.98
    if junk:
        assert np.mean(model.logits(features([bad() for _ in range(500)])) < 0) > 0.95


def _similar_by_pairs(texts: list[str | None]) -> tuple[list[int], list[int]]:
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


@pytest.mark.parametrize("block", [1 << 21, 700])
def test_similar_texts_equal_all_pairs(monkeypatch, docs, empty, texts, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    sizes, roots = _similar_by_pairs(texts)
    got = sorted(map(tuple, jaccard_join.similar_texts(docs).collect()))
    assert got == list(zip(range(len(texts)), sizes, roots))
    if block == 700:
        kept = jaccard_join.drop_near_copies(docs)
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots))
        assert jaccard_join.similar_texts(empty).count() == 0


def test_near_copies_are_told_apart_by_id_and_text(spark):
    words = [f"w{k}" for k in range(60)]
    first, near, other = " ".join(words), " ".join([*words, "x"]), " ".join(reversed(words))
    rows = [(1, first), (2, near), (2, other), (None, near), (None, first), (3, "a b"), (3, "a  b"), (None, "c d"), (None, "c  d")]
    left = jaccard_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], " ".join(r["text"].split())) for r in left} == {(1, first), (2, other), (3, "a b"), (None, "c d")}
    assert len(left) == 4


def test_url_rules_and_reputations(spark):
    rules = [url_filters.UrlRule("block", "net", "/"), url_filters.UrlRule("allow", "a.net", "/en/")]
    urls = ["http://X.A.net/en/1?q", "http://a.net/de", "http://good.org/x#y", "http://bad.org/", "nothing", None, "http://anet", "http://bad.org"]
    labelled = [("bad.org", 1)] * 60 + [("good.org", 0)] * 60 + [("good.org", None), ("", 1)]
    known = url_filters.host_reputations(spark.createDataFrame(labelled, "host string, bad int"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filters.filter_urls(pages, known, rules).collect()}
    assert list(map(got.get, range(8))) == [
        ("x.a.net", "/en/1", "a.net/en/", "allow"), ("a.net", "/de", "net/", "block"), ("good.org", "/x", None, "allow"),
        ("bad.org", "/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("anet", "", None, "allow"), ("bad.org", "", None, "block")]
    assert url_filters.host_reputations(spark.createDataFrame([], "host string, bad int")).count() == 0


def test_new_hosts_have_the_reputation_of_their_domain_or_suffix(spark):
    labelled = [(f"{h}.{d}", bad) for d, bad in (("bad.org", 1), ("good.org", 0), ("worse.xyz", 1), ("worst.xyz", 1)) for h in "abcdef"] * 20
    known = url_filters.host_reputations(spark.createDataFrame(labelled, "host string, bad int"))
    hosts = {"a.bad.org": "block", "new.bad.org": "block", "new.good.org": "allow", "new.org": "allow", "new.xyz": "block", "new.net": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string")
    assert {r["host"]: r["verdict"] for r in url_filters.filter_urls(pages, known, []).collect()} == hosts


def test_secrets(docs, empty):
    # All secrets here are made up for the test.
    body = "A" * 30
    crc, digits = __import__("zlib").crc32(body.encode()), ""
    for _ in range(6):
        crc, d = divmod(crc, 62)
        digits = secret_scan._BASE62[d] + digits
    text = f'İ PassWord = "hunter22x" token: abc AKIA{"B" * 16} ghp_{body}{digits} ghp_{body}{"0" * 6} {"0f" * 12}'
    spans = secret_scan.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'PassWord = "hunter22x'), ("access", "AKIA" + "B" * 16), ("github", f"ghp_{body}{digits}"), ("hex", "0f" * 12)]
    assert secret_scan.redacted(text, spans).count("[SECRET]") == 4
    assert secret_scan.redact_secrets(docs).columns == docs.columns
    assert secret_scan.find_secrets(empty).count() == 0


@pytest.mark.parametrize("label", ["PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
def test_private_keys_are_covered_whole(label):
    # All keys here are made up for the test.
    body = "\n".join(["MIIEow+/" * 8] * 3 + ["Qx=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    for inner in (body, headers + body):
        cut = f"-----BEGIN {label}-----\n{inner}"
        key = f"{cut}\n-----END {label}-----"
        forms = [key, key.replace("\n", "\\n"), key.replace("\n", "\\\\n").replace("/", "\\/"), key.replace("\n", "\r\n"),
                 key.replace("\n", '\\n" +\n    "'), key.replace("\n", "\n> "), key.replace("\n", "\n-"), cut, cut.replace("\n", "\\n")]
        for form in forms:
            text = f'{{"a": "{form}", "b": "{key}"}}'
            assert secret_scan.redacted(text, secret_scan.secret_spans(text)) == '{"a": "[SECRET]", "b": "[SECRET]"}', form
