"""Secret scans: keywords first, expressions only where a keyword stands, checksums last.

One Aho-Corasick pass finds every keyword of every kind.  At each hit the kind's
expression is matched from there, so its cost follows the hits and not the text.
Kinds whose tokens carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Kind(NamedTuple):
    """A kind of secret: where it can begin, its form, and what must hold for a match.

    A kind without keywords is searched for in the whole text.
    """

    name: str
    keywords: tuple[str, ...]
    form: re.Pattern
    valid: Callable[[re.Match], bool] = lambda m: True


def _crc_suffix(m: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the rest in base 62."""
    body, crc, digits = m[1], zlib.crc32(m[1].encode()), ""
    for _ in range(6):
        crc, d = divmod(crc, 62)
        digits = _BASE62[d] + digits
    return bool(body) and digits == m[2]


def _signed_header(m: re.Match) -> bool:
    """Whether the first part decodes to a JSON header that names an algorithm."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
    except (ValueError, TypeError):
        return False


# Up to the END line whatever stands between, such as headers, escaped line ends or quotes.
# Of a key cut off before that, header lines and what can be its body.
_PRIVATE_KEY = re.compile(r"""(?x)
    -----BEGIN\ [A-Z0-9 ]*PRIVATE\ KEY(?:\ BLOCK)?-----
    (?: [^-]*+ (?:-(?!----)[^-]*+)*+ -{5,}END\ [A-Z0-9 ]*PRIVATE\ KEY(?:\ BLOCK)?-----
      | (?: (?:\s|\\+[nr])++ [A-Za-z][A-Za-z0-9-]*+:\ [^\n\\]*+ )*+
        (?: [A-Za-z0-9+/=\s]++ | \\+(?:[nrt/]|u[0-9A-Fa-f]{4}) )*+ )""")

KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
         lambda m: len(m[1]) >= 6),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}")),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_suffix),
    Kind("npm", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_suffix),
    Kind("jwt", ("eyj",), re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), _signed_header),
    Kind("private_key", ("-----begin",), _PRIVATE_KEY),
)


@lru_cache(1)
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (k, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of each secret, by start, then kind.

    Matches of one kind don't overlap: a match that fails its check still takes its text.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # some letters grow when lower-cased
        lower = text.translate(_ASCII_LOWER)
    found, free = [], [0] * len(KINDS)
    for end, (k, size) in _keywords().iter(lower):
        start = end - size + 1
        if start >= free[k] and (m := KINDS[k].form.match(text, start)):
            free[k] = m.end()
            if KINDS[k].valid(m):
                found.append((start, k, m.end()))
    for k, kind in enumerate(KINDS):
        if not kind.keywords:
            found += [(m.start(), k, m.end()) for m in kind.form.finditer(text) if kind.valid(m)]
    return [(KINDS[k].name, start, end) for start, k, end in sorted(found)]


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``[SECRET]``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    return [secret_spans(t.as_py()) for t in texts]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end) of every row's whole text; null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in _scan(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with the secrets in its text replaced; all other columns, and null texts, as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [t.as_py() for t in batch.column(at)]
            clean = [redacted(t, s) if t and (s := secret_spans(t)) else t for t in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
