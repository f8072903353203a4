"""Exact encoding and decoding with merge-type SentencePiece models.

A text's encoding is the only sequence of pieces in which every two neighbours
are what merging gives for their joined text.  So instead of merging step by step,
the encoder takes the longest piece at each position (found with an Aho-Corasick
automaton), checks it against the piece before by merging just these two again,
and steps back where no piece fits.  A bitfield marks positions that have failed,
so no position is tried twice.

Merges never join text across the start of a word, so texts are encoded word by
word, and each worker remembers words it has seen, up to a fixed number.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.kept import kept_for_stage
from stowage.llm.merging import RememberedWords, merge_word

SPACE = "▁"
REMEMBERED_WORDS = 500_000
SHORT_WORD = 64
ROWS_AT_ONCE = 1024
_RUNS = re.compile(" +[^ ]*|[^ ]+")


class PieceCodec:
    """Encodes texts to little-endian 32-bit ids and back.

    For models of type BPE with byte fallback, no text normalisation and a space
    put before the text.
    """

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bos, self.eos = model.bos_id(), model.eos_id()
        self._id_bytes, self._bytes, self._rank, self._surface = {}, {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i.to_bytes(4, "little")
                self._surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self._surface.append(b"")
            elif model.is_unknown(i):
                self._surface.append(" ⁇ ".encode())
            else:
                self._id_bytes[piece], self._rank[piece] = i.to_bytes(4, "little"), -model.get_score(i)
                self._surface.append(piece.replace(SPACE, " ").encode())
        self._automaton = ahocorasick.Automaton()
        for piece in self._rank:
            self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self._known = {c for piece in self._rank for c in piece}
        self._single = {c for c in self._known if c in self._rank}
        self._pair_ranks = {(p[:i], p[i:]): rank for p, rank in self._rank.items() for i in range(1, len(p))}
        # Characters that stand side by side in some piece; elsewhere, merges never join text.
        self._joined = {pair for piece in self._rank for pair in zip(piece, piece[1:])}
        self._fits = lru_cache(1 << 18)(self._merges_to)
        self._after_space = RememberedWords(lambda w: self._encode_word(SPACE + w), REMEMBERED_WORDS)
        self._bare = RememberedWords(lambda w: self._encode_word(w.replace(" ", SPACE)), REMEMBERED_WORDS // 8)
        self._parts = RememberedWords(self._encode_part, REMEMBERED_WORDS // 2)

    def merged(self, text: str) -> list[str]:
        """The pieces of a text by merging: best score first, then leftmost."""
        if len(text) <= SHORT_WORD:
            return merge_word(list(text), self._pair_ranks)
        part, after = list(text), [*range(1, len(text)), -1]
        before = list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) >= 0 and (both := part[i] + part[j]) in self._rank:
                heapq.heappush(queue, (self._rank[both], i, j, both))

        for i in range(len(text)):
            offer(i)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if after[i] != j or not part[i] or part[i] + part[j] != both:
                continue
            part[i], part[j], after[i] = both, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            offer(before[i])
            offer(i)
        return [p for p in part if p]

    def _merges_to(self, last: str, piece: str) -> bool:
        """Whether merging ``last`` (empty at the start) and ``piece`` again gives just these two."""
        return self.merged(last + piece) == ([last, piece] if last else [piece])

    def _backtracked(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        starts: list[list[str]] = [[] for _ in text]
        for end, (piece, size) in self._automaton.iter(text):
            starts[end - size].append(piece)  # kept one place to the left; the longest piece comes last
        fits, failed, out, pos, length = self._fits, 0, [""], 0, len(text)
        while pos < length:
            options, last = starts[pos - 1], out[-1]
            while options:
                piece = options.pop()
                if not failed >> (pos + len(piece)) & 1 and fits(last, piece):
                    out.append(piece)
                    pos += len(piece)
                    break
            else:
                failed |= 1 << pos
                pos -= len(out.pop())
        return out[1:]

    def _encode_part(self, text: str) -> bytes:
        """Ids of a part of a word that no piece reaches out of."""
        if not self._known.issuperset(text):
            pieces = [text]
        elif SPACE not in text[1:] and self._single.issuperset(text):
            pieces = self._backtracked(text)
        else:  # pieces of spaces share one score, so their order depends on more than neighbours
            pieces = self.merged(text)
        return b"".join([self._id_bytes.get(p) or self._fallback(p) for p in pieces])

    def _encode_word(self, text: str) -> bytes:
        cuts = [i for i, pair in enumerate(zip(text, text[1:]), 1) if pair not in self._joined]
        if not cuts:
            return self._encode_part(text)
        return b"".join([self._parts[text[i:j]] for i, j in zip([0, *cuts], [*cuts, len(text)])])

    def _fallback(self, text: str) -> bytes:
        return b"".join([self._bytes[b] for b in text.encode()])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text with begin and end ids; null counts as empty."""
        parts = [self.bos.to_bytes(4, "little")]
        text = (text or "").replace(SPACE, " ")
        newline = self._bare["\n"]
        for k, line in enumerate(text.split("\n")) if text else ():
            if k:
                parts.append(newline)
            else:
                line = " " + line
            if "  " in line:
                parts += map(self._bare.__getitem__, _RUNS.findall(line))
            elif line:
                first, *rest = line.split(" ")
                parts.append(self._bare[first])
                parts += map(self._after_space.__getitem__, rest)
        parts.append(self.eos.to_bytes(4, "little"))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't valid UTF-8 become U+FFFD each."""
        raw = b"".join(map(self._surface.__getitem__, memoryview(ids).cast("I")))
        raw = raw[1:] if raw[:1] == b" " else raw
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return raw.decode(errors="surrogateescape").translate(_INVALID)


_INVALID = {0xDC00 + b: "�" for b in range(128, 256)}


@kept_for_stage
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once in each worker."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (little-endian 32-bit, with begin and end ids) of every row's whole text.

    Null texts encode as empty ones.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(model_file).encode
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                ids = pa.array([encode(t.as_py()) for t in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``id``, ``ids`` and the decoded ``text`` of every row of ``encode_texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(model_file).decode
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                texts = pa.array([decode(i.as_py()) for i in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["id", "ids", "text"])

    return encoded.mapInArrow(run, f"id {encoded.schema['id'].dataType.simpleString()}, ids binary, text string")
