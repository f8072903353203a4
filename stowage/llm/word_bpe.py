"""Fast encoding of many texts with a BPE tokenizer that has word ends.

The tokenizer's own library encodes whole texts slowly, since it keeps track of every
character.  Its words never reach across white space, so texts are encoded word by word,
and each worker remembers words.  Words of Latin letters and ASCII marks are merged here;
all others, and special tokens, go to the library.
"""

from __future__ import annotations

import json
import re

import numpy as np

from stowage.llm.kept import kept_for_stage
from stowage.llm.merging import RememberedWords, merge_word

REMEMBERED_WORDS = 750_000
_PLAIN = re.compile("[!-~À-ÖØ-öø-ſ]{1,60}")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[^\\W\\d_]+|\\d|(?:[^\\w]|_)+")


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts as the ``tokenizers`` file does without special tokens added."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(tokenizer_file)
        model = json.loads(self._library.to_str())["model"]
        self._end = model["end_of_word_suffix"] or ""
        self._type = np.uint16 if self._library.get_vocab_size() <= 1 << 16 else np.uint32
        self._ids = {s: i.to_bytes(self._type().itemsize, "little") for s, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._ranks = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self._shown = _visible_bytes()
        self._parts = RememberedWords(self._merged, REMEMBERED_WORDS)
        self._words = RememberedWords(self._encode_word, REMEMBERED_WORDS)

    def _merged(self, part: str) -> bytes:
        symbols = list(map(self._shown.__getitem__, part.encode()))
        symbols[-1] += self._end
        return b"".join(map(self._ids.__getitem__, merge_word(symbols, self._ranks)))

    def _encode_word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join([self._parts[p] for p in _PARTS.findall(word.lower())])
        return np.array(self._library.encode(word, add_special_tokens=False).ids, self._type).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null text."""
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), self._type)


@kept_for_stage
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each worker."""
    return WordTokenizer(tokenizer_file)
