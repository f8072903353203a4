"""Helpers for merge-type (BPE) tokenizers: merging one word, and remembering words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

NEVER = float("inf")


def merge_word(parts: list[str], ranks: dict[tuple[str, str], float]) -> list[str]:
    """Join neighbours of a short word, lowest rank first, then leftmost, until none can be joined."""
    rank = ranks.get
    found = list(map(rank, zip(parts, parts[1:]), repeat(NEVER)))
    while found and (best := min(found)) < NEVER:
        i = found.index(best)
        parts[i] += parts.pop(i + 1)
        del found[i]
        if i:
            found[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
        if i < len(found):
            found[i] = rank((parts[i], parts[i + 1]), NEVER)
    return parts


class RememberedWords(dict):
    """Values of words, made when first asked for.  All are forgotten when there are ``most``."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        self[word] = made = self._make(word)
        return made
