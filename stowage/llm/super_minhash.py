"""SuperMinHash signatures of many sets at once.

Every element walks through the signature's slots in a random order of its own.  At step
``j`` it offers its slot the value ``j`` plus a random fraction, and each slot keeps the
least offer.  Since an element never meets a slot twice, slots are correlated in a way
that makes estimates vary less than independent hashes do.  A set is done as soon as all
its slots hold less than the next step could offer, so a large set needs one or two steps.
"""

from __future__ import annotations

import numpy as np

from stowage.llm.words import mix

_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def signatures(elements: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; ``elements`` holds the sets' 64-bit hashes one after another.

    Sets may not be empty, and ``slots`` is at most 256.
    """
    kept = np.full(len(sizes) * slots, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = None
    for j in range(slots):
        drawn = mix(elements + np.uint64((j + 1) * _STEP % (1 << 64)))
        pick = (j + ((drawn & _LOW) * np.uint64(slots - j) >> _HALF)).astype(np.int64)
        if order is None:  # all orders still begin as 0, 1, 2, ...
            slot = pick
        else:
            rows = np.arange(len(order))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
        np.minimum.at(kept, owner * slots + slot, np.uint64(j) << _HALF | drawn >> _HALF)
        going = (kept.reshape(-1, slots).max(1) >= np.uint64(j + 1) << _HALF)[owner]
        if order is None or 2 * np.count_nonzero(going) < len(owner):  # further steps of finished sets change nothing
            elements, owner = elements[going], owner[going]
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(owner), 1))
                order[np.arange(len(owner)), pick[going]] = 0
            else:
                order = order[going]
        if not len(owner):
            break
    return kept.reshape(-1, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring slots; bands of different places have different keys."""
    parts = signature.reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(_STEP) + parts[:, :, k])
    return keys
