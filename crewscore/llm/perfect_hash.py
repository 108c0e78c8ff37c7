"""A minimal perfect hash over 128-bit keys, with arrays of values behind it.

Every key gets its own number below the key count without the keys being stored: level after
level, keys that fall alone into a slot of a bit array are placed, and the rest try the next
level.  A key's number is the rank of its bit.  Strangers may be given a number too, so each
number also keeps a 64-bit fingerprint of its key.
"""

from __future__ import annotations

import numpy as np

from crewscore.llm.textbytes import mix

#: Slots for each key left at a level: about two of three keys are placed at once.
SLOTS_PER_KEY = 2


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(high + low * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)


def build(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and packed bits for distinct keys (high, low)."""
    sizes, bits, level = [], [], 0
    while len(high):
        size = 8 * (len(high) * SLOTS_PER_KEY // 8 + 1)
        slots = _slots(high, low, level, size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        bits.append(np.packbits(alone))
        high, low, level = high[~alone[slots]], low[~alone[slots]], level + 1
    return np.array(sizes, np.int64), np.concatenate(bits or [np.zeros(0, np.uint8)])


class PerfectHash:
    """Looks keys up in what ``build`` returned."""

    def __init__(self, sizes: np.ndarray, packed: np.ndarray) -> None:
        self.sizes = sizes
        self.bits = np.unpackbits(packed).astype(bool)
        self.ranks = np.cumsum(self.bits, dtype=np.int32) - 1

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that certainly were not indexed."""
        found = np.full(len(high), -1, np.int64)
        left, base = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            slots = base + _slots(high[left], low[left], level, int(size))
            hit = self.bits[slots]
            found[left[hit]] = self.ranks[slots[hit]]
            left, base = left[~hit], base + int(size)
        return found
