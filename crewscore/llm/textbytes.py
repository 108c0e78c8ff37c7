"""Vectorised reading of text columns as UTF-8 bytes: slices, words and their hashes.

Arrow already holds a text column as one byte buffer with offsets, so whole batches are
split into words and hashed with a few array operations instead of a loop per word.  White
space is the six ASCII characters space, \\t, \\n, \\v, \\f and \\r; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes handled at once; one longer document makes a longer slice.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
LOWER_TABLE = LOWER.tobytes()

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: np.uint64, length: int) -> np.ndarray:
    if len(_powers[kind]) < length:
        steps = np.full(max(length, SLICE_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets from 0) over a text column; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, one longer than ``data``; ``span_hash`` reads spans off it."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each document's first word number (one more entry)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & (opens[1:] | ~inside[1:])
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and each document's first word number."""
    starts, ends, first = words(data, offsets)
    return span_hash(prefix_hash(LOWER[data]), starts, ends), first


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a document, and their documents' numbers.

    A document of fewer words gives its whole sequence as one shingle, an empty one nothing.
    """
    lengths = np.diff(first)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    runs = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for step in range(size):
        runs = runs * _WORD_STEP + hashes[step:step + len(runs)]
    whole = rows[:len(runs)] == rows[size - 1:] if len(runs) else np.zeros(0, bool)
    out, owner = mix(runs[whole]), rows[:len(runs)][whole]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for step in range(size - 1):
            live = lengths[short] > step
            extra[live] = extra[live] * _WORD_STEP + hashes[first[short[live]] + step]
        out = np.concatenate([out, mix(extra + lengths[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    return out, owner


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their documents' numbers, by document and then by hash."""
    shingles, owner = shingle_hashes(*word_hashes(data, offsets), size)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], owner[new]


def as_binary(parts: list[np.ndarray]) -> pa.Array:
    """Arrays as one Arrow column of binary values."""
    return pa.array([np.ascontiguousarray(part).tobytes() for part in parts], pa.binary())
