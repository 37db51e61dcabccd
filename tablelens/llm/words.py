"""Words of Arrow string columns as 64-bit hashes, computed on whole blocks of bytes with NumPy.

A word is a maximal run of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return, after lower-casing A-Z. All functions run inside Spark tasks on one Arrow batch;
memory follows the block size (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (multiply and xor-shift, three times)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
BYTE_VALUE[WHITE] = 0


def _powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64, by doubling."""
    out = np.ones(1, np.uint64)
    while out.size < size:
        out = np.concatenate([out, out * np.uint64(pow(base, out.size, 1 << 64))])
    return out[:size]


_POWERS = {"up": _powers(_BASE, 8 * BLOCK_BYTES), "down": _powers(_INVERSE, 8 * BLOCK_BYTES)}


@dataclass
class Words:
    """The words of rows first .. first + len(offsets) - 2 of a batch; row i has offsets[i]:offsets[i+1]."""

    first: int
    offsets: np.ndarray
    hashes: np.ndarray
    endings: np.ndarray  # hashes of the last two bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of at most limit bytes, or one longer row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, min(high, rows)
        low = high


def run_starts(inside: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where runs of inside bytes start; a run never continues from one row into the next."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = rows[:-1][rows[:-1] < inside.size]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the byte values from each start to the next; values of 0 at the end don't count."""
    if not starts.size:
        return np.zeros(0, np.uint64)
    short = values.size <= _POWERS["up"].size
    up = _POWERS["up"][: values.size] if short else _powers(_BASE, values.size)
    down = _POWERS["down"] if short else _powers(_INVERSE, values.size)
    return mix(np.add.reduceat(values * up, starts) * down[starts])


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """The word hashes of each row, block by block in row order; rows without words are included."""
    data, offsets = text_bytes(texts)
    for low, high in blocks(offsets):
        part = LOWER[data[offsets[low] : offsets[high]]]
        rows = offsets[low : high + 1] - offsets[low]
        starts = run_starts(~WHITE[part], rows)
        stops = run_starts(~WHITE[part][::-1], part.size - rows[::-1])
        last = part.size - 1 - stops[::-1]
        before = np.where(last > starts, part[np.maximum(last - 1, 0)], 0).astype(np.uint64)
        endings = mix(before * np.uint64(256) + part[last])
        yield Words(low, np.searchsorted(starts, rows), hash_runs(BYTE_VALUE[part], starts), endings)


@dataclass
class Pieces:
    """Pieces of the rows in bytes begin .. end; starts and ends count from begin."""

    begin: int
    end: int
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


_SOLID = np.ones(256, bool)  # bytes that end no white space character of one byte
_SOLID[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = False
_RAW_VALUE = mix(np.arange(1000, 1256, dtype=np.uint64) * np.uint64(_BASE))


def hashed_pieces(data: np.ndarray, offsets: np.ndarray, limit: int = 8 * BLOCK_BYTES) -> Iterator[Pieces]:
    """Cut each row before white space that follows another character, and hash the pieces' bytes.

    Characters that may be white space beyond ASCII never count as that other character.
    """
    for low, high in blocks(offsets, limit):
        part = data[offsets[low] : offsets[high]]
        rows = offsets[low : high + 1] - offsets[low]
        cuts = np.zeros(part.size + 1, bool)
        if part.size:
            solid = _SOLID[part]
            wide = np.flatnonzero((part == 0xC2) | ((part >= 0xE1) & (part <= 0xE3)))
            second = part[np.minimum(wide + 1, part.size - 1)]
            two = wide[(part[wide] == 0xC2) & ((second == 0x85) | (second == 0xA0))]
            solid[two + 1] = False
            lead = part[wide]
            three = wide[((lead == 0xE1) & (second == 0x9A)) | ((lead == 0xE2) & ((second == 0x80) | (second == 0x81))) | ((lead == 0xE3) & (second == 0x80))]
            solid[np.minimum(three + 2, part.size - 1)] = False
            cuts[1:-1] = WHITE[part[1:]] & solid[:-1]
        cuts[rows] = True
        cuts[-1] = False
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], part.size)[: starts.size]
        hashes = hash_runs(_RAW_VALUE[part], starts) ^ mix((ends - starts).astype(np.uint64))
        yield Pieces(int(offsets[low]), int(offsets[high]), np.searchsorted(starts, rows), starts, ends, hashes)
