"""Words, hashes and shingles of Arrow text columns, computed with numpy.

A word is a run of characters other than the ASCII white space characters
(space and 0x09 to 0x0D); A to Z count as a to z.  Texts are handled as
the UTF-8 bytes of an Arrow batch, so hashing costs a few array passes per
byte and no Python string is made.  Hashes are 64 bits wide and do not
depend on the process, machine or batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21  # text handled at once; a longer document is a piece of its own
BLOCK_BYTES = 1 << 17  # text whose prefix sums are held at once

_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_SOLID = np.ones(256, dtype=bool)
_SOLID[_SPACES] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


def _byte_codes() -> np.ndarray:
    codes = constants(11, 256)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    n = len(column)
    if n == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a batch into row ranges of about ``size`` bytes of text:
    ``(first row, end row, bytes, offsets)``."""
    data, offsets = text_bytes(column)
    n, row = len(offsets) - 1, 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray = _SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's first word (one more entry than rows).

    ``solid`` tells for each byte value whether it belongs to words.
    """
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = solid[data]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = solid[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of spans one after another, A-Z in lower case, each followed by ``gap`` spaces, and their offsets."""
    size = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(size + gap, out=offsets[1:])
    if gap == 0:
        return _LOWER[data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)]], offsets
    out = np.full(offsets[-1], 0x20, np.uint8)
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(offsets[:-1], size) + step] = _LOWER[data[np.repeat(starts, size) + step]]
    return out, offsets


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending, non-overlapping byte spans, equal for spans that differ only in A-Z case.

    A span's polynomial hash is the difference of two prefix sums, brought
    to power zero by the inverse power of its start.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        first, n = starts[i], int(ends[j - 1] - starts[i])
        up, down = _powers(max(n, BLOCK_BYTES))
        sums = np.empty(n + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_CODES[data[first:first + n]] * up[:n], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each row's first word."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's ``width``-word shingles and each row's first shingle.

    A row with fewer words has one shingle, its whole sequence; a row
    without words has none.
    """
    factors = constants(23, width) | np.uint64(1)
    counts = np.diff(rows)
    if len(words) == 0:
        return np.empty(0, np.uint64), np.zeros(len(rows), np.int64)
    sums = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        sums[:len(words) - k] += words[k:] * factors[k]
    keep = np.ones(len(words), bool)
    for k in range(1, width):
        keep[rows[1:][counts >= k] - k] = False
    for k in range(1, width):
        first = rows[:-1][counts == k]
        total = np.full(len(first), k, np.uint64)
        for m in range(k):
            total += words[first + m] * factors[m]
        sums[first] = total
        keep[first] = True
    index = np.zeros(len(words) + 1, np.int64)
    np.cumsum(keep, out=index[1:])
    return mix(sums[keep]), index[rows]
