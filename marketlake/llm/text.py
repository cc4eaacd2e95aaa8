"""Vectorised hashing of words and characters over Arrow text columns.

Functions here work on the UTF-8 bytes of whole Arrow batches, so no Python
string is made per word.  Hashes are 64-bit polynomial fingerprints read off
prefix sums: ``hash(i, j)`` of any byte range costs one subtraction and one
multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is taken whole.
CHUNK_BYTES = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

#: Every byte, with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class RangeHash:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers_up_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of a text column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of ``inside`` that stay in one row, and their number per row."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words (A-Z lower-cased), and their number per row."""
    starts, ends, counts = runs(~WHITE_SPACE[data], offsets)
    return RangeHash(LOWER[data])(starts, ends), counts


def word_shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and their number per row.

    A row with fewer words, but not none, has its whole sequence as one shingle.
    """
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(len(hashes), np.uint64)
    full = max(0, len(hashes) - width + 1)
    for k in range(width):
        rolled[:full] += hashes[k:k + full] * weights[k]
    keep = np.ones(len(hashes), bool)
    for k in range(1, width):
        keep[(ends - k)[counts >= k]] = False
    for row in short:
        first = ends[row] - counts[row]
        rolled[first] = (hashes[first:ends[row]] * weights[:counts[row]]).sum(dtype=np.uint64) + np.uint64(counts[row])
        keep[first] = True
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    return mix(rolled[keep]), sizes


def character_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int,
                       hashed: RangeHash | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive characters inside byte ranges, and their number per range.

    A range with fewer characters is one shingle.  A-Z are lower-cased; ``hashed``
    has the hashes of such ``data`` if they are there already.
    """
    hashed = hashed or RangeHash(LOWER[data])
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(places, starts), np.searchsorted(places, ends)
    sizes = np.maximum(1, last - first - width + 1)
    opens = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(first - opens, sizes)
    short = last - first < width
    at[opens[short]] = 0
    found = hashed(places[:-width], places[width:])[at] if not short.all() else np.empty(len(at), np.uint64)
    found[opens[short]] = hashed(starts[short], ends[short])
    return found, sizes


def min_hashes(values: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """``count`` min-hashes of each set; ``values`` holds the sets one after another, none of them empty."""
    starts = np.cumsum(sizes) - sizes
    values = (values >> np.uint64(32)).astype(np.uint32)  # processors multiply many of these at once
    factors = (mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    found = np.empty((len(sizes), count), np.uint32)
    row, product = 0, np.empty(0, np.uint32)
    while row < len(sizes):  # as many sets at a time as the processor's cache holds
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + 30_000)))
        part, at = values[starts[row]:starts[end - 1] + sizes[end - 1]], starts[row:end] - starts[row]
        if len(product) < len(part):
            product = np.empty(len(part), np.uint32)
        for k, factor in enumerate(factors):
            found[row:end, k] = np.minimum.reduceat(np.multiply(part, factor, out=product[:len(part)]), at)
        row = end
    return mix(found.astype(np.uint64))


def bands(hashes: np.ndarray, rows: int) -> np.ndarray:
    """A 32-bit hash for every ``rows`` neighbouring min-hashes."""
    n, count = hashes.shape[0], hashes.shape[1] // rows
    weights = mix(np.arange(100, 100 + count * rows, dtype=np.uint64)) | np.uint64(1)
    sums = (hashes[:, :count * rows] * weights).reshape(n, count, rows).sum(axis=2, dtype=np.uint64)
    return (mix(sums) >> np.uint64(32)).astype(np.uint32).view(np.int32)
