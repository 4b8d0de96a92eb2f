"""Vectorised work on the texts of an Arrow batch, held as one byte array with row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are hashed in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(0, 1 << 64, 256, dtype=np.uint64)[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next slice."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = _powers[int(base)] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the n + 1 row offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes each; a longer text gets a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def word_spans(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, ...]:
    """For every word a 64-bit hash, A-Z lower-cased, its first and end byte; and the n + 1 offsets of each row's words.

    ``between`` marks the bytes that separate words.
    """
    size = len(raw)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~between[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power(_BASE, size), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power(_INVERSE, size)[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words gives one hash of its whole word sequence; one without words none.
    """
    raw, offsets = text_bytes(column)
    for start, stop in row_slices(offsets):
        part = offsets[start : stop + 1]
        words, _, _, at = word_spans(raw[part[0] : part[-1]], part - part[0])
        count = max(len(words) - width + 1, 0)
        joined = np.zeros(count, np.uint64)
        for k in range(width):
            joined += words[k : k + count] * PLACES[k]
        joined = mix(joined)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                found = np.sort(joined[a : b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                yield mix((words[a:b] * PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def byte_ngrams(raw: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Hash, of ``bits`` bits, of the ``width`` (up to 8) bytes from each position that has as many after it."""
    count = max(len(raw) - width + 1, 0)
    packed = np.zeros(count, np.uint64)
    for k in range(width):
        packed |= raw[k : k + count].astype(np.uint64) << np.uint64(8 * k)
    return (mix(packed) >> np.uint64(64 - bits)).astype(np.int64)


def text_ngrams(column: pa.Array, width: int, bits: int, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Byte n-grams of texts between two spaces, A-Z lower-cased and white space read as spaces.

    Yields for each slice of rows its range, the n-gram hashes, and for each the row that holds it.
    """
    raw, offsets = text_bytes(column)
    for start, stop in row_slices(offsets, limit):
        sizes = np.diff(offsets[start : stop + 1])
        at = np.cumsum(sizes + 2) - sizes - 2
        row = np.repeat(np.arange(stop - start), sizes)
        spaced = np.full(int(sizes.sum()) + 2 * len(sizes), ord(" "), np.uint8)
        part = raw[offsets[start] : offsets[stop]]
        spaced[np.arange(len(part)) + 2 * row + 1] = np.where(WHITE[part], np.uint8(ord(" ")), LOWER[part])
        grams = byte_ngrams(spaced, width, bits)
        owner = np.repeat(np.arange(stop - start), sizes + 2)
        inside = owner[: len(grams)] == owner[width - 1 : width - 1 + len(grams)]
        yield start, stop, grams[inside], owner[: len(grams)][inside]
