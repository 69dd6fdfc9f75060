"""Texts of an Arrow batch as flat byte arrays, and hashes of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; the work arrays hold about 30 bytes per byte of text.
SLICE_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: spreads every input bit over the 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    return codes


_CODES = _byte_codes()
_BASE = np.uint64(0xD1342543DE82EF95)
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash's base, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 4096), _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text each; a longer text gets a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # workers live on between jobs; freed buffers shouldn't


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column in a row, and where each text starts (one entry more than texts). Null is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and where each text's words start.

    Words are the runs of bytes other than space and 0x09 to 0x0D.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    solid = ~_WHITE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = at[:-1][at[:-1] < len(data)]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    # white bytes between a word and the next count as zero
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = np.where(solid[starts[0]:], _CODES[data[starts[0]:]], np.uint64(0))
    codes *= _powers(int(spans.max()))[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, at)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words, and where each text's set starts.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    words, at = word_hashes(*text_bytes(column))
    counts = np.diff(at)
    n = max(len(words) - width + 1, 0)
    hashed = np.full(n, width, np.uint64)
    for k in range(width):
        hashed = hashed * _BASE + words[k:k + n]
    hashed = mix(hashed)
    sets = []
    for start, count in zip(at[:-1].tolist(), counts.tolist()):
        if count >= width:
            own = np.sort(hashed[start:start + count - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif count:
            short = np.full(1, count, np.uint64)
            for k in range(count):
                short = short * _BASE + words[start + k]
            sets.append(mix(short))
        else:
            sets.append(words[:0])
    ends = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=ends[1:])
    return (np.concatenate(sets) if sets else words[:0]), ends
