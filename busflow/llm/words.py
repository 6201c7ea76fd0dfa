"""Word hashes of whole text columns, computed with numpy over Arrow's UTF-8 buffers.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.  No byte of a
multi-byte UTF-8 character falls in that range, so bytes and characters give the
same words.  Memory follows the segment size, not the length of a text.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if lower:
        letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(1))


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _STEP), np.full(n, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and byte after the last of every word; words end where texts end."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    turns = inside[1:] != inside[:-1]
    starts = turns & inside[1:]
    ends = turns & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, A-Z as a-z if ``lower``.

    Spans ascend and don't overlap.  Each hash is a polynomial in the bytes,
    taken from running sums over one segment at a time.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
        size = int(ends[last - 1] - base)
        up, down = _powers(max(SEGMENT_BYTES, 1 << size.bit_length()) if size > SEGMENT_BYTES else SEGMENT_BYTES)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values(lower)[data[base:base + size]] * up[:size], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return out


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, offsets of each text's words in them)."""
    data, offsets = utf8(texts)
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends, lower), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all runs of ``width`` words, offsets by text).

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    n = np.diff(bounds)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(out_bounds[-1])
    room = np.concatenate([words, np.zeros(width, np.uint64)])
    total = room[first] + np.uint64(width)
    for k in range(1, width):
        total = mix(total) + room[first + k]
    for i in np.flatnonzero((n > 0) & (n < width)):
        short = n[i:i + 1].astype(np.uint64)
        for k in range(bounds[i], bounds[i + 1]):
            short = mix(short + words[k:k + 1])
        total[out_bounds[i]] = short[0]
    return mix(total), out_bounds


def by_bytes(texts: pa.Array, limit: int = 2 << 20):
    """Consecutive slices of ``texts`` of about ``limit`` bytes, or one longer text each; at least one slice."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield texts.slice(first, last - first)
        first = last
    if not len(texts):
        yield texts
