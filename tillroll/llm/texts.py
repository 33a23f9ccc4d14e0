"""Text columns as numpy arrays: byte-bounded slices, and hashes of all words at once.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashing works on the Arrow buffer of a whole
slice of texts, so there is no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. Every array made from a slice is a small multiple of this.
SLICE_BYTES = 2 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes as they count in a word: all of them, or without ASCII case and punctuation.
EXACT = np.arange(1, 257, dtype=np.uint64)
PLAIN = np.arange(1, 257, dtype=np.uint64)
PLAIN[65:91] = PLAIN[97:123]
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds one text or at most ``max_bytes`` of texts."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and each text's first position plus the end. A null is an empty text."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if cache.get("n", 0) < n:
        inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _PRIME), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
        cache["n"] = size
    return cache["up"][:n], cache["down"][:n]


def word_hashes(texts: pa.Array, values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and each text's first word plus the number of words.

    ``values`` gives each byte's number in the hash; words of which all bytes
    count 0 (punctuation under ``PLAIN``) are left out.
    """
    data, texts_at = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts_at), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts_at] = True
    starts = np.flatnonzero(inside & (np.concatenate(([True], ~inside[:-1])) | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | edge[1:])) + 1
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    if not values.all():
        real = hashes != 0
        starts, hashes = starts[real], hashes[real]
    return mix(hashes), np.searchsorted(starts, texts_at)


def windows(hashes: np.ndarray, words_at: np.ndarray, picks: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at the offsets ``picks`` from each position, and these positions.

    Only positions whose whole window lies in one text are returned.
    """
    span = picks[-1] + 1
    last = np.repeat(words_at[1:], np.diff(words_at))
    at = np.arange(len(hashes))
    at = at[at + span <= last]
    total = np.zeros(len(at), dtype=np.uint64)
    for k, pick in enumerate(picks):
        total = total * _PRIME + hashes[at + pick] + np.uint64(k + 1)
    return mix(total), at
