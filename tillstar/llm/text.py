"""Vectorised reading of text inside Arrow batches: words, their hashes and shingles.

Words are runs of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
All work is on UTF-8 bytes, where these separators never occur inside another
character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
LOWER = bytes(range(256)).lower()
SHINGLE = 5

# Bytes of text handled at once; working arrays take about 30 times as much.
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(7)
_BYTE_VALUE = _random.integers(0, 1 << 64, 256, np.uint64)
_STEPS = _random.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_spans(data)
    powers, inverse = _POWERS, _INVERSE
    if len(data) >= len(powers):
        powers, inverse = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=total[1:])
    return starts, mixed((total[ends] - total[starts]) * inverse[starts])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word, in blocks that end between words."""
    array = np.frombuffer(data, np.uint8)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(array):
        end = at + SLICE_BYTES
        if end < len(array):
            spaces = np.flatnonzero(_IS_SPACE[array[at:end]])
            while not len(spaces) and end < len(array):  # a word longer than a block
                spaces = np.flatnonzero(_IS_SPACE[array[end : end + SLICE_BYTES]]) + (end - at)
                end += SLICE_BYTES
            end = at + int(spaces[-1]) + 1 if len(spaces) else len(array)
        s, h = _hash_block(array[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes, ascending, of the runs of five words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        total += words[i : i + n] * _STEPS[i]
    return np.unique(mixed(total))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of every text, with A-Z in lower case."""
    texts = as_bytes(column)
    starts, hashes = word_hashes(b"\n".join(texts).translate(LOWER))
    edges = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in texts)]))
    for a, b in zip(edges, edges[1:]):
        yield shingles(hashes[a:b])
