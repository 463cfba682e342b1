"""Words of UTF-8 text inside Python tasks, as bytes and as 64-bit hashes.

Working on the bytes of an Arrow column keeps splitting in C: only A-Z are lower-cased
and only ASCII white space separates words, so every other character passes unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# A task forgets its cached word hashes beyond this many and starts again.
CACHED_WORDS = 100_000

# Slices of a batch that are worked on together hold about this many bytes of text.
SLICE_BYTES = 8 << 20


class WordHashes(dict):
    """word -> 64-bit hash, computed once per distinct word of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; empty if there are fewer words."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + hashes[i : i + len(out)] + np.uint64(0x9E3779B97F4A7C15))
    return out


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's values as UTF-8 bytes; null is empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, one row at least."""
    start, held = 0, 0
    for i, value in enumerate(batch.column(column)):
        size = 0 if not value.is_valid else value.as_buffer().size
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_FACTOR = 0x9E3779B97F4A7C15


_known_powers: list[np.ndarray] = []


def _powers(length: int) -> list[np.ndarray]:
    """``length`` powers or more of an odd factor and of its inverse, modulo 2**64."""
    if not _known_powers or len(_known_powers[0]) < length:
        _known_powers[:] = [np.cumprod(np.full(length, x, np.uint64)) for x in (_FACTOR, pow(_FACTOR, -1, 2**64))]
    return _known_powers


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and where each text's words begin.

    Works on the column's bytes at once: a word's hash is the sum of its bytes, each times a
    power of its place in the column, brought back to the word's start. The second array has
    one entry more than there are texts; null is empty text.
    """
    column = column.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    starts = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:]))
    up, down = _powers(1 << max(21, len(data).bit_length()))
    terms = (data + np.uint64(1)) * up[: len(data)]
    total = np.cumsum(terms)
    return mix((total[ends] - total[starts] + terms[starts]) * down[starts]), np.searchsorted(starts, offsets)
