"""Words, lines and byte windows of whole Arrow text columns as numpy arrays.

Operators that look at every word or byte of a text work on these arrays inside Arrow
batches: no Python object is made per word, and memory stays a small multiple of
BATCH_BYTES (or of one text, when that is longer), however many rows a batch has.

Strings are compared by 64-bit hashes: a polynomial over random values per byte, computed
from prefix sums and mixed at the end. Equal strings have equal hashes wherever they stand;
among n different strings a false match is expected n * n / 2**64 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; each seed gives another hash function."""
    x = x ^ np.uint64(seed * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _grow_powers(n: int) -> None:
    """Powers of the hash base and their inverses modulo 2**64, up to exponent n."""
    global _powers, _inverses
    if len(_powers) <= n:
        factors = np.full((2, n + 1), 1, np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers, _inverses = np.cumprod(factors, axis=1, dtype=np.uint64)


class Texts:
    """The UTF-8 bytes of a column of texts, one after the other; null counts as empty.

    data: all bytes; bounds: where each text starts, plus the end of the last.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if len(column) else np.zeros(1, np.int32)
        self.bounds = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
        first, last = self.bounds[0], self.bounds[-1]
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.bounds -= first
        self._prefix: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within a text: their starts, ends and text numbers."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        return starts, ends, self.text_of(starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes other than space and the controls 9 to 13: starts, ends, text numbers."""
        return self.runs(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-empty lines, split at line feeds: starts, ends, text numbers."""
        return self.runs(self.data != 10)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of each byte range; fold_case treats A-Z as a-z."""
        if fold_case not in self._prefix:
            _grow_powers(len(self.data))
            with np.errstate(over="ignore"):
                terms = (_FOLDED if fold_case else _EXACT)[self.data] * _powers[: len(self.data)]
                self._prefix[fold_case] = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        prefix = self._prefix[fold_case]
        with np.errstate(over="ignore"):
            return mix((prefix[ends] - prefix[starts]) * _inverses[starts])


def windows(values: np.ndarray, groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every `size` neighbouring values of one group, and the index of the first of them."""
    n = max(0, len(values) - size + 1)
    first = np.flatnonzero(groups[:n] == groups[size - 1 :]) if n else np.zeros(0, np.int64)
    out = np.zeros(len(first), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = mix(out * np.uint64(3) + values[first + i])
    return out, first


def small_batches(
    batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most max_bytes of text, or a single row.

    Memory of a batch that is done with goes back to the system: Python workers outlive their
    tasks, and what Arrow keeps for later would add up beside the next operator's.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()


def small_arrays(column: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Cut a text column so that each part holds at most max_bytes of text, or a single row."""
    for part in small_batches(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", max_bytes):
        yield part.column(0)
