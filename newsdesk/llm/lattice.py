"""Probabilities of words as sums over all their segmentations into pieces of a vocabulary.

A word is a lattice: its places are the bytes' borders, its arcs the pieces that stand
there. Pieces have log-probabilities of their own, whatever stands beside them. The forward
recursion adds up all ways to a place from the ways to the places before it, in logarithms,
so long words don't vanish. Many words go through it side by side as numpy arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from newsdesk.llm.byte_arrays import Texts


def _log_sums(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups of sorted group numbers, and the log of each one's summed exponentials."""
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    most = np.maximum.reduceat(values, first)
    sizes = np.diff(np.append(first, len(groups)))
    return groups[first], most + np.log(np.add.reduceat(np.exp(values - np.repeat(most, sizes)), first))


class Pieces:
    """A vocabulary of distinct, non-empty byte strings that can be found inside words."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        number = {p: i for i, p in enumerate(pieces)}
        prefixes = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)})
        texts = Texts(pa.array(prefixes, pa.binary()))
        hashes = texts.hashes(texts.bounds[:-1], texts.bounds[1:])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.number = np.array([number.get(p, -1) for p in prefixes])[order]

    def arcs(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece that stands in a word, in no order."""
        alive = np.arange(len(words.data))
        stop = np.repeat(words.bounds[1:], np.diff(words.bounds))
        found, length = [], 0
        while len(alive):
            length += 1
            alive = alive[alive + length <= stop[alive]]
            hashes = words.hashes(alive, alive + length)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            alive, number = alive[known], self.number[at[known]]
            whole = number >= 0
            found.append((alive[whole], alive[whole] + length, number[whole]))
        starts, ends, numbers = zip(*found) if found else ([np.zeros(0, np.int64)],) * 3
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(numbers)


class Lattices:
    """The lattices of non-empty words; logs: the log-probability of each piece."""

    def __init__(self, pieces: Pieces, words: Texts, logs: np.ndarray):
        self.bounds, self.n_pieces = words.bounds, len(pieces.pieces)
        self.starts, self.ends, self.number = pieces.arcs(words)
        self.logs = logs[self.number]
        # Every word has its own places: one more than bytes.
        self.word_start = words.bounds[:-1] + np.arange(len(words))
        word = words.text_of(self.starts)
        self.origin = words.bounds[word]
        self.shift = word

    def _swept(self, backward: bool) -> np.ndarray:
        """Log of the summed ways from each word's first place, or to its last, for every place."""
        ways = np.full(self.bounds[-1] + len(self.bounds) - 1, -np.inf)
        ways[self.word_start + np.diff(self.bounds) if backward else self.word_start] = 0.0
        source, target = (self.ends, self.starts) if backward else (self.starts, self.ends)
        step = target - self.origin  # places of equal distance from their words' starts are settled together
        source, target = source + self.shift, target + self.shift
        order = np.lexsort((target, -step if backward else step))
        source, target, logs, step = source[order], target[order], self.logs[order], step[order]
        cuts = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1], [True]])) if len(step) else []
        for a, b in zip(cuts, cuts[1:]):
            places, sums = _log_sums(ways[source[a:b]] + logs[a:b], target[a:b])
            ways[places] = sums
        return ways

    def log_probabilities(self) -> np.ndarray:
        """Each word's log-probability, summed over all segmentations."""
        return self._swept(backward=False)[self.word_start + np.diff(self.bounds)]

    def expected_counts(self) -> np.ndarray:
        """How often each piece occurs in the words, every segmentation counting by its share of a word's probability."""
        before, after = self._swept(backward=False), self._swept(backward=True)
        total = np.repeat(before[self.word_start + np.diff(self.bounds)], np.diff(self.bounds))
        share = np.exp(before[self.starts + self.shift] + self.logs + after[self.ends + self.shift] - total[self.starts])
        return np.bincount(self.number, share, self.n_pieces)
