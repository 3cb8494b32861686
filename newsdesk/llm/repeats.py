"""Maximal repeats of a block of text, from an enhanced suffix array.

Suffixes are sorted and the length of the common prefix of neighbours is noted. The common
prefix intervals form a tree: each is a string with all the places where it stands. A stack
walks the tree once. An interval whose places do not all follow the same byte can not be
extended to the left, so it is a maximal repeat.

Only suffixes that can be in a repeat of min_bytes enter the array: those whose first
min_bytes stand in the block more than once. Repeats whose places all have the same byte
before them are found again one byte earlier; the places of a whole interval like that are
left out before the walk, which leaves little for the stack to do.
"""

from __future__ import annotations

import numpy as np

from newsdesk.llm.byte_arrays import Texts


def _common(data: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, at most room."""
    length = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        open_ = open_[length[open_] < room[open_]]
        same = data[a[open_] + length[open_]] == data[b[open_] + length[open_]]
        open_ = open_[same]
        length[open_] += 1
    return length


def maximal_repeats(texts: Texts, min_bytes: int) -> list[tuple[int, np.ndarray]]:
    """(length, start positions) of each maximal repeat of at least min_bytes; matches never cross texts.

    All places of a repeat are given, overlapping ones too. A repeat that reaches the start of
    a text counts as maximal even if its other places could be extended.
    """
    bounds, data = texts.bounds, texts.data
    sizes = np.diff(bounds)
    rooms = np.maximum(sizes - min_bytes + 1, 0)
    # Every position with min_bytes left in its text.
    text = np.repeat(np.arange(len(texts)), rooms)
    at = bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(rooms) - rooms, rooms)
    head = texts.hashes(at, at + min_bytes)
    order = np.argsort(head, kind="stable")
    at, text, head = at[order], text[order], head[order]
    new = np.concatenate([[True], head[1:] != head[:-1]])[: len(head)]
    group = np.cumsum(new) - 1
    before = np.where(at > bounds[text], data[at - 1].astype(np.int64), -1) if len(at) else at
    starts = np.flatnonzero(new)
    if not len(starts):
        return []
    low, high = np.minimum.reduceat(before, starts), np.maximum.reduceat(before, starts)
    count = np.diff(np.append(starts, len(at)))
    useful = (count > 1) & ((low != high) | (low < 0))
    keep = useful[group]
    at, text, group, before = at[keep], text[keep], group[keep], before[keep]
    if not len(at):
        return []

    # Sort the suffixes of each group by what follows their common head, eight bytes at a time.
    end = bounds[text + 1]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    rank, offset = group.astype(np.int64), min_bytes
    order = np.argsort(rank, kind="stable")
    while True:
        tied = np.bincount(rank)[rank] > 1
        open_ = tied & (at + offset < end)
        if not open_.any():
            break
        word = np.zeros(len(at), np.uint64)
        for i in range(8):
            place = at + offset + i
            word = (word << np.uint64(8)) | np.where(place < end, padded[np.minimum(place, len(data))], 0).astype(np.uint64)
        order = np.lexsort((np.minimum(end - at - offset, 8), word, rank))
        left = np.minimum(end - at - offset, 8)
        differs = (rank[order[1:]] != rank[order[:-1]]) | (word[order[1:]] != word[order[:-1]]) | (left[order[1:]] != left[order[:-1]])
        fresh = np.zeros(len(at), np.int64)
        fresh[order] = np.concatenate([[0], np.cumsum(differs)])
        rank, offset = fresh, offset + 8
    order = np.argsort(rank, kind="stable")
    at, group, before, end = at[order], group[order], before[order], end[order]

    # Common prefix with the suffix before; 0 where another group begins.
    prefix = np.zeros(len(at) + 1, np.int64)
    same = np.flatnonzero(group[1:] == group[:-1]) + 1
    room = np.minimum(end[same] - at[same], end[same - 1] - at[same - 1]) - min_bytes
    prefix[same] = min_bytes + _common(data, at[same] + min_bytes, at[same - 1] + min_bytes, room)

    # changes[i]: how often the byte before the suffix differs from its neighbour's up to i.
    edge = (before[1:] != before[:-1]) | (before[1:] < 0)
    changes = np.concatenate([[0], np.cumsum(edge)])
    found: list[tuple[int, np.ndarray]] = []
    stack: list[tuple[int, int]] = []  # length of an open interval and its first row
    for row, length in enumerate(prefix.tolist()[1:], 1):
        first = row - 1
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            if changes[row - 1] > changes[first] or before[first] < 0:
                found.append((depth, at[first:row]))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found
