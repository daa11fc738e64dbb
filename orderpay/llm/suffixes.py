"""Strings of a minimum length that repeat in a text, from its Burrows-Wheeler transform.

All suffixes that start with a string w form one interval of the suffix order.
Stepping back over the characters that stand before them gives the intervals of
every string cw. Breadth first, this finds the common prefix lengths of
neighbouring suffixes in increasing order (Beller, Gog, Ohlebusch and
Schnattinger, 2013). Stopping at the minimum length leaves exactly the
neighbours that share that many characters or more.
"""

from __future__ import annotations

import numpy as np


def leading_bytes(text: np.ndarray, count: int) -> np.ndarray:
    """The `count` (8 at most) bytes from each position as one number, zeros beyond the end."""
    padded = np.concatenate([text, np.zeros(count, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for k in range(count):
        key = (key << np.uint64(8)) | padded[k : k + len(text)]
    return key


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a byte text ordered by the `depth` bytes from there, or more."""
    size, key = len(text), leading_bytes(text, 8)
    order = np.argsort(key)
    key = key[order]
    fresh = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0)) + 1
    known = 8
    while known < depth:
        # Only suffixes that still tie with a neighbour are ordered further.
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(tied):
            break
        at = order[tied]
        key = (rank[at] << 32) | rank[np.minimum(at + known, size)]
        inner = np.argsort(key)
        at, key = at[inner], key[inner]
        order[tied] = at
        fresh[tied[1:]] |= key[1:] != key[:-1]
        start = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
        rank[at] = start[tied] + 1
        known *= 2
    return order


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the `length` bytes from each position also start at another one.

    The text must not hold the byte 255, which never occurs in UTF-8; it closes
    the text, so that no suffix is the beginning of another one.
    """
    text = np.append(text, np.uint8(255))
    size = len(text)
    order = suffix_order(text, length)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    # Where the suffix one character longer stands, and the character it starts with.
    longer = place[order - 1]
    longer[place[0]] = -1
    head = text[order].astype(np.int16)
    head = np.concatenate([head, [-1]])
    # The first bytes tell common prefixes that are shorter than `known`. From
    # there on, a neighbour's prefix is longer by one in each round.
    known = min(8, length)
    key = leading_bytes(text, known)[order]
    shorter = np.concatenate([[True], key[1:] != key[:-1], [True]])
    edges = np.flatnonzero(shorter)
    begin, end, numbered = edges[:-1], edges[1:], 0
    owner = np.full(size + 1, -1, np.int64)
    for _ in range(known, length):
        sizes = end - begin
        inside = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        number = np.repeat(np.arange(numbered, numbered + len(begin)), sizes)
        numbered += len(begin)
        to = longer[inside]
        if (to < 0).any():
            number, to = number[to >= 0], to[to >= 0]
        if not len(to):
            break
        owner[to] = number
        # Suffixes that stem from one interval and start alike form an interval again.
        last = np.sort(to[(owner[to + 1] != number) | (head[to + 1] != head[to])]) + 1
        first = np.sort(to[(owner[to - 1] != number) | (head[to - 1] != head[to])])
        new = ~shorter[last]
        begin, end = first[new], last[new]
        shorter[end] = True
    same = ~shorter[:size]
    repeated = np.zeros(size, bool)
    repeated[order[same]] = True
    repeated[order[np.flatnonzero(same) - 1]] = True
    return repeated[:-1]
