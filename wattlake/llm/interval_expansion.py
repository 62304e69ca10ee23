"""Equal substrings of a minimum length, from the Burrows-Wheeler transform of a block of texts.

The suffixes of the block are put in order and the transform lists the symbol before each.  With it, the
interval of suffixes that begin with a string w turns into that of any longer string cw by counting the c in
front of it (backward extension).  Breadth-first extension from the empty string meets the intervals by
length, and the end of each new one is a place where neighbouring suffixes share exactly as many symbols as the
step before had.  After `length` steps every place with a shorter common prefix is known, and what lies between
two such places begins with one and the same substring of `length` symbols.
"""

from __future__ import annotations

import numpy as np

#: Symbols compared by the first sort: seven of nine bits fit one number.
_PACKED = 7


def sorted_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Start of every suffix, ordered by at least its first `length` symbols (numbers below 512)."""
    n = len(symbols)
    padded = np.append(symbols.astype(np.uint64), np.zeros(_PACKED, np.uint64))
    key = np.zeros(n, np.uint64)
    for k in range(_PACKED):
        key = (key << np.uint64(9)) | padded[k:k + n]
    compared = _PACKED
    while True:
        order = np.argsort(key)
        if compared >= length or n < 2:
            return order
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64) + np.uint64(1)
        if int(rank[order[-1]]) == n:
            return order
        # twice as many symbols: the own rank, then that of the suffix where the own ends
        following = np.zeros(n, np.uint64)
        following[:max(0, n - compared)] = rank[compared:]
        key = (rank << np.uint64(32)) | following
        compared *= 2


def common_prefix_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, group of each): suffixes of a group share their first `length` symbols."""
    n = len(symbols)
    suffixes = sorted_suffixes(symbols, length + 1)
    before = symbols[suffixes - 1]

    # where the suffix one symbol longer stands, and the same symbol's neighbours in the transform
    by_symbol = np.argsort(before.astype(np.uint16), kind="stable")
    longer = np.empty(n, np.int64)
    longer[by_symbol] = np.arange(n)
    ordered = before[by_symbol]
    same = ordered[1:] == ordered[:-1]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]

    ends = np.zeros(n + 1, bool)
    ends[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        to = np.cumsum(sizes)
        at = np.repeat(low - (to - sizes), sizes) + np.arange(int(to[-1]) if len(to) else 0)
        # The first and the last place of a symbol in an interval begin and end the extended interval.  Extended
        # intervals do not overlap, so both lists pair up in order.
        starts = np.sort(longer[at[previous[at] < np.repeat(low, sizes)]])
        stops = np.sort(longer[at[following[at] >= np.repeat(high, sizes)]]) + 1
        new = ~ends[stops]
        ends[stops[new]] = True
        low, high = starts[new], stops[new]
        if not len(low):
            break
    return suffixes, np.cumsum(ends[:-1]) - 1
