"""Signatures under which any two similar sets meet, for an exact set-similarity join.

The universe of set elements is hashed into segments.  Two sets of Jaccard similarity t or more, the
smaller of n elements, differ in at most n (1 - t) / t elements.  A difference lies in one segment, so if
more segments are compared than there can be differences, one is equal in both sets (pigeonhole).  A
segment compared together with its one-deletion neighbourhood also survives a single difference and counts
as two.  An empty segment says nothing and counts as none; sets left short by empty segments are dealt out
anew with the next seed.

Sizes are cut into bands, each with its own number of segments.  A set is signed in its own band and, if a
larger partner may lie there, in the next.  `plan_bands` allocates plain segments and neighbourhoods to the
bands by their expected cost.
"""

from __future__ import annotations

import math

import numpy as np

from wattlake.llm.arrays import mix

#: Ratio of a band's upper to its lower size.
BAND_RATIO = 2.0


def band_of(sizes: np.ndarray) -> np.ndarray:
    """Size band of each set; an empty set has band 0."""
    return np.floor(np.log(np.maximum(sizes, 1)) / math.log(BAND_RATIO) + 1e-9).astype(np.int64)


def most_differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Largest symmetric difference between a set of each size and a similar set that is no smaller."""
    return sizes * (100 - percent) // percent


def plan_band(band: int, percent: int) -> tuple[int, int]:
    """(segments, how many of them with one-deletion neighbourhoods) for the sets signed in a band.

    Each choice that is expected to leave enough comparisons is priced by the signatures it makes; a
    signature of a single element costs more, as unrelated sets often share one.
    """
    low = max(1, math.floor(BAND_RATIO ** band * percent / 100))
    high = math.ceil(BAND_RATIO ** (band + 1))
    need = int(most_differences(np.array([high]), percent)[0]) + 1
    best = (math.inf, 1, 1)
    for segments in range(max(1, need // 2), need + need // 3 + 2):
        each = (low + high) / 2 / segments
        empty, single = math.exp(-each), each * math.exp(-each)
        if segments == 1:
            empty, single = 0.0, float(high == 1)
        spread = 1.5 * math.sqrt(segments * empty * (1 - empty))
        missing = need - (segments * (1 - empty) - spread)
        widened = min(segments, max(0, math.ceil(missing / max(1e-9, 1 - empty - single))))
        if missing > widened * (1 - empty - single) + 1e-9:
            continue
        cost = segments * (1 - empty) + widened * each + 3 * segments * single
        best = min(best, (cost, segments, widened))
    return best[1], best[2]


def signatures(owner: np.ndarray, element: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set index, signature) pairs for the sets of a block.

    `owner` and `element` list the distinct elements (64-bit hashes) ordered by set, then element;
    `sizes` has each set's number of elements.
    """
    band = band_of(sizes)
    first = np.concatenate([[0], np.cumsum(sizes)])
    sets = np.flatnonzero(sizes > 0)
    # the largest possible partner lies in the next band
    upward = sets[band_of(sizes[sets] * 100 // percent) > band[sets]]
    found = [_signed(np.concatenate([sets, upward]), np.concatenate([band[sets], band[upward] + 1]),
                     first, element, sizes, percent)]
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _signed(sets, band, first, element, sizes, percent, seed: int = 0):
    owners, signs = [], []
    while len(sets):
        enough, o, s = _one_seed(sets, band, first, element, sizes, percent, seed)
        owners.append(o)
        signs.append(s)
        sets, band, seed = sets[~enough], band[~enough], seed + 1
    return (np.concatenate(owners), np.concatenate(signs)) if owners else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _one_seed(sets, band, first, element, sizes, percent, seed):
    plans = {b: plan_band(int(b), percent) for b in np.unique(band)}
    segments = np.array([plans[b][0] for b in band], np.uint64)
    widened = np.array([plans[b][1] for b in band])
    need = most_differences(sizes[sets], percent) + 1

    # elements of every (set, band), its segment and a hash that adds up to the segment's content
    n = sizes[sets]
    row = np.repeat(np.arange(len(sets)), n)
    start = np.cumsum(n) - n
    value = element[np.arange(len(row)) - start[row] + first[sets][row]]
    if seed:
        value = mix(value + np.uint64(seed))
        order = np.lexsort((value, row))
        value = value[order]
    part = ((value >> np.uint64(32)) * segments[row] >> np.uint64(32)).astype(np.int64)
    content = mix(value + np.uint64(0x51ED270B))

    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (part[1:] != part[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(row)))
    total = np.add.reduceat(content, at)
    seg_row, seg_part = row[at], part[at]
    wide = (seg_part < widened[seg_row]) & (count > 1)

    # segments are compared in order until there are more comparisons than possible differences
    worth = 1 + wide
    running = np.cumsum(worth)
    row_first = np.searchsorted(seg_row, np.arange(len(sets)))
    before = running - worth - (running - worth)[row_first][seg_row]
    used = before < need[seg_row]
    enough = np.bincount(seg_row, worth, len(sets)) >= need

    place = mix((band[seg_row].astype(np.uint64) << np.uint64(40)) + (seg_part.astype(np.uint64) << np.uint64(8)) + np.uint64(seed))
    plain = mix(total ^ place)[used]
    segment = np.repeat(np.arange(len(at)), count)
    deleted = (wide & used)[segment]
    segment = segment[deleted]
    near = mix((total[segment] - content[deleted]) ^ place[segment])
    return enough, sets[np.concatenate([seg_row[used], seg_row[segment]])], np.concatenate([plain, near])
