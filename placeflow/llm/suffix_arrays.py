"""Suffix arrays and longest previous factors (Crochemore and Ilie, 2008) for selected positions in a block of text.

Suffixes are compared up to a given depth, and at least that many bytes must follow each position.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from placeflow.llm.words import sliding_uint64_view

_ROWS_PER_COMPARISON = 2048


def suffix_order(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as indices into `starts`, and its longest common prefix (LCP) array.

    Each LCP entry is the length of the prefix that a suffix shares with the preceding one.
    """
    # Presort by the leading bytes as an integer to speed up the string sort.
    prefix_keys = sliding_uint64_view(text + bytes(8))[starts].byteswap() >> np.uint64(
        8 * max(0, 8 - depth)
    )
    coarse_order = np.argsort(prefix_keys)
    prefixes = sliding_window_view(np.frombuffer(text, np.uint8), depth)[
        starts[coarse_order]
    ]
    refined_order = np.argsort(prefixes.view(f"S{depth}")[:, 0], kind="stable")
    lcp = np.zeros(len(starts), np.int32)
    for offset in range(1, len(starts), _ROWS_PER_COMPARISON):
        rows = prefixes[refined_order[offset - 1 : offset + _ROWS_PER_COMPARISON]]
        diffs = rows[1:] != rows[:-1]
        first_diff = diffs.argmax(axis=1)
        lcp[offset : offset + len(first_diff)] = np.where(
            diffs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return coarse_order[refined_order], lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's longest match length at an earlier position, in suffix order, or 0 if below `min_length`.

    The longest match is with the nearest preceding or following suffix array entry that has a smaller position.
    """
    next_smaller_lcp = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    return np.maximum(
        _match_with_previous_smaller(positions, lcp, min_length), next_smaller_lcp
    )


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position, or 0 below `min_length`.

    Uses vectorized pointer jumping, tracking the minimum LCP over the skipped entries.
    """
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
