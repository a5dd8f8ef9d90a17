"""Enhanced suffix array of a shard: suffix array, longest common prefixes (LCP), LCP intervals."""

from collections.abc import Iterator

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative symbols by prefix doubling.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, size.bit_length())
        suffix_array[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] * (size + 1) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sorted order.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of
    the suffixes starting one position earlier, so only the remaining pairs are compared directly.
    """
    size = len(symbols)
    padded = np.append(symbols.astype(np.int32), np.int32(-1))
    preceding = padded[suffix_array - 1]
    ranks = np.flatnonzero(preceding[1:] != preceding[:-1]) + 1
    starts = suffix_array[ranks]
    distance = suffix_array[ranks - 1] - suffix_array[ranks]
    match_end = np.arange(size)
    while len(starts):
        width = max(1, min(_COMPARISON_BATCH_SIZE // len(starts), size))
        indices = match_end[starts] + np.arange(width)[:, None]
        equal = padded.take(indices, mode="clip") == padded.take(
            indices + distance, mode="clip"
        )
        n_matched = (
            np.logical_and.accumulate(equal).sum(axis=0) if width > 1 else equal[0]
        )
        match_end[starts] += n_matched
        still_matching = np.flatnonzero(n_matched == width)
        starts = starts[still_matching]
        distance = distance[still_matching]
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


def find_maximal_repeats(
    lcp: np.ndarray, preceding: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal repeats from a stack-based, bottom-up traversal of the LCP interval tree.

    ``lcp`` is the LCP array and ``preceding`` holds the symbol before each sorted suffix. Every
    interval is right-maximal; it is a maximal repeat if its suffixes also differ in their preceding
    symbol. Each repeat is yielded as (length, start rank, stop rank), and the suffixes in that
    half-open range of ranks are its occurrences.
    """
    lcp = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    left_differs = np.concatenate(
        [[False], preceding[1:] != preceding[:-1], [False]]
    ) & (lcp > 0)
    # Prune subtrees whose suffixes all have the same preceding symbol: they have no maximal repeat.
    subtree_ids = np.cumsum(lcp == 0)
    lcp[np.bincount(subtree_ids, left_differs)[subtree_ids] == 0] = 0
    boundaries = np.flatnonzero(lcp[1:] != lcp[:-1]) + 1
    last_difference = np.maximum.accumulate(np.arange(len(left_differs)) * left_differs)

    stack = [(0, 0)]
    for stop, depth, differs_at in zip(
        boundaries.tolist(),
        lcp[boundaries].tolist(),
        last_difference[boundaries - 1].tolist(),
    ):
        start = stop - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if differs_at > start:
                yield length, start, stop
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _sort_by_key(keys: np.ndarray, values: np.ndarray, value_bits: int):
    """Sort keys and values by key.

    Bit-packs both into one array when they fit, which sorts several times faster than argsort.
    """
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
