"""An FM-index over one shard of word codes, with batched phrase search."""

import numpy as np

from shelfrank.llm.arrays import lengths_to_offsets, concat_ranges
from shelfrank.llm.suffixes import build_suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position and the bit at that position."""
        word_idx = positions >> 6
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        words = self._words[word_idx]
        return (
            self._ones_before[word_idx] + np.bitwise_count(words & (mask - 1)),
            words & mask != 0,
        )


class WaveletTree:
    """A wavelet tree stored as a wavelet matrix, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(1, (alphabet_size - 1).bit_length())):
            is_set = symbols & (1 << level) != 0
            zero_symbols = np.compress(~is_set, symbols)
            self._levels.append((BitVector(is_set), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, np.compress(is_set, symbols)])
        self._leaf_starts = np.full(alphabet_size, len(symbols))
        np.minimum.at(self._leaf_starts, symbols, np.arange(len(symbols)))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones, _ = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones, is_set = bits.rank(positions)
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
            symbols |= is_set.astype(np.int64) << level
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    Every ``step``-th text position is sampled. The text must end with a unique 0 sentinel.
    """

    def __init__(self, text: np.ndarray, step: int = 8):
        suffix_array = build_suffix_array(text)
        counts = np.bincount(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(counts)
        self._transform = WaveletTree(
            text.astype(np.int32)[suffix_array - 1], len(counts)
        )
        is_sampled = suffix_array % step == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match, using backward search.

        Phrase i is ``phrases[i, :lengths[i]]`` and may only contain symbols that occur in the text.
        """
        bounds = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((column < lengths) & (bounds[0] < bounds[1]))
            symbols = phrases[active, column]
            ranks = self._transform.rank(symbols, bounds[:, active])
            bounds[:, active] = self._smaller[symbols] + ranks
        counts = bounds[1] - bounds[0]
        return np.repeat(np.arange(len(phrases)), counts), self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying LF-mapping until each reaches a sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sample_idx, is_sampled = self._sampled.rank(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
