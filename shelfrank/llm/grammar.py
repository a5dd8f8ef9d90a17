"""Re-Pair compression of one shard of token ids, with random access."""

from dataclasses import dataclass, fields

import numpy as np

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

# A rule takes as much storage as four symbols, and each use saves one symbol.
_MIN_PAIR_COUNT = 5
_MIN_GAIN = 0.02
_COUNT_RATIO = 32
_SEEK_STEP = 256
_SLOT_BITS = 18
_SLOT_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    The first ``len(alphabet)`` symbols are terminals for the ids in ``alphabet``. The rest are
    nonterminals, each with a pair of earlier symbols in ``rules`` and its expanded length in
    ``lengths``. ``seeks`` holds the uncompressed offset of every 256th symbol in ``sequence``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    seeks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar by repeatedly replacing the most frequent pairs with new symbols.

        Each pass handles all pairs whose count is near the maximum. Where two pairs overlap, the
        more frequent one takes precedence, as it would with sequential replacement.
        """
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        dtype = _choose_symbol_dtype(len(alphabet))
        sequence = (np.cumsum(is_used) - 1).astype(dtype)[ids]
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(alphabet), np.int64)
        while len(sequence) > _MIN_PAIR_COUNT:
            prev_len = len(sequence)
            sequence, new_rules, exhausted = _replace_pairs(sequence, len(lengths))
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            if (
                len(sequence) == prev_len
                or exhausted
                and len(sequence) > prev_len * (1 - _MIN_GAIN)
            ):
                break
        seeks = lengths_to_offsets(lengths[sequence])[:-1:_SEEK_STEP]
        return cls(alphabet, rules, lengths[len(alphabet) :], sequence, seeks)

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> "Grammar":
        alphabet, lengths, seeks = (
            np.frombuffer(buffers[name], "<u4")
            for name in ("alphabet", "lengths", "seeks")
        )
        dtype = _choose_symbol_dtype(len(alphabet))
        rules, sequence = (
            np.frombuffer(buffers[name], dtype) for name in ("rules", "sequence")
        )
        return cls(alphabet, rules.reshape(-1, 2), lengths, sequence, seeks)

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize as little-endian uint32, using uint16 for symbols if the alphabet is small."""
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        return {
            name: (
                array if name in ("rules", "sequence") else array.astype("<u4")
            ).tobytes()
            for name, array in arrays.items()
        }

    def expand(self) -> np.ndarray:
        """Decompress all ids, expanding each symbol once and copying it to every occurrence."""
        lengths = self._symbol_lengths()
        offsets = lengths_to_offsets(lengths)
        expansions = self._descend(
            np.arange(len(lengths)), offsets[:-1], 0, int(offsets[-1])
        )
        symbols = self.sequence.astype(np.int64)
        return expansions[concat_ranges(offsets[symbols], lengths[symbols])]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress a range of ids within the shard, expanding only the rules that overlap it."""
        first = int(np.searchsorted(self.seeks, start, "right")) - 1
        last = int(np.searchsorted(self.seeks, stop))
        symbols = self.sequence[first * _SEEK_STEP : last * _SEEK_STEP].astype(np.int64)
        offsets = lengths_to_offsets(self._symbol_lengths()[symbols])[:-1] + int(
            self.seeks[first]
        )
        return self._descend(symbols, offsets, start, stop)

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    def _descend(
        self, symbols: np.ndarray, offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Expand the symbols that begin at ``offsets`` and return the ids in ``[start, stop)``."""
        ids = np.empty(stop - start, "<u4")
        lengths = self._symbol_lengths()
        while len(symbols):
            overlaps = (offsets < stop) & (offsets + lengths[symbols] > start)
            is_terminal = symbols < len(self.alphabet)
            to_emit = overlaps & is_terminal
            to_expand = overlaps & ~is_terminal
            ids[offsets[to_emit] - start] = self.alphabet[symbols[to_emit]]
            left, right = (
                self.rules[symbols[to_expand] - len(self.alphabet)].astype(np.int64).T
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate(
                [offsets[to_expand], offsets[to_expand] + lengths[left]]
            )
        return ids


def _choose_symbol_dtype(alphabet_size: int) -> np.dtype:
    return np.dtype("<u2" if alphabet_size <= 3 << 14 else "<u4")


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run one pass. Return the new sequence, the new rules, and whether no rarer pair qualifies."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    pairs <<= bits
    pairs |= sequence[1:]
    top_pairs, exhausted = _find_frequent_pairs(
        pairs, min((1 << bits) - n_symbols, (1 << 16) - 1)
    )
    positions, ranks = _select_non_overlapping_pairs(pairs, top_pairs)

    is_frequent = np.bincount(ranks, minlength=len(top_pairs)) >= _MIN_PAIR_COUNT
    to_replace = np.flatnonzero(is_frequent[ranks])
    positions = positions[to_replace]
    ranks = ranks[to_replace]
    sequence[positions] = (np.cumsum(is_frequent) + (n_symbols - 1)).astype(
        sequence.dtype
    )[ranks]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    top_pairs = top_pairs[is_frequent]
    rules = np.column_stack([top_pairs >> bits, top_pairs & ((1 << bits) - 1)]).astype(
        sequence.dtype
    )
    return np.compress(keep_mask, sequence), rules, exhausted


def _find_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> tuple[np.ndarray, bool]:
    """Return the pairs to replace, rarest first, and whether all candidates met the cutoff."""
    sorted_pairs = np.sort(pairs)
    repeats = np.compress(
        sorted_pairs[_MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - _MIN_PAIR_COUNT],
        sorted_pairs,
    )
    run_starts = find_run_starts(repeats)
    counts = np.diff(run_starts, append=len(repeats)) + _MIN_PAIR_COUNT - 1
    # Pairs in a repeated passage have equal counts. Breaking ties pseudorandomly lets a third of
    # them outrank both neighbours.
    order = np.argsort((mix64(run_starts) >> 40).view(np.int64) - (counts << 24))[
        :max_pairs
    ]
    meets_cutoff = counts[order] * _COUNT_RATIO >= counts.max(initial=0)
    return repeats[run_starts[order[meets_cutoff][::-1]]], bool(meets_cutoff.all())


def _select_non_overlapping_pairs(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of ``top_pairs``.

    If two pairs collide in the hash table, one is deferred to a later pass.
    """
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(
        (_SLOT_HASH_MULTIPLIER * (2 * len(pairs) + 1)) % (1 << bits)
    )
    slots = top_pairs * multiplier >> (bits - _SLOT_BITS)
    rank_in_slot = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        rank_in_slot, slots, np.arange(1, len(top_pairs) + 1, dtype=np.uint16)
    )
    pair_in_slot = np.append(pairs.dtype.type(0), top_pairs).take(rank_in_slot)
    slots = (pairs * multiplier >> (bits - _SLOT_BITS)).astype(np.int64)
    ranks = np.zeros(len(pairs) + 2, np.uint16)
    np.multiply(
        rank_in_slot.take(slots), pair_in_slot.take(slots) == pairs, out=ranks[1:-1]
    )

    pair_ranks = ranks[1:-1]
    neighbour_ranks = np.maximum(ranks[:-2], ranks[2:])
    is_selected = pair_ranks > neighbour_ranks
    # In a run of identical symbols a pair overlaps itself, so select every other position.
    is_selected[::2] |= (pair_ranks[::2] == neighbour_ranks[::2]) & (
        pair_ranks[::2] > 0
    )
    positions = np.flatnonzero(is_selected)
    return positions, pair_ranks[positions].astype(np.int64) - 1
