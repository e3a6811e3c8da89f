"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with batched pattern search."""

from __future__ import annotations

import numpy as np

from fundtrail.llm.batches import lengths_to_bounds, expand_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. `symbols` must end with a unique 0 sentinel.

    Suffixes are first sorted by as many symbols as fit in one integer. Remaining ties are resolved by
    prefix doubling.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    unresolved = np.arange(size)
    ranks = np.empty(size, np.int64)
    while True:
        is_run_start = np.insert(keys[1:] != keys[:-1], 0, True)
        ranks[suffixes[unresolved]] = np.maximum.accumulate(unresolved * is_run_start)
        unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(unresolved):
            return suffixes
        tied = suffixes[unresolved]
        keys = ranks[tied] * size + ranks[tied + prefix_len]
        order = np.argsort(keys)
        suffixes[unresolved], keys, prefix_len = (
            tied[order],
            keys[order],
            2 * prefix_len,
        )


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words.view("<i8")[positions >> 6] >> (positions & 63) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & lower_bits
        )


class WaveletTree:
    """A balanced wavelet tree with the nodes of each level concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray):
        height = max(1, int(symbols.max()).bit_length())
        symbols = symbols.astype(np.min_scalar_type(2**height))
        self._smaller = lengths_to_bounds(np.bincount(symbols, minlength=2**height))
        self._levels = []
        for shift in reversed(range(height)):
            self._levels.append((shift, BitVector(symbols & (1 << shift) != 0)))
            symbols = symbols[np.argsort(symbols >> shift, kind="stable")]

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, return the total count of smaller symbols plus its occurrences before its position.

        If `symbols` is omitted, the symbols stored at `positions` are read while descending the tree.
        """
        prefixes = np.zeros_like(positions)
        for shift, bits in self._levels:
            branch_bits = (
                bits.get(positions) if symbols is None else symbols >> shift & 1
            )
            ones = bits.rank(positions) - bits.rank(self._smaller[prefixes])
            prefixes = prefixes | branch_bits << shift
            positions = np.where(
                branch_bits, self._smaller[prefixes] + ones, positions - ones
            )
        return positions


class FmIndex:
    """Stores the Burrows-Wheeler transform of positive `symbols` in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        symbols = np.append(symbols, 0)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_step == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start of every match. Pattern i is ``symbols[bounds[i]:bounds[i + 1]]``."""
        pattern_indices, rows = expand_ranges(*self._backward_search(symbols, bounds))
        return pattern_indices, self._locate(rows)

    def _backward_search(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern, return the suffix array range of the suffixes that start with it."""
        cursors = bounds[1:].copy()
        low = np.zeros(len(cursors), np.int64)
        high = np.full(len(cursors), self._size)
        active = np.arange(len(cursors))
        while len(
            active := active[
                (cursors[active] > bounds[active]) & (low[active] < high[active])
            ]
        ):
            cursors[active] -= 1
            query_symbols = symbols[cursors[active]]
            low[active] = self._preceding.sorted_rank(low[active], query_symbols)
            high[active] = np.where(
                query_symbols > self._largest,
                low[active],
                self._preceding.sorted_rank(high[active], query_symbols),
            )
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array `rows` to text positions by following the LF mapping until a sampled row is reached."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows) == 1
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return starts
