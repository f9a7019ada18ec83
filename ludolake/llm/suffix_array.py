"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successor, about half) are sorted by comparison.
The order of the remaining L-type suffixes is induced in one scan over the first-symbol buckets:
each sorts after its successor, and within a bucket they follow the order of their successors.
"""

from __future__ import annotations

import numpy as np

from ludolake.llm.arrays import run_start_mask, lengths_to_offsets, span_indexes


class SuffixArray:
    """A generalized suffix array over concatenated byte strings, each followed by a terminator.

    ``starts`` holds the string offsets, ``remaining`` the number of bytes from each position to
    its terminator, and ``order`` the positions sorted by suffix. A suffix ends at its terminator,
    and ties are broken by position.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        ranks = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
        self._symbols = np.insert(ranks.take(data), offsets[1:], 0)
        bounds = offsets + np.arange(len(offsets))
        self.starts = bounds[:-1]
        self.remaining = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(
            bounds[-1]
        )

        # Pack as many symbols per word as fit in a sort key alongside a group ID.
        self._bits = max(int(ranks[-1]).bit_length(), 1)
        self._per_word = min(63 - len(self._symbols).bit_length(), 52) // self._bits
        self._words = self._packed_words()

        is_s_type = self._smaller_than_successor()
        self.order = self._induce(
            is_s_type, self._sort_directly(np.flatnonzero(is_s_type))
        )

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the longest common prefix (LCP) array, capped at ``limit`` bytes.

        Each entry compares a suffix with the previous one in sorted order.
        """
        lcp = np.zeros(len(self.order), np.int64)
        indexes, a, b = np.arange(1, len(self.order)), self.order[:-1], self.order[1:]
        max_lcp = np.minimum(
            np.minimum(self.remaining.take(a), self.remaining.take(b)), limit
        )
        lcp[1:] = max_lcp
        depth, word_bits = 0, self._per_word * self._bits
        while len(indexes):
            difference = self._words[depth:].take(a) ^ self._words[depth:].take(b)
            mismatches = np.flatnonzero(difference)
            equal_bits = word_bits - np.frexp(difference.take(mismatches))[1]
            lcp[indexes.take(mismatches)] = np.minimum(
                depth + equal_bits // self._bits, limit
            )
            depth += self._per_word
            active = np.flatnonzero((difference == 0) & (max_lcp > depth))
            indexes, a, b, max_lcp = (
                values.take(active) for values in (indexes, a, b, max_lcp)
            )
        return lcp

    def _packed_words(self) -> np.ndarray:
        """Bit-pack each suffix's leading symbols into an integer, zeroed past the terminator."""
        padded = np.pad(self._symbols, (0, self._per_word)).astype(np.int64)
        words = np.zeros(len(self._symbols), np.int64)
        for step in range(self._per_word):
            words <<= self._bits
            words |= padded[step : step + len(words)]
        excess_bits = self._bits * np.maximum(self._per_word - self.remaining, 0)
        return words >> excess_bits << excess_bits

    def _smaller_than_successor(self) -> np.ndarray:
        """Return the S-type mask. A run of equal symbols is classified by the symbol after it."""
        run_starts = np.flatnonzero(run_start_mask(self._symbols))
        symbols = self._symbols.take(run_starts)
        is_s_type = (symbols < np.roll(symbols, -1)) | (symbols == 0)
        return np.repeat(is_s_type, np.diff(run_starts, append=len(self._symbols)))

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes one packed word at a time, refining only the groups that are still tied."""
        indexes = np.arange(len(suffixes))
        group_ids = 0
        depth = 0
        while len(indexes):
            positions = suffixes.take(indexes)
            keys = group_ids << self._per_word * self._bits | self._words[depth:].take(
                positions
            )
            sort_order = np.argsort(keys, kind="stable")
            suffixes[indexes], keys = positions.take(sort_order), keys.take(sort_order)
            is_run_start = run_start_mask(keys)
            is_terminated = keys & 2**self._bits - 1 == 0
            tied = np.flatnonzero(
                ~(is_run_start & np.roll(is_run_start, -1) | is_terminated)
            )
            indexes = indexes.take(tied)
            group_ids = np.cumsum(is_run_start.take(tied))
            depth += self._per_word
        return suffixes

    def _induce(self, is_s_type: np.ndarray, presorted: np.ndarray) -> np.ndarray:
        """Place sorted S-type suffixes at the bucket tails, then induce L-types from the heads."""
        buckets = lengths_to_offsets(np.bincount(self._symbols))
        heads = buckets[:-1].copy()
        tail_sizes = np.bincount(self._symbols.take(presorted), minlength=len(heads))
        order = np.empty(len(self._symbols), np.int64)
        order[span_indexes(buckets[1:] - tail_sizes, tail_sizes)] = presorted

        def place_predecessors(suffixes: np.ndarray) -> None:
            prev = suffixes - 1
            prev = prev[~is_s_type.take(prev)]
            symbols = self._symbols.take(prev)
            counts = np.bincount(symbols, minlength=len(heads))
            order[span_indexes(heads, counts)] = prev.take(
                np.argsort(symbols, kind="stable")
            )
            heads[:] += counts

        for symbol, cursor in enumerate(buckets[:-1]):
            while cursor < (head := heads[symbol]):
                place_predecessors(order[cursor:head])
                cursor = head
            place_predecessors(order[cursor : buckets[symbol + 1]])
        return order
