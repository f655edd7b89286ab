"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

Running time and plan size depend only on the capacity: each pattern is applied in bulk, as often as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each containing ``pieces[length]`` pieces of each length."""

    pieces: Counter
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits first, then best-fit decreasing for the rest.

    For each piece, longest first, the remaining capacity is looked up in the subset sums of the available pieces.
    Single-piece complements are tried first, since they never increase the sequence count, then pairs, then triples.
    """
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    for max_pieces in range(1, MAX_COMPLEMENT + 1):
        for length in sorted(histogram, reverse=True):
            while inventory.counts[length] and (
                pieces := inventory.completed(
                    length, max_pieces, may_narrow=max_pieces > 1
                )
            ):
                repeats = int(
                    min(
                        inventory.counts[piece_length] // count
                        for piece_length, count in pieces.items()
                    )
                )
                for piece_length, count in pieces.items():
                    inventory.add(piece_length, -count * repeats)
                patterns.append(PackingPattern(pieces, repeats))
    return patterns + best_fit(
        {length: int(inventory.counts[length]) for length in histogram}, capacity
    )


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling identical sequences in bulk."""
    bins = [(capacity, PackingPattern(Counter(), sum(histogram.values())))]
    for length, pending in sorted(histogram.items(), reverse=True):
        while pending:
            free_space, (pieces, repeats) = bins.pop(
                bisect_left(bins, length, key=_remaining_capacity)
            )
            per_sequence = min(free_space // length, pending)
            num_filled = min(repeats, pending // per_sequence)
            pending -= per_sequence * num_filled
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(
                        pieces + Counter({length: per_sequence}), num_filled
                    ),
                ),
                key=_remaining_capacity,
            )
            if num_filled < repeats:
                insort(
                    bins,
                    (free_space, PackingPattern(pieces, repeats - num_filled)),
                    key=_remaining_capacity,
                )
    return [pattern for _, pattern in bins if pattern.pieces]


def _remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]


class _PieceInventory:
    """Available piece counts, with a subset-sum index counting the singles, pairs and triples for each total length.

    ``_ways[k, s]`` is the coefficient of y^k z^s in the product, over all lengths l, of 1 + y z^l + (y z^l)^2 + ...,
    truncated at the number of pieces. When a length's count runs low, its factor is divided out and replaced.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        before = min(self.counts[length], MAX_COMPLEMENT)
        self.counts[length] += count
        after = min(self.counts[length], MAX_COMPLEMENT)
        if before != after:
            self._apply_factor(length, before, range(1, MAX_COMPLEMENT + 1), -1)
            self._apply_factor(length, after, range(MAX_COMPLEMENT, 0, -1), 1)

    def completed(
        self, length: int, max_pieces: int, may_narrow: bool = False
    ) -> Counter | None:
        """Return an exact fit of one ``length`` piece plus the fewest others (at most ``max_pieces``), or None.

        With ``may_narrow``, the longest pieces that fit are first added greedily until such a complement exists.
        """
        free_space, prefix, next_lengths, size = self._capacity, [], [length], None
        while next_lengths and size is None:
            prefix.append(next_lengths[-1])
            self.add(prefix[-1], -1)
            free_space -= prefix[-1]
            size = next(
                (
                    size
                    for size in range(max_pieces + 1)
                    if self._ways[size, free_space]
                ),
                None,
            )
            next_lengths = (
                np.flatnonzero(self.counts[: free_space + 1])[-1:].tolist()
                if may_narrow
                else []
            )
        pieces = (
            None
            if size is None
            else Counter(prefix + self._combination(free_space, size))
        )
        for reserved_length in prefix:
            self.add(reserved_length, 1)
        return pieces

    def _combination(self, target: int, size: int) -> list[int] | None:
        """Find ``size`` lengths that sum to ``target``, maximizing the shortest to save short pieces for later fits."""
        if not self._ways[size, target]:
            return None
        if size <= 1:
            return [target] * size
        lengths = np.arange(target // size, 0, -1)
        for shortest in lengths[
            (self.counts[lengths] > 0) & (self._ways[size - 1, target - lengths] > 0)
        ].tolist():
            self.add(shortest, -1)
            other_lengths = self._combination(target - shortest, size - 1)
            self.add(shortest, 1)
            if other_lengths:
                return [*other_lengths, shortest]
        return None

    def _apply_factor(
        self, length: int, available: int, sizes: range, sign: int
    ) -> None:
        for size in sizes:
            for used in range(1, min(size, available, self._capacity // length) + 1):
                self._ways[size, used * length :] += (
                    sign * self._ways[size - used, : -used * length]
                )
