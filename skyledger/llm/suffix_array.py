"""Find maximal repeats using the longest common prefix (LCP) interval tree of an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (JDA 2004). The array here is
sparse: it holds only the suffixes at anchors, each with the bytes of its stretch on either side. If an interval's
occurrences are not left-diverse, they are therefore extended to the left until they are, or until a stretch ends.
"""

from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from skyledger.llm.anchors import AnchorSampling


class Repeats(NamedTuple):
    """Group g has the next ``size[g]`` members, spanning ``left[g]`` bytes before to ``right[g]`` after each anchor."""

    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    members: np.ndarray


def find_maximal_repeats(suffixes: np.ndarray, sampling: AnchorSampling) -> Repeats:
    """Find the maximal repeats at least one window long among sorted, distinct entries.

    A repeat is maximal if any extension lowers its frequency. Each group lists all entries that contain its substring.
    Each entry's full string also forms a group, a singleton if necessary, since one entry may represent many occurrences.
    """
    entries = suffixes.view(sampling.entry)
    lcp = compute_lcp_array(entries)
    # Prefixes near the root are too short, so scan only the subtrees whose entries share a key.
    subtree_bounds = np.flatnonzero(
        np.diff(lcp >= sampling.key_length, prepend=False, append=False)
    ).reshape(-1, 2)
    group_records, members = array("i"), array("i")
    for first, last in subtree_bounds.tolist():
        subtree = _Subtree(suffixes[first : last + 1].tolist(), sampling)
        for right, low, high in iter_lcp_intervals(lcp[first:last].tolist()):
            for left, group in subtree.left_diverse_groups(right, low, high):
                group_records.extend((left, right, len(group), first))
                members.extend(group)

    left, right, size, first = np.frombuffer(group_records, np.intc).reshape(-1, 4).T
    members = np.frombuffer(members, np.intc) + np.repeat(first, size)
    is_singleton = np.ones(len(entries), bool)
    starts_with = np.repeat(left, size) == entries["left"][members]
    ends_with = np.repeat(right, size) == entries["right"][members]
    is_singleton[members[starts_with & ends_with]] = False
    return Repeats(
        np.append(left, entries["left"][is_singleton]),
        np.append(right, entries["right"][is_singleton]),
        np.append(size, np.ones(np.count_nonzero(is_singleton), int)),
        np.append(members, np.flatnonzero(is_singleton)),
    )


def compute_lcp_array(entries: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each suffix and the next."""
    mismatches = entries["suffix"][1:] != entries["suffix"][:-1]
    min_lengths = np.minimum(entries["right"][1:], entries["right"][:-1])
    return np.where(
        mismatches.any(axis=1),
        np.minimum(mismatches.argmax(axis=1), min_lengths),
        min_lengths,
    )


def iter_lcp_intervals(lcp: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Yield internal nodes in post-order as (depth, low, high), where strings low to high - 1 share depth bytes."""
    stack = [(-1, 0)]
    for position, depth in enumerate(chain(lcp, [-1])):
        low = position
        while depth < stack[-1][0]:
            interval_depth, low = stack.pop()
            yield interval_depth, low, position + 1
        if depth > stack[-1][0]:
            stack.append((depth, low))


class _Subtree:
    """Adjacent entries with their bytes stored as integers, so common prefix lengths can be computed with XOR."""

    def __init__(self, entries: list[bytes], sampling: AnchorSampling):
        self._window = sampling.window
        self._reach = sampling.period - 1
        self._suffix = [int.from_bytes(entry[: self._window]) for entry in entries]
        self._right = [entry[self._window] for entry in entries]
        self._before = [
            (int.from_bytes(e[self._window + 1 : -1]), e[-1], row)
            for row, e in enumerate(entries)
        ]

    def left_diverse_groups(
        self, right: int, low: int, high: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Split an interval by left context, yielding each group's shared context length and its rows."""
        min_left = self._window - right
        max_left = self._reach
        contexts = sorted(
            [context for context in self._before[low:high] if context[1] >= min_left]
        )
        lcp = [
            min(max_left - ((a ^ b).bit_length() + 7 >> 3), m, n)
            for (a, m, _), (b, n, _) in pairwise(contexts)
        ]
        for left, start, end in iter_lcp_intervals(lcp):
            if left >= min_left:
                rows = [row for _, _, row in contexts[start:end]]
                # A group that matches further to the right was already reported by a child interval.
                if self._common_prefix(min(rows), max(rows)) == right:
                    yield left, rows

    def _common_prefix(self, a: int, b: int) -> int:
        prefix_length = self._window - (
            (self._suffix[a] ^ self._suffix[b]).bit_length() + 7 >> 3
        )
        return min(prefix_length, self._right[a], self._right[b])
