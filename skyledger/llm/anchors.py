"""Suffix sampling: select a small set of suffixes sufficient to find every long repeated substring.

Each sliding window selects an *anchor* position based only on its own bytes, so identical windows select the same
anchor wherever they occur. Adjacent windows usually share an anchor and form a *segment* (see ``Stretches``). This is
the mod-minimizer of Groot Koerkamp and Pibiri (WABI 2024), which samples about 1 in 15 positions for 50-byte windows.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.batches import find_run_boundaries
from skyledger.llm.odd_sketch import mix64
from skyledger.llm.parcels import concat_ranges

_WINDOWS_PER_BATCH = 1 << 15
_SEGMENTS_PER_BATCH = 1 << 17
_MIN_SEED_LENGTH = 6
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Stretches(NamedTuple):
    """Text segments, each spanning ``left`` bytes before its anchor and ``right`` bytes from the anchor onward."""

    anchor: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Stretches":
        return Stretches(*(field[indexer] for field in self))


class AnchorSampling:
    """Mod-minimizer parameters for a given window length.

    A window's anchor is the offset of its minimum-hash seed modulo ``period``. At least ``key_length`` bytes follow
    the anchor within the window; they determine where the suffix is sorted.
    """

    def __init__(self, window: int):
        if not 16 <= window <= 255:
            raise ValueError("Repeats must have a least length of 16 to 255 bytes.")
        self.window = window
        self.period = (window + 1 - _MIN_SEED_LENGTH) // 2
        self.seed_length = window + 1 - 2 * self.period
        self.key_length = window + 1 - self.period
        # Fixed-width segment encoding that sorts by suffix. The bytes before the anchor are stored in reverse order.
        self.entry = np.dtype(
            [
                ("suffix", "u1", (window,)),
                ("right", "u1"),
                ("before", "u1", (self.period - 1,)),
                ("left", "u1"),
            ]
        )
        self.entry_bytes = np.dtype(f"V{self.entry.itemsize}")

    def single_windows(
        self, segments: Stretches, split_mask: np.ndarray
    ) -> tuple[Stretches, np.ndarray]:
        """Split the segments in ``split_mask`` into single windows. Return all segments and their source indices."""
        part_counts = np.where(
            split_mask, segments.left + segments.right - self.window + 1, 1
        )
        source_idx = np.repeat(np.arange(len(part_counts)), part_counts)
        left = segments.left[source_idx] - concat_ranges(part_counts)
        right = np.where(
            split_mask[source_idx], self.window - left, segments.right[source_idx]
        )
        return Stretches(segments.anchor[source_idx], left, right), source_idx


class SampledText:
    """Concatenated documents and their segments (``stretches``) in position order. Windows never span documents."""

    def __init__(self, texts: list[bytes], sampling: AnchorSampling):
        self._sampling = sampling
        padding = bytes(sampling.window + 8)
        self.bounds = len(padding) + np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        self._eight_bytes = np.ndarray(
            len(self.bytes) - 7, "<u8", self.bytes, strides=(1,)
        )
        self.stretches = self._find_stretches()

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of the first ``key_length`` bytes of each segment's suffix."""
        length = self._sampling.key_length
        keys = np.zeros(len(self.stretches.anchor), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            keys = mix64(keys ^ self._eight_bytes[self.stretches.anchor + offset])
        return keys

    def distinct(self, segments: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the encoded segments. Return the unique entries and each segment's index into them."""
        entries = [np.empty(0, self._sampling.entry_bytes)]
        inverses = [np.empty(0, np.intp)]
        offset = 0
        for start in range(0, len(segments.anchor), _SEGMENTS_PER_BATCH):
            batch = segments.take(slice(start, start + _SEGMENTS_PER_BATCH))
            unique, inverse = np.unique(self._entries(batch), return_inverse=True)
            entries.append(unique)
            inverses.append(offset + inverse)
            offset += len(unique)
        unique, inverse = np.unique(np.concatenate(entries), return_inverse=True)
        return unique, inverse[np.concatenate(inverses)]

    def _entries(self, segments: Stretches) -> np.ndarray:
        (anchor, left, right), window, max_left = (
            segments,
            self._sampling.window,
            self._sampling.period - 1,
        )
        entries = np.empty(len(anchor), self._sampling.entry)
        entries["left"], entries["right"] = left, right
        entries["suffix"] = sliding_window_view(self.bytes, window)[anchor] * (
            np.arange(window) < right[:, None]
        )
        reversed_prefix = sliding_window_view(self.bytes, max_left)[
            anchor - max_left, ::-1
        ]
        entries["before"] = reversed_prefix * (np.arange(max_left) < left[:, None])
        return entries.view(self._sampling.entry_bytes)

    def _find_stretches(self) -> Stretches:
        window = self._sampling.window
        end = self.bounds[-1]
        tail_lengths = np.minimum(np.diff(self.bounds), window - 1)
        is_valid_start = np.ones(end, bool)
        is_valid_start[
            np.repeat(self.bounds[1:], tail_lengths) - 1 - concat_ranges(tail_lengths)
        ] = False

        anchors = np.zeros(end, np.int32)
        for start in range(self.bounds[0], end, _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, end)
            anchors[start:stop] = (
                self._anchors(start, stop) * is_valid_start[start:stop]
            )
        run_bounds = find_run_boundaries(anchors)
        anchor = anchors[run_bounds[:-1]].astype(np.int64)
        return Stretches(
            anchor, anchor - run_bounds[:-1], run_bounds[1:] - 1 + window - anchor
        ).take(anchor > 0)

    def _anchors(self, start: int, stop: int) -> np.ndarray:
        period = self._sampling.period
        num_seeds = 2 * self._sampling.period
        seeds = (
            self._eight_bytes[start : stop + num_seeds - 1]
            & (1 << 8 * self._sampling.seed_length) - 1
        )
        # Pack the position into the low 16 bits, so the minimum also gives the argmin and ties go to the leftmost seed.
        min_hashes = seeds * _GOLDEN_RATIO >> 16 << 16 | np.arange(
            len(seeds), dtype=np.uint64
        )
        span = 1
        while span < num_seeds:
            step = min(span, num_seeds - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        offset = min_hashes.astype(np.uint16) - np.arange(
            len(min_hashes), dtype=np.uint16
        )
        return np.arange(start, stop, dtype=np.int32) + offset % period
