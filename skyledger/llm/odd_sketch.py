"""Word shingling, MinHash LSH banding, and odd sketches of MinHash samples.

See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches" (WWW 2014). Each
sample flips one bit of a bitmap. Samples shared by two documents cancel in the XOR of their bitmaps, so the result
encodes only the differing samples and the estimate is most accurate at high similarity.
"""

from fractions import Fraction
from math import ceil, exp, log, sqrt

import numpy as np
from xxhash import xxh3_64_intdigest

SAMPLES = 256
SKETCH_BITS = 1024
# Probability that two documents exactly at the threshold share no band.
MISS_PROBABILITY = 1e-6
# Reject a pair only if its estimated similarity is this many standard deviations below the threshold.
MARGIN = 5


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


_ODD_CONSTANTS = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | 1
_PERMUTATIONS = _ODD_CONSTANTS.astype(np.uint32)
_SHINGLES_PER_BATCH = 512


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. A shorter text forms one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = mix64(
        sum(word_hashes[i : i + num_shingles] * _ODD_CONSTANTS[i] for i in range(width))
    )
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class LshScheme:
    """LSH banding parameters and the sketch distance cutoff for a Jaccard threshold."""

    def __init__(self, threshold: float, shingle_width: int):
        if not 0.1 <= threshold < 1:
            raise ValueError("The threshold must be at least 0.1 and below 1.")
        self.shingle_width = shingle_width
        self._numerator, self._denominator = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )

        bands_by_rows = {
            rows: ceil(log(MISS_PROBABILITY) / log(1 - threshold**rows))
            for rows in range(1, 16)
        }
        self.rows_per_band = max(
            rows for rows, bands in bands_by_rows.items() if rows * bands <= SAMPLES
        )
        self.bands = bands_by_rows[self.rows_per_band]

        # Each differing sample flips one bit in each sketch. Both the number of flips and their positions are random.
        expected_flips = 2 * SAMPLES * (1 - threshold)
        collision_variance = (
            SKETCH_BITS / 4 * (exp(4 * expected_flips / SKETCH_BITS) - 1)
            - expected_flips
        )
        stddev = sqrt(
            threshold * (1 - threshold) / SAMPLES
            + collision_variance / (2 * SAMPLES) ** 2
        )
        estimates = estimate_similarity(np.arange(SKETCH_BITS // 2))
        self.max_distance = int(
            np.count_nonzero(estimates >= threshold - MARGIN * stddev - 2 / SAMPLES)
        )

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the band keys and odd sketch of a non-empty shingle set."""
        values = shingles.astype(np.uint32)[:, None] | 1
        batches = (
            values[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(values), _SHINGLES_PER_BATCH)
        )
        min_hashes = np.minimum.reduce(
            [(batch * _PERMUTATIONS).min(axis=0) for batch in batches]
        )
        samples = mix64(min_hashes ^ _ODD_CONSTANTS)
        bands = (
            samples[: self.bands * self.rows_per_band]
            .reshape(self.bands, -1)
            .sum(axis=1)
        )
        parity = (
            np.bincount((samples % SKETCH_BITS).astype(np.intp), minlength=SKETCH_BITS)
            & 1
        )
        return bands.view(np.int64), np.packbits(parity).tobytes()

    def links(self, intersection_size, union_size):
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return self._denominator * intersection_size >= self._numerator * union_size


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias))
