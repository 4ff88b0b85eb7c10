"""Word shingle sets, and filters that prune candidate pairs with no false negatives."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm import arrays
from flowlens.llm.arrays import Texts

# The low bits of a signature hold its size band.
BAND_MASK = 63


def compute_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of the ``width``-word shingles in each ASCII-lowercased text."""
    texts = Texts.of(pc.ascii_lower(column))
    words = arrays.split_words(texts)
    hashes = arrays.hash_words(texts, words)
    shingles = arrays.mix(arrays.rolling_hashes(hashes, width))
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(sorted_shingles[arrays.run_start_mask(sorted_shingles)])
        else:
            shingle_sets.append(
                arrays.mix(
                    arrays.rolling_hashes(hashes[start:stop], max(stop - start, 1))
                )
            )
    return shingle_sets


def build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitmap where each shingle flips one bit. Hamming distance lower-bounds the symmetric difference size."""
    flip_counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def _bitmap_word_count(band: int) -> int:
    return max(2**band // 32, 1)


def build_band_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap sized for the set's own band, using two to four bits per shingle."""
    return build_bitmap(shingles, 64 * _bitmap_word_count(len(shingles).bit_length()))


def fold_bitmap(bitmap: np.ndarray, band: int) -> np.ndarray:
    """XOR-fold a bitmap from ``build_band_bitmap`` to the width of the same or a lower band."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, _bitmap_word_count(band)))


@dataclass(frozen=True)
class JaccardSimilarity:
    """Predicate for Jaccard similarity >= ``threshold`` on shingles of length ``words``, in exact integer arithmetic."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def _most_different(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any set that matches it."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _reached(
        self, overlap: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (summed_sizes - overlap) * self.threshold.numerator
        )

    def bands(self, size: int) -> range:
        """Return the power-of-two size bands of a set and its smaller matches. Pairs are compared in the lower band."""
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition the hash range into the band's buckets, and return each bucket's signature and shingle count.

        The bucket count is over twice the maximum symmetric difference, so a matching pair shares most signatures.
        """
        n_buckets = 2 * self._most_different(2**band - 1) + 8
        bucket_starts = np.arange(n_buckets, dtype=np.uint64) * (2**64 // n_buckets)
        offsets = np.append(np.searchsorted(shingles, bucket_starts), len(shingles))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])[offsets]
        return (
            arrays.mix(sums[1:] - sums[:-1] + bucket_starts) * (BAND_MASK + 1) + band,
            offsets[1:] - offsets[:-1],
        )

    def rarest_signatures(
        self, shingles: np.ndarray, crowding: np.ndarray
    ) -> np.ndarray:
        """Select prefix-filter signatures: for each band, one more than can differ in a matching set.

        Signatures are sorted by ascending frequency (``crowding``), then by descending bucket size. All sets use this
        order, so both sides of a matching pair select their first common signature.
        """
        prefixes = [shingles[:0]]
        for band in self.bands(len(shingles)):
            signatures, bucket_sizes = self.signatures(shingles, band)
            frequency_levels = crowding[
                signatures // (BAND_MASK + 1) % len(crowding)
            ].astype(np.int16)
            order = np.argsort(
                256 * frequency_levels - np.minimum(bucket_sizes, 255).astype(np.int16),
                kind="stable",
            )
            prefixes.append(
                signatures[
                    order[: self._most_different(min(len(shingles), 2**band - 1)) + 1]
                ]
            )
        return np.concatenate(prefixes)

    def possible_partners(
        self, index: int, bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Return the indices of earlier sets in other groups that pass the bitmap filter, most likely match first."""
        candidates = np.flatnonzero(groups[:index] != groups[index])
        min_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[index]).sum(
            axis=1, dtype=np.int64
        )
        min_distances = np.maximum(
            min_distances, np.abs(sizes[candidates] - sizes[index])
        )
        summed_sizes = sizes[candidates] + sizes[index]
        may_match = self._reached((summed_sizes - min_distances) // 2, summed_sizes)
        return candidates[may_match][np.argsort(min_distances[may_match])]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the threshold, using their exact intersection."""
        overlap = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return self._reached(overlap, len(left) + len(right))
