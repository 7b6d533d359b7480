"""Partition shingle sets into segments, following Deng, Li, Wen and Feng (2015).

Two similar sets differ in at most ``H`` shingles, where ``H`` depends on their sizes. Shingles are
hashed into segments, and an allowance of ``H + 1`` is distributed across each set's segments.
By the pigeonhole principle, a similar set differs in some segment by less than its allowance:
its subset there is identical if the allowance is 1, or within one deletion if it is 2.

Sets must be partitioned identically to be compared, so the segment count is fixed per size band.
A pair is compared in the smaller set's band, and a set has an entry in every band where it could
be compared.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    hash_slices,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)

# Maximum set size in the first band. The upper bound doubles with each subsequent band.
_FIRST_BAND = 16

# Use more segments than differences so allocation can skip empty segments and frequent subsets.
_SPARE_FACTOR, _SPARE_SEGMENTS = 1.25, 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``width``-word shingles match if their Jaccard index is at least ``threshold``."""

    threshold: Fraction
    width: int

    def links(self, n_common, size, other_size):
        n_union = size + other_size - n_common
        return (
            n_common * self.threshold.denominator >= n_union * self.threshold.numerator
        )

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def exact_shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(self.width, len(words))))
        return set(zip(*shifted, strict=False))


class BandEntries(NamedTuple):
    """One entry per set and size band.

    ``reach`` bounds the symmetric difference with any match, and ``downward`` with smaller matches.
    """

    row: np.ndarray
    band: np.ndarray
    reach: np.ndarray
    downward: np.ndarray


class Segments(NamedTuple):
    """Non-empty segments of the band entries. ``shingles`` holds their concatenated members."""

    entry: np.ndarray
    size: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


def build_shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, sorted within each text, and the count per text."""
    data = np.frombuffer(block.data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word = np.searchsorted(starts, block.starts)
    word_counts = np.diff(first_word, append=len(starts))

    # Zero-pad between texts so a text with fewer than ``width`` words forms a single shingle.
    first_word += width * np.arange(len(word_counts))
    padded = np.zeros(len(starts) + width * len(word_counts), np.uint64)
    padded[concat_ranges(first_word, word_counts)] = mix64(
        hash_slices(data, starts, ends - starts)
    )
    rolling_hash = padded
    for offset in range(1, width):
        rolling_hash = rolling_hash[:-1] * GOLDEN_GAMMA + padded[offset:]

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(rolling_hash[concat_ranges(first_word, counts)])
    row = parent_indices(counts)
    for start, end in pairwise([0, *np.cumsum(counts).tolist()]):
        hashes[start:end].sort()
    distinct_idx, _ = find_runs(row, hashes)
    return hashes[distinct_idx], np.bincount(
        row[distinct_idx], minlength=len(word_counts)
    )


def partition_sets(
    hashes: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> tuple[BandEntries, Segments]:
    """Assign sets from ``build_shingle_sets`` to size bands and split each entry into segments."""
    band_limits = _FIRST_BAND << np.arange(32)
    min_band = np.searchsorted(band_limits, similarity.smallest_partner(sizes))
    band_counts = np.where(
        sizes > 0, np.searchsorted(band_limits, sizes) - min_band + 1, 0
    )
    row = parent_indices(band_counts)
    band = concat_ranges(min_band, band_counts)
    size, band_limit = sizes[row], band_limits[band]
    max_match_size = np.where(
        size <= band_limit, similarity.largest_partner(size), band_limit
    )
    max_diff = similarity.most_differences(size, max_match_size)
    entries = BandEntries(
        row,
        band,
        max_diff,
        similarity.most_differences(size, np.minimum(size, band_limit)),
    )

    band_max_diff = similarity.most_differences(
        band_limit, similarity.largest_partner(band_limit)
    )
    segment_counts = (_SPARE_FACTOR * band_max_diff + _SPARE_SEGMENTS).astype(np.uint64)
    shingles = hashes[concat_ranges((np.cumsum(sizes) - sizes)[row], size)]
    entry = parent_indices(size)
    # Segments are hash ranges, so each segment's shingles are contiguous in sorted order.
    run_starts, segment_sizes = find_runs(
        entry, (shingles >> np.uint64(32)) * segment_counts[entry] >> np.uint64(32)
    )
    signature = empty_signature(band)[entry[run_starts]] + np.add.reduceat(
        shingles, run_starts
    )
    return entries, Segments(entry[run_starts], segment_sizes, signature, shingles)


def empty_signature(band: np.ndarray) -> np.ndarray:
    """Return the signature of the empty subset for each band.

    A subset's signature is this value plus its members' hashes, so a deletion is a subtraction.
    """
    return mix64(band)


def allocate_allowances(
    segments: Segments,
    required: np.ndarray,
    exact_cost: np.ndarray,
    near_cost: np.ndarray,
) -> np.ndarray:
    """Greedily assign segment allowances of 0, 1 or 2 until each entry has its ``required`` total.

    A segment's first unit costs the number of other sets with the same subset; the second costs the
    number within one deletion. Single-shingle segments are capped at 1, since a deletion would
    match every empty segment.
    """
    multi_shingle = np.flatnonzero(segments.size > 1)
    segment = np.concatenate([np.arange(len(segments.size)), multi_shingle])
    cost = np.concatenate(
        [exact_cost, np.maximum(exact_cost, near_cost)[multi_shingle]]
    )
    segments_by_cost = segment[np.lexsort((cost, segments.entry[segment]))]
    entry = segments.entry[segments_by_cost]
    is_selected = concat_ranges(0, find_runs(entry)[1]) < required[entry]
    return np.bincount(segments_by_cost[is_selected], minlength=len(segments.size))
