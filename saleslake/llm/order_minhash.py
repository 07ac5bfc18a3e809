"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each text is represented as a sequence of word shingles. Shingles are labelled with their occurrence
index so that repeats are counted. A sketch selects the few labelled shingles with the lowest hashes
and keeps them in text order, so texts with the same content in a different order get different
sketches.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from saleslake.llm.alignment import within_edit_distance
from saleslake.llm.arrays import (
    HIGH_32_MASK,
    LOW_32_MASK,
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
)
from saleslake.llm.words import split_words

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """Shingles for a batch of texts, stored as flat arrays with per-text offsets."""

    hashes: np.ndarray
    labelled: (
        np.ndarray
    )  # hashes mixed with the occurrence index to distinguish repeats in a text
    offsets: np.ndarray

    def of_text(self, row: int) -> slice:
        """Return the slice that selects one text's shingles."""
        return slice(self.offsets[row], self.offsets[row + 1])


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and sketch parameters for near-duplicate detection.

    Similarity is 1 - (edit distance between the shingle sequences) / (length of the longer one).
    At 0.8, two long texts share two thirds of their shingles in order, so each three-shingle sketch
    matches with probability 0.3. With 32 sketches, the false negative rate is about 1 in 80,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    shingles_per_sketch: int = 3
    seed: int = 0

    def shingle(self, texts: pa.Array) -> Shingles:
        """Shingle non-null texts. A text shorter than `shingle_words` becomes a single shingle."""
        words = split_words(texts)
        ngrams, is_shingle = words.grams(self.shingle_words)
        is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
        hashes = ngrams[is_shingle]

        salted_hashes = hashes + words.rows()[is_shingle].astype(np.uint64) * np.uint64(
            HASH_MULTIPLIER
        )
        order = np.argsort(salted_hashes)
        positions = np.arange(len(order), dtype=np.uint64)
        is_first = np.diff(salted_hashes[order], prepend=np.uint64(0)) != 0
        if not is_first.all():
            order = np.argsort(salted_hashes, kind="stable")
        occurrence = np.empty_like(positions)
        occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
        offsets = lengths_to_offsets(is_shingle)[words.offsets]
        return Shingles(hashes, mix64(hashes + occurrence), offsets)

    def sketch(self, shingles: Shingles) -> np.ndarray:
        """Return one row of sketch hashes per text. Rows for texts with no shingles are meaningless."""
        sizes = np.diff(shingles.offsets)
        starts = shingles.offsets[:-1][sizes > 0]
        positions = np.arange(len(shingles.hashes), dtype=np.uint64)
        multipliers = np.random.PCG64(self.seed).random_raw(self.sketches)
        selected_indices = np.empty(
            (self.shingles_per_sketch, len(starts), self.sketches), np.int64
        )
        for sketch_index, multiplier in enumerate(multipliers | np.uint64(1)):
            ranks = shingles.labelled * multiplier
            ranks &= HIGH_32_MASK
            ranks |= positions
            for indices in selected_indices:
                indices[:, sketch_index] = argmin = (
                    np.minimum.reduceat(ranks, starts) & LOW_32_MASK
                )
                ranks[argmin] |= HIGH_32_MASK

        sketches = np.tile(multipliers, (len(sizes), 1))
        for indices in np.sort(selected_indices, axis=0):
            sketches[sizes > 0] = mix64(sketches[sizes > 0] + shingles.hashes[indices])
        return sketches

    def are_similar(self, shingles: Shingles, left_row: int, right_row: int) -> bool:
        """Check whether two texts meet the similarity threshold, using banded alignment."""
        left = shingles.of_text(left_row)
        right = shingles.of_text(right_row)
        max_length = max(left.stop - left.start, right.stop - right.start)
        max_edits = int((1 - self.threshold) * max_length + ROUNDING_TOLERANCE)
        # Lower bound: each shingle of the longer text that is missing from the other costs an edit.
        common = np.intersect1d(shingles.labelled[left], shingles.labelled[right], True)
        return max_length - len(common) <= max_edits and within_edit_distance(
            shingles.hashes[left], shingles.hashes[right], max_edits
        )
