"""Split a batch of texts into lowercase words and hash them using vectorised operations."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from saleslake.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, mix64

# Unicode general category prefixes that count as word characters.
LETTERS = "L"
LETTERS_MARKS_AND_NUMBERS = "LMN"
_ASCII = 128


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays in text order."""

    characters: np.ndarray  # lowercase code points, with 0 for separators
    starts: np.ndarray  # start index of each word in `characters`
    ends: np.ndarray
    hashes: np.ndarray  # 64-bit hash of each word
    offsets: np.ndarray  # offset of each text in the word arrays

    def of_text(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at index `row`."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and a mask of complete n-grams."""
        num_words = len(self.hashes)
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            num_words
        )
        padded = np.append(self.hashes, np.zeros(n, np.uint64))
        ngrams = self.hashes
        for i in range(1, n):
            ngrams = ngrams * np.uint64(HASH_MULTIPLIER) + padded[i : i + num_words] * (
                remaining > i
            )
        return mix64(ngrams), remaining >= n


def split_words(texts: pa.Array, categories: str = LETTERS_MARKS_AND_NUMBERS) -> Words:
    """Split non-null texts into maximal runs of characters in the given Unicode categories."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    characters = _fold_code_points(code_points, categories)
    is_word_char = characters != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]

    # Compute polynomial prefix hashes over the batch, then rescale each word's hash to a common
    # power so that it does not depend on the word's position.
    powers = np.cumprod(np.full(len(code_points), HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.cumsum(powers * characters)
    inverse_power = np.uint64(pow(HASH_MULTIPLIER, -len(code_points), 2**64))
    hashes = mix64(
        (prefix_sums[ends] - prefix_sums[starts - 1])
        * powers[len(code_points) - starts]
        * inverse_power
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in decoded])
    return Words(characters, starts, ends, hashes, starts.searchsorted(text_starts))


def _fold_code_points(code_points: np.ndarray, categories: str) -> np.ndarray:
    alphabet = [
        *range(_ASCII),
        *np.flatnonzero(np.bincount(code_points[code_points >= _ASCII])).tolist(),
    ]
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, alphabet)
    ]
    return lookup.take(code_points)
