"""A Bloom filter that lets tasks drop non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from saleslake.llm.sharing import share

# Caps the filter at 8 MB. Larger sets raise the false positive rate but cause no false negatives.
MAX_FILTER_WORDS = 1 << 20
# Each hash sets three bits in one 64-bit word. These shifts extract the bit positions.
_BIT_SHIFTS = (58, 52, 46)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes."""

    words: np.ndarray

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with possible false positives but no false negatives."""
        blocks = self.words.take(hashes.view(np.int64) & (len(self.words) - 1))
        all_set = np.ones_like(blocks)
        for shift in _BIT_SHIFTS:
            all_set &= blocks >> ((hashes >> np.uint64(shift)) & np.uint64(63))
        return all_set.astype(bool)


def broadcast_filter(rows: DataFrame, name: str) -> Broadcast[BloomFilter]:
    """Broadcast a Bloom filter over a hash column, collecting at most `MAX_FILTER_WORDS` words."""
    size = _filter_word_count(rows)
    nonzero_words = _build_filter_words(rows, col(name), size).toArrow()
    words = np.zeros(size, np.int64)
    words[nonzero_words["word_no"].to_numpy()] = nonzero_words["word"].to_numpy()
    return share(rows.sparkSession, BloomFilter(words.view(np.uint64)))


def bloom_join(
    large_df: DataFrame, small_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join, shuffling only the `large_df` rows that pass a Bloom filter of `small_df`.

    At most `MAX_FILTER_WORDS` words are broadcast. Beyond roughly ten million keys, the false
    positive rate climbs and this degrades to a regular join. `small_df` is scanned three times.
    """
    size = _filter_word_count(small_df)
    key_hash = xxhash64(*join_keys)
    words = broadcast(_build_filter_words(small_df, key_hash, size))
    may_match = (col("word_no") == key_hash.bitwiseAND(size - 1)) & (
        col("word").bitwiseAND(_bit_mask(key_hash)) == _bit_mask(key_hash)
    )
    return large_df.join(words, may_match, "left_semi").join(small_df, join_keys)


def _filter_word_count(rows: DataFrame) -> int:
    return min(MAX_FILTER_WORDS, 2 << rows.count().bit_length())


def _build_filter_words(rows: DataFrame, key_hash: Column, size: int) -> DataFrame:
    word_idx = key_hash.bitwiseAND(size - 1).alias("word_no")
    return rows.groupBy(word_idx).agg(bit_or(_bit_mask(key_hash)).alias("word"))


def _bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    mask = lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        bit = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit))
    return mask
