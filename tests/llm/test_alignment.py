"""Tests for tokenization, edit distance and local alignment against reference implementations."""

import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from saleslake.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    local_alignment_score,
    within_edit_distance,
)
from saleslake.llm.arrays import rebatch_by_key
from saleslake.llm.words import split_words

sequences = st.lists(st.integers(0, 2), max_size=14).map(
    lambda items: np.array(items, np.uint64)
)


@settings(max_examples=500, deadline=None)
@given(sequences, sequences)
def test_banded_edit_distance_matches_full_dp(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert [within_edit_distance(left, right, limit) for limit in range(15)] == [
        row[-1] <= limit for limit in range(15)
    ]


@settings(max_examples=300, deadline=None)
@given(sequences, sequences)
def test_local_alignment_score_matches_full_dp(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    assert local_alignment_score(item, passage) == scores.max()


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉß7 _.\n\0—日🍦́", max_size=12), max_size=5))
def test_word_hashes_are_collision_free_and_batch_independent(texts):
    def is_word_char(char: str) -> bool:
        return unicodedata.category(char)[0] in "LMN"

    words, pairs = split_words(pa.array(texts, pa.string())), set()
    for i, text in enumerate(texts):
        expected = [
            "".join(chars).lower()
            for is_word, chars in groupby(text, is_word_char)
            if is_word
        ]
        pairs |= set(zip(expected, words.of_text(i), strict=True))
        assert np.array_equal(words.of_text(i), split_words(pa.array([text])).hashes)
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@given(
    st.lists(st.integers(0, 9), max_size=40).map(sorted),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatch_by_key_preserves_rows_without_splitting_groups(
    keys, batch_size, target_size
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    key_batches = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_size)
    ]
    assert [key for batch in key_batches for key in batch] == keys
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))
