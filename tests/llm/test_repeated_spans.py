"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import os
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from saleslake.llm.repeated_spans import longest_previous_factors, remove_repeated_spans
from tests.llm.corpus import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_deduplicate_spans(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sort_by_id({row[:2] for row in rows}):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                is_duplicate[start : start + width] = True
            seen.add(window)
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            list(zip(bounds[::2], bounds[1::2])),
            deduplicated,
        )
    return sort_by_id([results[row[:2]] for row in rows])


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4), min_size=1)
)
def test_longest_previous_factors_match_brute_force(windows):
    expected = [
        max(
            (len(os.path.commonprefix([window, previous])) for previous in windows[:i]),
            default=0,
        )
        for i, window in enumerate(windows)
    ]
    assert longest_previous_factors(np.array(windows, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    ("width", "bucket_blocks"), [(1, 2000), (7, 3), (100, 2000), (100, 2)]
)
def test_span_removal_matches_brute_force(spark, width, bucket_blocks):
    rng = Random(width)
    fragments = [generate_text(i, rng.randrange(3, 40), "south") for i in range(12)]
    fragments += ["ab" * 90, "\0" * 130, "é" * 49, "x" * 99]
    rows = [
        (
            i,
            "".join(
                fragment[rng.randrange(4) :]
                for fragment in rng.choices(fragments, k=i % 7)
            ),
        )
        for i in rng.sample(range(-50, 50), 70)
    ]
    result = remove_repeated_spans(documents(spark, rows), width, bucket_blocks)
    assert sort_by_id(result.collect()) == brute_force_deduplicate_spans(rows, width)


def test_min_length_is_inclusive_and_matches_do_not_cross_documents(spark):
    text = generate_text("edge", 60).replace("ø", "o")[:200]
    rows = [(1, text[:120]), (2, text[120:]), (3, f"<{text[:100]}>"), (4, text[21:150])]
    result = sort_by_id(remove_repeated_spans(documents(spark, rows)).collect())
    assert [spans for _, _, spans, _ in result] == [[], [], [(1, 101)], []]


def test_edge_case_rows(spark):
    result = remove_repeated_spans(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert sort_by_id(result.collect()) == brute_force_deduplicate_spans(
        make_edge_case_rows(), 100
    )


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
