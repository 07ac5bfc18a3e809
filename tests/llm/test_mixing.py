"""Tests for water-filling target allocation and sampling documents to meet the targets."""

from collections import defaultdict

import pytest

from saleslake.llm.mixing import cyclic_weights, mix, plan_mix, with_repeats, word_sizes
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_by_id,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, values


def weights(spark, **source_weights):
    return make_df(spark, "source string, weight double", list(source_weights.items()))


@pytest.fixture(scope="module")
def docs(spark):
    """Create sources of 1,000, 2,000 and 7,000 words, plus one of 10,000 that gets no weight."""
    doc_counts = {"small": 100, "middle": 200, "large": 700, "unlisted": 1000}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, "w " * (5 + i % 2 * 10), None, source) for i, source in enumerate(sources)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def sizes(docs):
    return word_sizes(docs)


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (0.0, [0, 0, 0]),
        (0.15, [1000, 1000, 1000]),
        # The middle source exceeds its cap only after the small source's excess is redistributed.
        (0.55, [5000, 4000, 2000]),
        (9.0, [14000, 4000, 2000]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, sizes, share, targets):
    plan = plan_mix(
        sizes, weights(spark, small=1.0, middle=1.0, large=1.0), share, max_epochs=2
    )
    assert [row[1] for row in values(plan, "source", "target")] == pytest.approx(
        [*targets, 0]
    )

    repeats_df = with_repeats(sizes, plan)
    assert max(values(repeats_df, "repeats")) <= 2
    sampled_df = repeats_df.selectExpr("source", "target", "size * repeats AS taken")
    for _, target, sampled_size in (
        sampled_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert abs(sampled_size - target) <= 15 / 2


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs):
    def sample_doc_ids(df, seed):
        plan = plan_mix(word_sizes(df), weights(spark, large=1.0), 0.1, 2, seed)
        return values(mix(df, plan), "doc_id")

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(5), 1)
        != sample_doc_ids(docs, 2)
    )


def test_sources_without_distinct_ids_meet_their_targets(spark):
    ids = {"unnamed": None, "alike": 7}
    rows = [
        (ids[source], f"text {i}", None, source) for source in ids for i in range(100)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(word_sizes(docs), weights(spark, unnamed=1.0, alike=3.0), 1.0, 2)
    assert values(mix(docs, plan), "source") == ["alike"] * 150 + ["unnamed"] * 50


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, source) for source in ["b", None, "é", "B", "a", "a"]]
    )
    assert values(cyclic_weights(docs, [3.0, 1.0, 2.0]), "source", "weight") == [
        ("B", 3),
        ("a", 1),
        ("b", 2),
        ("é", 3),
        (None, 1),
    ]


def test_splits_words_on_ascii_whitespace_only(spark):
    docs = documents(spark, [(1, " a\x0bb c\x1cd\r\n"), (2, None)])
    assert values(word_sizes(docs), "doc_id", "size") == [(1, 2), (2, 0)]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    sizes = word_sizes(docs)
    plan = plan_mix(sizes, cyclic_weights(docs, [3.0, 1.0, 2.0]), 1.5, 2)
    word_counts = defaultdict(int)
    for _, text, _, source in make_edge_case_rows():
        word_counts[source] += len((text or "").split())
    assert dict(values(plan, "source", "source_size")) == word_counts
    assert sum(values(plan, "target")) == pytest.approx(1.5 * sum(word_counts.values()))

    planned_rows = with_repeats(sizes, plan).collect()
    repeats = {(row.doc_id, row.size, row.source): row.repeats for row in planned_rows}
    counts = [
        repeats[row[0], len((row[1] or "").split()), row[3]]
        for row in make_edge_case_rows()
    ]
    assert sort_by_id(mix(docs, plan).collect()) == sort_by_id(
        [
            (*row, *CONFLICTING_COLUMNS)
            for row, count in zip(make_edge_case_rows(), counts)
            for _ in range(count)
        ]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mix(
            docs, plan_mix(word_sizes(docs), cyclic_weights(docs, [1.0]), 1.5, 2)
        ).count()
        == 0
    )
