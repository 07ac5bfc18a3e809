"""Test the permutation index against exact nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from saleslake.llm import permutation_index
from saleslake.llm.permutation_index import IndexConfig, InvertedFile, PermutationIndex
from tests.support import make_df, values

SMALL_INDEX_CONFIG = IndexConfig(pivots=512, prefix=48, segment_rows=500, rerank=30)


def embeddings(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def find_exact_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbour_scores = {}
    for query_id in query_ids:
        scores = unit_vectors @ unit_vectors[query_id]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbour_scores |= {(query_id, vec_id): scores[vec_id] for vec_id in nearest}
    return neighbour_scores


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *indexed = (rng.permutation(30)[:6] for _ in range(9))

    def rank(prefix, pivot):
        return list(prefix).index(pivot) if pivot in prefix else len(prefix)

    expected = [
        sum(abs(rank(query, p) - rank(prefix, p)) for p in range(30))
        for prefix in indexed
    ]
    assert InvertedFile(np.array(indexed)).footrule(query).tolist() == expected


@pytest.mark.parametrize("spread", [0.2, 50], ids=["clustered", "uniform"])
def test_recall_with_multiple_segments_and_query_blocks(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(15, 24)).repeat(200, axis=0)
    vectors += spread * rng.normal(size=vectors.shape)
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = PermutationIndex.build(vectors_df, SMALL_INDEX_CONFIG)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    expected = find_exact_neighbours(vectors, range(0, 3000, 5), 5)

    actual = {
        (row.query_id, row.vec_id): row.score
        for row in index.search(queries_df, 5).collect()
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert [actual[pair] for pair in hits] == pytest.approx(
        [expected[p] for p in hits], abs=1e-14
    )
    assert index.recall(queries_df, 5) == pytest.approx(len(hits) / len(expected))


def test_ties_between_identical_vectors_are_broken_by_id(spark):
    rng = np.random.default_rng(2)
    rows = [
        (i, rng.normal(size=8).tolist() if i % 3 else [1.0] * 8) for i in range(1500)
    ]
    vectors_df = embeddings(spark, rows)
    result = PermutationIndex.build(vectors_df, SMALL_INDEX_CONFIG).search(
        vectors_df.where("vec_id = 6"), 4
    )
    assert values(result, "rank", "vec_id") == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_skewed_id_does_not_create_oversized_task(spark, monkeypatch):
    search_segment = permutation_index._search_segment
    max_rows = 1.2 * SMALL_INDEX_CONFIG.segment_rows

    def search_with_row_limit(queries, segment, *args):
        if max(len(queries), len(segment)) > max_rows:
            raise MemoryError
        return search_segment(queries, segment, *args)

    monkeypatch.setattr(permutation_index, "_search_segment", search_with_row_limit)
    rows = [(i, [1, i]) for i in range(1, 9)]
    rows += [(0, [1, -i]) for i in range(900)] + [(0, [1, 0])] * 900
    vectors_df = embeddings(spark, rows)
    result = PermutationIndex.build(vectors_df, SMALL_INDEX_CONFIG).search(
        vectors_df.where("vec_id < 2"), 9
    )
    assert [
        (query_id, vec_id)
        for query_id, _, vec_id in values(result, "query_id", "rank", "vec_id")
    ] == [
        *((0, vec_id) for vec_id in range(1, 9)),
        *((1, vec_id) for vec_id in [*range(2, 9), 0]),
    ]


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0]),
        (2, [0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 3)]
    )
    conflicting_columns = (
        "nearest_pivots",
        "segment",
        "block",
        "draw",
        "score",
        "rank",
        "query_id",
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(conflicting_columns, lit("extra"))
    )
    assert sorted(
        PermutationIndex.build(vectors_df).search(vectors_df, 5).collect()
    ) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 2, 0),
        (1, 1, 2, pytest.approx(0.8)),
        (1, 2, 0, pytest.approx(0.6)),
        (2, 1, 1, pytest.approx(0.8)),
        (2, 2, 0, 0),
    ]


def test_empty_input(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert PermutationIndex.build(vectors_df).search(queries_df, 5).collect() == []
