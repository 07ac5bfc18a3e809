"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from saleslake.llm import near_duplicates
from saleslake.llm.near_duplicates import drop_near_duplicates, near_duplicate_clusters
from saleslake.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_by_id,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import values


def are_similar(text_a: str, text_b: str) -> bool:
    shingles_a, shingles_b = (
        list(zip(*(text.split()[k:] for k in range(5)))) for text in (text_a, text_b)
    )
    max_length = max(len(shingles_a), len(shingles_b))
    if 2 * len(set(shingles_a) & set(shingles_b)) < len(set(shingles_a)):
        return False
    row = list(range(len(shingles_b) + 1))
    for i, shingle_a in enumerate(shingles_a, 1):
        prev_row, row = row, [i]
        for j, shingle_b in enumerate(shingles_b):
            row.append(
                min(
                    prev_row[j] + (shingle_a != shingle_b),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return 5 * row[-1] <= max_length


def brute_force_cluster_ids(texts: list[str]) -> list[int]:
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and are_similar(texts[i], texts[j]):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def sketch_match_rate(
    text_a: str, text_b: str, minhash=OrderMinHash(sketches=400)
) -> float:
    sketches_a, sketches_b = minhash.sketch(minhash.shingle(pa.array([text_a, text_b])))
    return np.mean(sketches_a == sketches_b)


def test_sketches_are_sensitive_to_order_and_repetition():
    start = generate_text("start", 300)
    end = generate_text("end", 300)
    assert sketch_match_rate(f"{start} {end}", f"{start.upper()}, {end}!") == 1
    # All three sampled shingles must come from the same half, or their order differs.
    assert sketch_match_rate(f"{start} {end}", f"{end} {start}") == pytest.approx(
        1 / 4, abs=0.07
    )
    assert sketch_match_rate(start, " ".join([start] * 6)) < 0.1


@pytest.mark.parametrize("tile_shingles", [500_000, 6000])
def test_clusters_match_brute_force(spark, tile_shingles):
    rng = Random(7)
    base = generate_text("base", 104)
    boilerplate = generate_text("boilerplate", 70)
    # The first text is the leader of most buckets, but is not similar enough to any edited variant.
    texts = [base + " " + generate_text("appendix", 30)]
    texts += [edited(base, rng.sample(range(104), i % 7), i) for i in range(1, 36)]
    texts += [f"{boilerplate} {generate_text(i // 2, 8 + i)}" for i in range(30)]
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 96, 8)]
    expected = brute_force_cluster_ids(texts)
    assert 10 < len(set(expected)) < 40

    docs = documents(spark, list(enumerate(texts)))
    assert sorted(
        near_duplicate_clusters(docs, tile_shingles=tile_shingles).collect()
    ) == [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_dense_bucket_with_dissimilar_leader_needs_only_linear_pass(spark, monkeypatch):
    calls = []
    links_in_tiles = near_duplicates._links_in_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_links_in_tiles",
        lambda *args: calls.append(1) or links_in_tiles(*args),
    )
    base = generate_text("base", 104)
    texts = [
        f"{base} {generate_text('appendix', 40)}",
        *(base + "!" * i for i in range(200)),
    ]
    candidates = (OrderMinHash(sketches=1, seed=seed) for seed in range(99))
    minhash = next(
        minhash for minhash in candidates if sketch_match_rate(*texts[:2], minhash)
    )
    clusters_df = near_duplicate_clusters(
        documents(spark, list(enumerate(texts))), minhash, 12_000
    )
    assert values(clusters_df, "class_id") == [0] + [1] * 200
    assert len(calls) == 1


def test_threshold_is_inclusive_and_word_order_matters(spark):
    bases = [generate_text(i, 104) for i in range(3)]
    words = bases[2].split()
    at_threshold = edited(bases[0], [10, 30, 50, 70])
    below = edited(bases[1], [0, 10, 30, 50, 70])
    texts = [
        *bases,
        at_threshold,
        below,
        " ".join(words[52:] + words[:52]),
        "Hi you",
        "hi, YOU",
    ]
    clusters_df = near_duplicate_clusters(documents(spark, list(enumerate(texts))))
    assert [
        cluster_id for _, cluster_id in values(clusters_df, "doc_id", "class_id")
    ] == [0, 1, 2, 0, 4, 5, 6, 6]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    duplicates_df = near_duplicate_clusters(docs).where("is_duplicate")
    assert values(duplicates_df, "doc_id", "class_id") == [
        (2, 1),
        (5, 4),
        (None, 1),
        (None, 4),
    ]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for i, row in enumerate(rows)
        if i not in (1, 4, 6, 10, 11)
    ]
    assert sort_by_id(drop_near_duplicates(docs).collect()) == sort_by_id(expected)


def test_empty_input(spark):
    assert near_duplicate_clusters(documents(spark, [])).collect() == []
