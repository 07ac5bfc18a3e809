"""Tests for detecting exact and edited leaks of synthetic benchmark items."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from saleslake.llm import hash_filter
from saleslake.llm.decontamination import contamination, drop_contaminated, find_leaks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_by_id,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, values

BENCHMARK_ITEMS = [(i, generate_text(f"item {i}", 40)) for i in range(20)]


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


def embed_passage(passage: str, seed: object) -> str:
    return f"{generate_text((seed, 'before'), 90)} {passage}\n{generate_text((seed, 'after'), 50)}"


@pytest.mark.parametrize("filter_words", [hash_filter.MAX_FILTER_WORDS, 1])
def test_detects_edited_copies_without_false_positives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(hash_filter, "MAX_FILTER_WORDS", filter_words)
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    passages = [
        BENCHMARK_ITEMS[0][1].upper().replace(" ", ", "),
        edited(BENCHMARK_ITEMS[1][1], range(2, 38, 5)),
        " ".join(word for position, word in enumerate(words[2]) if position % 10 != 5),
        " ".join([*words[3][:20], "so to speak", *words[3][20:]]),
        " ".join(words[4][10:23]),
        " ".join(words[5][10:22]),
        " ".join(reversed(words[6])),
        *[""] * 100,
    ]
    docs = documents(
        spark, [(i, embed_passage(passage, i)) for i, passage in enumerate(passages)]
    )
    assert sorted(find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS)).collect()) == [
        (0, 0, 1),
        (1, 1, (2 * 32 - 8) / 80),
        (2, 2, (2 * 36 - 4) / 80),
        (3, 3, (2 * 40 - 3) / 80),
        (4, 4, 2 * 13 / 80),
    ]


def test_detects_high_frequency_item(spark):
    rows = [
        (i, BENCHMARK_ITEMS[0][1] if i % 3 == 0 else generate_text(i, 40))
        for i in range(300)
    ]
    assert values(
        find_leaks(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)), "doc_id"
    ) == list(range(0, 300, 3))


@pytest.mark.parametrize(
    ("item_words", "start", "length", "edits"),
    [(40, 0, 13, []), (60, 40, 20, []), (16, 4, 8, []), (40, 10, 16, [5, 10])],
    ids=["first words", "last words", "half of a short item", "edited twice"],
)
def test_detects_high_frequency_excerpt(spark, item_words, start, length, edits):
    item = generate_text("excerpted", item_words)
    excerpt = edited(" ".join(item.split()[start : start + length]), edits)
    rows = [
        (i, f"{generate_text(i, 30, 'south')} {'' if i % 3 else excerpt}")
        for i in range(300)
    ]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, [*BENCHMARK_ITEMS, (99, item)])
    )
    expected_score = (2 * length - 3 * len(edits)) / (2 * item_words)
    assert sorted(leaks.collect()) == [
        (i, 99, expected_score) for i in range(0, 300, 3)
    ]


def test_ignores_instruction_shared_by_all_items(spark):
    instruction = generate_text("instruction", 15, "east")
    items = benchmark(
        spark, [(item_id, f"{instruction} {text}") for item_id, text in BENCHMARK_ITEMS]
    )
    docs = documents(
        spark,
        [
            (1, f"{instruction} {generate_text(1, 3000)}"),
            (2, embed_passage(BENCHMARK_ITEMS[7][1], 2)),
        ],
    )
    assert values(find_leaks(docs, items), "doc_id", "item_id") == [(2, 7)]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    shared_text = rows[3][1]
    suffix = " ".join(rows[-1][1].split()[-20:])
    items = [(3, shared_text), (2, shared_text), (2, shared_text), (None, suffix)]
    items += [(4, None), (5, ""), (6, "sk ra")]
    docs, items = map(
        with_clashing_columns, (documents(spark, rows), benchmark(spark, items))
    )

    def expected_row(doc_id, text):
        if text == shared_text:
            return doc_id, True, 2, 2, 1
        return (
            (doc_id, True, 1, None, 1)
            if text == rows[-1][1]
            else (doc_id, False, 0, None, 0)
        )

    assert sort_by_id(contamination(docs, items).collect()) == sort_by_id(
        [expected_row(*r[:2]) for r in rows]
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS) for row in rows if not expected_row(*row[:2])[1]
    ]
    assert sort_by_id(drop_contaminated(docs, items).collect()) == sort_by_id(
        clean_rows
    )


def test_handles_empty_input(spark):
    assert (
        contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select(xxhash64("id").alias("hash"), "id")
    hashes = hashes_df.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    filter_broadcast = hash_filter.broadcast_filter(hashes_df.where("id < 999"), "hash")
    matches = filter_broadcast.value.may_contain(hashes)
    assert matches[:999].all() and matches[999:].mean() < 0.002
