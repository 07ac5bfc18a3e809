"""Tests for line-chunk deduplication against a brute-force reference implementation."""

from collections import deque
from random import Random

import pytest
import xxhash

from saleslake.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from saleslake.session import session_settings
from tests.llm.corpus import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SPARK_HASH_SEED = 42


def meets_min_lines(chunk: list[str], chunking: ChunkingConfig) -> bool:
    return sum(bool(line.strip()) for line in chunk) >= chunking.min_lines


def split_into_chunks(text: str, chunking: ChunkingConfig) -> list[list[str]]:
    chunks = [[]]
    hashes = deque(maxlen=chunking.window_lines)
    for line in text.split("\n"):
        chunks[-1].append(line)
        hashes.appendleft(xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED))
        rolling_hash = 0
        for lag, line_hash in enumerate(hashes):
            rolling_hash ^= (line_hash << lag | line_hash >> 64 - lag) % 2**64
        is_divisible = (
            rolling_hash - (rolling_hash >> 63 << 64)
        ) % chunking.average_lines == 0
        if is_divisible and meets_min_lines(chunks[-1], chunking):
            chunks.append([])
    if len(chunks) > 1 and not meets_min_lines(chunks[-1], chunking):
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    return [chunk for chunk in chunks if chunk]


def brute_force_deduplicate_chunks(
    rows: list[tuple], chunking: ChunkingConfig
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sort_by_id({row[:2] for row in rows}):
        retained_lines, removed_sizes = [], []
        for chunk in map(tuple, split_into_chunks(text or "", chunking)):
            if (
                chunk in seen
                and sum(bool(line.strip()) for line in chunk) >= chunking.min_lines
            ):
                removed_sizes.append(len(chunk))
            else:
                retained_lines += chunk
            seen.add(chunk)
        counts = (
            len(retained_lines) + sum(removed_sizes),
            sum(removed_sizes),
            len(removed_sizes),
        )
        results[doc_id, text] = (doc_id, "\n".join(retained_lines), *counts)
    return sort_by_id([results[row[:2]] for row in rows])


def make_shuffled_passage_docs() -> list[tuple]:
    rng = Random(3)
    passages = [
        [generate_text((i, line), 4) for line in range(i + 1)] for i in range(15)
    ] + [["", " "]]
    return [
        (
            doc_id,
            "\n".join(
                line for passage in rng.choices(passages, k=4) for line in passage
            ),
        )
        for doc_id in range(100, 160)
    ]


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(window_lines=3, average_lines=4, min_lines=3),
        ChunkingConfig(2, 3, 2, 1),
    ],
    ids=["default", "longer chunks", "colliding fingerprints"],
)
def test_removes_duplicate_chunks_after_first_occurrence(spark, chunking):
    rows = make_shuffled_passage_docs() + make_edge_case_rows()
    result = remove_repeated_chunks(
        with_clashing_columns(documents(spark, rows)), chunking
    )
    expected = brute_force_deduplicate_chunks(rows, chunking)
    assert sum(row[-1] for row in expected) > 50
    assert sort_by_id(result.collect()) == expected


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(3, 4, 3)], ids=["default", "longer"]
)
def test_removes_all_lines_from_exact_duplicate(spark, chunking):
    texts = [
        separator.join(
            generate_text((length, separator, suffix, line), 5)
            for line in range(length)
        )
        + suffix
        for length in range(chunking.min_lines, 12)
        for separator in ("\n", "\n\n \n")
        for suffix in ("", "\n\n")
    ]
    rows = list(enumerate(texts * 2))
    result = sort_by_id(
        remove_repeated_chunks(documents(spark, rows), chunking).collect()
    )
    assert [row[1] for row in result] == texts + [""] * len(texts)
    assert all(
        num_removed == num_lines
        for _, _, num_lines, num_removed, _ in result[len(texts) :]
    )


def test_preserves_single_repeated_line(spark):
    rows = list(enumerate(["a heading", "\na heading\n \n"] * 2))
    result = sort_by_id(remove_repeated_chunks(documents(spark, rows)).collect())
    assert [row[:2] for row in result] == rows


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = [generate_text(line, 5) for line in range(60)]
    rows = [
        (i, "\n".join([*(f"own {i} {k}" for k in range(i)), *passage]))
        for i in range(6)
    ]
    removed_counts = [
        row[3]
        for row in sort_by_id(remove_repeated_chunks(documents(spark, rows)).collect())
    ]
    assert removed_counts[0] == 0 and min(removed_counts[1:]) >= 40


def test_deduplicates_document_with_many_chunks(spark):
    text = "\n".join(map(str, range(400_000)))
    rows = [(1, text), (2, f"one more line\n{text}")]
    result = remove_repeated_chunks(documents(spark, rows))
    assert sort_by_id(result.collect()) == brute_force_deduplicate_chunks(
        rows, ChunkingConfig()
    )


def test_shuffles_text_only_once(spark, tmp_path):
    documents(spark, make_shuffled_passage_docs()).write.parquet(str(tmp_path / "docs"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_repeated_chunks(spark.read.parquet(str(tmp_path / "docs")))
        result.collect()
    plan_lines = result._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("ReusedExchange" in line and "text#" in line for line in plan_lines)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
