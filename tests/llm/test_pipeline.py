"""Test the five corpus pipeline stages individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from saleslake.sources.scratch import materialize, get_checkpoint_root
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, values

BENCHMARK_ITEM = generate_text("a made-up benchmark item", 30)


def write_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_drop_expected_rows_and_match_end_to_end_run(spark, tmp_path):
    languages = enumerate(list(SYLLABLES) * 30, 100)
    clean_rows = [
        (i, generate_text(i, 99, lang), lang, f"s{i % 4}") for i, lang in languages
    ]
    bad_rows = [
        (200, "12 34 !!", "north", "s0"),
        (201, *clean_rows[0][1:]),
        (202, edited(clean_rows[1][1], [40]), *clean_rows[1][2:]),
        (203, f"{generate_text('host', 80)} {BENCHMARK_ITEM}", "north", "s1"),
    ]
    data_dir = write_data_dir(spark, tmp_path, clean_rows + bad_rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(values(docs, "doc_id"))

    clean_ids = [row[0] for row in clean_rows]
    assert ids_by_stage[:3] == [
        [*clean_ids, 201, 202, 203],
        [*clean_ids, 203],
        clean_ids,
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and len(ids_by_stage[3]) == pytest.approx(
        1.5 * len(clean_rows), abs=2
    )
    assert max(Counter(ids_by_stage[3]).values()) == 2
    assert set(values(docs, "shard")) == set(range(40))

    checkpoint_count = len(get_checkpoint_root(spark).children())
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        docs.collect()
    )
    assert len(get_checkpoint_root(spark).children()) == checkpoint_count + 1


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_only_unchanged_input_rows(spark, tmp_path, name, rows):
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).drop(
        "shard", "slot"
    )
    output_rows = set(map(tuple, result.collect()))
    assert result.columns == docs.columns and bool(output_rows) == bool(rows)
    assert output_rows <= {(*row, *CONFLICTING_COLUMNS) for row in rows}
