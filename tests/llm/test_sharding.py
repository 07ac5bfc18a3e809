"""Test the largest differencing method (Karmarkar-Karp) and shard assignment."""

import zlib
from collections import Counter, defaultdict
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from saleslake.llm.sharding import (
    assign_shards,
    largest_differencing,
    with_shards,
    write_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_by_id,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import values


def loads(sizes: list[int], num_shards: int) -> list[int]:
    assignments = largest_differencing(sizes, num_shards)
    return [
        sum(s for s, shard in zip(sizes, assignments) if shard == i)
        for i in range(num_shards)
    ]


def assert_contiguous_positions(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_largest_differencing_on_known_examples():
    # Greedily assigning the largest item to the least loaded shard would give 17 and 13.
    assert loads([8, 7, 6, 5, 4], 2) == [16, 14]
    assert loads([8, 7, 6, 5, 4], 3) == [11, 11, 8]


@given(st.lists(st.integers(1, 10**6), max_size=30), st.integers(1, 6))
def test_shard_loads_match_reference_implementation(sizes, num_shards):
    partials = [([size] + [0] * (num_shards - 1), i) for i, size in enumerate(sizes)]
    while len(partials) > 1:
        partials.sort(key=lambda item: (item[0][-1] - item[0][0], item[1]))
        (first, i), (second, _), *rest = partials
        partials = [
            (sorted(map(sum, zip(first, reversed(second))), reverse=True), i),
            *rest,
        ]
    assert loads(sizes, num_shards) == (partials[0][0] if sizes else [0] * num_shards)


def test_multilevel_sharding_balances_skew_regardless_of_partitioning(spark):
    rng = Random(1)
    rows = [(i, f"{i}" + "x" * int(rng.lognormvariate(4, 1))) for i in range(3000)]
    rows += [(3000 + i, "a copy of one text" * 2) for i in range(900)]
    docs = documents(spark, rows)
    assignments = sorted(assign_shards(docs, 5, block_groups=40).collect())

    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert (
        max(shard_sizes.values()) - min(shard_sizes.values()) < 0.001 * shard_sizes[0]
    )
    assert len({row.shard for row in assignments[3000:]}) == 1
    assert_contiguous_positions(assignments)
    assert (
        sorted(assign_shards(docs.repartition(7), 5, block_groups=40).collect())
        == assignments
    )


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assignments_df = assign_shards(docs, 40)
    encoded = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assert values(assignments_df, "doc_id", "size", "text_crc32") == sort_by_id(
        [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    )
    assert set(values(assignments_df, "shard")) == set(
        range(len({data for _, data in encoded}))
    )
    assert_contiguous_positions(assignments_df.collect())

    sharded_df = with_shards(docs.selectExpr("*", "'old' AS shard"), 40)
    assert values(sharded_df, "doc_id", "shard", "slot") == values(
        assignments_df, "doc_id", "shard", "slot"
    )
    assert sort_by_id(sharded_df.drop("shard", "slot").collect()) == sort_by_id(
        [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()]
    )


def test_preserves_values_of_nearly_identical_rows(spark):
    docs = spark.range(16).selectExpr(
        "7L AS doc_id",
        "IF(bit_get(id, 0) = 0, '', NULL) AS text",
        "timestamp_micros(bit_get(id, 1)) AS fetched_at",
        "CAST(timestamp_micros(bit_get(id, 2)) AS timestamp_ntz) AS stored_at",
        "map('revision', bit_get(id, 3)) AS tags",
    )
    result = with_shards(docs, 2).collect()
    assert sorted(str(row[:-2]) for row in result) == sorted(
        str(row[:]) for row in docs.collect()
    )
    assert_contiguous_positions(result)


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [(i, "x" * i) for i in range(30)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={n}" for n in "012"
    }
    assert (
        values(spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text") == rows
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 40).collect() == []
