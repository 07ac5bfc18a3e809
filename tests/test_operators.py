"""Test the distributed operators against plain Python reference implementations."""

import math
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor

from saleslake.operators import cumulative
from saleslake.operators.components import component_roots
from saleslake.operators.dedup import (
    dedup_transactions,
    first_per_key,
    id_span,
    drop_existing_transactions,
)
from saleslake.operators.ranking import with_position
from tests.support import (
    at,
    make_df,
    make_sale_row,
    make_sales_df,
    make_star_schema,
    make_source_sale_row,
    values,
)


def test_positions_are_consecutive_across_partitions(spark):
    rng = Random(1)
    rows = [(i % 3 // 2, rng.choice([0, rng.randrange(50)]), i) for i in range(900)]
    scores = make_df(spark, "league int, score int, no int", rows)
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))

    overall = with_position(scores, [desc("score"), "no"])
    assert len(overall.inputFiles()) > 1
    assert values(overall, "position", "no") == list(
        enumerate((r[2] for r in sorted_rows), 1)
    )

    per_league = with_position(scores, [desc("score"), "no"], within=["league"])
    assert values(per_league, "league", "position", "no") == [
        (league, position, row[2])
        for league in (0, 1)
        for position, row in enumerate(
            (row for row in sorted_rows if row[0] == league), 1
        )
    ]


def test_running_totals_accumulate_across_blocks(spark):
    weights = [i % 7 for i in range(100)]
    rows = [
        (group, i - 50, weight) for group in "ab" for i, weight in enumerate(weights)
    ]
    result = cumulative.with_running_total(
        make_df(spark, "g string, x int, w int", rows),
        ["g"],
        "x",
        "w",
        floor(col("x") / 9),
    )
    assert values(result, "g", "x", "running_total", "group_total") == [
        (group, i - 50, total, sum(weights))
        for group in "ab"
        for i, total in enumerate(accumulate(weights))
    ]


def test_order_statistics(spark):
    rng = Random(2)
    groups = {
        size: sorted(Decimal(rng.randrange(-300, 900)) / 8 for _ in range(size))
        for size in (1, 2, 3, 4, 19, 20, 21, 500)
    }
    rows = [
        (size, *item)
        for size, amounts in groups.items()
        for item in Counter(amounts).items()
    ]
    histogram = make_df(spark, "size int, total decimal(18,4), count bigint", rows)

    medians = cumulative.exact_median(histogram, ["size"], "total", "median")
    assert dict(medians.collect()) == {
        size: statistics.median(xs) for size, xs in groups.items()
    }

    quantile = Fraction(19, 20)
    block = cumulative.amount_block("total")
    ranks = {"p95": cumulative.quantile_rank(quantile)}
    result = cumulative.values_at_ranks(histogram, ["size"], "total", block, ranks)
    assert dict(result.collect()) == {
        n: xs[math.ceil(quantile * n) - 1] for n, xs in groups.items()
    }


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([], id="none"),
        pytest.param(
            list(pairwise(Random(3).sample(range(200), 200))), id="shuffled chain"
        ),
        pytest.param([(99, node) for node in range(100)], id="hub"),
        pytest.param(
            [tuple(Random(seed).choices(range(90), k=2)) for seed in range(70)],
            id="random",
        ),
    ],
)
def test_connected_components(spark, links):
    components = {node: {node} for link in links for node in link}
    for left, right in links:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        sorted(component_roots(make_df(spark, "a bigint, b bigint", links)).collect())
        == expected
    )


def test_first_per_key_keeps_whole_row_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, 5, None), (1, 5, "z"), (1, 6, "b"), (None, None, None)]
    df = make_df(spark, "k int, n int, `x.y` string", rows)
    deduplicated = first_per_key(df, ["k"], count_as="copies")
    assert set(deduplicated.collect()) == {(1, 5, "z", 4), (None, None, None, 1)}


def test_dedup_keeps_earliest_row_and_is_noop_without_id_column(spark):
    sales = make_sales_df(
        spark,
        [
            make_sale_row(5, "11:20", "0"),
            make_sale_row(5, "11:10", "9"),
            make_sale_row(6),
        ],
    )
    assert values(dedup_transactions(sales), "transaction_id", "sold_at", "copies") == [
        (5, at("11:10"), 2),
        (6, at("10:00"), 1),
    ]
    assert dedup_transactions(sales.drop("transaction_id")).count() == 3


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [3, 4, 5],
        [-(2**63), -1, 0, 2**63 - 1],
        Random(5).sample(range(-999, 999), 40),
    ],
)
def test_drops_existing_transactions_for_any_id_distribution(spark, ids):
    batch = make_sales_df(spark, [make_sale_row(key) for key in ids])
    existing_sales = make_sales_df(
        spark, [make_sale_row(key) for key in [*ids[::2], *ids[::2], 5000]]
    )
    new_sales = drop_existing_transactions(
        batch, existing_sales, batch.agg(id_span()).first()[0]
    )
    assert values(new_sales, "transaction_id") == sorted(ids[1::2])


def test_first_uploads_keeps_earliest_valid_upload(spark):
    uploads = [
        make_source_sale_row(1, "10:00", cents=1, truck=99, arrived="10:01"),
        make_source_sale_row(1, None, cents=2, arrived="10:02"),
        make_source_sale_row(1, "10:00", cents=None, arrived="10:03"),
        make_source_sale_row(1, "10:00", cents=4, arrived="10:03"),
        make_source_sale_row(1, "09:00", cents=3, arrived="10:04"),
    ]
    assert values(make_star_schema(spark, uploads).first_uploads(), "total") == [4]
