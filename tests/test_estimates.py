"""Tests that approximate reports stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from saleslake.queries import estimates
from saleslake.queries.common import read_lake_sales
from saleslake.reports.estimates import QUANTILE_PERCENTS, sample_transactions
from tests.support import run_sql, values


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sorted_amounts(data_dir: str) -> dict[str, list[float]]:
    sql = """SELECT payment_method, list(total::DOUBLE ORDER BY total) FROM lake_transaction
             WHERE total IS NOT NULL GROUP BY 1"""
    return dict(row.values() for row in run_sql(data_dir, sql).to_pylist())


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_method = sorted_amounts(data_dir)
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(amounts_by_method, QUANTILE_PERCENTS)
    )
    for method, percent, count, amount in rows:
        amounts = amounts_by_method[method]
        tolerance = 0.001 * count + 1
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_popular_prices_match_exact_frequencies_within_tolerance(spark, data_dir):
    rows = estimates.approx_popular_prices(spark, data_dir).collect()
    for method, amounts in sorted_amounts(data_dir).items():
        approx_counts = {
            row.total: row.approx_count for row in rows if row.payment_method == method
        }
        exact_counts, row_count = Counter(amounts), len(amounts)
        assert {
            total for total, count in exact_counts.items() if count >= 0.01 * row_count
        } <= set(approx_counts)
        for total, estimate in approx_counts.items():
            assert (
                exact_counts[total]
                >= 0.005 * row_count
                >= abs(estimate - exact_counts[total])
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT grain, date_trunc(grain, sold_at)::DATE, count(*),
                    count(DISTINCT transaction_id), count(DISTINCT truck_id)
             FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM lake_transaction)
             GROUP BY 1, 2 ORDER BY 1, 2"""
    exact_rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    approx_rows = sorted(estimates.approx_distinct_counts(spark, data_dir).collect())
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_preview_is_within_six_standard_errors(spark, data_dir):
    sql = """SELECT sum(n)::DOUBLE, 18 * sqrt(sum(n * n)), sum(r), 18 * sqrt(sum(r * r))
             FROM (SELECT count(*) AS n, sum(total)::DOUBLE AS r FROM lake_transaction
                   GROUP BY transaction_id)"""
    expected = [value or 0 for value in run_sql(data_dir, sql).to_pylist()[0].values()]
    (preview,) = estimates.sampled_dashboard_preview(spark, data_dir).collect()
    assert preview.est_transactions == 10 * preview.sample_rows
    assert abs(preview.est_transactions - expected[0]) <= expected[1]
    assert abs(preview.est_revenue - expected[2]) <= expected[3]


def test_sampling_keeps_whole_transactions_regardless_of_partitioning(
    spark, sample_dir
):
    sales_df = read_lake_sales(spark, sample_dir)
    sampled_ids = values(sample_transactions(sales_df), "transaction_id")
    assert (
        Counter(sampled_ids).items()
        <= Counter(values(sales_df, "transaction_id")).items()
    )
    assert (
        values(sample_transactions(sales_df.repartition(5)), "transaction_id")
        == sampled_ids
    )
    assert set(
        values(sample_transactions(sales_df, one_in=25), "transaction_id")
    ) < set(sampled_ids)
