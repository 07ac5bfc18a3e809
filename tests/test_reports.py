"""Test reports against hand-calculated results on a small sales dataset."""

from datetime import date

import pytest

from saleslake.functions.times import TimeRange
from saleslake.reports import dashboard, payments, rankings, ratings, revenue
from tests.support import at, make_sale_row, make_sales_df, values


@pytest.fixture(scope="module")
def sales(spark):
    return make_sales_df(
        spark,
        [
            make_sale_row(1, "2026-02-28 10:00", "7"),
            make_sale_row(2, "2026-02-28 10:30", "5"),
            make_sale_row(3, "2026-02-28 23:59:59", "7", 2, "Bravo"),
            make_sale_row(4, "2026-03-02 00:00", "5", 2, "Bravo"),
            make_sale_row(
                5, "2026-03-02 10:00", None, 3, "Charlie", rating=2, by="cash"
            ),
            make_sale_row(6, "2026-03-02 10:45", "3", 4, None, rating=None, by="cash"),
        ],
    )


def test_ties_break_by_name_and_null_truck_names_count_only_in_totals(sales):
    assert values(
        rankings.revenue_by_truck(sales), "position", "truck_name", "revenue"
    ) == [
        (1, "Alpha", 12),
        (2, "Bravo", 12),
        (3, "Charlie", 0),
    ]
    assert rankings.kpi_summary(sales).collect() == [
        (27, 6, "Alpha", 12, "Charlie", "$27.00", "6", "$12.00")
    ]


def test_amount_statistics(sales):
    assert sorted(payments.payment_amount_stats(sales).collect()) == [
        ("card", 4, 5, 7, 6.0, 6, 5),
        ("cash", 1, 3, 3, 3.0, 3, 3),
    ]


def test_rating_stats_count_non_null_amounts_and_rows_separately(sales):
    assert sorted(ratings.rating_stats(sales).collect()) == [
        (2, None, 0, 1),
        (5, 6.0, 4, 4),
    ]


def test_days_without_sales_are_omitted(sales):
    assert dict(revenue.daily_revenue(sales).collect()) == {
        "2026-02-28": 19,
        "2026-03-02": 8,
    }
    assert dict(revenue.hourly_revenue(sales).collect()) == {0: 5, 10: 15, 23: 7}
    assert revenue.avg_daily_revenue(sales).collect() == [(2, 13.5)]
    assert revenue.revenue_drop_by_truck(sales).count() == 0


def test_weekly_revenue_range_includes_start_and_excludes_end(sales):
    period = TimeRange(at("2026-02-28 10:30"), at("2026-03-02 10:45"))
    assert sorted(revenue.weekly_revenue(sales, period).collect()) == [
        (date(2026, 2, 23), 2, 1, 12),
        (date(2026, 3, 2), 2, 1, 5),
    ]


def test_key_insights_are_formatted_as_text(sales):
    card_insights = (
        dashboard.key_insights(sales).where("subject = 'card'").drop("subject")
    )
    assert dict(card_insights.collect()) == {
        "heading": "CARD",
        "transactions": "4",
        "share": "66.67%",
        "min": "$5.00",
        "max": "$7.00",
        "mean": "$6.00",
        "median": "$6.00",
        "mode": "$5.00",
    }


def test_constant_amounts_give_null_t_statistic_and_correlation(spark):
    rows = [
        make_sale_row(i, total="0.1", truck=i % 3, rating=i % 3) for i in range(300)
    ]
    card_sales = make_sales_df(spark, rows).repartition(7)
    all_sales = card_sales.union(
        make_sales_df(spark, [make_sale_row(0, total="0.7", by="cash")] * 30)
    )
    assert values(payments.card_cash_by_truck(all_sales), "welch_t") == [None] * 3
    correlations = ratings.rating_spend_correlation(card_sales)
    assert (
        values(correlations, "observations", "pearson", "spearman")
        == [(3, None, None)] * 3
    )
