"""Test models against brute-force implementations, synthetic ground truth and held-out sales."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from saleslake.models import card_choice, forecast, segments, spend, tiers
from saleslake.queries import models
from saleslake.queries.common import read_lake_sales
from tests.support import make_df, run_sql, make_sale_row, make_sales_df, values


def brute_force_tiers(amounts: list, iterations: int) -> list[tuple]:
    centres = [
        amounts[math.ceil(sextile * len(amounts) / 6) - 1] for sextile in (1, 3, 5)
    ]
    for _ in range(iterations):
        clusters = [[], [], []]
        for amount in amounts:
            distances = [abs(amount - centre) for centre in centres]
            clusters[distances.index(min(distances))].append(amount)
        centres = [
            cluster[(len(cluster) - 1) // 2] if cluster else centre
            for cluster, centre in zip(clusters, centres)
        ]
    return [
        (i + 1, centres[i], len(cluster), cluster[0], cluster[-1])
        for i, cluster in enumerate(clusters)
        if cluster
    ]


@pytest.mark.parametrize(
    ("data", "iterations"),
    [("sample_dir", 20), ("sample_dir", 1), ("awkward_dir", 20), ("empty_dir", 20)],
)
def test_tiers_match_brute_force(spark, request, data, iterations):
    sales = read_lake_sales(spark, request.getfixturevalue(data))
    edge_case_rows = [
        make_sale_row(0, by="one"),
        *(make_sale_row(0, total=t, by="tied") for t in "1555555559"),
    ]
    sales = sales.union(
        make_sales_df(spark, edge_case_rows if data != "empty_dir" else [])
    )
    payments = values(sales.dropna(subset="total"), "payment_method", "total")
    assert sorted(tiers.spend_tiers(sales, iterations).collect()) == [
        (method, *tier)
        for method in sorted({method for method, _ in payments})
        for tier in brute_force_tiers(
            [total for sale_method, total in payments if sale_method == method],
            iterations,
        )
    ]


def test_segments_explain_variance_and_are_stable_after_repartition(
    spark, larger_sample_dir
):
    sql = "SELECT truck_id, hour(sold_at) AS hour, count(*) AS n FROM lake_transaction GROUP BY ALL"
    counts = run_sql(larger_sample_dir, sql).to_pandas()
    counts = counts.pivot(index="truck_id", columns="hour", values="n").fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    rows = sorted(models.truck_trading_segments(spark, larger_sample_dir).collect())
    totals_and_peaks = zip(counts.index, counts.sum(axis=1), counts.idxmax(axis=1))
    assert [row[:3] for row in rows] == list(totals_and_peaks)
    labels = np.array([row.segment for row in rows])
    within_cluster_sse = (
        (profiles - profiles.groupby(labels).transform("mean")).pow(2).to_numpy().sum()
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.25 * (profiles - profiles.mean()).pow(2).to_numpy().sum()
    )
    repartitioned = read_lake_sales(spark, larger_sample_dir).repartition(5)
    assert sorted(segments.trading_segments(repartitioned).collect()) == rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_small_group_of_night_trucks_forms_separate_segment(spark, partitions):
    day_trucks = spark.range(5000).selectExpr("id", "8 + id % 3 * 4 AS peak")
    night_trucks = spark.range(5000, 5005).selectExpr("id", "2L AS peak")
    # Derive off-peak sale counts from the base-9 digits of the id so each profile is unique.
    off_peak_exprs = (
        f"array_repeat({20 + i}L, int(id div {9**i} % 9))" for i in range(4)
    )
    hour_expr = (
        f"explode(concat(array_repeat(peak, 400), {', '.join(off_peak_exprs)})) AS hour"
    )
    sales = (
        day_trucks.union(night_trucks)
        .repartition(partitions)
        .selectExpr("id AS truck_id", hour_expr)
    )
    sales = sales.selectExpr(
        "truck_id", "make_timestamp_ntz(2026, 3, 1, hour, 0, 0) AS sold_at"
    )
    segment_counts = (
        segments.trading_segments(sales).groupBy("segment", "peak_hour").count()
    )
    assert values(segment_counts, "segment") == [0, 1, 2, 3]
    assert values(segment_counts, "peak_hour", "count") == [
        (2, 5),
        (8, 1667),
        (12, 1667),
        (16, 1666),
    ]


@pytest.mark.parametrize("profiles", [0, 1, 3, 5])
def test_segment_count_does_not_exceed_distinct_profiles(spark, profiles):
    rows = [
        make_sale_row(0, f"1{i % profiles}:00", truck=i) for i in range(3 * profiles)
    ]
    assignments = set(
        values(
            segments.trading_segments(make_sales_df(spark, rows)),
            "peak_hour",
            "segment",
        )
    )
    assert len(assignments) == profiles
    assert {segment for _, segment in assignments} == set(range(min(profiles, 4)))


def test_forecast_beats_baseline_without_data_leakage(spark, larger_sample_dir):
    sql = """
        WITH past AS (FROM lake_transaction WHERE sold_at < '2025-12-29'),
        wanted AS (
            SELECT truck_id, DATE '2025-12-29' + unnest(range(7))::INT AS day,
                   coalesce(sum(total), 0)
                       / (DATE '2025-12-29' - (SELECT min(sold_at)::DATE FROM past)) AS baseline
            FROM past GROUP BY truck_id)
        SELECT w.truck_id, day, baseline, coalesce(sum(total), 0)::DOUBLE AS actual
        FROM wanted w
        LEFT JOIN lake_transaction l ON l.truck_id = w.truck_id AND sold_at::DATE = day
        GROUP BY ALL ORDER BY 1, 2"""
    expected = run_sql(larger_sample_dir, sql).to_pandas()
    predictions = models.truck_revenue_forecast(spark, larger_sample_dir).sort(
        "truck_id", "sale_date"
    )
    predictions = predictions.toArrow().to_pandas()
    assert np.allclose(
        predictions[["actual_revenue", "baseline_revenue"]],
        expected[["actual", "baseline"]],
    )
    assert (predictions.forecast_revenue >= 0).all()
    error = (predictions.forecast_revenue - expected.actual).abs().sum()
    assert error <= 0.7 * (expected.baseline - expected.actual).abs().sum()

    training_sales = read_lake_sales(spark, larger_sample_dir).where(
        "sold_at < '2025-12-29'"
    )
    train_only_forecast = forecast.forecast_revenue(
        training_sales, date(2025, 12, 29)
    ).sort("truck_id", "sale_date")
    assert [row.forecast_revenue for row in train_only_forecast.collect()] == list(
        predictions.forecast_revenue
    )


def test_forecast_follows_weekly_pattern_and_is_zero_for_inactive_trucks(spark):
    mondays = [date(2026, 1, 5) + timedelta(weeks=i) for i in range(5)]
    totals_with_outlier = ["9", "9", "900", "9"]
    active_sales = [
        make_sale_row(0, f"{day} 12:00", total)
        for day, total in zip(mondays, totals_with_outlier)
    ]
    inactive_sales = [make_sale_row(0, f"{day} 12:00", truck=2) for day in mondays[:2]]
    refunds = [make_sale_row(0, f"{day} 12:00", "-1", truck=3) for day in mondays[:4]]
    predictions = forecast.forecast_revenue(
        make_sales_df(spark, active_sales + inactive_sales + refunds), mondays[4]
    )
    assert predictions.count() == 21
    nonzero_predictions = predictions.where("forecast_revenue != 0")
    assert values(nonzero_predictions, "truck_id", "sale_date", "forecast_revenue") == [
        (1, mondays[4], pytest.approx(9))
    ]
    assert (
        forecast.forecast_revenue(
            make_sales_df(spark, active_sales), mondays[0]
        ).count()
        == 0
    )


def test_card_model_beats_base_rate_on_held_out_sales(spark, larger_sample_dir):
    sql = """SELECT count(*) FILTER (sold_at >= '2025-12-29') AS later,
                    avg((payment_method = 'card')::INT)
                        FILTER (sold_at < '2025-12-29' AND payment_method IN ('card', 'cash'))
             FROM lake_transaction"""
    holdout_count, base_rate = run_sql(larger_sample_dir, sql).to_pylist()[0].values()
    scored = models.card_payment_model(spark, larger_sample_dir).toArrow().to_pandas()
    assert (
        len(scored) == holdout_count
        and scored.card_probability.between(0, 1, "neither").all()
    )

    labelled = scored[scored.payment_method.isin(["card", "cash"])]

    def log_loss(probability) -> float:
        return -np.log(
            np.where(labelled.payment_method == "card", probability, 1 - probability)
        ).mean()

    assert log_loss(labelled.card_probability) <= 0.8 * log_loss(base_rate)


@pytest.mark.parametrize(
    "training",
    [[], [make_sale_row(1)] * 50, [make_sale_row(1, by="cash", reader=False)]],
)
def test_card_model_returns_valid_probabilities_for_degenerate_data(spark, training):
    unseen_rows = [
        make_sale_row(2, total=None, truck=9, rating=None),
        make_sale_row(3, total="-99999999", rating=-7),
    ]
    model = card_choice.fit_card_model(make_sales_df(spark, training))
    scored = model.score(make_sales_df(spark, unseen_rows))
    assert [
        0 < probability < 1 for probability in values(scored, "card_probability")
    ] == [True, True]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_regression_matches_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT 1 AS intercept, (payment_method = 'card')::INT AS card, fsa_rating,
                    has_card_reader::INT AS has_card_reader, (isodow(sold_at) > 5)::INT AS weekend,
                    total::DOUBLE AS total
             FROM lake_transaction WHERE payment_method IN ('card', 'cash')"""
    features = run_sql(data_dir, sql).to_pandas().dropna()
    totals = features.pop("total")
    coefficients = np.linalg.lstsq(features.to_numpy(float), totals)[0]
    assert models.spend_regression(spark, data_dir).collect() == [
        (term, pytest.approx(value), len(totals))
        for term, value in zip(features, coefficients)
    ]


@pytest.mark.parametrize("size", [0, 40])
def test_rank_deficient_regression_returns_null_coefficients(spark, size):
    rows = [
        make_sale_row(
            i,
            f"2026-03-0{1 + i % 7}",
            str(i),
            reader=method == "card",
            rating=i % 5,
            by=method,
        )
        for i, method in enumerate(["card", "cash"] * (size // 2))
    ]
    fit = spend.spend_regression(make_sales_df(spark, rows))
    assert values(fit, "coefficient", "observations") == [(None, size)] * 5


def test_uplift_recovers_simulated_card_premium(spark):
    rng = Random(4)
    truck_methods = [(1, "card")] * 1800 + [(1, "cash")] * 1200 + [(2, "cash")] * 500
    rows = []
    for i, (truck, method) in enumerate(truck_methods):
        amount = (12 if method == "card" else 10) * rng.lognormvariate(0, 0.1)
        rows.append(
            make_sale_row(
                i, total=f"{amount:.2f}", truck=truck, reader=truck == 1, by=method
            )
        )
    dirty_rows = [
        *rows[:200],
        make_sale_row(-1, total="-12"),
        make_sale_row(-2, total=None),
        make_sale_row(-3, by="voucher"),
    ]
    truck_rows = [(1, "Alpha", 1), (2, "Bravo", 0), (3, "Idle", None)]
    trucks = make_df(
        spark, "truck_id bigint, truck_name string, has_card_reader int", truck_rows
    )

    estimates = spend.card_uplift(make_sales_df(spark, rows + dirty_rows), trucks)
    alpha, bravo, idle = sorted(estimates.collect())
    assert (alpha.action, alpha.card_sales, alpha.sales_moved) == (
        "offer_incentive",
        1800,
        120,
    )
    assert (bravo.action, bravo.sales_moved) == ("fit_reader", pytest.approx(300))
    uplifts = [truck.revenue_uplift for truck in (alpha, bravo, idle)]
    assert uplifts == pytest.approx([2 * 120, 2 * 300, 0], rel=0.05)
