"""Tests for parsing, money, date/time and object key column expressions."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from saleslake.functions import money, parsing, times
from saleslake.functions.object_keys import key_hour
from saleslake.functions.times import TimeRange
from tests.support import at, make_df, values


def evaluate(spark, data_type: str, inputs, expr_fn) -> dict:
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(df.select("x", expr_fn(col("x"))).collect())


def test_parses_integers(spark):
    expected = {"7": 7, "7.00": 7, " +007 ": 7, "-0": 0, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["7.5", "7.", "1e3", "７", "7\n", "\t7", str(2**63), "", None]
    )
    assert evaluate(spark, "string", expected, parsing.parse_whole) == expected


def test_parse_time_returns_null_for_invalid_date_or_format(spark):
    expected = {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)}
    expected |= dict.fromkeys(
        [
            "2026-02-30 10:00:00",
            "2026-03-01",
            "2026-03-01T10:00:00",
            "0000-01-01 00:00:00",
            None,
        ]
    )
    assert evaluate(spark, "string", expected, parsing.parse_time) == expected


def test_parse_flag_is_true_for_nonzero_integer_part(spark):
    expected = dict.fromkeys(["1", "2", "-1", "1.9", "010", "9" * 40], True)
    expected |= dict.fromkeys(["0", "0.5", "-0.9", "NA", None], False)
    assert evaluate(spark, "string", expected, parsing.parse_flag) == expected


def test_money_text_rounds_half_to_even(spark):
    cases = {"1234.5": "$1,234.50", "-3": "$-3.00", "0.125": "$0.12", "0.135": "$0.14"}
    expected = {Decimal(amount): text for amount, text in cases.items()} | {None: None}
    assert evaluate(spark, "decimal(18,4)", expected, money.money_text) == expected


def test_format_percent(spark):
    actual = evaluate(
        spark, "bigint", [2198, 2124], lambda x: money.format_percent(x, lit(4322))
    )
    assert actual == {2198: "50.86%", 2124: "49.14%"}


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**13)), min_size=30
    )
)
def test_ratio_rounding_matches_exact_fractions(spark, ratios):
    ties = [(unscaled, 2) for unscaled in range(-500, 501, 100)]
    near_tie = [(50 * 10**13 + 1, 10**13)]
    rows = [
        (Decimal(unscaled).scaleb(-4), count)
        for unscaled, count in ratios + ties + near_tie
    ]
    rounded_col = money.ratio_to_hundredths(col("amount"), col("n"))
    result_df = make_df(spark, "amount decimal(28,4), n bigint", rows).select(
        "*", rounded_col
    )
    for amount, count, actual in result_df.collect():
        assert Fraction(actual) == round(Fraction(amount) / count, 2)


def test_equivalent_fractions_produce_same_mean(spark):
    rows = [(Decimal("0.1") * count, count) for count in range(1, 50)]
    means_df = make_df(spark, "amount decimal(28,4), n bigint", rows).select(
        money.amount_per(col("amount"), col("n")).alias("mean")
    )
    assert set(values(means_df, "mean")) == {0.1}


def test_datetime_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_df = make_df(spark, "t timestamp_ntz", [(at("2026-03-08 02:30:15.5"),)])
    seconds_since_midnight = times.seconds_between(
        times.time_literal(at("2026-03-08")), col("t")
    )
    row = dst_gap_df.select(
        times.format_time(col("t")),
        times.date_key("t"),
        times.week_of("t"),
        seconds_since_midnight,
    ).first()
    assert tuple(row) == (
        "2026-03-08 02:30:15",
        "2026-03-08",
        date(2026, 3, 2),
        Decimal("9015.5"),
    )


def test_parses_partition_hour_from_object_key(spark):
    expected = {
        "year=2026/month=9/day=30/hour=23/a.parquet": datetime(2026, 9, 30, 23),
        "lake/year=2026/month=10/day=01/hour=05/b.parquet": datetime(2026, 10, 1, 5),
        "year=2026/month=11/day=31/hour=1/c.parquet": None,
        "year=2026/month=12/day=1/hour=24/d.parquet": None,
        "year=2026/month=12/day=1/e.parquet": None,
        "results/query.csv": None,
    }
    assert evaluate(spark, "string", expected, key_hour) == expected


def test_time_range_containment_and_validation():
    morning = TimeRange(at("09:00"), at("12:00"))
    assert TimeRange().covers(morning) and TimeRange(since=at("09:00")).covers(morning)
    assert not morning.covers(TimeRange(since=at("09:00")))
    with pytest.raises(ValueError, match="after its end"):
        TimeRange(at("12:00"), at("09:00"))
