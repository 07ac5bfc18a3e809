"""Test cleaning of typed source rows and staged text extracts."""

from decimal import Decimal

import pytest

from saleslake.operators.cleaning import (
    clean_extracts,
    clean_sales,
    dropped_rows,
    rejected_rows,
)
from saleslake.schema import SALES_SCHEMA
from tests.support import at, make_df, values

TEXT_SCHEMA = """
    transaction_id string, sold_at string, total string, has_card_reader string,
    payment_method string, till string
"""
# Synthetic rows with deliberately malformed values.
TEXT_ROWS = [
    ("1", "2026-03-01 10:00:00", "700", "1", "card", "NA"),
    ("2", "2026-03-01 10:15:00", "99", None, None, "a"),
    ("3", "2026-03-01 11:00:00", "abc", "1.0", "cash", "b"),
    ("4", "2026-03-01 11:05:00", "-500", "2", "Cash", "c"),
    ("5", "2026-03-01 11:10:00", "12.5", "0.5", "card", "d"),
    ("5", "2026-03-01 11:20:00", "0", "0", "N/A", "e"),
    ("6", "not-a-date", "700", "1", "card", "f"),
    ("7", "2026-02-30 10:00:00", "700", "1", "card", "g"),
    (None, "2026-03-01 12:00:00", "700", "1", "card", "h"),
]
INVALID_FLAG_ROWS = [
    (None, None, "1", "yes", "card", "i"),
    ("8", "2026-03-01 12:00:00", "1", "y", "", "j"),
]


def test_applies_cleaning_rules_to_text_extracts(spark):
    cleaned_df = clean_extracts(make_df(spark, TEXT_SCHEMA, TEXT_ROWS))
    columns = ("till", "transaction_id", "total", "has_card_reader", "payment_method")
    assert values(cleaned_df, *columns) == [
        ("NA", 1, Decimal("7"), True, "card"),
        ("a", 2, Decimal("0.99"), False, "unknown"),
        ("b", 3, None, True, "cash"),
        ("c", 4, Decimal("-5"), True, "Cash"),
        ("d", 5, Decimal("0.125"), False, "card"),
        ("e", 5, Decimal("0"), False, "unknown"),
    ]


@pytest.mark.parametrize(
    "missing",
    ["transaction_id", "sold_at", "total", "has_card_reader", "payment_method"],
)
def test_skips_rule_when_column_is_missing(spark, missing):
    raw_df = make_df(spark, TEXT_SCHEMA, TEXT_ROWS).drop(missing)
    cleaned_df = clean_extracts(raw_df)
    assert cleaned_df.columns == raw_df.columns
    assert len(cleaned_df.collect()) == {"transaction_id": 7, "sold_at": 8}.get(
        missing, 6
    )


@pytest.mark.parametrize("row", INVALID_FLAG_ROWS)
def test_non_numeric_flag_raises_even_on_count(spark, row):
    with pytest.raises(Exception, match="has_card_reader is not a number: y"):
        clean_extracts(make_df(spark, TEXT_SCHEMA, [*TEXT_ROWS, row])).count()


def test_dropped_rows_are_returned_unchanged(spark):
    dropped_df = dropped_rows(make_df(spark, TEXT_SCHEMA, TEXT_ROWS))
    assert values(dropped_df, *dropped_df.columns) == TEXT_ROWS[-3:]


def test_rejected_rows_report_first_failure_reason(spark):
    rejected_df = rejected_rows(
        make_df(spark, TEXT_SCHEMA, TEXT_ROWS + INVALID_FLAG_ROWS)
    )
    assert dict(values(rejected_df, "till", "reason")) == {
        "f": "bad_time",
        "g": "bad_time",
        "h": "missing_id",
        "i": "missing_id",
        "j": "bad_flag",
    }


def test_widens_database_types_and_preserves_strings(spark):
    schema = """
        transaction_id int, sold_at timestamp_ntz, total float, truck_id smallint,
        truck_name string, has_card_reader boolean, fsa_rating tinyint,
        payment_method_id int, payment_method string
    """
    rows = [
        (1, sold_at, 12.5, 2, "NA", None, 5, 3, "") for sold_at in (at("10:00"), None)
    ]
    cleaned_df = clean_sales(make_df(spark, schema, rows))
    assert cleaned_df.schema.simpleString() == SALES_SCHEMA.simpleString()
    assert cleaned_df.collect() == [
        (1, at("10:00"), Decimal("0.125"), 2, "NA", False, 5, 3, "")
    ]
