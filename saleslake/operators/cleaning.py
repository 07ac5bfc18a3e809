"""Clean joined source rows or staged text into the sales records stored in the lake.

Each rule applies only if its column exists, and unknown columns pass through. Cleaning divides
amounts by 100, so it is not idempotent and must be applied exactly once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    when,
)

from saleslake.functions import parsing
from saleslake.functions.columns import computed_once
from saleslake.functions.money import CENTS, cents_to_units
from saleslake.schema import REQUIRED_COLUMNS, UNKNOWN_METHOD

_PARSED_KEYS = "_saleslake_parsed_keys"


def method_label(payment_method: Column) -> Column:
    """Return the payment method label unchanged, or `unknown` if it is null."""
    return coalesce(payment_method, lit(UNKNOWN_METHOD))


def reader_flag(flag: Column) -> Column:
    """Return whether the integer part of a numeric or boolean flag is non-zero. Null is false."""
    return coalesce(F.abs(flag.cast("double")) >= 1, lit(False))


# Rules for typed database values. The casts widen the source types to match the lake schema.
_TYPED_RULES: dict[str, Callable[[Column], Column]] = {
    "transaction_id": lambda value: value.cast("bigint"),
    "sold_at": lambda value: value.try_cast("timestamp_ntz"),
    "total": cents_to_units,
    "truck_id": lambda value: value.cast("bigint"),
    "has_card_reader": reader_flag,
    "fsa_rating": lambda value: value.cast("int"),
    "payment_method_id": lambda value: value.cast("bigint"),
    "payment_method": method_label,
}

# Rules for string values read from CSV files.
_TEXT_RULES: dict[str, Callable[[Column], Column]] = {
    "transaction_id": parsing.parse_whole,
    "sold_at": parsing.parse_time,
    "total": lambda text: cents_to_units(parsing.parse_number(text, CENTS)),
    "truck_id": parsing.parse_whole,
    "truck_name": parsing.without_null_tokens,
    "has_card_reader": parsing.parse_flag,
    "fsa_rating": lambda text: parsing.parse_whole(text, "int"),
    "payment_method_id": parsing.parse_whole,
    "payment_method": lambda text: method_label(parsing.without_null_tokens(text)),
}


def clean_sales(df: DataFrame) -> DataFrame:
    """Convert cents, normalise the flag, fill null methods, and drop rows without an id or time."""
    rules = {name: rule for name, rule in _TYPED_RULES.items() if name in df.columns}
    cleaned_df = df.withColumns({name: rule(col(name)) for name, rule in rules.items()})
    return cleaned_df.dropna(
        subset=[name for name in REQUIRED_COLUMNS if name in rules]
    )


def clean_extracts(df: DataFrame, absent: Column | None = None) -> DataFrame:
    """Clean staged text like `clean_sales`. Null tokens and unparseable values become null.

    A non-numeric flag fails the job, even on a row that would be dropped. When files have
    different schemas, `absent` is an array of the columns missing from each row's source file.
    Those columns stay null and do not cause the row to be dropped.
    """
    exprs = {}
    for name in _TEXT_RULES.keys() & df.columns:
        expr = _TEXT_RULES[name](col(name))
        exprs[name] = (
            expr if absent is None else when(~array_contains(absent, name), expr)
        )
    # The filter depends on the required columns, so parse them once, before filtering.
    required_cols = [name for name in REQUIRED_COLUMNS if name in exprs]
    parsed_keys = struct(*(exprs[name].alias(name) for name in required_cols))
    exprs |= {name: col(_PARSED_KEYS)[name] for name in required_cols}
    parsed_df = df.withColumn(_PARSED_KEYS, computed_once(parsed_keys))
    return (
        parsed_df.where(_is_valid_row(df, exprs, absent))
        .withColumns(exprs)
        .drop(_PARSED_KEYS)
    )


def dropped_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_extracts` drops."""
    parsed_keys = {name: _TEXT_RULES[name](col(name)) for name in REQUIRED_COLUMNS}
    return df.where(~_is_valid_row(df, parsed_keys, None))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_extracts` would drop or fail on, with the first `reason`."""
    transaction_id = col("transaction_id")
    sold_at = col("sold_at")
    reason = (
        when(parsing.is_missing(transaction_id), "missing_id")
        .when(parsing.parse_whole(transaction_id).isNull(), "bad_id")
        .when(parsing.is_missing(sold_at), "missing_time")
        .when(parsing.parse_time(sold_at).isNull(), "bad_time")
        .when(parsing.is_invalid_flag(col("has_card_reader")), "bad_flag")
    )
    return df.withColumn("reason", reason).where(col("reason").isNotNull())


def _is_valid_row(
    df: DataFrame, parsed_cols: dict[str, Column], absent: Column | None
) -> Column:
    is_valid = lit(True)
    for name in REQUIRED_COLUMNS:
        if name in df.columns:
            is_absent = lit(False) if absent is None else array_contains(absent, name)
            is_valid &= parsed_cols[name].isNotNull() | is_absent
    if "has_card_reader" not in df.columns:
        return is_valid
    # Validate the flag inside the filter so that column pruning cannot remove the check.
    flag = col("has_card_reader")
    error = raise_error(concat(lit("has_card_reader is not a number: "), flag))
    return when(parsing.is_invalid_flag(flag), error).otherwise(is_valid)
