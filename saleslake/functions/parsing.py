"""Strict parsers for staged string columns. Invalid values become null.

Spark's built-in casts are too permissive (they accept `1e3`, a date without a time, or a time zone
offset), so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when
from pyspark.sql.types import DataType

# Strings that represent null in staged files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Anchor with `\z` because `$` also matches before a trailing newline.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_NUMBER = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_WHOLE_NUMBER = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
_NON_ZERO_WHOLE_PART = r"^ *[+-]?0*[1-9]"
_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_missing(text: Column) -> Column:
    """Return true for null values and null tokens."""
    return text.isNull() | text.isin(*NULL_TOKENS)


def without_null_tokens(text: Column) -> Column:
    """Replace null tokens with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def is_integer(text: Column) -> Column:
    """Return true for ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Return true for an integer with an optional fractional part."""
    return text.rlike(_NUMBER)


def parse_number(text: Column, data_type: DataType | str) -> Column:
    """Parse a number as the given decimal type, rounding half up. Return null on overflow."""
    return when(is_number(text), text.try_cast(data_type))


def parse_whole(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer, accepting forms like `7.0`. Return null for `7.5` or on overflow."""
    return when(
        text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in exactly `YYYY-MM-DD HH:MM:SS` format, with no time zone."""
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """Return true if a number's integer part is non-zero. `0.5` and missing values are false."""
    return coalesce(text.rlike(_NON_ZERO_WHOLE_PART), lit(False))


def is_invalid_flag(text: Column) -> Column:
    """Return true for a flag that is present but not numeric, such as `yes`."""
    return ~is_missing(text) & ~is_number(text)
