"""Exact arithmetic and display formatting for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    nullif,
    pmod,
    try_divide,
)
from pyspark.sql.types import DecimalType

from saleslake.schema import MONEY

# Decimal type for amounts in cents that fit MONEY after division by 100.
CENTS = DecimalType(MONEY.precision, MONEY.scale - 2)

_SCALE_FACTOR = 10**MONEY.scale


def cents_to_units(cents: Column) -> Column:
    """Convert an amount in cents to MONEY, returning null on overflow."""
    return (cents.try_cast(CENTS) * lit(Decimal("0.01"))).cast(MONEY)


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def revenue() -> Column:
    """Sum the `total` column of cleaned sales, aliased as `revenue`."""
    return sum_or_zero("total").alias("revenue")


def revenue_from_cents(cents: Column | str = "total") -> Column:
    """Sum integer cents and convert the result to currency units, aliased as `revenue`."""
    return (sum_or_zero(cents) * lit(Decimal("0.01"))).alias("revenue")


def amount_per(amount: Column, count: Column) -> Column:
    """Divide an exact amount by a count, returning a double, or null if the count is 0.

    Both operands are scaled to integers first, so the division is the only inexact step. Equal
    fractions (0.30/3 and 0.10/1) therefore give the same double and tie in rankings.
    """
    scaled = (amount * _SCALE_FACTOR).cast("double")
    return try_divide(scaled, count.cast("double") * _SCALE_FACTOR)


def mean_amount(amounts: Column | str = "total") -> Column:
    """Average the non-null amounts, returning null if there are none."""
    return amount_per(F.sum(amounts), F.count(amounts))


def percent(part: Column, total: Column) -> Column:
    """Return `100 * part / total` as a double, or null if `total` is 0."""
    # Adding 0.0 normalizes the -0.0 produced by dividing zero by a negative total.
    return try_divide(part.cast("double") * 100, total.cast("double")) + 0.0


def ratio_to_hundredths(numerator: Column, count: Column) -> Column:
    """Divide an exact number by a positive count, rounding half to even to two decimal places.

    Rounding uses the remainder to avoid double rounding, since decimal division already rounds.
    """
    scaled = numerator.cast("decimal(32,4)") * 100
    divisor = nullif(count, lit(0))
    remainder = pmod(scaled, divisor)
    quotient = ((scaled - remainder) / divisor).cast("decimal(30,0)")
    tie_rounds_up = (remainder * 2 == divisor) & (pmod(quotient, lit(2)) == 1)
    return (quotient + ((remainder * 2 > divisor) | tie_rounds_up).cast("int")) * lit(
        Decimal("0.01")
    )


def money_text(amount: Column) -> Column:
    """Format an exact amount as `$1,234.50` or `$-3.00`, rounding half to even."""
    return concat(lit("$"), format_number(bround(amount, 2), 2))


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. `1,234`."""
    return format_number(count, 0)


def format_percent(part: Column, total: Column) -> Column:
    """Format the ratio of two counts as a percentage, e.g. `47.30%`, rounding half to even."""
    return concat(format_number(ratio_to_hundredths(part * 100, total), 2), lit("%"))
