"""Estimate the factors associated with higher spend and the uplift from more card payments."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from saleslake.functions.money import sum_or_zero
from saleslake.functions.times import is_weekend
from saleslake.operators.cleaning import reader_flag
from saleslake.operators.dedup import first_per_key
from saleslake.schema import CARD, CASH
from saleslake.sources.scratch import ScratchFolder

# The share of a truck's cash sales that an incentive is assumed to convert to card.
SWITCH_SHARE = 0.1

# A truck's card premium and the fleet prior have equal weight at 100 card and 100 cash sales.
_FLEET_PRIOR_WEIGHT = 50.0


def spend_regression(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the amount on card, rating, card reader and weekend.

    Uses card and cash sales with a non-null amount and rating. One scan computes the normal
    equations as exact sums, so singularity is detected without a numerical tolerance. If there is
    no unique solution, all coefficients are null.
    """
    terms = {
        "intercept": lit(1),
        "card": F.col("payment_method") == CARD,
        "fsa_rating": F.col("fsa_rating"),
        "has_card_reader": F.col("has_card_reader"),
        "weekend": is_weekend("sold_at"),
    }
    grouped = (
        sales.dropna(subset=["total", "fsa_rating"])
        .where(F.col("payment_method").isin(CARD, CASH))
        .groupBy(*(col.cast("bigint").alias(name) for name, col in terms.items()))
        .agg(
            count("*").cast("decimal(18,0)").alias("sales"),
            F.sum("total").alias("spent"),
        )
    )
    weighted_cols = [F.col(name) * F.col("sales") for name in terms] + [F.col("spent")]
    equations = grouped.agg(
        *(
            struct(*(sum_or_zero(F.col(name) * col) for col in weighted_cols))
            for name in terms
        )
    ).first()

    solution = _solve_normal_equations(
        [[Fraction(value) for value in equation] for equation in equations]
    )
    coefficients = lit(solution or [None] * len(terms)).cast("array<double>")
    result = sales.sparkSession.tvf.inline(arrays_zip(lit(list(terms)), coefficients))
    observations = lit(int(equations[0][0])).cast("bigint")
    return result.toDF("term", "coefficient").withColumn("observations", observations)


def card_uplift(
    sales: DataFrame, trucks: DataFrame, switch_share: float = SWITCH_SHARE
) -> DataFrame:
    """Estimate each truck's potential revenue uplift on these sales from increased card use.

    A truck with a reader offers an incentive that converts `switch_share` of its cash sales. A
    truck without one installs a reader and reaches the card share of sales made with a reader
    available. Each converted sale increases by the truck's card premium, which is shrunk towards
    the fleet's for small samples.

    Transactions are deduplicated, refunds are excluded, and amounts are compared on a log scale to
    limit the effect of mistyped values. Treat the uplift as an upper bound: part of the premium is
    selection bias, since customers already tend to pay larger bills by card.
    """
    truck_stats, fleet_stats = ScratchFolder(sales.sparkSession).materialize_measured(
        _card_cash_log_gaps(sales),
        gap=try_divide(F.sum(F.col("evidence") * F.col("gap")), F.sum("evidence")),
        card_share=try_divide(F.sum("card_sales_at_reader"), F.sum("sales_at_reader")),
    )
    card_sales, cash_sales, weight = map(
        zeroifnull, ("card_sales", "cash_sales", "evidence")
    )
    weighted_gaps = weight * zeroifnull("gap") + _FLEET_PRIOR_WEIGHT * (
        fleet_stats["gap"] or 0.0
    )
    premium = expm1(weighted_gaps / (weight + _FLEET_PRIOR_WEIGHT))

    has_reader = reader_flag(F.col("has_card_reader"))
    target_card_sales = (fleet_stats["card_share"] or 0.0) * (card_sales + cash_sales)
    shortfall = greatest(target_card_sales - card_sales, lit(0.0))
    converted_sales = when(has_reader, switch_share * cash_sales).otherwise(shortfall)
    return trucks.join(truck_stats, "truck_id", "left").select(
        "truck_id",
        "truck_name",
        when(has_reader, "offer_incentive").otherwise("fit_reader").alias("action"),
        card_sales.alias("card_sales"),
        cash_sales.alias("cash_sales"),
        "typical_cash_total",
        (100 * premium).alias("card_premium_percent"),
        converted_sales.alias("sales_moved"),
        (converted_sales * premium * zeroifnull("typical_cash_total")).alias(
            "revenue_uplift"
        ),
    )


def _card_cash_log_gaps(sales: DataFrame) -> DataFrame:
    """Return each truck's card-minus-cash mean log amount (`gap`) and its weight (`evidence`)."""
    columns = [
        "transaction_id",
        "sold_at",
        "total",
        "truck_id",
        "has_card_reader",
        "payment_method",
    ]
    purchases = first_per_key(sales.select(columns), ["transaction_id"]).where(
        (F.col("total") > 0) & F.col("payment_method").isin(CARD, CASH)
    )
    is_card = F.col("payment_method") == CARD
    has_reader = F.col("has_card_reader")
    card_sales = count_if(is_card)
    cash_sales = count_if(~is_card)
    card_log_mean, cash_log_mean = (
        avg(when(cond, log("total"))) for cond in (is_card, ~is_card)
    )
    return purchases.groupBy("truck_id").agg(
        card_sales.alias("card_sales"),
        cash_sales.alias("cash_sales"),
        count_if(has_reader).alias("sales_at_reader"),
        count_if(has_reader & is_card).alias("card_sales_at_reader"),
        exp(cash_log_mean).alias("typical_cash_total"),
        (card_log_mean - cash_log_mean).alias("gap"),
        (card_sales / count("*") * cash_sales).alias("evidence"),
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination, returning None if the system is singular.

    Normal equations need no row swaps, as a zero pivot implies a singular system.
    """
    for pivot_idx in range(len(equations)):
        if not (pivot := equations[pivot_idx][pivot_idx]):
            return None
        pivot_row = [value / pivot for value in equations[pivot_idx]]
        equations = [
            (
                pivot_row
                if i == pivot_idx
                else [x - row[pivot_idx] * y for x, y in zip(row, pivot_row)]
            )
            for i, row in enumerate(equations)
        ]
    return [float(row[-1]) for row in equations]
