"""Payment method and amount reports. Method labels are case-sensitive, so `Card` is not `card`.

Sales are heavily skewed towards two methods. Exact statistics therefore use a histogram of amounts,
which is partially aggregated before the shuffle and distributed across all tasks after it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    row_number,
    sqrt,
    struct,
    try_divide,
    upper,
    var_samp,
    when,
)

from saleslake.functions.money import amount_per, mean_amount, percent, sum_or_zero
from saleslake.operators.cumulative import exact_median, with_running_total
from saleslake.schema import CARD, CASH
from saleslake.sources.scratch import materialize

STATISTICS = ("min", "max", "mean", "median", "mode")

_BANDS_PER_BLOCK = 100_000


def amounts_for_method(sales: DataFrame, method: str = CARD) -> DataFrame:
    """Return the amount of each sale paid with the given method."""
    return sales.where(col("payment_method") == method).select("total")


def payment_method_share(sales: DataFrame) -> DataFrame:
    """Return the transaction count, percentage and rank of each payment method in use.

    The unpartitioned windows process one row per method, so their input does not grow with sales.
    """
    counts = sales.groupBy("payment_method").agg(F.count("*").alias("transactions"))
    rank_window = Window.orderBy(desc("transactions"), "payment_method")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "percentage": percent(
                col("transactions"), F.sum("transactions").over(total_window)
            ),
            "position": row_number().over(rank_window).cast("bigint"),
        }
    )


def describe_amounts(histogram: DataFrame) -> DataFrame:
    """Compute exact statistics per method from a (`payment_method`, `total`, `count`) histogram.

    `transactions` includes sales with a null amount; all other statistics exclude them. Ties for
    the mode resolve to the smallest amount.
    """
    total, count = col("total"), col("count")
    amount_count = sum_or_zero(when(total.isNotNull(), count))
    most_frequent = F.min(
        when(total.isNotNull(), struct((-count).alias("rarity"), total))
    )
    statistics = histogram.groupBy("payment_method").agg(
        F.sum(count).alias("transactions"),
        amount_count.alias("amount_count"),
        F.sum(total * count).alias("amount_sum"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
        amount_per(F.sum(total * count), amount_count).alias("mean_total"),
        most_frequent["total"].alias("mode_total"),
    )
    amounts = histogram.where(total.isNotNull())
    medians = exact_median(amounts, ["payment_method"], "total", "median_total")
    return statistics.join(medians, "payment_method", "left")


def payment_amount_stats(sales: DataFrame) -> DataFrame:
    """Return the exact minimum, maximum, mean, median and mode amount per payment method."""
    statistics = describe_amounts(
        materialize(sales.groupBy("payment_method", "total").count())
    )
    return statistics.select(
        "payment_method", "amount_count", *(f"{name}_total" for name in STATISTICS)
    )


def unpivot_statistics(statistics: DataFrame) -> DataFrame:
    """Unpivot `payment_amount_stats` to a row per method and statistic for a grouped bar chart."""
    amounts = [
        col(f"{name}_total").cast("double").alias(name.title()) for name in STATISTICS
    ]
    return statistics.unpivot("payment_method", amounts, "statistic", "amount").select(
        "payment_method",
        "statistic",
        upper("payment_method").alias("method_label"),
        "amount",
    )


def spend_distribution(sales: DataFrame) -> DataFrame:
    """Return a histogram of amounts per payment method, in bands of one currency unit."""
    histogram = (
        sales.where(col("total").isNotNull())
        .groupBy("payment_method", floor("total").cast("bigint").alias("band_start"))
        .agg(F.count("*").alias("transactions"))
    )
    block_id = floor(col("band_start") / _BANDS_PER_BLOCK)
    cumulative = with_running_total(
        materialize(histogram),
        ["payment_method"],
        "band_start",
        "transactions",
        block_id,
    )
    return cumulative.select(
        *histogram.columns,
        percent(col("transactions"), col("group_total")).alias("percentage"),
        percent(col("running_total"), col("group_total")).alias(
            "cumulative_percentage"
        ),
    )


def card_cash_by_truck(sales: DataFrame) -> DataFrame:
    """Return each truck's mean card and cash amounts, their difference and Welch's t-statistic."""
    mean_diff = col("card_mean") - col("cash_mean")
    return card_and_cash_moments(sales).select(
        "truck_id",
        "card_count",
        "cash_count",
        "card_mean",
        "cash_mean",
        mean_diff.alias("mean_gap"),
        try_divide(mean_diff, sqrt(mean_difference_variance())).alias("welch_t"),
    )


def card_and_cash_moments(sales: DataFrame) -> DataFrame:
    """Return the `_count`, `_mean` and sample `_variance` of card and cash amounts per truck."""
    moments = []
    for method in (CARD, CASH):
        amount = when(col("payment_method") == method, col("total"))
        # Merging partial variances can leave a small floating-point error when all amounts match.
        has_variance = (F.min(amount) < F.max(amount)).cast("int")
        moments += [
            F.count(amount).alias(f"{method}_count"),
            mean_amount(amount).alias(f"{method}_mean"),
            (var_samp(amount) * has_variance).alias(f"{method}_variance"),
        ]
    payments = sales.where(
        col("total").isNotNull() & col("payment_method").isin(CARD, CASH)
    )
    return payments.groupBy("truck_id").agg(*moments)


def mean_difference_variance() -> Column:
    """Return the variance of the difference between the two means in `card_and_cash_moments`."""
    return try_divide("card_variance", "card_count") + try_divide(
        "cash_variance", "cash_count"
    )
