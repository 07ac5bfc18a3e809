"""Fleet revenue over time. All input rows are included, and periods without sales are omitted."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    grouping,
    hour,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from saleslake.functions.money import amount_per, percent, revenue, sum_or_zero
from saleslake.functions.times import ALL_TIME, TimeRange, date_key, day_of, week_of

# Number of leading `YYYY-MM-DD` components that identify a period at each grain.
GRAIN_PARTS = {"day": 3, "month": 2, "year": 1}


def daily_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `transactions` and `revenue` by `sale_date` and any additional keys.

    Rollups build on this result, so dates are formatted once per day instead of once per sale.
    """
    by_day = sales.groupBy(day_of("sold_at").alias("sale_date"), *keys)
    return by_day.agg(count("*").alias("transactions"), revenue())


def daily_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Return revenue by day (`YYYY-MM-DD`) and any additional keys, excluding null keys."""
    totals = daily_totals(sales.dropna(subset=keys) if keys else sales, *keys)
    return totals.select(date_key("sale_date").alias("sale_date"), *keys, "revenue")


def sales_over_time(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per payment method and one `is_total` row per day in a single scan."""
    keys = ["sale_date", "payment_method"]
    is_total = grouping("payment_method") == 1
    return (
        daily_totals(sales, "payment_method")
        .withColumn("sale_date", date_key("sale_date"))
        .groupingSets([keys, ["sale_date"]], *keys)
        .agg(is_total.alias("is_total"), F.sum("revenue").alias("revenue"))
    )


def hourly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue by hour of day across all dates."""
    return sales.groupBy(hour("sold_at").alias("hour")).agg(revenue())


def revenue_by_period(sales: DataFrame) -> DataFrame:
    """Return transactions and revenue at day, month and year grain."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            substring_index(date_key("sale_date"), "-", num_parts).alias("period"),
        )
        for grain, num_parts in GRAIN_PARTS.items()
    ]
    return (
        daily_totals(sales)
        .select(inline(array(*periods)), "transactions", "revenue")
        .groupBy("grain", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def weekly_revenue(sales: DataFrame, period: TimeRange = ALL_TIME) -> DataFrame:
    """Return transactions, trading days and revenue per Monday-to-Sunday week within `period`."""
    return (
        daily_totals(sales.where(period.holds(col("sold_at"))))
        .groupBy(week_of("sale_date").alias("week_start"))
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("trading_days"),
            F.sum("revenue").alias("revenue"),
        )
    )


def avg_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return one row with the number of trading days and their mean revenue."""
    return daily_totals(sales).agg(
        count("*").alias("trading_days"),
        amount_per(F.sum("revenue"), count("*")).alias("avg_daily_revenue"),
    )


def revenue_drop_by_truck(sales: DataFrame) -> DataFrame:
    """Return each truck's contribution to the fleet's largest day-over-day revenue drop.

    The drop is identified first, so the per-truck aggregation reads only those two days. Ties
    resolve to the earliest drop. The result is empty if revenue never drops.
    """
    sale_date = col("sale_date")
    revenue_col = col("revenue")
    contributions = array(
        struct(sale_date.alias("drop_date"), revenue_col.alias("change")),
        struct(
            date_add(sale_date, 1).alias("drop_date"), (-revenue_col).alias("change")
        ),
    )
    max_drop = (
        daily_totals(sales)
        .select(inline(contributions))
        .groupBy("drop_date")
        .agg(F.sum("change").alias("change"), count("*").alias("days_with_sales"))
        .where((col("days_with_sales") == 2) & (col("change") < 0))
        .orderBy("change", "drop_date")
        .first()
    )
    if max_drop is None:
        in_drop_period = lit(False)
    else:
        midnight = datetime.combine(max_drop.drop_date, time())
        one_day = timedelta(days=1)
        in_drop_period = TimeRange(midnight - one_day, midnight + one_day).holds(
            col("sold_at")
        )

    drop_date = lit(max_drop and max_drop.drop_date.isoformat()).cast("date")
    is_drop_date = day_of("sold_at") == drop_date
    change = col("revenue_after") - col("revenue_before")
    return (
        sales.where(in_drop_period)
        .groupBy("truck_id", drop_date.alias("drop_date"))
        .agg(
            sum_or_zero(when(~is_drop_date, col("total"))).alias("revenue_before"),
            sum_or_zero(when(is_drop_date, col("total"))).alias("revenue_after"),
        )
        .withColumn("revenue_change", change)
        .withColumn(
            "percent_of_drop", percent(change, lit(max_drop and max_drop.change))
        )
    )
