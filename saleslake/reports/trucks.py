"""Reports per truck id.

Window functions run over daily or hourly aggregates, so partition size is bounded by the number
of days or hours, regardless of a truck's sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from saleslake.functions.money import amount_per, percent, revenue
from saleslake.functions.times import day_of, weekday_of
from saleslake.operators.ranking import with_position
from saleslake.reports.revenue import daily_totals
from saleslake.schema import CARD


def truck_scorecard(sales: DataFrame, trucks: DataFrame) -> DataFrame:
    """Return sales metrics, current name and rating for every truck, including those with no sales.

    `underperforming` flags the bottom decile of active trucks by revenue per trading day,
    including ties. It is null for trucks with no sales.
    """
    daily_metrics = sales.groupBy("truck_id", day_of("sold_at")).agg(
        count("*").alias("transactions"),
        count("total").alias("amounts"),
        count_if(col("payment_method") == CARD).alias("card_sales"),
        F.max("sold_at").alias("last_sold_at"),
        revenue(),
    )
    metrics = daily_metrics.groupBy("truck_id").agg(
        F.sum("transactions").alias("transactions"),
        count("*").alias("trading_days"),
        F.sum("revenue").alias("revenue"),
        amount_per(F.sum("revenue"), F.sum("amounts")).alias("avg_total"),
        amount_per(F.sum("revenue"), count("*")).alias("revenue_per_day"),
        percent(F.sum("card_sales"), F.sum("transactions")).alias("card_percent"),
        F.max("last_sold_at").alias("last_sold_at"),
    )
    zero_fills = {
        name: zeroifnull(name) for name in ("transactions", "trading_days", "revenue")
    }
    fleet = trucks.select("truck_id", "truck_name", "fsa_rating").join(
        metrics, "truck_id", "left"
    )
    sort_keys = [asc_nulls_last("revenue_per_day"), "truck_id"]
    ranked = with_position(fleet.withColumns(zero_fills), sort_keys)

    active_count = ranked.agg(count("revenue_per_day")).scalar()
    decile_cutoff = ranked.where(col("position") == ceil(active_count / 10))
    threshold = decile_cutoff.agg(F.max("revenue_per_day")).scalar()
    underperforming = col("revenue_per_day") <= threshold
    return ranked.withColumn("underperforming", underperforming).drop("position")


def rolling_truck_revenue(sales: DataFrame) -> DataFrame:
    """Return each truck's daily revenue and rolling metrics from its first sale to its last.

    Days without sales count as 0 in the daily change, seven-day metrics and running total.
    """
    window = Window.partitionBy("truck_id").orderBy("sale_date")
    sale_date = col("sale_date")
    revenue_col = col("revenue")
    # Fill date gaps by exploding the idle days after each trading day, avoiding a calendar join.
    idle_days = coalesce(datediff(lead(sale_date).over(window), sale_date) - 1, lit(0))
    gap_filled = (
        daily_totals(sales, "truck_id")
        .withColumn("idle_days", idle_days)
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .select(
            "truck_id",
            date_add(sale_date, "offset").alias("sale_date"),
            when(col("offset") == 0, revenue_col).otherwise(0).alias("revenue"),
        )
    )
    window_7d = window.rowsBetween(-6, Window.currentRow)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return gap_filled.withColumns(
        {
            "day_change": revenue_col - lag(revenue_col).over(window),
            "mean_7d": amount_per(
                F.sum(revenue_col).over(window_7d), count("*").over(window_7d)
            ),
            "stddev_7d": stddev_samp(revenue_col).over(window_7d),
            "running_revenue": F.sum(revenue_col).over(cumulative_window),
        }
    )


def truck_peak_hours(sales: DataFrame, limit: int = 3) -> DataFrame:
    """Return each truck's top hours of the week by revenue. Ties resolve to the earlier hour."""
    hourly_totals = sales.groupBy(
        "truck_id",
        weekday_of("sold_at").alias("weekday"),
        hour("sold_at").alias("hour"),
    ).agg(count("*").alias("transactions"), revenue())
    rank_window = Window.partitionBy("truck_id").orderBy(
        desc("revenue"), "weekday", "hour"
    )
    return (
        hourly_totals.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= limit)
        .withColumn("position", col("position").cast("bigint"))
        .select("truck_id", "position", "weekday", "hour", "transactions", "revenue")
    )
