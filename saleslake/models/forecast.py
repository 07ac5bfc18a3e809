"""Forecast each truck's daily revenue from its weekly trading pattern."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    median,
    sequence,
    when,
    zeroifnull,
)

from saleslake.functions.columns import double_array
from saleslake.functions.money import amount_per
from saleslake.reports.revenue import daily_totals
from saleslake.sources.scratch import materialize

HORIZON_DAYS = 7

# A truck is considered retired if it has been inactive this long as of the fleet's latest sale.
RETIRED_AFTER_DAYS = 10


def forecast_revenue(
    sales: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast, baseline and actual revenue per truck and day, beginning at `start`.

    Only sales before `start` are used for training. A truck is expected to trade on the weekdays
    on which it has traded at least half the time. Its forecast is then its median daily revenue,
    scaled by the fleet's weekday seasonality; medians are robust to mistyped amounts and outlier
    days. The baseline is the truck's past revenue averaged over all days since the fleet's first
    sale.
    """
    daily = materialize(daily_totals(sales, "truck_id"))
    day = col("sale_date")
    start_day = lit(start.isoformat()).cast("date")
    history = daily.where(day < start_day)
    weekday_levels, first_sale_date, last_sale_date = _fleet_weekday_baseline(
        history, start
    )
    weekday_level = weekday_levels[F.weekday(day)]

    truck_stats = history.groupBy("truck_id").agg(
        amount_per(F.sum("revenue"), lit((start - first_sale_date).days)).alias(
            "baseline_revenue"
        ),
        median(col("revenue") / weekday_level).alias("level"),
        array(*(count_if(F.weekday(day) == i) for i in range(7))).alias("appearances"),
        F.min(day).alias("first_seen"),
        (datediff(start_day, F.max(day)) - (start - last_sale_date).days).alias(
            "days_away"
        ),
    )
    # Occurrences of the forecast day's weekday between the truck's first sale and `start`.
    occurrences = floor(datediff(day, "first_seen") / 7) - floor(
        datediff(day, start_day) / 7
    )
    is_regular_day = 2 * col("appearances")[F.weekday(day)] >= occurrences
    is_expected = (
        is_regular_day & (col("days_away") < RETIRED_AFTER_DAYS) & (col("level") > 0)
    )
    forecast = when(is_expected, col("level") * weekday_level).otherwise(0.0)
    forecast_dates = sequence(start_day, date_add(start_day, horizon_days - 1))
    return (
        truck_stats.withColumn("sale_date", explode(forecast_dates))
        .join(daily.where(day >= start_day), ["truck_id", "sale_date"], "left")
        .select(
            "truck_id",
            "sale_date",
            zeroifnull("revenue").alias("actual_revenue"),
            "baseline_revenue",
            forecast.alias("forecast_revenue"),
        )
    )


def _fleet_weekday_baseline(
    history: DataFrame, start: date
) -> tuple[Column, date, date]:
    """Return median revenue per active truck by weekday, and the first and last sale dates."""
    weekday_stats = (
        history.groupBy("sale_date")
        .agg(amount_per(F.sum("revenue"), count("*")).alias("per_truck"))
        .groupBy(F.weekday("sale_date").alias("weekday"))
        .agg(
            median("per_truck").alias("level"),
            F.min("sale_date").alias("first"),
            F.max("sale_date").alias("last"),
        )
        .collect()
    )
    levels = {row.weekday: row.level for row in weekday_stats if row.level > 0}
    default_level = sum(sorted(levels.values())) / len(levels) if levels else 1.0
    day_before_start = start - timedelta(days=1)
    return (
        double_array(levels.get(weekday, default_level) for weekday in range(7)),
        min((row.first for row in weekday_stats), default=day_before_start),
        max((row.last for row in weekday_stats), default=day_before_start),
    )
