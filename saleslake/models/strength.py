"""Estimate each truck's sales strength, controlling for fleet-wide day effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    unix_date,
)

from saleslake.functions.columns import double_array
from saleslake.functions.times import day_of
from saleslake.sources.scratch import ScratchFolder, materialize

ITERATIONS = 10


def truck_strength(sales: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit `transactions per truck and day = strength x day factor` by alternating updates.

    Day factors start at 1. A truck's strength is its transaction count divided by the summed
    factors of its trading days. A day's factor is its transaction count divided by the summed
    strengths of the trucks trading that day.

    The sales are read once. The factors, one per calendar day, are embedded in the query plan as
    literals, so each iteration scans one row per truck and needs no join.
    """
    with ScratchFolder(sales.sparkSession) as scratch:
        day = unix_date(day_of("sold_at")).alias("day")
        truck_days = scratch.materialize(sales.groupBy("truck_id", day).count())
        daily_counts = dict(sorted(truck_days.groupBy("day").sum("count").collect()))
        day_idx = (array_position(double_array(daily_counts), col("day")) - 1).cast(
            "int"
        )
        trucks = materialize(
            truck_days.groupBy("truck_id").agg(
                F.sum("count").alias("transactions"),
                sort_array(collect_list(day_idx)).alias("days"),
            )
        )

    factors = [1.0] * len(daily_counts)
    for _ in range(iterations - 1):
        exploded = trucks.select("days", _strength(factors)).withColumn(
            "day", explode("days")
        )
        strength_by_day = dict(exploded.groupBy("day").sum("strength").collect())
        factors = [
            count / strength_by_day[i] for i, count in enumerate(daily_counts.values())
        ]

    trading_days = size("days").cast("bigint").alias("trading_days")
    return trucks.select("truck_id", "transactions", trading_days, _strength(factors))


def _strength(factors: list[float]) -> Column:
    factor_by_day = double_array(factors)
    exposure = aggregate(
        "days", lit(0.0), lambda acc, day_idx: acc + factor_by_day[day_idx]
    )
    return (col("transactions") / exposure).alias("strength")
