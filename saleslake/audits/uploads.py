"""Audit truck uploads for orphaned foreign keys and late-arriving sales."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, struct, when

from saleslake.functions.money import percent, revenue_from_cents, sum_or_zero
from saleslake.functions.times import hour_number, seconds_between, shift_time
from saleslake.operators.cumulative import quantile_rank, values_at_ranks
from saleslake.operators.star import Star
from saleslake.sources.scratch import materialize

HOURS_BETWEEN_LOADS = 3
LOOKBACK_CHOICES = (0, 3, 6, 12, 24, 48, 96)

_SECONDS_PER_HOUR = 3600


def find_orphan_keys(source: Star) -> DataFrame:
    """Summarize the sales dropped by the star join, by dimension and unmatched or null key."""

    def summarize_orphans(dimension: str, dimension_df: DataFrame) -> DataFrame:
        join_key = f"{dimension}_id"
        return (
            source.uploads.groupBy(join_key)
            .agg(F.count("*").alias("row_count"), revenue_from_cents())
            .join(dimension_df, join_key, "left_anti")
            .select(lit(dimension).alias("dimension"), "*")
            .withColumnRenamed(join_key, "key_value")
        )

    truck_orphans = summarize_orphans("truck", source.trucks)
    return truck_orphans.unionByName(
        summarize_orphans("payment_method", source.payment_methods)
    )


def lookback_coverage(
    uploads: DataFrame, lookback_hours: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Summarize the sales that scheduled loads would have missed for each lookback in hours.

    An upload is visible to the first load at or after its arrival. That load starts from the
    watermark (the latest sale hour in earlier loads' uploads) minus the lookback. Sales dated after
    their upload are excluded. The unpartitioned window processes one row per load, eight a day.
    """
    just_before_upload = shift_time(col("uploaded_at"), -timedelta(microseconds=1))
    load_no = floor(hour_number(just_before_upload) / HOURS_BETWEEN_LOADS)
    arrivals = materialize(
        uploads.where(col("sold_at") <= col("uploaded_at"))
        .groupBy(
            load_no.alias("load_no"), hour_number(col("sold_at")).alias("sold_hour")
        )
        .agg(F.count("*").alias("rows"), F.sum("total").alias("cents"))
    )
    prior_loads_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        arrivals.groupBy("load_no")
        .agg(F.max("sold_hour").alias("newest_hour"))
        .select("load_no", F.max("newest_hour").over(prior_loads_window).alias("mark"))
    )
    metrics = []
    for hours in lookback_hours:
        is_missed = col("sold_hour") < col("mark") - hours
        missed_rows = sum_or_zero(when(is_missed, col("rows")))
        metrics.append(
            struct(
                lit(hours).alias("lookback_hours"),
                missed_rows.alias("missed_rows"),
                revenue_from_cents(when(is_missed, col("cents"))).alias(
                    "missed_revenue"
                ),
                percent(missed_rows, F.sum("rows")).alias("missed_percent"),
            )
        )
    coverage = arrivals.join(watermarks, "load_no").agg(
        array(*metrics).alias("outcomes")
    )
    return coverage.select(inline("outcomes"))


def upload_delay_by_truck(uploads: DataFrame) -> DataFrame:
    """Compute exact quantiles of the sale-to-upload delay per truck, in whole seconds.

    `late_rows` counts delays longer than the load interval. `future_rows` counts negative delays,
    which indicate clock skew.
    """
    delay, count = col("delay"), col("count")
    delay_seconds = floor(seconds_between(col("sold_at"), col("uploaded_at"))).cast(
        "bigint"
    )
    valid_uploads = uploads.dropna(subset=["truck_id", "sold_at"])
    histogram = materialize(
        valid_uploads.groupBy("truck_id", delay_seconds.alias("delay")).count()
    )

    ranks = {
        "median_seconds": quantile_rank(Fraction(1, 2)),
        "p95_seconds": quantile_rank(Fraction(19, 20)),
    }
    delay_days = floor(delay / (24 * _SECONDS_PER_HOUR))
    quantiles = values_at_ranks(histogram, ["truck_id"], "delay", delay_days, ranks)
    is_late = delay > HOURS_BETWEEN_LOADS * _SECONDS_PER_HOUR
    totals = histogram.groupBy("truck_id").agg(
        F.sum(count).alias("row_count"),
        F.max(delay).alias("max_seconds"),
        sum_or_zero(when(is_late, count)).alias("late_rows"),
        sum_or_zero(when(delay < 0, count)).alias("future_rows"),
    )
    return totals.join(quantiles, "truck_id").select(
        "truck_id", "row_count", *ranks, "max_seconds", "late_rows", "future_rows"
    )
