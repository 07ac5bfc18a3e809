"""Approximate reports with bounded memory per group, for lakes too large for exact aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from saleslake.functions.money import sum_or_zero
from saleslake.functions.times import day_of, week_of

QUANTILE_PERCENTS = (25, 50, 75, 90, 99)

# Limits a quantile's rank error to 1/5000 of the payment method's row count.
_QUANTILE_ACCURACY = 5000

# 2**14 registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14

# Tracking this many amounts per method limits each count's error to 0.2% of the method's sales.
_TRACKED_AMOUNTS = 2000
# Given that error, this threshold keeps all amounts with at least a 1% share and none below 0.5%.
_POPULAR_SHARE = 0.0075
_MAX_POPULAR_AMOUNTS = 200

SAMPLE_ONE_IN = 10
SAMPLE_SEED = 20260105


def amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate amount quantiles per payment method. Each is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("total").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        sales.where(col("total").isNotNull())
        .groupBy("payment_method")
        .agg(count("*").alias("amount_count"), quantiles.alias("amount"))
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "payment_method", "amount_count", inline(arrays_zip("percent", "amount"))
        )
        .select("payment_method", "percent", "amount_count", "amount")
    )


def popular_prices(sales: DataFrame) -> DataFrame:
    """Return amounts that make up about 1% or more of a method's sales, with estimated counts."""
    top_amounts = call_function(
        "approx_top_k", col("total"), lit(_MAX_POPULAR_AMOUNTS), lit(_TRACKED_AMOUNTS)
    )
    return (
        sales.where(col("total").isNotNull())
        .groupBy("payment_method")
        .agg(count("*").alias("amount_count"), top_amounts.alias("frequent"))
        .select("*", inline("frequent").alias("total", "approx_count"))
        .where(col("approx_count") >= _POPULAR_SHARE * col("amount_count"))
        .select("payment_method", "total", "amount_count", "approx_count")
    )


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Build daily row counts and mergeable HyperLogLog sketches of transaction and truck IDs."""
    return sales.groupBy(day_of("sold_at").alias("sale_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("transaction_id", _SKETCH_BITS).alias("transactions"),
        hll_sketch_agg("truck_id", _SKETCH_BITS).alias("trucks"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct transactions and trucks per day, week and month from `daily_sketches`."""
    period_starts = create_map(
        *(lit("day"), col("sale_date")),
        *(lit("week"), week_of("sale_date")),
        *(lit("month"), trunc("sale_date", "month")),
    )
    return (
        sketches.select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("transactions")).alias(
                "approx_transactions"
            ),
            hll_sketch_estimate(hll_union_agg("trucks")).alias("approx_trucks"),
        )
    )


def sample_transactions(
    sales: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample deterministically by a seeded ID hash, keeping all or none of a transaction's rows.

    The lowest hashes are kept, so for a given seed a smaller sample is a subset of a larger one.
    """
    hash_threshold = -(2**63) + 2**64 // one_in - 1
    return sales.where(xxhash64(lit(seed), "transaction_id") <= hash_threshold)


def estimate_kpis_from_sample(
    sample: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Return one row with the sample size and the extrapolated fleet totals."""
    return sample.agg(
        count("*").alias("sample_rows"),
        (count("*") * one_in).alias("est_transactions"),
        (sum_or_zero("total") * one_in).alias("est_revenue"),
    )
