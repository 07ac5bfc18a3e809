"""Approximate reports. Results are accurate within an error bound rather than exact."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.queries.common import (
    read_lake_sales,
    materialize_table,
    cast_decimals_to_double,
)
from saleslake.reports import estimates


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of transaction amounts per payment method."""
    return estimates.amount_quantiles(read_lake_sales(spark, data_dir))


def approx_popular_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent transaction amounts per payment method."""
    return cast_decimals_to_double(
        estimates.popular_prices(read_lake_sales(spark, data_dir))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct transactions and trucks per period."""
    sketches = materialize_table(
        estimates.daily_sketches(read_lake_sales(spark, data_dir)), "daily_sketches"
    )
    return estimates.distinct_counts(sketches)


def sampled_dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a 10% sample of transactions and estimate the KPIs from the sample alone."""
    sample = materialize_table(
        estimates.sample_transactions(read_lake_sales(spark, data_dir)), "sample"
    )
    return cast_decimals_to_double(estimates.estimate_kpis_from_sample(sample))
