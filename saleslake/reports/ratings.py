"""Sales reports by hygiene rating, using the rating stored on each sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from saleslake.functions.money import amount_per, mean_amount, sum_or_zero
from saleslake.operators.ranking import with_position
from saleslake.reports.revenue import daily_totals
from saleslake.sources.scratch import materialize

MEASURES = ("avg_total", "orders_per_day", "revenue_per_day")


def rating_stats(sales: DataFrame) -> DataFrame:
    """Return the mean amount, non-null amount count and row count per rating."""
    return (
        sales.where(col("fsa_rating").isNotNull())
        .groupBy("fsa_rating")
        .agg(
            mean_amount().alias("avg_revenue"),
            count("total").alias("order_count"),
            count("*").alias("row_count"),
        )
    )


def rating_spend_correlation(sales: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between the rating and each of the `MEASURES`.

    Each (truck, rating) pair is one observation. Tied values share their average rank. A
    correlation is null if either variable is constant.
    """
    order_count = F.sum("transactions")
    total_revenue = F.sum("revenue")
    day_count = count("*")
    observations = (
        daily_totals(
            sales.dropna(subset=["fsa_rating", "total"]), "truck_id", "fsa_rating"
        )
        .groupBy("truck_id", "fsa_rating")
        .agg(
            amount_per(total_revenue, order_count).alias("avg_total"),
            (order_count / day_count).alias("orders_per_day"),
            amount_per(total_revenue, day_count).alias("revenue_per_day"),
        )
    )
    # Treat the rating as a fourth measure so that one distributed sort ranks all variables.
    variables = [*MEASURES, col("fsa_rating").cast("double").alias("rating")]
    unpivoted = observations.unpivot(
        ["truck_id", "fsa_rating"], variables, "measure", "value"
    )
    ranked = with_position(unpivoted, ["measure", "value", "truck_id", "fsa_rating"])
    # Positions do not restart per measure. This offsets the ranks but does not affect correlations.
    ranks = materialize(
        ranked.groupBy("measure", "value").agg(avg("position").alias("rank"))
    )
    rating_ranks = ranks.where(col("measure") == "rating").select(
        col("value").cast("int").alias("fsa_rating"), col("rank").alias("rating_rank")
    )
    correlations = (
        ranked.where(col("measure") != "rating")
        .join(ranks, ["measure", "value"])
        .join(rating_ranks, "fsa_rating")
        .groupBy("measure")
        .agg(
            count("*").alias("observations"),
            _safe_correlation("fsa_rating", "value").alias("pearson"),
            _safe_correlation("rating_rank", "rank").alias("spearman"),
        )
    )
    measures = sales.sparkSession.tvf.explode(lit(list(MEASURES))).toDF("measure")
    return (
        measures.unionByName(correlations, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            sum_or_zero("observations").alias("observations"),
            F.max("pearson").alias("pearson"),
            F.max("spearman").alias("spearman"),
        )
    )


def _safe_correlation(left: str, right: str) -> Column:
    """Return Pearson's r, or null if a column is constant (where `corr` raises in ANSI mode)."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(has_variance, try_divide(covar_pop(left, right), stddev_product))
