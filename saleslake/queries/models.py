"""Model fitting and forecasting queries over the lake's sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleslake.functions.times import time_literal
from saleslake.models import card_choice, forecast, segments, spend, strength, tiers
from saleslake.queries.common import read_lake_sales, cast_decimals_to_double
from saleslake.sources.tables import read_table

# Predictive models are trained on sales before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2025, 12, 29)


def truck_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each truck's transactions per day, adjusted for day effects."""
    return strength.truck_strength(read_lake_sales(spark, data_dir))


_STRENGTH_STEPS = "".join(
    f""",
strengths_{step} AS MATERIALIZED (
    SELECT truck_id, sum(n)::BIGINT AS transactions, count(*) AS trading_days,
           sum(n) / sum(factor) AS strength
    FROM truck_days JOIN factors_{step - 1} USING (day) GROUP BY truck_id),
factors_{step} AS MATERIALIZED (
    SELECT day, sum(n) / sum(strength) AS factor
    FROM truck_days JOIN strengths_{step} USING (truck_id) GROUP BY day)"""
    for step in range(1, strength.ITERATIONS + 1)
)

TRUCK_STRENGTH_FIT_SQL = f"""
WITH truck_days AS MATERIALIZED (
    SELECT truck_id, sold_at::DATE AS day, count(*) AS n FROM lake_transaction GROUP BY ALL),
factors_0 AS (SELECT DISTINCT day, 1::DOUBLE AS factor FROM truck_days){_STRENGTH_STEPS}
SELECT * FROM strengths_{strength.ITERATIONS}
"""


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each payment method's amounts into three tiers and return the centroids."""
    return cast_decimals_to_double(tiers.spend_tiers(read_lake_sales(spark, data_dir)))


def truck_trading_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trucks into four segments by their hourly sales profiles."""
    return segments.trading_segments(read_lake_sales(spark, data_dir))


def truck_revenue_forecast(
    spark: SparkSession, data_dir: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return a one-week forecast of each truck's daily revenue alongside the actuals."""
    return cast_decimals_to_double(
        forecast.forecast_revenue(read_lake_sales(spark, data_dir), start.date())
    )


def card_payment_model(
    spark: SparkSession, data_dir: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on sales before `start` and predict the card payment probability for the rest."""
    sales = read_lake_sales(spark, data_dir)
    is_train = col("sold_at") < time_literal(start)
    scored = card_choice.fit_card_model(sales.where(is_train)).score(
        sales.where(~is_train)
    )
    output_columns = (
        "transaction_id",
        "sold_at",
        "truck_id",
        "total",
        "payment_method",
        "card_probability",
    )
    return cast_decimals_to_double(scored.select(*output_columns))


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the sale amount on card payment, hygiene rating, card reader and weekend features."""
    return spend.spend_regression(read_lake_sales(spark, data_dir))


def card_incentive_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each truck's revenue uplift from a card incentive or installing a card reader."""
    return spend.card_uplift(
        read_lake_sales(spark, data_dir), read_table(spark, data_dir, "dim_truck")
    )
