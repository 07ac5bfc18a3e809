"""Sales dashboard queries for KPIs, charts and time series."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from saleslake.functions.times import ALL_TIME, TimeRange
from saleslake.plans.summaries import refresh_dashboard
from saleslake.queries.common import (
    create_lake_with_sales,
    read_lake_sales,
    new_table_name,
    materialize_table,
    cast_decimals_to_double,
)
from saleslake.queries.common_sql import (
    HOUR_SELECT_LIST,
    REVENUE,
    SALES_SELECT_LIST,
    ratio_expr,
    format_ratio_expr,
)
from saleslake.reports import dashboard, rankings, ratings, revenue
from saleslake.sources.catalog import query_period, register_lake

_MEAN = ratio_expr("sum(total)", "count(total)")
_DATE = "strftime(sold_at, '%Y-%m-%d')"
_RANKED_NAMES = f"""
ranked_names AS (
    SELECT truck_name, count(*) AS transactions, {REVENUE} AS revenue, {_MEAN} AS avg_total,
           row_number() OVER (ORDER BY revenue DESC, truck_name) AS position
    FROM lake_transaction WHERE truck_name IS NOT NULL GROUP BY truck_name)"""

NEW_YEAR_PERIOD = TimeRange(
    datetime(2025, 12, 31, 18, 30), datetime(2026, 1, 2, 12, 30)
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, transaction count and the top and bottom trucks, as values and display text."""
    return cast_decimals_to_double(
        rankings.kpi_summary(read_lake_sales(spark, data_dir))
    )


KPI_SUMMARY_SQL = f"""
WITH {_RANKED_NAMES},
figures AS (
    SELECT {REVENUE} AS fleet, count(*) AS total_transactions,
           (SELECT revenue FROM ranked_names WHERE position = 1) AS best
    FROM lake_transaction)
SELECT fleet::DOUBLE AS total_revenue, total_transactions,
       (SELECT arg_min(truck_name, position) FROM ranked_names) AS top_truck,
       best::DOUBLE AS top_truck_revenue,
       (SELECT arg_max(truck_name, position) FROM ranked_names) AS lowest_truck,
       '$' || {format_ratio_expr("fleet")} AS revenue_text,
       format('{{:,}}', total_transactions) AS transactions_text,
       '$' || {format_ratio_expr("best")} AS top_revenue_text
FROM figures
"""


def revenue_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank truck names by revenue in descending order."""
    ranking = rankings.revenue_by_truck(read_lake_sales(spark, data_dir))
    return cast_decimals_to_double(ranking.drop("transactions"))


REVENUE_BY_TRUCK_SQL = f"""
WITH {_RANKED_NAMES} SELECT truck_name, revenue::DOUBLE AS revenue, position FROM ranked_names
"""


def top_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truck name with the highest revenue."""
    return cast_decimals_to_double(
        rankings.top_trucks(read_lake_sales(spark, data_dir))
    )


TOP_TRUCK_SQL = f"""
WITH {_RANKED_NAMES}
SELECT truck_name, transactions, revenue::DOUBLE AS revenue FROM ranked_names WHERE position = 1
"""


def lowest_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truck name with the lowest revenue among those with sales."""
    return cast_decimals_to_double(
        rankings.lowest_trucks(read_lake_sales(spark, data_dir))
    )


LOWEST_TRUCK_SQL = f"""
WITH {_RANKED_NAMES}
SELECT truck_name, transactions, revenue::DOUBLE AS revenue FROM ranked_names
QUALIFY position = max(position) OVER ()
"""


def avg_value_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank truck names by average transaction amount in descending order."""
    return rankings.avg_value_by_truck(read_lake_sales(spark, data_dir))


AVG_VALUE_BY_TRUCK_SQL = f"""
WITH {_RANKED_NAMES}
SELECT truck_name, avg_total,
       row_number() OVER (ORDER BY avg_total DESC NULLS LAST, truck_name) AS position
FROM ranked_names
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue for each day with sales."""
    return cast_decimals_to_double(
        revenue.daily_revenue(read_lake_sales(spark, data_dir))
    )


DAILY_REVENUE_SQL = f"""
SELECT {_DATE} AS sale_date, {REVENUE}::DOUBLE AS revenue FROM lake_transaction GROUP BY ALL
"""


def daily_revenue_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and payment method."""
    return cast_decimals_to_double(
        revenue.daily_revenue(read_lake_sales(spark, data_dir), "payment_method")
    )


DAILY_REVENUE_BY_METHOD_SQL = f"""
SELECT {_DATE} AS sale_date, payment_method, {REVENUE}::DOUBLE AS revenue
FROM lake_transaction GROUP BY ALL
"""


def daily_revenue_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and truck name."""
    return cast_decimals_to_double(
        revenue.daily_revenue(read_lake_sales(spark, data_dir), "truck_name")
    )


DAILY_REVENUE_BY_TRUCK_SQL = f"""
SELECT {_DATE} AS sale_date, truck_name, {REVENUE}::DOUBLE AS revenue
FROM lake_transaction WHERE truck_name IS NOT NULL GROUP BY ALL
"""


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per payment method along with the daily total."""
    return cast_decimals_to_double(
        revenue.sales_over_time(read_lake_sales(spark, data_dir))
    )


SALES_OVER_TIME_SQL = f"""
SELECT sale_date, payment_method, false AS is_total, revenue FROM ({DAILY_REVENUE_BY_METHOD_SQL})
UNION ALL SELECT sale_date, NULL, true, revenue FROM ({DAILY_REVENUE_SQL})
"""


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by hour of day to show peak trading hours."""
    return cast_decimals_to_double(
        revenue.hourly_revenue(read_lake_sales(spark, data_dir))
    )


HOURLY_REVENUE_SQL = f"""
SELECT hour(sold_at)::INT AS hour, {REVENUE}::DOUBLE AS revenue FROM lake_transaction GROUP BY ALL
"""


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average transaction amount and sales volume per hygiene rating."""
    return ratings.rating_stats(read_lake_sales(spark, data_dir))


RATING_STATS_SQL = f"""
SELECT fsa_rating, {_MEAN} AS avg_revenue, count(total) AS order_count, count(*) AS row_count
FROM lake_transaction WHERE fsa_rating IS NOT NULL GROUP BY fsa_rating
"""


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales at day, month and year grain."""
    return cast_decimals_to_double(
        revenue.revenue_by_period(read_lake_sales(spark, data_dir))
    )


REVENUE_BY_PERIOD_SQL = " UNION ALL ".join(
    f"""
SELECT '{grain}' AS grain, strftime(sold_at, '{pattern}') AS period, count(*) AS transactions,
       {REVENUE}::DOUBLE AS revenue
FROM lake_transaction GROUP BY period"""
    for grain, pattern in (("day", "%Y-%m-%d"), ("month", "%Y-%m"), ("year", "%Y"))
)


def weekly_revenue(
    spark: SparkSession, data_dir: str, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Aggregate sales by week, optionally filtered to a period."""
    return cast_decimals_to_double(
        revenue.weekly_revenue(read_lake_sales(spark, data_dir), period)
    )


WEEKLY_REVENUE_SQL = f"""
SELECT date_trunc('week', sold_at)::DATE AS week_start, count(*) AS transactions,
       count(DISTINCT sold_at::DATE) AS trading_days, {REVENUE}::DOUBLE AS revenue
FROM lake_transaction GROUP BY ALL
"""


def avg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average fleet-wide revenue per trading day."""
    return revenue.avg_daily_revenue(read_lake_sales(spark, data_dir))


AVG_DAILY_REVENUE_SQL = f"""
SELECT count(*) AS trading_days, avg(revenue) AS avg_daily_revenue FROM ({DAILY_REVENUE_SQL})
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake as a table, then build all dashboard datasets in a single scan."""
    table = new_table_name()
    register_lake(create_lake_with_sales(read_lake_sales(spark, data_dir)), table)
    return refresh_dashboard(spark, table)


DASHBOARD_REFRESH_SQL = f"""
WITH {_RANKED_NAMES}
SELECT 'kpi' AS dataset, 'total_revenue' AS label, '' AS series, {REVENUE}::DOUBLE AS value
FROM lake_transaction
UNION ALL SELECT 'kpi', 'total_transactions', '', count(*) FROM lake_transaction
UNION ALL SELECT 'truck_revenue', truck_name, '', revenue FROM ranked_names
UNION ALL SELECT 'truck_average', truck_name, '', avg_total FROM ranked_names
UNION ALL SELECT 'top_truck', truck_name, '', revenue FROM ({TOP_TRUCK_SQL})
UNION ALL SELECT 'lowest_truck', truck_name, '', revenue FROM ({LOWEST_TRUCK_SQL})
UNION ALL SELECT 'daily_revenue', sale_date, '', revenue FROM ({DAILY_REVENUE_SQL})
UNION ALL SELECT 'daily_method_revenue', * FROM ({DAILY_REVENUE_BY_METHOD_SQL})
UNION ALL SELECT 'method_count', payment_method, '', count(*) FROM lake_transaction GROUP BY 2
UNION ALL SELECT 'hourly_revenue', hour::VARCHAR, '', revenue FROM ({HOURLY_REVENUE_SQL})
UNION ALL SELECT 'rating_average', fsa_rating::VARCHAR, '', avg_revenue FROM ({RATING_STATS_SQL})
UNION ALL SELECT 'rating_count', fsa_rating::VARCHAR, '', order_count FROM ({RATING_STATS_SQL})
"""


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of dashboard metrics over week, truck and payment method."""
    return cast_decimals_to_double(
        materialize_table(
            dashboard.filter_cube(read_lake_sales(spark, data_dir)), "filter_cube"
        )
    )


DASHBOARD_FILTER_CUBE_SQL = f"""
SELECT week_start, truck_id, payment_method, count(*) AS transactions,
       count(DISTINCT transaction_id) AS distinct_transactions,
       {REVENUE}::DOUBLE AS revenue, {_MEAN} AS avg_total
FROM (SELECT *, date_trunc('week', sold_at)::DATE AS week_start FROM lake_transaction)
GROUP BY CUBE (week_start, truck_id, payment_method) HAVING count(*) > 0
"""


def lake_range_query(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = NEW_YEAR_PERIOD,
    sql: str = "SELECT * FROM {sales}",
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL against the lake table for a period, pruning hourly partitions outside it."""
    table = new_table_name()
    register_lake(create_lake_with_sales(read_lake_sales(spark, data_dir)), table)
    return cast_decimals_to_double(query_period(spark, table, period, sql, parameters))


LAKE_RANGE_QUERY_SQL = f"""
SELECT {SALES_SELECT_LIST}, {HOUR_SELECT_LIST} FROM lake_transaction
WHERE sold_at >= TIMESTAMP '{NEW_YEAR_PERIOD.since}' AND sold_at < TIMESTAMP '{NEW_YEAR_PERIOD.until}'
"""
