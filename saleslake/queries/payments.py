"""Queries for payment method usage and amount statistics."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators.balancing import spread
from saleslake.queries.common import read_lake_sales, cast_decimals_to_double
from saleslake.queries.common_sql import REVENUE, ratio_expr, format_ratio_expr
from saleslake.reports import dashboard, payments
from saleslake.schema import CARD
from saleslake.sources.csv_files import read_csv, write_csv
from saleslake.sources.scratch import ScratchFolder

_EXACT_STATISTICS = """
sorted_amounts AS (
    SELECT payment_method, count(*) AS transactions, count(total) AS n, sum(total) AS amount_sum,
           list(total ORDER BY total) FILTER (total IS NOT NULL) AS amounts
    FROM lake_transaction GROUP BY payment_method),
modes AS (
    SELECT payment_method, total AS mode_total
    FROM lake_transaction WHERE total IS NOT NULL GROUP BY payment_method, total
    QUALIFY row_number() OVER (PARTITION BY payment_method ORDER BY count(*) DESC, total) = 1),
exact_statistics AS (
    SELECT * EXCLUDE (amounts), amounts[1] AS min_total, amounts[n] AS max_total,
           (amounts[(n + 1) // 2]::DECIMAL(30, 4) + amounts[n // 2 + 1]) * 0.5 AS median_total
    FROM sorted_amounts LEFT JOIN modes USING (payment_method))"""


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and percentage for each payment method in use."""
    return payments.payment_method_share(read_lake_sales(spark, data_dir))


PAYMENT_METHOD_SHARE_SQL = """
SELECT payment_method, count(*) AS transactions,
       100 * count(*) / sum(count(*)) OVER () AS percentage,
       row_number() OVER (ORDER BY count(*) DESC, payment_method) AS position
FROM lake_transaction GROUP BY payment_method
"""


def amounts_for_method(
    spark: SparkSession, data_dir: str, method: str = CARD
) -> DataFrame:
    """Return all sale amounts for the given payment method."""
    return cast_decimals_to_double(
        payments.amounts_for_method(read_lake_sales(spark, data_dir), method)
    )


AMOUNTS_FOR_METHOD_SQL = """
SELECT total::DOUBLE AS total FROM lake_transaction WHERE payment_method = 'card'
"""


def payment_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, maximum, mean, median and mode of each method's amounts."""
    return cast_decimals_to_double(
        payments.payment_amount_stats(read_lake_sales(spark, data_dir))
    )


PAYMENT_AMOUNT_STATS_SQL = f"""
WITH {_EXACT_STATISTICS}
SELECT payment_method, n AS amount_count, min_total::DOUBLE AS min_total,
       max_total::DOUBLE AS max_total, {ratio_expr("amount_sum", "n")} AS mean_total,
       median_total::DOUBLE AS median_total, mode_total::DOUBLE AS mode_total
FROM exact_statistics
"""


def payment_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the amount statistics to one row per method and statistic, for a bar chart."""
    statistics = payments.payment_amount_stats(read_lake_sales(spark, data_dir))
    return payments.unpivot_statistics(statistics)


PAYMENT_STATS_LONG_SQL = f"""
SELECT payment_method, unnest(['Min', 'Max', 'Mean', 'Median', 'Mode']) AS statistic,
       upper(payment_method) AS method_label,
       unnest([min_total, max_total, mean_total, median_total, mode_total]) AS amount
FROM ({PAYMENT_AMOUNT_STATS_SQL})
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned sales to CSV and return formatted key insights from that file."""
    cleaned_csv = ScratchFolder(spark).path("cleaned")
    write_csv(spread(read_lake_sales(spark, data_dir)), cleaned_csv)
    return dashboard.key_insights(read_csv(spark, cleaned_csv, null_tokens=()))


EXPLORATION_REPORT_SQL = f"""
WITH {_EXACT_STATISTICS},
best AS (
    SELECT truck_name, {REVENUE} AS revenue FROM lake_transaction WHERE truck_name IS NOT NULL
    GROUP BY truck_name ORDER BY revenue DESC, truck_name LIMIT 1),
fleet AS (SELECT {REVENUE} AS revenue FROM lake_transaction),
methods AS (SELECT *, sum(transactions) OVER () AS all_sales FROM exact_statistics)
SELECT '' AS subject, unnest(['total_revenue', 'top_truck', 'top_truck_revenue']) AS measure,
       unnest([(SELECT '$' || {format_ratio_expr("revenue")} FROM fleet), (SELECT truck_name FROM best),
               (SELECT '$' || {format_ratio_expr("revenue")} FROM best)]) AS display
UNION ALL
SELECT payment_method,
       unnest(['heading', 'transactions', 'share', 'min', 'max', 'mean', 'median', 'mode']),
       unnest([upper(payment_method), transactions::VARCHAR,
               {format_ratio_expr("100 * transactions", "all_sales")} || '%',
               '$' || {format_ratio_expr("min_total::DECIMAL(30, 4)")},
               '$' || {format_ratio_expr("max_total::DECIMAL(30, 4)")},
               '$' || {format_ratio_expr("amount_sum", "n")},
               '$' || {format_ratio_expr("median_total")},
               '$' || {format_ratio_expr("mode_total::DECIMAL(30, 4)")}])
FROM methods
"""


def spend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each method's amounts with bins one currency unit wide."""
    return payments.spend_distribution(read_lake_sales(spark, data_dir))


SPEND_DISTRIBUTION_SQL = """
SELECT payment_method, floor(total)::BIGINT AS band_start, count(*) AS transactions,
       100 * count(*) / sum(count(*)) OVER method AS percentage,
       100 * sum(count(*)) OVER (method ORDER BY band_start) / sum(count(*)) OVER method
           AS cumulative_percentage
FROM lake_transaction WHERE total IS NOT NULL GROUP BY payment_method, band_start
WINDOW method AS (PARTITION BY payment_method)
"""


def card_cash_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean card and cash spend for each truck using Welch's t-statistic."""
    return payments.card_cash_by_truck(read_lake_sales(spark, data_dir))


CARD_CASH_BY_TRUCK_SQL = """
WITH paid AS (
    SELECT truck_id, CASE payment_method WHEN 'card' THEN total END AS card,
           CASE payment_method WHEN 'cash' THEN total END AS cash
    FROM lake_transaction WHERE total IS NOT NULL AND payment_method IN ('card', 'cash'))
SELECT truck_id, count(card) AS card_count, count(cash) AS cash_count,
       avg(card) AS card_mean, avg(cash) AS cash_mean, card_mean - cash_mean AS mean_gap,
       mean_gap / nullif(sqrt(var_samp(card) / card_count + var_samp(cash) / cash_count), 0)
           AS welch_t
FROM paid GROUP BY truck_id
"""
