"""Queries for truck performance comparisons and trends."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.queries.common import read_lake_sales, cast_decimals_to_double
from saleslake.queries.common_sql import REVENUE, ratio_expr
from saleslake.reports import rankings, ratings, revenue, trucks
from saleslake.sources.tables import read_table

_DAYS = "count(DISTINCT sold_at::DATE)"


def truck_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every truck, flagging the bottom decile by revenue per trading day."""
    dim_truck = read_table(spark, data_dir, "dim_truck")
    return cast_decimals_to_double(
        trucks.truck_scorecard(read_lake_sales(spark, data_dir), dim_truck)
    )


TRUCK_SCORECARD_SQL = f"""
WITH cards AS (
    SELECT truck_id, t.truck_name, t.fsa_rating, count(sold_at) AS transactions,
           {_DAYS} AS trading_days, {REVENUE}::DOUBLE AS revenue, avg(total) AS avg_total,
           {ratio_expr(REVENUE, _DAYS)} AS revenue_per_day,
           100 * avg((payment_method = 'card')::INT) AS card_percent, max(sold_at) AS last_sold_at
    FROM dim_truck t LEFT JOIN lake_transaction USING (truck_id) GROUP BY 1, 2, 3)
SELECT *, revenue_per_day <= (
    SELECT list(revenue_per_day ORDER BY revenue_per_day)[(count(*) + 9) // 10]
    FROM cards WHERE transactions > 0) AS underperforming
FROM cards
"""


def weekly_truck_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank truck names by weekly revenue and include each one's rank from the previous week."""
    return cast_decimals_to_double(
        rankings.weekly_truck_ranking(read_lake_sales(spark, data_dir))
    )


WEEKLY_TRUCK_RANKING_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', sold_at)::DATE AS week_start, truck_name,
           {REVENUE}::DOUBLE AS revenue,
           row_number() OVER (PARTITION BY week_start ORDER BY {REVENUE} DESC, truck_name)
               AS position
    FROM lake_transaction WHERE truck_name IS NOT NULL GROUP BY week_start, truck_name)
SELECT this.*, last.revenue AS previous_revenue, last.position AS previous_position
FROM weeks this LEFT JOIN weeks last
    ON last.truck_name = this.truck_name AND last.week_start = this.week_start - 7
"""


def rolling_truck_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per truck, its daily change, and 7-day mean and stddev."""
    return cast_decimals_to_double(
        trucks.rolling_truck_revenue(read_lake_sales(spark, data_dir))
    )


ROLLING_TRUCK_REVENUE_SQL = f"""
WITH calendar AS (
    SELECT truck_id, unnest(generate_series(
        min(sold_at::DATE), max(sold_at::DATE), INTERVAL 1 DAY))::DATE AS sale_date
    FROM lake_transaction GROUP BY truck_id),
days AS (
    SELECT c.truck_id, sale_date, {REVENUE} AS takings
    FROM calendar c LEFT JOIN lake_transaction l
        ON l.truck_id = c.truck_id AND l.sold_at::DATE = sale_date
    GROUP BY ALL)
SELECT truck_id, sale_date, takings::DOUBLE AS revenue,
       (takings - lag(takings) OVER timeline)::DOUBLE AS day_change,
       avg(takings) OVER (timeline ROWS 6 PRECEDING) AS mean_7d,
       stddev_samp(takings) OVER (timeline ROWS 6 PRECEDING) AS stddev_7d,
       (sum(takings) OVER timeline)::DOUBLE AS running_revenue
FROM days WINDOW timeline AS (PARTITION BY truck_id ORDER BY sale_date)
"""


def revenue_drop_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's contribution to the fleet's largest day-over-day revenue drop."""
    return cast_decimals_to_double(
        revenue.revenue_drop_by_truck(read_lake_sales(spark, data_dir))
    )


REVENUE_DROP_BY_TRUCK_SQL = f"""
WITH days AS (SELECT sold_at::DATE AS day, {REVENUE} AS takings FROM lake_transaction GROUP BY 1),
worst AS (
    SELECT b.day AS drop_date, b.takings - a.takings AS change
    FROM days a JOIN days b ON b.day = a.day + 1
    WHERE b.takings < a.takings ORDER BY change, drop_date LIMIT 1),
parts AS (
    SELECT truck_id, drop_date, change,
           coalesce(sum(total) FILTER (sold_at::DATE < drop_date), 0) AS was,
           coalesce(sum(total) FILTER (sold_at::DATE = drop_date), 0) AS became
    FROM lake_transaction JOIN worst ON sold_at::DATE BETWEEN drop_date - 1 AND drop_date
    GROUP BY ALL)
SELECT truck_id, drop_date, was::DOUBLE AS revenue_before, became::DOUBLE AS revenue_after,
       (became - was)::DOUBLE AS revenue_change,
       100 * revenue_change / change::DOUBLE AS percent_of_drop
FROM parts
"""


def truck_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's top three hours of the week by revenue."""
    return cast_decimals_to_double(
        trucks.truck_peak_hours(read_lake_sales(spark, data_dir))
    )


TRUCK_PEAK_HOURS_SQL = f"""
WITH slots AS (
    SELECT truck_id, isodow(sold_at)::INT AS weekday, hour(sold_at)::INT AS hour,
           count(*) AS transactions, {REVENUE} AS takings
    FROM lake_transaction GROUP BY ALL)
SELECT truck_id,
       row_number() OVER (PARTITION BY truck_id ORDER BY takings DESC, weekday, hour) AS position,
       weekday, hour, transactions, takings::DOUBLE AS revenue
FROM slots QUALIFY position <= 3
"""


def rating_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hygiene ratings with average spend, transaction volume and revenue."""
    return ratings.rating_spend_correlation(read_lake_sales(spark, data_dir))


RATING_SPEND_CORRELATION_SQL = f"""
WITH measures AS (SELECT unnest({list(ratings.MEASURES)}) AS measure),
observed AS (
    SELECT fsa_rating AS x, unnest({list(ratings.MEASURES)}) AS measure,
           unnest([{ratio_expr("sum(total)", "count(*)")}, count(*) / {_DAYS},
                   {ratio_expr("sum(total)", _DAYS)}]) AS y
    FROM lake_transaction WHERE fsa_rating IS NOT NULL AND total IS NOT NULL
    GROUP BY truck_id, fsa_rating),
ranked AS (
    SELECT *,
           2 * rank() OVER (PARTITION BY measure ORDER BY x)
               + count(*) OVER (PARTITION BY measure, x) AS x_rank,
           2 * rank() OVER (PARTITION BY measure ORDER BY y)
               + count(*) OVER (PARTITION BY measure, y) AS y_rank
    FROM observed)
SELECT measure, count(x) AS observations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM measures LEFT JOIN ranked USING (measure) GROUP BY measure
"""
