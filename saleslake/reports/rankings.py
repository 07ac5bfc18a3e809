"""Sales rankings by truck name.

Sales are grouped by exact name, so trucks that share a name are combined. Sales with a null name
are not ranked. Ties are broken by name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    lag,
    struct,
    when,
)

from saleslake.functions.money import (
    format_count,
    mean_amount,
    money_text,
    revenue,
    sum_or_zero,
)
from saleslake.functions.times import week_of
from saleslake.operators.ranking import with_position


def totals_by_name(sales: DataFrame) -> DataFrame:
    """Return `transactions` and `revenue` per truck name, including one row for null names."""
    return sales.groupBy("truck_name").agg(count("*").alias("transactions"), revenue())


def revenue_by_truck(sales: DataFrame) -> DataFrame:
    """Return transactions, revenue and `position` per truck name, ranked by descending revenue."""
    return with_position(
        totals_by_name(_filter_named_trucks(sales)), [desc("revenue"), "truck_name"]
    )


def revenue_by_current_name(sales: DataFrame, trucks: DataFrame) -> DataFrame:
    """Rank trucks as in `revenue_by_truck`, using their current names.

    Sales are aggregated by truck id first, so the join processes one row per truck.
    """
    by_id = sales.groupBy("truck_id").agg(count("*").alias("transactions"), revenue())
    by_name = _filter_named_trucks(by_id.join(trucks, "truck_id")).groupBy("truck_name")
    totals = by_name.agg(
        *(F.sum(name).alias(name) for name in ("transactions", "revenue"))
    )
    return with_position(totals, [desc("revenue"), "truck_name"])


def avg_value_by_truck(sales: DataFrame) -> DataFrame:
    """Return the mean amount and `position` per truck name. Null means rank last."""
    means = (
        _filter_named_trucks(sales)
        .groupBy("truck_name")
        .agg(mean_amount().alias("avg_total"))
    )
    return with_position(means, [desc_nulls_last("avg_total"), "truck_name"])


def top_trucks(sales: DataFrame, limit: int = 1) -> DataFrame:
    """Return the top `limit` truck names by revenue, avoiding a full sort."""
    return (
        totals_by_name(_filter_named_trucks(sales))
        .orderBy(desc("revenue"), "truck_name")
        .limit(limit)
    )


def lowest_trucks(sales: DataFrame, limit: int = 1) -> DataFrame:
    """Return the bottom `limit` names by revenue, lowest first. Excludes trucks with no sales."""
    return (
        totals_by_name(_filter_named_trucks(sales))
        .orderBy("revenue", desc("truck_name"))
        .limit(limit)
    )


def weekly_truck_ranking(sales: DataFrame) -> DataFrame:
    """Return weekly revenue and rank per truck name, with the previous calendar week's values."""
    weeks = _filter_named_trucks(sales).groupBy(
        week_of("sold_at").alias("week_start"), "truck_name"
    )
    ranked = with_position(
        weeks.agg(revenue()), [desc("revenue"), "truck_name"], ["week_start"]
    )
    truck_window = Window.partitionBy("truck_name").orderBy("week_start")
    has_previous_week = lag("week_start").over(truck_window) == date_sub(
        "week_start", 7
    )
    return ranked.withColumns(
        {
            f"previous_{name}": when(has_previous_week, lag(name).over(truck_window))
            for name in ("revenue", "position")
        }
    )


def compute_fleet_kpis(name_totals: DataFrame) -> DataFrame:
    """Aggregate `totals_by_name` to one row of fleet totals and the top and bottom truck names."""
    rank_key = when(
        col("truck_name").isNotNull(),
        struct((-col("revenue")).alias("shortfall"), "truck_name", "revenue"),
    )
    top, lowest = F.min(rank_key), F.max(rank_key)
    return name_totals.agg(
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("transactions").alias("total_transactions"),
        top["truck_name"].alias("top_truck"),
        top["revenue"].alias("top_truck_revenue"),
        lowest["truck_name"].alias("lowest_truck"),
        lowest["revenue"].alias("lowest_truck_revenue"),
    )


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return one row of dashboard KPIs, as numeric values and formatted strings."""
    formatted_cols = {
        "revenue_text": money_text(col("total_revenue")),
        "transactions_text": format_count(col("total_transactions")),
        "top_revenue_text": money_text(col("top_truck_revenue")),
    }
    return (
        compute_fleet_kpis(totals_by_name(sales))
        .drop("lowest_truck_revenue")
        .withColumns(formatted_cols)
    )


def _filter_named_trucks(sales: DataFrame) -> DataFrame:
    return sales.where(col("truck_name").isNotNull())
