"""Datasets for the sales dashboard and the key-insights report, each built from a single scan."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    grouping,
    inline,
    lit,
    struct,
    upper,
    when,
)

from saleslake.functions.money import (
    amount_per,
    money_text,
    format_percent,
    ratio_to_hundredths,
    revenue,
    sum_or_zero,
)
from saleslake.functions.times import day_of, week_of
from saleslake.reports.payments import STATISTICS, describe_amounts
from saleslake.reports.rankings import compute_fleet_kpis
from saleslake.sources.scratch import materialize

FILTER_COLUMNS = ("week_start", "truck_id", "payment_method")

_CHART_KEYS = ("sale_date", "hour", "payment_method", "fsa_rating")


def summarize(sales: DataFrame) -> DataFrame:
    """Aggregate sales into the summary from which all dashboard metrics are derived.

    Rows where `by_truck` is true are grouped by truck name. The others are grouped by day, hour,
    payment method and rating. Each of the two groupings covers the entire input.
    """
    return _summary(sales, _base_measures())


def preaggregate_sales(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales by the columns that the dashboard groups or filters on."""
    return sales.groupBy("sold_at", "truck_name", "payment_method", "fsa_rating").agg(
        *_base_measures()
    )


def summarize_cells(preaggregated: DataFrame) -> DataFrame:
    """Build the same summary as `summarize` from the output of `preaggregate_sales`."""
    return _summary(preaggregated, _rollup_measures())


def build_kpis_from_summary(summary: DataFrame) -> DataFrame:
    """Return fleet totals and the top and bottom trucks by revenue from `summarize` output."""
    return compute_fleet_kpis(summary.where("by_truck"))


def build_datasets_from_summary(summary: DataFrame) -> DataFrame:
    """Return all metrics as (`dataset`, `label`, `series`, `value`) from `summarize` output."""
    return reduce(
        DataFrame.unionByName,
        [
            _build_kpi_metrics(summary),
            _build_truck_metrics(summary),
            _build_chart_metrics(summary),
        ],
    ).where(col("label").isNotNull())


def dashboard_datasets(sales: DataFrame) -> DataFrame:
    """Build the dashboard's KPIs and all chart datasets.

    Sales are scanned once and the summary is materialized, so the charts stay consistent
    with each other during a concurrent load.
    """
    return build_datasets_from_summary(materialize(summarize(sales)))


def filter_cube(sales: DataFrame) -> DataFrame:
    """Compute dashboard measures for every combination of FILTER_COLUMNS; null means all values.

    An exact distinct count inside a cube would shuffle each sale eight times. Instead, the cube
    is built from pre-aggregated rows, and only sales with duplicate IDs are expanded, to
    find how many duplicates to subtract from each group's row count.
    """
    sales_with_week = sales.withColumn("week_start", week_of("sold_at"))
    totals = (
        sales_with_week.groupBy(*FILTER_COLUMNS)
        .agg(*_base_measures())
        .cube(*FILTER_COLUMNS)
        .agg(*_rollup_measures())
    )

    duplicate_ids = materialize(
        sales_with_week.groupBy("transaction_id").count().where(col("count") > 1)
    )
    grouping_sets = [
        [
            "transaction_id",
            *(name for bit, name in enumerate(FILTER_COLUMNS) if mask >> bit & 1),
        ]
        for mask in range(2 ** len(FILTER_COLUMNS))
    ]
    duplicate_counts = (
        sales_with_week.join(duplicate_ids, "transaction_id", "left_semi")
        .groupingSets(grouping_sets, "transaction_id", *FILTER_COLUMNS)
        .agg((count("*") - 1).alias("surplus"))
        .where(col("surplus") > 0)
        .drop("transaction_id")
    )
    return (
        totals.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.sum("transactions").alias("transactions"),
            (F.sum("transactions") - sum_or_zero("surplus")).alias(
                "distinct_transactions"
            ),
            F.sum("revenue").alias("revenue"),
            amount_per(F.sum("revenue"), F.sum("amounts")).alias("avg_total"),
        )
    )


def key_insights(sales: DataFrame) -> DataFrame:
    """Return fleet KPIs, then payment method statistics, as (`subject`, `measure`, `display`).

    `subject` is an empty string for fleet rows and the method's label for payment method rows.
    """
    amount_keys = ["payment_method", "total"]
    summary = materialize(
        sales.withColumn("amount", col("total"))
        .groupingSets([["truck_name"], amount_keys], "truck_name", *amount_keys)
        .agg(
            (grouping("truck_name") == 0).alias("by_truck"),
            count("*").alias("transactions"),
            sum_or_zero("amount").alias("revenue"),
        )
    )
    fleet_kpis = build_kpis_from_summary(summary).select(
        lit("").alias("subject"),
        money_text(col("total_revenue")).alias("total_revenue"),
        "top_truck",
        money_text(col("top_truck_revenue")).alias("top_truck_revenue"),
    )
    histogram = summary.where(~col("by_truck")).withColumnRenamed(
        "transactions", "count"
    )
    total_transactions = histogram.agg(F.sum("count")).scalar()
    exact_mean = ratio_to_hundredths(col("amount_sum"), col("amount_count"))
    method_stats = (
        describe_amounts(histogram)
        .withColumn("mean_total", exact_mean)
        .withColumn("all_sales", total_transactions)
        .select(
            col("payment_method").alias("subject"),
            upper("payment_method").alias("heading"),
            col("transactions").cast("string").alias("transactions"),
            format_percent(col("transactions"), col("all_sales")).alias("share"),
            *(money_text(col(f"{name}_total")).alias(name) for name in STATISTICS),
        )
    )
    unpivoted = [
        df.unpivot("subject", None, "measure", "display")
        for df in (fleet_kpis, method_stats)
    ]
    return reduce(DataFrame.unionByName, unpivoted)


def _summary(df: DataFrame, measures: list[Column]) -> DataFrame:
    with_time_keys = df.withColumns(
        {"sale_date": day_of("sold_at"), "hour": F.hour("sold_at")}
    )
    # Avoid grouping sets: Spark reuses their cached result only for the first branch of a union.
    exploded = with_time_keys.withColumn("by_truck", explode(lit([True, False])))
    by_truck = col("by_truck")
    return exploded.groupBy(
        when(by_truck, col("truck_name")).alias("truck_name"),
        *(when(~by_truck, col(key)).alias(key) for key in _CHART_KEYS),
        by_truck,
    ).agg(*measures)


def _base_measures() -> list[Column]:
    return [
        count("*").alias("transactions"),
        count("total").alias("amounts"),
        revenue(),
    ]


def _rollup_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("transactions", "amounts", "revenue")]


def _metric_struct(
    dataset: str, label: Column, value: Column, series: Column | None = None
) -> Column:
    return struct(
        lit(dataset).alias("dataset"),
        label.cast("string").alias("label"),
        (lit("") if series is None else series).alias("series"),
        value.cast("double").alias("value"),
    )


def _build_kpi_metrics(summary: DataFrame) -> DataFrame:
    metrics = array(
        _metric_struct("kpi", lit("total_revenue"), col("total_revenue")),
        _metric_struct("kpi", lit("total_transactions"), col("total_transactions")),
        _metric_struct("top_truck", col("top_truck"), col("top_truck_revenue")),
        _metric_struct(
            "lowest_truck", col("lowest_truck"), col("lowest_truck_revenue")
        ),
    )
    return build_kpis_from_summary(summary).select(inline(metrics))


def _build_truck_metrics(summary: DataFrame) -> DataFrame:
    truck_name = col("truck_name")
    revenue_col = col("revenue")
    metrics = array(
        _metric_struct("truck_revenue", truck_name, revenue_col),
        _metric_struct(
            "truck_average", truck_name, amount_per(revenue_col, col("amounts"))
        ),
    )
    return summary.where("by_truck").select(inline(metrics))


def _build_chart_metrics(summary: DataFrame) -> DataFrame:
    """Emit every chart metric for each group, with a null label where a metric does not apply."""
    day, hour, method, rating = map(col, _CHART_KEYS)
    revenue_col = col("revenue")
    amount_count = col("amounts")
    metrics = array(
        _metric_struct("daily_revenue", when(method.isNull(), day), revenue_col),
        _metric_struct(
            "daily_method_revenue",
            when(method.isNotNull(), day),
            revenue_col,
            series=method,
        ),
        _metric_struct("method_count", when(day.isNull(), method), col("transactions")),
        _metric_struct("hourly_revenue", hour, revenue_col),
        _metric_struct("rating_average", rating, amount_per(revenue_col, amount_count)),
        _metric_struct("rating_count", rating, amount_count),
    )
    grouping_sets = [[day], [day, method], [method], [hour], [rating]]
    grouped = summary.where(~col("by_truck")).groupingSets(grouping_sets, *_CHART_KEYS)
    return grouped.agg(*_rollup_measures()).select(inline(metrics))
