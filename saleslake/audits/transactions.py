"""Reconcile lake sales with the source, and detect duplicates and outlier amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from saleslake.functions.money import cents_to_units
from saleslake.functions.times import day_of
from saleslake.operators.cumulative import exact_median
from saleslake.operators.dedup import sortable_row
from saleslake.reports.revenue import daily_totals
from saleslake.sources.scratch import materialize
from saleslake.sources.tables import write_table

MATCHED = "matched"

# Outliers are more than this many median absolute deviations (MAD) from their truck's median.
OUTLIER_MAD_THRESHOLD = 10

_COMPARED_COLUMNS = (
    "transaction_id",
    "sold_at",
    "truck_id",
    "payment_method_id",
    "total",
)


def transaction_statuses(uploads: DataFrame, lake_sales: DataFrame) -> DataFrame:
    """Return the `sale_date` and reconciliation `status` of each transaction.

    The status is matched, different, source_only or lake_only. A transaction is matched if any of
    its source rows equals any of its lake rows. The tables are unioned and aggregated to avoid a
    many-to-many join on duplicate ids.
    """
    source = uploads.where(col("transaction_id").isNotNull())
    source = source.withColumn("total", cents_to_units(col("total")))
    combined = source.select(
        *_COMPARED_COLUMNS, lit(False).alias("from_lake")
    ).unionByName(lake_sales.select(*_COMPARED_COLUMNS, lit(True).alias("from_lake")))
    in_source = col("in_source")
    in_lake = col("in_lake")
    versions = combined.groupBy(*_COMPARED_COLUMNS).agg(
        bool_or(~col("from_lake")).alias("in_source"),
        bool_or("from_lake").alias("in_lake"),
    )
    first_sold_at = coalesce(F.min(when(in_lake, col("sold_at"))), F.min("sold_at"))
    status = (
        when(bool_or(in_source & in_lake), MATCHED)
        .when(~bool_or(in_lake), "source_only")
        .when(~bool_or(in_source), "lake_only")
        .otherwise("different")
    )
    return versions.groupBy("transaction_id").agg(
        first_sold_at.cast("date").alias("sale_date"), status.alias("status")
    )


def reconcile(
    uploads: DataFrame, lake_sales: DataFrame, mismatches_path: str
) -> DataFrame:
    """Write mismatched transactions and return counts of all transactions by day and status."""
    statuses = materialize(transaction_statuses(uploads, lake_sales))
    write_table(statuses.where(col("status") != MATCHED), mismatches_path, "overwrite")
    return statuses.groupBy("sale_date", "status").agg(count("*").alias("transactions"))


def duplicate_audit(lake_sales: DataFrame) -> DataFrame:
    """Report how much duplicates inflate each day's row count and revenue.

    A transaction's earliest row is the original, and all other rows count as surplus.
    `conflicting_ids` counts ids with non-identical rows, attributed to the date of the original.
    """
    other_columns = lake_sales.drop("transaction_id", "sold_at", "total").columns
    sort_key = sortable_row(["sold_at", "total", *other_columns])
    deduplicated_totals = (
        lake_sales.groupBy("transaction_id")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .groupBy(day_of("first.sold_at").alias("sale_date"))
        .agg(
            count("*").alias("original_rows"),
            F.sum("first.total").alias("original_revenue"),
            count_if(col("first") != col("last")).alias("conflicting_ids"),
        )
    )
    return (
        daily_totals(lake_sales)
        .join(deduplicated_totals, "sale_date", "left")
        .select(
            "sale_date",
            col("transactions").alias("row_count"),
            (col("transactions") - zeroifnull("original_rows")).alias("surplus_rows"),
            "revenue",
            (col("revenue") - zeroifnull("original_revenue")).alias("surplus_revenue"),
            zeroifnull("conflicting_ids").alias("conflicting_ids"),
        )
    )


def find_amount_outliers(
    sales: DataFrame, mad_threshold: int = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Return sales whose amount is far from their truck's median, such as 100x entry errors.

    Distance is measured in units of the truck's median absolute deviation (MAD), which is robust
    to outliers. Trucks with a MAD of 0 have no usable scale and are skipped.
    """
    priced_sales = sales.where(col("total").isNotNull())
    histogram = materialize(priced_sales.groupBy("truck_id", "total").count())
    medians = materialize(
        exact_median(histogram, ["truck_id"], "total", "median_total")
    )
    abs_deviation = F.abs(col("total") - col("median_total"))
    mad = col("median_deviation")
    deviation_counts = (
        histogram.join(medians, "truck_id")
        .groupBy("truck_id", "median_total", abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    mad_by_truck = exact_median(
        deviation_counts, ["truck_id", "median_total"], "distance", "median_deviation"
    )
    return (
        priced_sales.join(materialize(mad_by_truck.where(mad > 0)), "truck_id")
        .where(abs_deviation > mad_threshold * mad)
        .select("transaction_id", "truck_id", "sold_at", "total", "median_total", mad)
    )
