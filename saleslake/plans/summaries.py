"""Small summary tables that let the dashboard avoid a full scan of the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from saleslake.reports.dashboard import dashboard_datasets
from saleslake.reports.revenue import daily_totals
from saleslake.sources.lake import batched_listing
from saleslake.sources.stored_tables import UpsertTable

_DAILY_SUMMARY_SCHEMA = """
    truck_id bigint, transactions bigint, revenue decimal(38,4),
    inserted_by string, changed_by string, sale_date date
"""


def refresh_dashboard(spark: SparkSession, table: str) -> DataFrame:
    """Refresh the lake's catalog table and build all dashboard datasets in a single scan."""
    spark.catalog.refreshTable(table)
    with batched_listing(spark):
        return dashboard_datasets(spark.table(table))


class DailySummary:
    """Transaction counts and revenue per day and truck, updated incrementally with each batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = UpsertTable(spark, root, _DAILY_SUMMARY_SCHEMA, "sale_date")

    def add(self, batch_id: str, sales: DataFrame) -> None:
        """Merge cleaned sales, rewriting only the affected dates. Already applied batch IDs are skipped."""
        audit_columns = {"inserted_by": lit(batch_id), "changed_by": lit(batch_id)}
        self._table.apply(
            batch_id,
            daily_totals(sales, "truck_id").withColumns(audit_columns),
            _merge_daily_totals,
        )

    def read(self) -> DataFrame:
        """Return the totals with their `inserted_by` and latest `changed_by` batch IDs."""
        return self._table.read()

    def with_actions(self, latest_batch_id: str) -> DataFrame:
        """Return the totals with the `action` the latest batch applied to each row."""
        action = (
            when(col("inserted_by") == latest_batch_id, "inserted")
            .when(col("changed_by") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        summary_columns = ("sale_date", "truck_id", "transactions", "revenue")
        return self.read().select(*summary_columns, action.alias("action"))


def _merge_daily_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    joined_df = stored.alias("old").join(
        changes.alias("new"), ["sale_date", "truck_id"], "full"
    )
    return joined_df.select(
        "sale_date",
        "truck_id",
        *(
            (zeroifnull(f"old.{name}") + zeroifnull(f"new.{name}")).alias(name)
            for name in ("transactions", "revenue")
        ),
        coalesce("old.inserted_by", "new.inserted_by").alias("inserted_by"),
        coalesce("new.changed_by", "old.changed_by").alias("changed_by"),
    )
