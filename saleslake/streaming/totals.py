"""Streaming sales aggregations over uploads in the landing zone.

These jobs do not set a watermark: a single truck reporting future timestamps would cause every
valid sale to be dropped as late. Each job stores its checkpoint and tables under one directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, trunc, window

from saleslake.functions.money import amount_per, revenue_from_cents
from saleslake.operators.balancing import semi_join_dimension
from saleslake.operators.cleaning import method_label
from saleslake.operators.star import Star
from saleslake.schema import REQUIRED_COLUMNS
from saleslake.session import session_settings
from saleslake.sources.id_index import IdIndex, id_extent_aggregates
from saleslake.sources.journal import new_step_name
from saleslake.sources.location import Location
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.stored_tables import UpsertTable
from saleslake.streaming.landing import Landing, run_batches

REPORTING_PERIOD = "3 hours"

_PERIOD_KEY = ["window_start", "payment_method"]
_PERIODS_SCHEMA = """
    window_start timestamp_ntz, payment_method string, window_end timestamp_ntz,
    transactions bigint, revenue decimal(38,2), month date
"""

# Totals are partitioned by truck ID range, so a batch rewrites only the affected partitions.
_TRUCKS_PER_PARTITION = 128
_NUM_TRUCK_PARTITIONS = 1024
_TOTALS_SCHEMA = """
    truck_id bigint, transactions bigint, amounts bigint, revenue decimal(38,2),
    last_sold_at timestamp_ntz, truck_range int
"""


class PeriodRevenue:
    """Transaction count and revenue per reporting period and payment method, including duplicates.

    The state holds one row per window and payment method, a few dozen per day regardless of sales
    volume, so every window can stay open for late-arriving sales.
    """

    def __init__(
        self,
        landing: Landing,
        trucks_df: DataFrame,
        payment_methods_df: DataFrame,
        output_dir: str,
    ) -> None:
        self._source = Star(landing.stream(), trucks_df, payment_methods_df)
        self._table = UpsertTable(
            landing.spark, f"{output_dir}/periods", _PERIODS_SCHEMA, "month"
        )
        self._checkpoint = f"{output_dir}/checkpoint"

    def run(self) -> None:
        """Process the uploads received since the last run and upsert the affected periods."""
        complete_df = self._source.uploads.dropna(subset=REQUIRED_COLUMNS)
        sales_df = semi_join_dimension(complete_df, self._source.trucks, "truck_id")
        sales_df = sales_df.join(self._source.payment_methods, "payment_method_id")
        label = method_label(col("payment_method")).alias("payment_method")
        periods_df = (
            sales_df.groupBy(window("sold_at", REPORTING_PERIOD), label)
            .agg(count("*").alias("transactions"), revenue_from_cents())
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("month", trunc("window_start", "month"))
            .drop("window")
        )
        # Each state partition writes files in every batch, so cap partitions at the core count.
        spark = sales_df.sparkSession
        conf_key = "spark.sql.shuffle.partitions"
        num_partitions = min(
            int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism
        )
        with session_settings(spark, {conf_key: str(num_partitions)}):
            run_batches(periods_df, self._store, self._checkpoint)

    def read(self) -> DataFrame:
        """Return the current totals per period and payment method."""
        return self._table.read().drop("month")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
            return changes.unionByName(stored.join(changes, _PERIOD_KEY, "left_anti"))

        # Do not skip replayed batches: the upsert is idempotent, and Spark commits the
        # streaming state only if the batch is computed.
        self._table.apply(f"{batch_id}-{new_step_name()}", batch_df, upsert)


class TruckTotals:
    """Running totals per truck, deduplicated to the first upload of each transaction.

    The set of seen IDs is unbounded, so it is kept in an index on shared storage rather than in
    the state store. Each batch reads only the index ranges that cover its own IDs.
    """

    def __init__(
        self,
        landing: Landing,
        trucks_df: DataFrame,
        payment_methods_df: DataFrame,
        output_dir: str,
    ) -> None:
        self._source = Star(landing.stream(), trucks_df, payment_methods_df)
        self._table = UpsertTable(
            landing.spark, f"{output_dir}/totals", _TOTALS_SCHEMA, "truck_range"
        )
        self._ledger = IdIndex(Location(landing.spark, f"{output_dir}/ledger"))
        self._checkpoint = f"{output_dir}/checkpoint"

    def run(self) -> None:
        """Update the truck totals with the uploads received since the last run."""
        run_batches(self._source.uploads, self._store, self._checkpoint)

    def read(self) -> DataFrame:
        """Return the latest totals, joined with each truck's current name."""
        names_df = self._source.trucks.select("truck_id", "truck_name")
        avg_total = amount_per(col("revenue"), col("amounts")).alias("avg_total")
        joined_df = self._table.read().join(names_df, "truck_id", "left")
        return joined_df.select(
            *names_df.columns, "transactions", "revenue", avg_total, "last_sold_at"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and merge its new sales into the totals.

        Only IDs from earlier batches are checked, so a replayed batch yields the same sales.
        """
        with ScratchFolder(batch_df.sparkSession) as scratch:
            deduplicated_df = self._source.with_uploads(batch_df).first_uploads()
            new_df, id_extent = scratch.materialize_measured(
                deduplicated_df, **id_extent_aggregates()
            )
            if not self._ledger.is_empty():
                new_df = scratch.materialize(
                    self._ledger.unknown(new_df, id_extent, before_batch=batch_id)
                )
            self._ledger.add(new_df, batch_id)
            self._table.apply(
                str(batch_id), _aggregate_by_truck(new_df), _merge_truck_totals
            )


def _aggregate_by_truck(uploads_df: DataFrame) -> DataFrame:
    truck_range = pmod(
        floor(col("truck_id") / _TRUCKS_PER_PARTITION), lit(_NUM_TRUCK_PARTITIONS)
    )
    return uploads_df.groupBy(
        "truck_id", truck_range.cast("int").alias("truck_range")
    ).agg(
        count("*").alias("transactions"),
        count("total").alias("amounts"),
        revenue_from_cents(),
        F.max("sold_at").alias("last_sold_at"),
    )


def _merge_truck_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy("truck_id", "truck_range")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("transactions", "amounts", "revenue")
            ),
            F.max("last_sold_at").alias("last_sold_at"),
        )
    )
