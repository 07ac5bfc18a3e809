"""Serve dashboard requests from a cached snapshot of the lake table."""

import time
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleslake.functions.times import ALL_TIME, TimeRange, hour_from_parts, hour_parts
from saleslake.reports.dashboard import (
    build_datasets_from_summary,
    preaggregate_sales,
    summarize_cells,
)
from saleslake.session import EXECUTION_SETTINGS, session_settings
from saleslake.sources.catalog import read_refreshed_table
from saleslake.sources.lake import batched_listing
from saleslake.sources.snapshot import SNAPSHOT_TTL_SECONDS, SnapshotCache

_CACHE_SETTINGS = {
    **EXECUTION_SETTINGS,
    # By default a cached result keeps all its shuffle partitions, however few rows it has.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class Dashboard:
    """Serve all dashboard metrics for any period, reading the lake once per `lifetime` seconds.

    The snapshot is pre-aggregated by timestamp, truck name, payment method and rating. With
    `whole_hours`, timestamps are truncated to the hour, so its size scales with the number of
    trucks and hours rather than the number of sales; periods must then be hour-aligned.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        clock: Callable[[], float] = time.monotonic,
        lifetime: float = SNAPSHOT_TTL_SECONDS,
        whole_hours: bool = False,
    ) -> None:
        self._spark = spark
        self._table = table
        self._whole_hours = whole_hours
        self._cache = SnapshotCache(self._load, lifetime, clock)
        self._summary: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release_summary()
        self._cache.release()

    def request(self, period: TimeRange = ALL_TIME) -> DataFrame:
        """Return (`dataset`, `label`, `series`, `value`) rows computed from a single snapshot.

        Each request scans the snapshot once and caches its summary, replacing the previous one.
        Consume the result before a later request refreshes the snapshot.
        """
        if self._whole_hours and period != period.whole_hours():
            raise ValueError(f"This dashboard knows only whole hours, not {period}")
        self._release_summary()
        with batched_listing(self._spark):
            snapshot_df = self._cache.current().rows
        with session_settings(self._spark, _CACHE_SETTINGS):
            self._summary = summarize_cells(
                snapshot_df.where(period.holds(col("sold_at")))
            ).persist()
            # Populate the cache eagerly, or each branch of the result plan would start a job to do so.
            self._summary.write.save(format="noop", mode="append")
        return build_datasets_from_summary(self._summary)

    def _release_summary(self) -> None:
        if self._summary is not None:
            self._summary.unpersist()
        self._summary = None

    def _load(self) -> DataFrame:
        sales = read_refreshed_table(self._spark, self._table)
        if self._whole_hours:
            sales = sales.withColumn(
                "sold_at", hour_from_parts(**hour_parts(col("sold_at")))
            )
        return preaggregate_sales(sales)
