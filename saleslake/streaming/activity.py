"""Track truck activity: sessionize sales and detect gaps between uploads.

Spark's session windows require a watermark and drop late data. These jobs store each truck's
activity in daily partitions instead. A batch rewrites only the affected days, so rows may arrive
out of order, and results are merged across days at read time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, hour, lead

from saleslake.functions.money import revenue_from_cents
from saleslake.functions.times import day_of, seconds_between, shift_time
from saleslake.sources.stored_tables import UpsertTable
from saleslake.streaming.landing import Landing, run_batches

# Maximum inactivity gap within a session. Must be at least an hour: see `TradingSessions._store`.
SESSION_GAP = timedelta(minutes=60)

# Upload gaps longer than this count as silences. Must be at least a day: see `UploadSilences`.
SILENCE_THRESHOLD = timedelta(hours=24)

_SESSIONS_SCHEMA = """
    truck_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    transactions bigint, revenue decimal(38,2), sale_date date
"""
_UPLOADS_SCHEMA = """
    truck_id bigint, first_upload timestamp_ntz, last_upload timestamp_ntz, upload_date date
"""


class TradingSessions:
    """Sessionizes each truck's sales, splitting at gaps over SESSION_GAP. Includes duplicates."""

    def __init__(self, landing: Landing, root: str) -> None:
        self._landing = landing
        self._table = UpsertTable(
            landing.spark, f"{root}/days", _SESSIONS_SCHEMA, "sale_date"
        )
        self._checkpoint = f"{root}/checkpoint"

    def run(self) -> None:
        """Create, extend or merge sessions using the sales delivered since the last run."""
        run_batches(self._landing.stream(), self._store, self._checkpoint)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, merged across day boundaries."""
        return _merge_sessions(self._table.read(), ["truck_id"])

    def _store(self, uploads: DataFrame, batch_id: int) -> None:
        # Sales in one clock hour always share a session, so pre-aggregate to at most 24 rows
        # per truck per day.
        hourly_sessions = (
            uploads.dropna(subset=["truck_id", "sold_at"])
            .withColumns({"sale_date": day_of("sold_at"), "hour": hour("sold_at")})
            .groupBy("truck_id", "sale_date", "hour")
            .agg(
                F.min("sold_at").alias("session_start"),
                F.max("sold_at").alias("session_end"),
                count("*").alias("transactions"),
                revenue_from_cents(),
            )
            .drop("hour")
        )

        def merge_daily_sessions(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return _merge_sessions(
                existing.unionByName(changes), ["truck_id", "sale_date"]
            )

        self._table.apply(str(batch_id), hourly_sessions, merge_daily_sessions)


class UploadSilences:
    """Detects silences: gaps between a truck's uploads that exceed SILENCE_THRESHOLD.

    Such a gap cannot fit within one day, so only each truck's first and last upload per day
    are needed.
    """

    def __init__(self, landing: Landing, root: str) -> None:
        self._landing = landing
        self._table = UpsertTable(
            landing.spark, f"{root}/days", _UPLOADS_SCHEMA, "upload_date"
        )
        self._checkpoint = f"{root}/checkpoint"

    def run(self) -> None:
        """Record the uploads delivered since the last run."""
        run_batches(self._landing.stream(), self._store, self._checkpoint)

    def read(self) -> DataFrame:
        """Return all silences. Ongoing ones are measured up to the fleet's latest upload."""
        daily_uploads = self._table.read()
        window = Window.partitionBy("truck_id").orderBy("upload_date")
        gaps = daily_uploads.where(col("truck_id").isNotNull()).select(
            "truck_id",
            col("last_upload").alias("silent_from"),
            lead("first_upload").over(window).alias("resumed_at"),
        )
        gap_end = coalesce(
            "resumed_at", daily_uploads.agg(F.max("last_upload")).scalar()
        )
        gap_seconds = seconds_between(col("silent_from"), gap_end).cast("double")
        silences = gaps.withColumn("silent_hours", gap_seconds / 3600)
        return silences.where(
            col("silent_hours") > SILENCE_THRESHOLD / timedelta(hours=1)
        )

    def _store(self, uploads: DataFrame, batch_id: int) -> None:
        # Keep rows with a null truck_id, because they still advance the latest upload time.
        upload_times = uploads.select(
            "truck_id",
            day_of("uploaded_at").alias("upload_date"),
            col("uploaded_at").alias("first_upload"),
            col("uploaded_at").alias("last_upload"),
        )
        self._table.apply(
            str(batch_id),
            _aggregate_daily_uploads(upload_times),
            lambda existing, changes: _aggregate_daily_uploads(
                existing.unionByName(changes)
            ),
        )


def _merge_sessions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's partial sessions that overlap or are at most SESSION_GAP apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(
            "follows_pause", col("session_start") > shift_time(prev_end, SESSION_GAP)
        )
        .withColumn("session_no", count_if("follows_pause").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("session_no")
    )


def _aggregate_daily_uploads(df: DataFrame) -> DataFrame:
    return df.groupBy("truck_id", "upload_date").agg(
        F.min("first_upload").alias("first_upload"),
        F.max("last_upload").alias("last_upload"),
    )
