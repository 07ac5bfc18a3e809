"""Queries that run the streaming jobs by replaying a table through a landing zone.

The table arrives in several deliveries. The job runs after each one and stops, so every later
run is a restart from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from saleslake.queries import common_sql as sql
from saleslake.queries.common import (
    create_empty_lake,
    read_loaded_sales,
    read_source_uploads,
    read_staged_extracts,
    cast_decimals_to_double,
)
from saleslake.queries.loads import HISTORICAL_LOAD_SQL
from saleslake.schema import EXTRACT_SCHEMA
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.tables import read_star
from saleslake.streaming.activity import TradingSessions, UploadSilences
from saleslake.streaming.ingest import ExtractCleaner, ingest_uploads
from saleslake.streaming.landing import Landing
from saleslake.streaming.totals import PeriodRevenue, TruckTotals

DELIVERIES = 2


def periodic_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Incrementally ingest uploads into a new lake and return the loaded sales."""
    source = read_star(spark, data_dir)
    lake = create_empty_lake(spark)
    scratch = ScratchFolder(spark)
    landing = Landing(spark, scratch.path("landing"), source.uploads.schema)
    for _ in landing.replay(source.uploads, "uploaded_at", deliveries):
        ingest_uploads(
            landing,
            source.trucks,
            source.payment_methods,
            lake,
            scratch.path("progress"),
        )
    return cast_decimals_to_double(read_loaded_sales(lake, source))


PERIODIC_INGEST_SQL = HISTORICAL_LOAD_SQL


def stream_clean_extracts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Clean staged batches as they arrive and return per-batch totals from the output tables."""
    extracts = read_staged_extracts(spark, data_dir)
    scratch = ScratchFolder(spark)
    landing = Landing(spark, scratch.path("landing"), EXTRACT_SCHEMA)
    job = ExtractCleaner(landing, scratch.path("job"))
    for _ in landing.replay(extracts, "extracted_at", deliveries):
        job.run()
    return cast_decimals_to_double(job.batch_totals())


STREAM_CLEAN_EXTRACTS_SQL = f"""
WITH {sql.CLEANED_EXTRACTS}
SELECT extracted_at, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_dropped,
       coalesce(sum(total) FILTER (kept), 0)::DOUBLE AS revenue,
       count(*) FILTER (kept AND has_card_reader) AS reader_rows
FROM (SELECT *, transaction_id IS NOT NULL AND sold_at IS NOT NULL AS kept FROM parsed_extracts)
GROUP BY extracted_at
"""


def stream_three_hour_revenue(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Aggregate revenue by three-hour window and payment method, including late-arriving sales."""
    source = read_star(spark, data_dir)
    scratch = ScratchFolder(spark)
    landing = Landing(spark, scratch.path("landing"))
    job = PeriodRevenue(
        landing, source.trucks, source.payment_methods, scratch.path("job")
    )
    for _ in landing.replay(source.uploads, "uploaded_at", deliveries):
        job.run()
    return cast_decimals_to_double(job.read())


STREAM_THREE_HOUR_REVENUE_SQL = f"""
WITH {sql.LOADABLE}
SELECT time_bucket(INTERVAL 3 HOUR, sold_at) AS window_start, payment_method,
       window_start + INTERVAL 3 HOUR AS window_end, count(*) AS transactions,
       {sql.REVENUE}::DOUBLE AS revenue
FROM loadable GROUP BY window_start, payment_method
"""


def stream_truck_totals(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Compute running totals per truck, deduplicating redelivered transactions."""
    source = read_star(spark, data_dir)
    scratch = ScratchFolder(spark)
    landing = Landing(spark, scratch.path("landing"))
    job = TruckTotals(
        landing, source.trucks, source.payment_methods, scratch.path("job")
    )
    for _ in landing.replay(source.uploads, "uploaded_at", deliveries):
        job.run()
    return cast_decimals_to_double(job.read())


STREAM_TRUCK_TOTALS_SQL = f"""
WITH {sql.first_uploads_sql()}
SELECT truck_id, truck_name, count(*) AS transactions, {sql.REVENUE}::DOUBLE AS revenue,
       avg(total) AS avg_total, max(sold_at) AS last_sold_at
FROM survivors GROUP BY truck_id, truck_name
"""


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Sessionize each truck's sales and return each session's time range and revenue."""
    uploads = read_source_uploads(spark, data_dir)
    scratch = ScratchFolder(spark)
    landing = Landing(spark, scratch.path("landing"))
    job = TradingSessions(landing, scratch.path("job"))
    for _ in landing.replay(uploads, "uploaded_at", deliveries):
        job.run()
    return cast_decimals_to_double(job.read())


STREAM_TRADING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, sold_at > lag(sold_at) OVER timeline + INTERVAL 60 MINUTE AS follows_pause
    FROM fact_transaction WHERE truck_id IS NOT NULL AND sold_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY truck_id ORDER BY sold_at)),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER timeline AS session_no FROM marked
    WINDOW timeline AS (PARTITION BY truck_id ORDER BY sold_at))
SELECT truck_id, min(sold_at) AS session_start, max(sold_at) AS session_end,
       count(*) AS transactions, {sql.REVENUE} / 100 AS revenue
FROM numbered GROUP BY truck_id, session_no
"""


def stream_upload_silences(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Detect gaps of more than 24 hours in each truck's uploads."""
    uploads = read_source_uploads(spark, data_dir)
    scratch = ScratchFolder(spark)
    landing = Landing(spark, scratch.path("landing"))
    job = UploadSilences(landing, scratch.path("job"))
    for _ in landing.replay(uploads, "uploaded_at", deliveries):
        job.run()
    return job.read()


STREAM_UPLOAD_SILENCES_SQL = """
WITH pauses AS (
    SELECT truck_id, uploaded_at AS silent_from,
           lead(uploaded_at) OVER (PARTITION BY truck_id ORDER BY uploaded_at) AS resumed_at,
           max(uploaded_at) OVER () AS latest
    FROM fact_transaction)
SELECT truck_id, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, latest)) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM pauses WHERE truck_id IS NOT NULL AND silent_hours > 24
"""
