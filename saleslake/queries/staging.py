"""Queries that run the load stages, individually or end to end, and clean staged batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index, zeroifnull

from saleslake.audits.storage import high_water_mark
from saleslake.functions.money import revenue
from saleslake.operators import dedup
from saleslake.operators.balancing import spread
from saleslake.operators.cleaning import clean_extracts
from saleslake.operators.csv_records import scan_records
from saleslake.plans import stages
from saleslake.plans.merging import merge_batch
from saleslake.queries import common_sql as sql
from saleslake.queries.common import (
    create_empty_lake,
    create_lake_with_sales,
    read_lake_listing,
    read_lake_sales,
    read_loaded_sales,
    read_staged_extracts,
    read_staged_records,
    cast_decimals_to_double,
)
from saleslake.schema import HOUR_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from saleslake.sources.csv_files import read_csv, write_csv
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.stored_tables import VersionedTable
from saleslake.sources.tables import read_star

_CSV_COLUMNS = (*SALES_COLUMNS, "truck_description")

_HIGH_WATER_MARK = "(SELECT max(partition_hour) FROM object_hours)"
_AFTER_MARK = f"({_HIGH_WATER_MARK} IS NULL OR sold_at > {_HIGH_WATER_MARK})"
_CSV_VALUES = ", ".join(f"{sql.csv_value(name)} AS {name}" for name in _CSV_COLUMNS)
_TIEBREAK_ORDER = ", ".join(f"{name} NULLS LAST" for name in SALES_COLUMNS[1:])


def _get_mark_from_listing(spark: SparkSession, data_dir: str) -> datetime | None:
    return high_water_mark(read_lake_listing(spark, data_dir)).first().mark


def rows_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next incremental extract: the source rows after the high-water mark."""
    return stages.get_sales_after_mark(
        read_star(spark, data_dir), _get_mark_from_listing(spark, data_dir)
    )


ROWS_AFTER_MARK_SQL = f"""
WITH {sql.OBJECT_HOURS}, {sql.JOINED} SELECT * FROM joined WHERE {_AFTER_MARK}
"""


def extract_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write joined sales after the lake listing's high-water mark to CSV and read them back."""
    source = read_star(spark, data_dir)
    output_path = ScratchFolder(spark).path("extracted")
    if not stages.extract_stage(
        source, _get_mark_from_listing(spark, data_dir), output_path
    ):
        return source.where(lit(False)).joined()
    return read_csv(spark, output_path, source.joined().schema, null_tokens=[""])


EXTRACT_TO_CSV_SQL = f"""
SELECT * REPLACE (
    nullif(truck_name, '') AS truck_name, nullif(payment_method, '') AS payment_method,
    nullif(truck_description, '') AS truck_description)
FROM ({ROWS_AFTER_MARK_SQL})
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged CSV files into one table of strings, flagging malformed records."""
    return scan_records(read_staged_records(spark, data_dir), _CSV_COLUMNS)


CSV_SCAN_SQL = f"""
WITH {sql.CSV_BODIES} SELECT file_name, record_no, {_CSV_VALUES}, malformed FROM csv_bodies
"""


def transform_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and combine the staged CSV files into one CSV and return its rows."""
    output_path = ScratchFolder(spark).path("cleaned")
    stages.transform_stage(read_staged_records(spark, data_dir), output_path)
    cleaned = read_csv(spark, output_path, null_tokens=())
    if "truck_description" not in cleaned.columns:
        cleaned = cleaned.withColumn("truck_description", lit(None).cast("string"))
    record_no = col("record_no").cast("bigint")
    return cast_decimals_to_double(
        cleaned.select("file_name", record_no, *_CSV_COLUMNS)
    )


TRANSFORM_CSV_FILES_SQL = f"""
WITH {sql.CSV_BODIES},
texts AS (SELECT file_name, record_no, names, malformed, {_CSV_VALUES} FROM csv_bodies),
cleaned AS (
    SELECT file_name, record_no, names, {sql.CLEANED_TEXT}, truck_description FROM texts
    WHERE file_name NOT IN (
        SELECT file_name FROM texts WHERE malformed OR {sql.bad_flag("has_card_reader")}))
SELECT * EXCLUDE (names) REPLACE (
    total::DOUBLE AS total,
    CASE WHEN 'has_card_reader' IN names THEN has_card_reader END AS has_card_reader,
    CASE WHEN 'payment_method' IN names THEN payment_method END AS payment_method)
FROM cleaned
WHERE (transaction_id IS NOT NULL OR 'transaction_id' NOT IN names)
  AND (sold_at IS NOT NULL OR 'sold_at' NOT IN names)
"""


def csv_to_hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned sales to CSV, load it into hourly partitions, and return the result."""
    lake = create_empty_lake(spark)
    with ScratchFolder(spark) as staging:
        write_csv(spread(read_lake_sales(spark, data_dir)), staging.path("cleaned"))
        stages.partition_stage(staging.path("cleaned"), lake)
    relative_path = substring_index("_metadata.file_path", "/", -len(HOUR_COLUMNS) - 1)
    partition_path = substring_index(relative_path, "/", len(HOUR_COLUMNS))
    return cast_decimals_to_double(
        lake.read(SALES_SCHEMA).withColumn("folder", partition_path)
    )


CSV_TO_HOUR_PARTITIONS_SQL = f"""
SELECT * REPLACE (
           {sql.text("truck_name")} AS truck_name, {sql.text("payment_method")} AS payment_method),
       concat('year=', year, '/month=', month, '/day=', day, '/hour=', hour) AS folder
FROM (SELECT {sql.SALES_SELECT_LIST}, {sql.HOUR_SELECT_LIST} FROM lake_transaction)
"""


def lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all cleaned extracts to the lake and return hourly row counts before and after."""
    lake = create_lake_with_sales(read_lake_sales(spark, data_dir))
    # A DataFrame's file listing is fixed at creation, so these counts exclude the append below.
    counts_before = (
        lake.read(SALES_SCHEMA)
        .groupBy(*HOUR_COLUMNS)
        .agg(count("*").alias("rows_before"))
    )
    lake.append(clean_extracts(read_staged_extracts(spark, data_dir)))
    by_hour = lake.read(SALES_SCHEMA).groupBy(*HOUR_COLUMNS)
    totals_after = by_hour.agg(count("*").alias("rows_after"), revenue())
    rows_before = zeroifnull("rows_before")
    return cast_decimals_to_double(
        totals_after.join(counts_before, list(HOUR_COLUMNS), "left").select(
            *HOUR_COLUMNS,
            rows_before.alias("rows_before"),
            (col("rows_after") - rows_before).alias("rows_added"),
            "rows_after",
            "revenue",
        )
    )


LAKE_APPEND_SQL = f"""
WITH {sql.CLEANED_EXTRACTS}
SELECT {sql.HOUR_SELECT_LIST}, count(*) - count(extracted_at) AS rows_before, count(extracted_at) AS rows_added,
       count(*) AS rows_after, {sql.REVENUE}::DOUBLE AS revenue
FROM (FROM lake_transaction UNION ALL BY NAME FROM cleaned_extracts) GROUP BY ALL
"""


def staged_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from the lake listing's high-water mark and return the appended rows."""
    source = read_star(spark, data_dir)
    lake = create_empty_lake(spark)
    with ScratchFolder(spark) as staging:
        stages.staged_run(
            source, _get_mark_from_listing(spark, data_dir), staging.location.uri, lake
        )
    return cast_decimals_to_double(read_loaded_sales(lake, source))


STAGED_LOAD_RUN_SQL = f"""
WITH {sql.OBJECT_HOURS}, {sql.LOADABLE}
SELECT * REPLACE (
    total::DOUBLE AS total, {sql.text("truck_name")} AS truck_name,
    coalesce({sql.text("payment_method")}, 'unknown') AS payment_method,
    {sql.text("truck_description")} AS truck_description), {sql.HOUR_SELECT_LIST}
FROM loadable WHERE {_AFTER_MARK}
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw staged rows into typed sales, dropping rows without an ID or timestamp."""
    return cast_decimals_to_double(
        clean_extracts(read_staged_extracts(spark, data_dir))
    )


CLEAN_TRANSACTIONS_SQL = f"""
WITH {sql.CLEANED_EXTRACTS} SELECT {sql.SALES_SELECT_LIST}, extracted_at FROM cleaned_extracts
"""


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake's sales by transaction ID, reporting each ID's original row count."""
    return cast_decimals_to_double(
        dedup.dedup_transactions(read_lake_sales(spark, data_dir))
    )


DEDUP_TRANSACTIONS_SQL = f"""
SELECT {sql.SALES_SELECT_LIST}, count(*) OVER (PARTITION BY transaction_id) AS copies FROM lake_transaction
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {_TIEBREAK_ORDER}) = 1
"""


def merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned extracts into a versioned copy of the lake's sales and return it."""
    table = VersionedTable(spark, ScratchFolder(spark).path("cleaned"))
    table.replace(read_lake_sales(spark, data_dir))
    merge_batch(table, clean_extracts(read_staged_extracts(spark, data_dir)))
    return cast_decimals_to_double(table.read().select(*SALES_COLUMNS, "origin"))


MERGE_BATCHES_SQL = f"""
WITH {sql.CLEANED_EXTRACTS}
SELECT {sql.SALES_SELECT_LIST}, CASE WHEN extracted_at IS NULL THEN 'lake' ELSE 'extract' END AS origin
FROM (FROM lake_transaction UNION ALL BY NAME FROM cleaned_extracts)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY extracted_at NULLS FIRST, {_TIEBREAK_ORDER}) = 1
"""
