"""Data quality checks for lake storage, staged extracts, uploads and sales."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.audits import extracts, identity, storage, transactions, uploads
from saleslake.operators.cleaning import rejected_rows
from saleslake.queries import common_sql as sql
from saleslake.queries.common import (
    read_lake_listing,
    read_lake_sales,
    read_source_uploads,
    read_staged_extracts,
    read_staged_records,
    materialize_table,
    cast_decimals_to_double,
)
from saleslake.schema import SALES_COLUMNS
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.tables import read_star, read_table


def lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's hourly partitions with their object counts and sizes."""
    return storage.lake_partitions(read_lake_listing(spark, data_dir))


LAKE_PARTITIONS_SQL = f"""
WITH {sql.OBJECT_HOURS}
SELECT partition_hour, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified_at
FROM object_hours WHERE partition_hour IS NOT NULL GROUP BY partition_hour
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest partition hour in the lake, where the next load starts."""
    return storage.high_water_mark(read_lake_listing(spark, data_dir))


HIGH_WATER_MARK_SQL = f"""
WITH {sql.OBJECT_HOURS}
SELECT max(partition_hour) AS mark, strftime(mark, '%Y-%m-%d %H:%M:%S') AS mark_text
FROM object_hours
"""


def stray_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects in lake storage that would break a read or produce an incorrect watermark."""
    return storage.find_invalid_objects(read_lake_listing(spark, data_dir))


STRAY_LAKE_OBJECTS_SQL = f"""
WITH {sql.OBJECT_HOURS}
SELECT object_key, size_bytes, CASE
    WHEN folder.y = '' THEN 'no_hour_folder' WHEN partition_hour IS NULL THEN 'impossible_hour'
    WHEN object_key NOT LIKE '%.parquet' THEN 'not_parquet' WHEN size_bytes = 0 THEN 'empty'
END AS reason
FROM object_hours WHERE reason IS NOT NULL
"""


def missing_lake_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between the lake's hourly partitions."""
    return storage.missing_hours(read_lake_listing(spark, data_dir))


MISSING_LAKE_HOURS_SQL = f"""
SELECT partition_hour + INTERVAL 1 HOUR AS gap_start,
       lead(partition_hour) OVER (ORDER BY partition_hour) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM ({LAKE_PARTITIONS_SQL}) QUALIFY missing_hours > 0
"""


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema differences, error counts and validation status for each staged CSV file."""
    return extracts.validate_files(read_staged_records(spark, data_dir))


VALIDATE_CSV_FILES_SQL = f"""
WITH {sql.CSV_BODIES},
files AS (
    SELECT file_name, names, {list(SALES_COLUMNS)} AS expected, count(record_no) AS records,
           count(*) FILTER (malformed) AS malformed_records,
           count(*) FILTER ({sql.bad_flag(sql.csv_value("has_card_reader"))}) AS bad_flags
    FROM csv_headers LEFT JOIN csv_bodies USING (file_name, names) GROUP BY file_name, names)
SELECT file_name, records, malformed_records, bad_flags,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])), ','), '')
           AS extra_columns,
       CASE WHEN records = 0 THEN 'empty' WHEN malformed_records + bad_flags > 0 THEN 'rejected'
            ELSE 'ok' END AS status
FROM files
"""


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine extracted rows that cleaning would drop or fail on, with a rejection reason."""
    return materialize_table(
        rejected_rows(read_staged_extracts(spark, data_dir)), "quarantine"
    )


QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT *, CASE
    WHEN {sql.text("transaction_id")} IS NULL THEN 'missing_id'
    WHEN {sql.whole("transaction_id")} IS NULL THEN 'bad_id'
    WHEN {sql.text("sold_at")} IS NULL THEN 'missing_time'
    WHEN {sql.time("sold_at")} IS NULL THEN 'bad_time'
    WHEN {sql.bad_flag("has_card_reader")} THEN 'bad_flag'
END AS reason
FROM extracted_transaction WHERE reason IS NOT NULL
"""


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types in each column of each staged batch to detect type drift."""
    return extracts.profile_columns(read_staged_extracts(spark, data_dir))


EXTRACT_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT extracted_at, unnest({list(SALES_COLUMNS)}) AS column_name,
           unnest([{", ".join(map(sql.text, SALES_COLUMNS))}]) AS cell
    FROM extracted_transaction),
kinds AS (
    SELECT *, CASE
        WHEN regexp_full_match(cell, {sql.NUMBER_PATTERN}) THEN if(cell LIKE '%.%', 'decimal', 'integer')
        WHEN {sql.time("cell")} IS NOT NULL THEN 'time' WHEN cell IS NOT NULL THEN 'text'
    END AS kind FROM cells)
SELECT extracted_at, column_name, count(*) - count(cell) AS null_count,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'time') AS time_count, count(*) FILTER (kind = 'text') AS text_count,
       count(DISTINCT cell) AS distinct_count,
       CASE count(cell) WHEN 0 THEN 'empty' WHEN integer_count THEN 'integer'
            WHEN integer_count + decimal_count THEN 'decimal' WHEN time_count THEN 'timestamp'
            ELSE 'text' END AS inferred_type
FROM kinds GROUP BY extracted_at, column_name
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales dropped by the star join, grouped by unmatched foreign key."""
    return cast_decimals_to_double(uploads.find_orphan_keys(read_star(spark, data_dir)))


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dimension, {name}_id AS key_value, count(*) AS row_count,
       {sql.REVENUE} / 100 AS revenue
FROM fact_transaction ANTI JOIN dim_{name} USING ({name}_id) GROUP BY {name}_id"""
    for name in ("truck", "payment_method")
)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving sales that the scheduled load misses for each lookback window."""
    return cast_decimals_to_double(
        uploads.lookback_coverage(read_source_uploads(spark, data_dir))
    )


LOOKBACK_COVERAGE_SQL = f"""
WITH used AS (
    SELECT *, (epoch_us(uploaded_at) + 10799999999) // 10800000000 AS run
    FROM fact_transaction WHERE sold_at <= uploaded_at),
marked AS (
    SELECT *, date_trunc('hour', max(sold_at) OVER (
        ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM used)
SELECT lookback_hours, count(sold_at) AS missed_rows, {sql.REVENUE} / 100 AS missed_revenue,
       100 * count(sold_at) / nullif((SELECT count(*) FROM used), 0) AS missed_percent
FROM (SELECT unnest({list(uploads.LOOKBACK_CHOICES)}) AS lookback_hours)
LEFT JOIN marked ON sold_at < mark - to_hours(lookback_hours)
GROUP BY lookback_hours
"""


def upload_delay_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upload latency and counts of late and future-dated rows per truck."""
    return uploads.upload_delay_by_truck(read_source_uploads(spark, data_dir))


UPLOAD_DELAY_BY_TRUCK_SQL = """
WITH delays AS (
    SELECT truck_id, epoch_us(uploaded_at) - epoch_us(sold_at) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INT AS delay
    FROM fact_transaction WHERE truck_id IS NOT NULL AND sold_at IS NOT NULL)
SELECT truck_id, count(*) AS row_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds, count(*) FILTER (delay > 3 * 3600) AS late_rows,
       count(*) FILTER (delay < 0) AS future_rows
FROM delays GROUP BY truck_id
"""


def source_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, mismatched, source-only and lake-only transactions per day."""
    source_df = read_source_uploads(spark, data_dir)
    mismatches_path = ScratchFolder(spark).path("ids")
    return transactions.reconcile(
        source_df, read_lake_sales(spark, data_dir), mismatches_path
    )


SOURCE_LAKE_RECONCILIATION_SQL = """
WITH in_source AS (
    SELECT transaction_id AS id, min(sold_at) AS first FROM fact_transaction
    WHERE transaction_id IS NOT NULL GROUP BY id),
in_lake AS (SELECT transaction_id AS id, min(sold_at) AS first FROM lake_transaction GROUP BY id),
agreed AS (
    SELECT transaction_id, sold_at, truck_id, payment_method_id, total::DECIMAL(30, 0) * 0.01
    FROM fact_transaction
    INTERSECT
    SELECT transaction_id, sold_at, truck_id, payment_method_id, total FROM lake_transaction)
SELECT coalesce(l.first, s.first)::DATE AS sale_date,
       CASE WHEN l.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'lake_only'
            WHEN l.id IN (SELECT transaction_id FROM agreed) THEN 'matched'
            ELSE 'different' END AS status,
       count(*) AS transactions
FROM in_source s FULL JOIN in_lake l ON s.id = l.id GROUP BY 1, 2
"""


def lake_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate daily transaction counts and revenue."""
    return cast_decimals_to_double(
        transactions.duplicate_audit(read_lake_sales(spark, data_dir))
    )


LAKE_DUPLICATE_AUDIT_SQL = f"""
WITH variants AS (
    SELECT transaction_id, count(*) AS variants FROM (SELECT DISTINCT * FROM lake_transaction)
    GROUP BY transaction_id),
marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY sold_at, total NULLS LAST) > 1 AS surplus
    FROM lake_transaction JOIN variants USING (transaction_id))
SELECT sold_at::DATE AS sale_date, count(*) AS row_count, count(*) FILTER (surplus) AS surplus_rows,
       {sql.REVENUE}::DOUBLE AS revenue,
       coalesce(sum(total) FILTER (surplus), 0)::DOUBLE AS surplus_revenue,
       count(*) FILTER (NOT surplus AND variants > 1) AS conflicting_ids
FROM marked GROUP BY sale_date
"""


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier sale amounts per truck using the median absolute deviation."""
    return cast_decimals_to_double(
        transactions.find_amount_outliers(read_lake_sales(spark, data_dir))
    )


UNUSUAL_AMOUNTS_SQL = """
WITH centred AS (
    SELECT *, median(total::DECIMAL(30, 6)) OVER (PARTITION BY truck_id) AS middle
    FROM lake_transaction WHERE total IS NOT NULL),
scaled AS (
    SELECT *, median(abs(total - middle)) OVER (PARTITION BY truck_id) AS deviation FROM centred)
SELECT transaction_id, truck_id, sold_at, total::DOUBLE AS total, middle::DOUBLE AS median_total,
       deviation::DOUBLE AS median_deviation
FROM scaled WHERE deviation > 0 AND abs(scaled.total - middle) > 10 * deviation
"""


def truck_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of each truck's name, rating and card reader from its sales."""
    return identity.attribute_history(read_lake_sales(spark, data_dir))


TRUCK_ATTRIBUTE_HISTORY_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY truck_id
        ORDER BY sold_at, transaction_id, truck_name NULLS LAST, fsa_rating NULLS LAST,
                 has_card_reader) AS place
    FROM lake_transaction),
islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY truck_id, truck_name, fsa_rating, has_card_reader ORDER BY place) AS island
    FROM placed)
SELECT truck_id, row_number() OVER timeline AS version, truck_name, fsa_rating, has_card_reader,
       min(sold_at) AS valid_from, lead(min(sold_at)) OVER timeline AS valid_to,
       count(*) AS row_count
FROM islands GROUP BY truck_id, truck_name, fsa_rating, has_card_reader, island
WINDOW timeline AS (PARTITION BY truck_id ORDER BY min(place))
"""


def truck_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trucks whose metrics are conflated by shared or reused names."""
    trucks = read_table(spark, data_dir, "dim_truck")
    return identity.identity_groups(read_lake_sales(spark, data_dir), trucks)


TRUCK_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE carried AS (
    SELECT truck_id, truck_name FROM lake_transaction
    UNION SELECT truck_id, truck_name FROM dim_truck),
reach AS (
    SELECT truck_id, truck_id AS reached FROM carried
    UNION
    SELECT reach.truck_id, b.truck_id FROM reach
    JOIN carried a ON a.truck_id = reached JOIN carried b ON b.truck_name = a.truck_name),
members AS (SELECT truck_id, min(reached) AS group_id FROM reach GROUP BY truck_id),
sizes AS (
    SELECT group_id, count(DISTINCT truck_id) AS group_trucks,
           count(DISTINCT truck_name) AS group_names
    FROM members JOIN carried USING (truck_id) GROUP BY group_id)
SELECT truck_id, group_id, group_trucks, group_names FROM members JOIN sizes USING (group_id)
"""
