"""Run the load as separate ETL stages that exchange data through CSV files.

Use these when the intermediate files are needed as outputs. The stages do not check for existing
keys, so rerunning one appends duplicate rows; use `plans.loads` for idempotent loads.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, bool_or, col, lit, size, when
from pyspark.sql.types import StructType

from saleslake.functions.parsing import is_invalid_flag
from saleslake.functions.times import time_literal
from saleslake.operators.balancing import spread
from saleslake.operators.cleaning import clean_extracts, clean_sales
from saleslake.operators.csv_records import (
    PROVENANCE,
    build_column_mapping,
    file_headers,
    parse_records,
)
from saleslake.operators.star import Star
from saleslake.schema import KNOWN_TYPES
from saleslake.sources.csv_files import read_csv, write_csv
from saleslake.sources.csv_splitting import read_records
from saleslake.sources.lake import Lake
from saleslake.sources.location import Location
from saleslake.sources.scratch import ScratchFolder, materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCounts:
    """Number of rows written by each stage of a staged run."""

    extracted: int = 0
    cleaned: int = 0
    appended: int = 0


@dataclass(frozen=True)
class TransformReport:
    """Number of cleaned rows written, and the `file_name` and `reason` of each rejected file."""

    rows_written: int
    rejected_files: DataFrame


def get_sales_after_mark(source: Star, watermark: datetime | None) -> DataFrame:
    """Return joined, uncleaned sales strictly after the watermark, or all sales if it is None."""
    return _filter_after_mark(source, watermark).joined()


def extract_stage(source: Star, watermark: datetime | None, output_path: str) -> int:
    """Overwrite the CSV at `output_path` with the sales after the watermark, if there are any."""
    rows_written = 0
    if _filter_after_mark(source, watermark).has_sales():
        rows_written = write_csv(
            get_sales_after_mark(
                source.with_uploads(spread(source.uploads)), watermark
            ),
            output_path,
        )
    log.info("Extracted %d rows after the mark %s", rows_written, watermark)
    return rows_written


def transform_stage(
    records: DataFrame, output_path: str, time_column: str = "sold_at"
) -> TransformReport:
    """Clean records from CSV files of any schema and overwrite the CSV at `output_path`.

    A malformed record or a non-numeric flag rejects the entire file. Rows keep their `file_name`
    and `record_no`, and columns present in only some files are passed through.
    The input `time_column` is renamed to `sold_at`.
    """
    report_folder = ScratchFolder(records.sparkSession)
    with scratch_scope():
        headers = materialize(file_headers(records))
        rejected_files = report_folder.materialize(
            _find_invalid_files(spread(records), headers)
        )
        rows_written = write_csv(
            _clean_accepted_files(
                spread(records), headers, rejected_files, time_column
            ),
            output_path,
        )
    log.info("Cleaned %d rows", rows_written)
    return TransformReport(rows_written, rejected_files)


def load_staged_files(input_dir: str, time_column: str, lake: Lake) -> TransformReport:
    """Validate, clean and append a directory of CSV extracts using the `transform_stage` rules.

    Files missing the time column are also rejected, since their rows have no hourly partition.
    """
    report_folder = ScratchFolder(lake.spark)
    with scratch_scope():
        records = read_records(lake.spark, input_dir)
        headers = materialize(file_headers(records))
        rejected_files = report_folder.materialize(
            _find_invalid_files(records, headers, required=time_column)
        )
        sales = _clean_accepted_files(
            records, headers, rejected_files, time_column
        ).drop(*PROVENANCE)
        if "uploaded_at" in sales.columns:
            sales = sales.withColumn(
                "uploaded_at", col("uploaded_at").try_cast("timestamp_ntz")
            )
        rows_written = lake.append(sales)
    log.info("Appended %d rows to %s", rows_written, lake.root.uri)
    return TransformReport(rows_written, rejected_files)


def partition_stage(
    cleaned_csv: str,
    lake: Lake,
    schema: StructType = KNOWN_TYPES,
    time_column: str = "sold_at",
) -> int:
    """Append cleaned CSV to hourly partitions. Any invalid timestamp fails the stage, adding no rows."""
    schema = StructType([*schema]).add(time_column, "timestamp_ntz")
    sales = read_csv(lake.spark, cleaned_csv, schema).withColumnRenamed(
        time_column, "sold_at"
    )
    rows_written = lake.append(sales.drop(*PROVENANCE))
    log.info("Appended %d rows to %s", rows_written, lake.root.uri)
    return rows_written


def staged_run(
    source: Star, watermark: datetime | None, staging_dir: str, lake: Lake
) -> StageCounts:
    """Extract, clean, partition by hour and append, leaving both CSVs in `staging_dir`.

    Writes nothing if there are no sales after the watermark. A failed stage raises and aborts the run.
    """
    extracted_csv, cleaned_csv = (
        (Location(lake.spark, staging_dir) / name).uri
        for name in ("extracted", "cleaned")
    )
    rows_extracted = extract_stage(source, watermark, extracted_csv)
    if not rows_extracted:
        return StageCounts()
    cleaned_df = clean_sales(
        read_csv(lake.spark, extracted_csv, source.joined().schema)
    )
    rows_cleaned = write_csv(cleaned_df, cleaned_csv)
    log.info("Cleaned %d rows", rows_cleaned)
    rows_appended = partition_stage(cleaned_csv, lake, cleaned_df.schema)
    return StageCounts(rows_extracted, rows_cleaned, rows_appended)


def _filter_after_mark(source: Star, watermark: datetime | None) -> Star:
    return (
        source.where(col("sold_at") > time_literal(watermark)) if watermark else source
    )


def _find_invalid_files(
    records: DataFrame, headers: DataFrame, required: str | None = None
) -> DataFrame:
    """Return the `file_name` and most severe `reason` for each file that fails validation."""
    file_errors = (
        parse_records(records, headers, {"has_card_reader": "flag"})
        .groupBy("file_name")
        .agg(
            bool_or("broken_quoting").alias("broken_quoting"),
            bool_or("malformed").alias("malformed"),
            bool_or(is_invalid_flag(col("flag"))).alias("bad_flag"),
        )
    )
    is_time_column_missing = (
        ~array_contains("header", required) if required else lit(False)
    )
    reason = (
        when(col("broken_quoting") | (size("header") == 0), "broken_quoting")
        .when(col("malformed"), "surplus_fields")
        .when(col("bad_flag"), "bad_flag")
        .when(is_time_column_missing, "no_time_column")
    )
    validation_df = headers.join(file_errors, "file_name", "left")
    return validation_df.select("file_name", reason.alias("reason")).dropna()


def _clean_accepted_files(
    records: DataFrame, headers: DataFrame, rejected_files: DataFrame, time_column: str
) -> DataFrame:
    """Return the cleaned rows of the accepted files, with the union of their columns."""
    accepted_headers = materialize(
        headers.join(rejected_files, "file_name", "left_anti")
    )
    parsed_df = parse_records(
        records, accepted_headers, build_column_mapping(accepted_headers, time_column)
    )
    cleaned_df = clean_extracts(parsed_df, absent=col("absent_columns"))
    return cleaned_df.drop("malformed", "broken_quoting", "absent_columns")
