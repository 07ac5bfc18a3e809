"""Validate and profile staged files and batches before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from saleslake.functions import parsing
from saleslake.functions.money import sum_or_zero
from saleslake.operators.csv_records import file_headers, parse_records
from saleslake.schema import SALES_COLUMNS
from saleslake.sources.scratch import materialize

_VALUE_KINDS = ("null", "integer", "decimal", "time", "text")


def validate_files(records: DataFrame) -> DataFrame:
    """Return error counts, missing and extra columns, and validation status per CSV file."""
    headers = materialize(file_headers(records))
    flags = parse_records(records, headers, {"has_card_reader": "flag"})
    error_counts = flags.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if("malformed").alias("malformed_records"),
        count_if(parsing.is_invalid_flag(col("flag"))).alias("bad_flags"),
    )
    expected_columns = lit(list(SALES_COLUMNS))
    status = (
        when(col("records").isNull(), "empty")
        .when(col("malformed_records") + col("bad_flags") > 0, "rejected")
        .otherwise("ok")
    )
    return headers.join(error_counts, "file_name", "left").select(
        "file_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("records", "malformed_records", "bad_flags")
        ),
        _join_sorted_names(array_except(expected_columns, "header")).alias(
            "missing_columns"
        ),
        _join_sorted_names(array_except("header", expected_columns)).alias(
            "extra_columns"
        ),
        status.alias("status"),
    )


def profile_columns(
    extracts: DataFrame, columns: Sequence[str] = SALES_COLUMNS
) -> DataFrame:
    """Count values by type and infer the data type of each string column, per batch.

    Grouping by value first gives an exact distinct count and classifies each distinct value
    only once.
    """
    value = col("value")
    value_type = (
        when(parsing.is_missing(value), "null")
        .when(parsing.is_integer(value), "integer")
        .when(parsing.is_number(value), "decimal")
        .when(parsing.parse_time(value).isNotNull(), "time")
        .otherwise("text")
    )
    type_counts = [
        sum_or_zero(when(col("kind") == name, col("count"))).alias(f"{name}_count")
        for name in _VALUE_KINDS
    ]
    integers, decimals, timestamps, strings = (
        col(f"{name}_count") for name in _VALUE_KINDS[1:]
    )
    inferred_type = (
        when(integers + decimals + timestamps + strings == 0, "empty")
        .when(decimals + timestamps + strings == 0, "integer")
        .when(timestamps + strings == 0, "decimal")
        .when(integers + decimals + strings == 0, "timestamp")
        .otherwise("text")
    )
    return (
        extracts.unpivot("extracted_at", list(columns), "column_name", "value")
        .groupBy("extracted_at", "column_name", "value")
        .count()
        .withColumn("kind", value_type)
        .groupBy("extracted_at", "column_name")
        .agg(*type_counts, count_if(col("kind") != "null").alias("distinct_count"))
        .withColumn("inferred_type", inferred_type)
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")
