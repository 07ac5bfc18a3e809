"""Migrate a lake written by a legacy loader to the canonical schema and partition layout."""

import logging
from collections.abc import Iterator
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    isnan,
    lit,
    raise_error,
    replace,
    substring_index,
    timestamp_micros,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    TimestampNTZType,
)

from saleslake.functions.columns import column
from saleslake.schema import HOUR_COLUMNS, KNOWN_TYPES
from saleslake.session import session_settings
from saleslake.sources.catalog import register_lake
from saleslake.sources.journal import new_step_name
from saleslake.sources.lake import (
    Lake,
    batched_listing,
    folder_of,
    is_unpadded_hour,
    with_hour_columns,
)
from saleslake.sources.partitioned import rebalance_for_write
from saleslake.sources.rewrites import recover_interrupted_rewrites, replace_files

log = logging.getLogger(__name__)

# Other writers store timezone-naive timestamps as UTC, some with nanosecond precision.
_READ_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.ansi.enabled": "true",
}


def adopt_lake(lake: Lake, time_column: str = "at", table: str | None = None) -> int:
    """Rewrite legacy files that loads and reports cannot read, and update `table` if given.

    Legacy files store the timestamp in `time_column`, use other types for known columns (such as a
    float amount), or are in daily or zero-padded partitions. Values keep their meaning and unknown
    columns pass through. A missing time column or an invalid cast fails the job before anything
    changes. Other files are untouched, so the job is idempotent and an interrupted run can simply
    be retried. Returns the number of rows rewritten.
    """
    recover_interrupted_rewrites(lake)
    canonical_schemas = []
    legacy_files = []
    converted_dfs = []
    rows_written = 0
    with session_settings(lake.spark, _READ_SETTINGS), batched_listing(lake.spark):
        for keys, df in _group_compatible_files(lake):
            if _has_canonical_schema(df) and is_unpadded_hour(folder_of(keys[0])):
                canonical_schemas.append(df.schema)
            else:
                legacy_files += keys
                converted_dfs.append(_to_canonical_schema(df, time_column, keys[0]))
        if converted_dfs:
            sales_df = reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), converted_dfs
            )
            # These ids may not be indexed yet. A journal entry without folders triggers a rebuild.
            lake.arrivals.begin(new_step_name(), {})
            rebalanced_df = rebalance_for_write(
                with_hour_columns(sales_df), HOUR_COLUMNS
            )
            rows_written = replace_files(lake, legacy_files, rebalanced_df).rows
    for schema in canonical_schemas:
        lake.record_columns(schema)
    if table:
        register_lake(lake, table)
    log.info(
        "Adopted %d rows from %d files of %s",
        rows_written,
        len(legacy_files),
        lake.root.uri,
    )
    return rows_written


def _group_compatible_files(lake: Lake) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield groups of data files that can be read in one scan and need the same conversion."""
    keys = lake.data_files()
    unpadded_keys = {key for key in keys if is_unpadded_hour(folder_of(key))}
    timestamps_df = lake.spark.read.schema("sold_at timestamp_ntz").parquet(
        *_keys_to_paths(lake, unpadded_keys)
    )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    non_null_df = timestamps_df.where(col("sold_at").isNotNull())
    non_null_df = non_null_df.select(
        substring_index(file_path, "/", -len(HOUR_COLUMNS) - 1)
    ).distinct()
    likely_canonical_keys = {key for (key,) in non_null_df.collect()}
    for group in (likely_canonical_keys, set(keys) - likely_canonical_keys):
        if group:
            yield from _split_by_schema(lake, sorted(group))


def _split_by_schema(
    lake: Lake, keys: list[str]
) -> Iterator[tuple[list[str], DataFrame]]:
    """Recursively bisect a list of files until the schemas in each group can be merged."""
    reader = lake.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    try:
        df = reader.parquet(*_keys_to_paths(lake, keys))
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        yield from _split_by_schema(lake, keys[: len(keys) // 2])
        yield from _split_by_schema(lake, keys[len(keys) // 2 :])
    else:
        yield keys, df


def _keys_to_paths(lake: Lake, keys: list[str] | set[str]) -> list[str]:
    return [f"{lake.root.uri.rstrip('/')}/{key}" for key in keys]


def _has_canonical_schema(df: DataFrame) -> bool:
    known_fields = (field for field in df.schema if field.name in KNOWN_TYPES.names)
    return "sold_at" in df.columns and all(
        field.dataType == KNOWN_TYPES[field.name].dataType for field in known_fields
    )


def _to_canonical_schema(df: DataFrame, time_column: str, first_key: str) -> DataFrame:
    target_types = {field.name: field.dataType for field in KNOWN_TYPES}
    target_types[time_column] = target_types["sold_at"]
    exprs = {
        field.name: _cast_column(
            column(field.name), field.dataType, target_types[field.name]
        )
        for field in df.schema
        if field.name in target_types
    }
    time_exprs = [
        exprs.pop(name)
        for name in dict.fromkeys([time_column, "sold_at"])
        if name in exprs
    ]
    if not time_exprs:
        raise ValueError(f"{first_key} has no time column {time_column}")
    error_message = concat(
        "_metadata.file_path", lit(f" has no time column {time_column} or a null")
    )
    exprs["sold_at"] = coalesce(*time_exprs, raise_error(error_message))
    return df.withColumns(exprs).drop(*{time_column} - {"sold_at"})


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, FloatType | DoubleType):
        value = when(~isnan(value), value)
    if isinstance(source_type, LongType) and isinstance(target_type, TimestampNTZType):
        value = timestamp_micros(call_function("div", value, lit(1000)))
    return value.cast(target_type)
