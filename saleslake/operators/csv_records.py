"""Parse CSV records into columns using each file's own header.

The input has one row per record: `file_name`, `record_no` and `record_text`. A file's
lowest-numbered record is its header. Headers are joined to the records, so records can be parsed
without grouping them by file.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    min_by,
    size,
    transform,
    when,
)

from saleslake.functions.columns import computed_once
from saleslake.functions.csv_fields import raw_fields, unquoted
from saleslake.functions.parsing import without_null_tokens
from saleslake.schema import HOUR_COLUMNS, SALES_COLUMNS
from saleslake.sources.scratch import materialize

# Row lineage columns, carried through the stages but not stored in the lake.
PROVENANCE = ("file_name", "record_no")

_RESERVED = (
    *PROVENANCE,
    "malformed",
    "broken_quoting",
    "absent_columns",
    *HOUR_COLUMNS,
)


def file_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's `header_no` and `header` names (empty if the quoting is invalid)."""
    headers_df = records_df.groupBy("file_name").agg(
        F.min("record_no").alias("header_no"),
        min_by("record_text", "record_no").alias("header"),
    )
    names = transform(raw_fields(col("header")), unquoted)
    return headers_df.withColumn("header", coalesce(names, array()))


def build_column_mapping(
    headers_df: DataFrame, time_column: str = "sold_at"
) -> dict[str, str]:
    """Map every known column and every other header name to an output column name.

    `time_column` is the header name of the sale timestamp. Spark column names are
    case-insensitive, so name collisions are resolved by appending underscores.
    """
    header_names = headers_df.select(explode("header")).distinct().collect()
    mapping = {
        time_column if name == "sold_at" else name: name for name in SALES_COLUMNS
    }
    used_names = {"", *_RESERVED, *SALES_COLUMNS}
    for name in sorted({name for (name,) in header_names} - mapping.keys()):
        mapping[name] = name
        while mapping[name].lower() in used_names:
            mapping[name] += "_"
        used_names.add(mapping[name].lower())
    return mapping


def parse_records(
    records_df: DataFrame, headers_df: DataFrame, mapping: Mapping[str, str]
) -> DataFrame:
    """Parse each non-empty record after the header into a row of string columns.

    `mapping` maps header names to column names; duplicate header names use the first occurrence.
    Null tokens, missing trailing fields and the file's `absent_columns` are null. A record with
    `broken_quoting` or more fields than its header is flagged `malformed` and has null values.

    Pass `headers_df` materialized so that Spark knows its size. Spark can then broadcast it if it
    is small, or otherwise split the skewed partition of a very large file.
    """
    header, fields = col("header"), col("fields")
    expected_names = from_json(lit(json.dumps(list(mapping))), "array<string>")
    positions = transform(
        expected_names, lambda name: array_position(header, name).cast("int")
    )
    layouts_df = headers_df.select(
        "file_name",
        "header_no",
        size(header).alias("width"),
        positions.alias("places"),
        array_except(expected_names, header).alias("absent_columns"),
    )
    tokenized_df = (
        records_df.where(col("record_text") != "")
        .join(layouts_df, "file_name")
        .where(col("record_no") > col("header_no"))
        .withColumn("fields", computed_once(raw_fields(col("record_text"))))
        .withColumn("malformed", fields.isNull() | (size(fields) > col("width")))
    )
    selected_fields = transform("places", lambda position: get(fields, position - 1))
    values = transform(transform(selected_fields, unquoted), without_null_tokens)
    parsed_df = tokenized_df.withColumn(
        "values", computed_once(when(~col("malformed"), values))
    )
    value_cols = [
        get("values", index).alias(name) for index, name in enumerate(mapping.values())
    ]
    broken_quoting = fields.isNull().alias("broken_quoting")
    # Re-derive `file_name` so that a downstream groupBy cannot reuse the join's partitioning,
    # which would prevent Spark from splitting the skewed partition of a very large file.
    return parsed_df.withColumn("file_name", computed_once(col("file_name"))).select(
        *PROVENANCE, *value_cols, "malformed", broken_quoting, "absent_columns"
    )


def scan_records(
    records_df: DataFrame, columns: tuple[str, ...] = SALES_COLUMNS
) -> DataFrame:
    """Parse `columns` from all files into one DataFrame of strings with a `malformed` flag."""
    headers_df = materialize(file_headers(records_df))
    parsed_df = parse_records(records_df, headers_df, {name: name for name in columns})
    return parsed_df.drop("broken_quoting", "absent_columns")
