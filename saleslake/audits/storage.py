"""Audit the lake's storage from an object listing, without reading any data files.

A listing has the columns `object_key`, `size_bytes` and `modified_at`. It comes from the object
store's inventory or from `Lake.files`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, when

from saleslake.functions.columns import computed_once
from saleslake.functions.object_keys import has_hour_folder, key_hour
from saleslake.functions.times import hour_number, format_time


def lake_partitions(objects: DataFrame) -> DataFrame:
    """Return the object count, total size and last modified time per non-empty hourly partition."""
    return (
        _with_partition_hour(objects)
        .where(col("partition_hour").isNotNull())
        .groupBy("partition_hour")
        .agg(
            count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def high_water_mark(objects: DataFrame) -> DataFrame:
    """Return one row with the latest partition hour as a timestamp and a string (null if none)."""
    watermark = F.max("partition_hour")
    return _with_partition_hour(objects).agg(
        watermark.alias("mark"), format_time(watermark).alias("mark_text")
    )


def find_invalid_objects(objects: DataFrame) -> DataFrame:
    """Return objects that would break reads or the watermark, with the first matching `reason`."""
    reason = (
        when(~has_hour_folder(col("object_key")), "no_hour_folder")
        .when(col("partition_hour").isNull(), "impossible_hour")
        .when(~col("object_key").endswith(".parquet"), "not_parquet")
        .when(col("size_bytes") == 0, "empty")
    )
    classified = _with_partition_hour(objects).select(
        "object_key", "size_bytes", reason.alias("reason")
    )
    return classified.where(col("reason").isNotNull())


def missing_hours(objects: DataFrame) -> DataFrame:
    """Return each range of consecutive missing hours between the first and last partition.

    The unpartitioned window processes one row per hour (under 9,000 a year), regardless of the
    number of objects.
    """
    hour = col("partition_hour")
    gap_end = col("gap_end")
    return (
        lake_partitions(objects)
        .withColumn("gap_end", lead(hour).over(Window.orderBy(hour)))
        .select(
            (hour + expr("INTERVAL 1 HOUR")).alias("gap_start"),
            gap_end,
            (hour_number(gap_end) - hour_number(hour) - 1).alias("missing_hours"),
        )
        .where(col("missing_hours") > 0)
    )


def _with_partition_hour(objects: DataFrame) -> DataFrame:
    return objects.withColumn(
        "partition_hour", computed_once(key_hour(col("object_key")))
    )
