"""Compact hourly partitions where repeated appends have left small files and exact duplicates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    least,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from saleslake.functions.columns import column
from saleslake.functions.times import ALL_TIME, TimeRange
from saleslake.schema import HOUR_COLUMNS
from saleslake.sources.lake import Lake, partition_path, folder_of
from saleslake.sources.rewrites import recover_interrupted_rewrites, replace_files
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.tables import write_table

log = logging.getLogger(__name__)

_HOUR_KEY = list(HOUR_COLUMNS)
_FILE_COLUMNS = ["object_key", "size_bytes"]


def compact_lake(lake: Lake, period: TimeRange = ALL_TIME) -> int:
    """Merge small files and drop exact duplicates in each hourly partition overlapping `period`.

    Rows that share an id but differ otherwise are kept. Zero-padded folders are merged into the
    unpadded one, and partitions that need no compaction are skipped. The resulting files are
    recorded in a manifest, so the next run reads only the partitions that have changed. Returns
    the number of rows rewritten.
    """
    recover_interrupted_rewrites(lake)
    if lake.is_empty(period):
        return 0
    manifest = lake.root / "_compactions/checked"
    rows_written = 0
    manifest.make_folder()
    checked_df = lake.spark.read.schema("object_key string, size_bytes bigint").parquet(
        manifest.uri
    )
    with ScratchFolder(lake.spark) as scratch:
        hours_df = scratch.materialize(
            _find_changed_hours(lake.files(period), checked_df)
        )
        folders = _get_partition_folders(_keys(hours_df))
        if not folders:
            return 0
        to_compact_df = scratch.materialize(_find_hours_to_compact(lake, hours_df))
        if old_files := _keys(to_compact_df):
            df = lake.read_folders(_get_partition_folders(old_files))
            rewrite = replace_files(
                lake, old_files, _repartition_and_deduplicate(df, to_compact_df)
            )
            folders, rows_written = (
                sorted({*folders, *_get_partition_folders(rewrite.files)}),
                rewrite.rows,
            )
    write_table(
        lake.files_in(folders).select(_FILE_COLUMNS).hint("rebalance"),
        manifest.uri,
        "append",
    )
    log.info("Compaction rewrote %d rows of %s", rows_written, lake.root.uri)
    return rows_written


def _find_changed_hours(files_df: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Return hours that have unchecked files, with their `_keys` and target file count (`_files`).

    The target file size is the input size of one task, `spark.sql.files.maxPartitionBytes`.
    """
    target_file_bytes = (
        files_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    target_file_count = ceil(F.sum("size_bytes") / target_file_bytes)
    is_padded = substring_index("object_key", "/", len(_HOUR_KEY)) != partition_path()
    return (
        files_df.join(
            checked_df.distinct().withColumn("_checked", lit(True)),
            _FILE_COLUMNS,
            "left",
        )
        .groupBy(_HOUR_KEY)
        .agg(
            collect_list("object_key").alias("_keys"),
            least(count("*"), target_file_count).alias("_files"),
            ((count("*") > target_file_count) | bool_or(is_padded)).alias("_misshapen"),
            (count("_checked") < count("*")).alias("_changed"),
        )
        .where("_changed")
    )


def _find_hours_to_compact(lake: Lake, hours_df: DataFrame) -> DataFrame:
    """Return hours with too many files, zero-padded paths or duplicates (detected by row hash)."""
    folders_to_scan = _get_partition_folders(_keys(hours_df.where(~col("_misshapen"))))
    if not folders_to_scan:
        return hours_df
    df = lake.read_folders(folders_to_scan)
    hash_counts_df = df.groupBy(*_HOUR_KEY, xxhash64(*map(column, df.columns))).count()
    duplicates_df = hash_counts_df.where(col("count") > 1).select(
        *_HOUR_KEY, lit(True).alias("_copied")
    )
    return hours_df.join(duplicates_df.distinct(), _HOUR_KEY, "left").where(
        "_misshapen OR _copied"
    )


def _repartition_and_deduplicate(df: DataFrame, hours_df: DataFrame) -> DataFrame:
    """Hash-partition each hour into its target files and drop exact duplicates in one shuffle."""
    columns = [column(name) for name in df.columns]
    file_index = pmod(xxhash64(*columns), col("_files")).alias("_file_no")
    bucketed_df = df.join(hours_df.select(*_HOUR_KEY, "_files"), _HOUR_KEY).select(
        *columns, file_index
    )
    return bucketed_df.repartition(*_HOUR_KEY, "_file_no").distinct().drop("_file_no")


def _keys(hours_df: DataFrame) -> list[str]:
    return [key for (keys,) in hours_df.select("_keys").collect() for key in keys]


def _get_partition_folders(keys: list[str]) -> list[str]:
    return sorted(set(map(folder_of, keys)))
