"""Write Parquet into Hive-style `column=value` partitions."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from saleslake.session import EXECUTION_SETTINGS, session_settings
from saleslake.sources.location import Location

_WRITE_SETTINGS = {
    **EXECUTION_SETTINGS,
    # A small batch can span hundreds of partitions. Its cost is dominated by opening files, not
    # by data volume, so it should not be coalesced into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def rebalance_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones split across tasks."""
    return df.hint("rebalance", *partition_columns)


def append_to_folders(
    df: DataFrame, root: str, partition_columns: Sequence[str]
) -> int:
    """Append to partitions without modifying existing files. Return the number of rows written."""
    return _write(df, root, partition_columns, "append")


def replace_folders(df: DataFrame, root: str, partition_columns: Sequence[str]) -> int:
    """Overwrite only the partitions present in `df`. Return the number of rows written.

    The overwrite is not atomic, so callers must keep a durable copy of the rows until it completes.
    """
    return _write(df, root, partition_columns, "overwrite")


def _write(
    df: DataFrame, root: str, partition_columns: Sequence[str], mode: str
) -> int:
    options = {
        "partitionOverwriteMode": "dynamic",
        # Jobs share `_temporary/0` by default, so a commit would also publish leftover task
        # output from an earlier, killed job.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
        # Skip the `_SUCCESS` marker so that an empty batch writes no files.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    options |= Location(df.sparkSession, root).parquet_write_options()
    # Count in the write stage, where Spark records each task's metrics once despite retries.
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        observed_df.write.options(**options).partitionBy(*partition_columns).parquet(
            root, mode=mode
        )
    return observation.get["rows"]
