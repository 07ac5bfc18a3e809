"""Expose the lake as a named SQL table, without copying its files.

Spark reads every file in a catalog partition, including non-data files. Users therefore query a
view that selects only the Parquet files in the partitioned table `NAME_files`.
"""

import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from saleslake.functions.times import ALL_TIME, TimeRange
from saleslake.schema import HOUR_COLUMNS
from saleslake.sources.lake import Lake, parse_partition_values, is_unpadded_hour

# Table property storing the root of the lake that the table was registered for.
_LAKE_PROPERTY = "saleslake.root"


def register_lake(lake: Lake, table: str, period: TimeRange = ALL_TIME) -> None:
    """Create the table if needed, or add missing columns and the period's hourly partitions.

    Uses the schema recorded at write time, so no data files are opened. If none was recorded,
    the schema is inferred from the period's Parquet footers. Raises `ValueError` if a table with
    the same name exists and does not belong to this lake.
    """
    spark = lake.spark
    root = lake.root.qualified()
    files_table = f"{table}_files"
    if not re.fullmatch(r"\w+(\.\w+)*", table, re.ASCII):
        raise ValueError(f"{table} is not a plain table name")
    for name in filter(spark.catalog.tableExists, (table, files_table)):
        if _get_lake_root(spark, name) != root:
            raise ValueError(
                f"Table {name} exists and is not the table of the lake at {root}"
            )

    schema = lake.recorded_schema() or lake.read(period=period).schema
    properties = f"TBLPROPERTIES ('{_LAKE_PROPERTY}' = :root)"
    if not spark.catalog.tableExists(files_table):
        lake.root.make_folder()
        spark.sql(
            f"CREATE TABLE {files_table} ({schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(HOUR_COLUMNS)}) LOCATION :root {properties}",
            {"root": root},
        )
        period = ALL_TIME
    existing_cols = spark.table(files_table).columns
    if new_fields := StructType(
        [field for field in schema if field.name not in existing_cols]
    ):
        spark.sql(f"ALTER TABLE {files_table} ADD COLUMNS ({new_fields.toDDL()})")
    _add_hour_partitions(lake, files_table, lake.hour_folders(period))
    spark.catalog.refreshTable(files_table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} {properties}"
        f" AS SELECT * FROM {files_table} WHERE endswith(_metadata.file_name, '.parquet')",
        {"root": root},
    )


def crawl_lake(lake: Lake, table: str) -> None:
    """Register the lake with the merged schema of all files, including externally written ones."""
    if not lake.is_empty():
        lake.record_columns(lake.read().schema)
    register_lake(lake, table)


def read_refreshed_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table. For a lake table, first register new partitions and columns."""
    if root := _get_lake_root(spark, table):
        register_lake(Lake(spark, root), table)
    else:
        spark.catalog.refreshTable(table)
    return spark.table(table)


def query_period(
    spark: SparkSession,
    table: str,
    period: TimeRange,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query with `{sales}` bound to the table's sales within `period`.

    The scan is pruned to the period's hourly partitions. `:name` markers are bound from
    `parameters`; escape literal braces by doubling them.
    """
    sales = spark.table(table).where(
        period.touches_folder() & period.holds(col("sold_at"))
    )
    return spark.sql(sql, dict(parameters or {}), sales=sales)


def _get_lake_root(spark: SparkSession, table: str) -> str | None:
    properties = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table})
    return dict(properties.collect()).get(_LAKE_PROPERTY)


def _add_hour_partitions(lake: Lake, table: str, folders: list[str]) -> None:
    paths_by_spec = defaultdict(list)
    for folder in folders:
        values = ", ".join(
            map("{}={}".format, HOUR_COLUMNS, parse_partition_values(folder))
        )
        paths_by_spec[f"PARTITION ({values})"].append(folder)

    def alter_table(clause: str, **parameters: str) -> None:
        lake.spark.sql(f"ALTER TABLE {table} {clause}", parameters)

    unpadded = {
        spec
        for spec, paths in paths_by_spec.items()
        if all(map(is_unpadded_hour, paths))
    }
    if unpadded:
        alter_table(f"ADD IF NOT EXISTS {' '.join(unpadded)}")
    # A partition has one location, so if it has a zero-padded path, use whichever path has data.
    for spec in paths_by_spec.keys() - unpadded:
        nonempty = [
            path for path in paths_by_spec[spec] if (lake.root / path).glob("*.parquet")
        ]
        if len(nonempty) > 1:
            raise ValueError(
                f"{' and '.join(nonempty)} hold the same hour; compact the lake first"
            )
        location = (lake.root / (nonempty or paths_by_spec[spec])[0]).qualified()
        alter_table(f"ADD IF NOT EXISTS {spec} LOCATION :place", place=location)
        alter_table(f"{spec} SET LOCATION :place", place=location)
