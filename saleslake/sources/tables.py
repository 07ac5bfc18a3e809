"""Plain Parquet tables. Source tables are exported as `NAME.parquet` into one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleslake.operators.star import Star
from saleslake.schema import STAR_TABLES
from saleslake.session import TABLE_WRITE_SETTINGS, session_settings
from saleslake.sources.location import Location


def read_table(
    spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a source table. Without a schema, Spark first runs a small job to infer it."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, source_dir: str) -> Star:
    """Read the sales, truck and payment-method tables of the star schema."""
    return Star(*(read_table(spark, source_dir, name) for name in STAR_TABLES))


def write_table(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write rows with the given save mode and return a DataFrame that reads the table back."""
    spark = rows.sparkSession
    target = Location(spark, path)
    if mode == "overwrite":
        target.check_replaceable()
    with session_settings(spark, TABLE_WRITE_SETTINGS):
        rows.write.options(**target.parquet_write_options()).parquet(path, mode)
    return spark.read.schema(rows.schema).parquet(path)
