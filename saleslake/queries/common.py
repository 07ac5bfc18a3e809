"""Input readers and result helpers shared by the predefined queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from saleslake.functions.times import ALL_TIME, TimeRange
from saleslake.operators.star import Star
from saleslake.plans.loads import get_load_schema
from saleslake.schema import LISTING_SCHEMA, RECORD_SCHEMA, SALES_SCHEMA, UPLOAD_SCHEMA
from saleslake.sources.lake import Lake
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.tables import read_table, write_table


def read_lake_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned sales written by previous loads, including duplicates."""
    return read_table(spark, data_dir, "lake_transaction", SALES_SCHEMA)


def read_source_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw source sales uploaded by the trucks."""
    return read_table(spark, data_dir, "fact_transaction", UPLOAD_SCHEMA)


def read_staged_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged batches as strings, without enforcing a schema."""
    return read_table(spark, data_dir, "extracted_transaction")


def read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged CSV files as one row per record."""
    return read_table(spark, data_dir, "extract_csv", RECORD_SCHEMA)


def read_lake_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing of objects in lake storage."""
    return read_table(spark, data_dir, "lake_object", LISTING_SCHEMA)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a new scratch directory."""
    return Lake(spark, ScratchFolder(spark).path("lake"))


def create_lake_with_sales(sales: DataFrame) -> Lake:
    """Create a scratch lake containing the given sales, partitioned by hour."""
    lake = create_empty_lake(sales.sparkSession)
    lake.append(sales)
    return lake


def read_loaded_sales(
    lake: Lake, source: Star, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Read the lake using the source's load schema, avoiding a Parquet footer scan."""
    return lake.read(get_load_schema(source), period)


def new_table_name() -> str:
    """Generate a unique catalog table name."""
    return f"sales_{uuid.uuid4().hex}"


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table, overwriting any existing one at that path, and read it back."""
    return write_table(df, ScratchFolder(df.sparkSession).path(name), "overwrite")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double as the final step before output to a chart or client."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
