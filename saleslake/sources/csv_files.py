"""Read and write staged CSV with a header and RFC 4180 quoting. Paths are files or directories."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, hour, lit, when
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from saleslake.functions.columns import column
from saleslake.functions.parsing import NULL_TOKENS
from saleslake.schema import SALES_SCHEMA
from saleslake.session import EXECUTION_SETTINGS, session_settings
from saleslake.sources.location import Location

# Spark's defaults would escape with backslashes, drop NUL characters and trim values.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to bound the input of each read task.
_ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite `path` with a directory of CSV files and return the number of rows written."""
    Location(df.sparkSession, path).check_replaceable()
    observation = Observation()
    # Cast to string to preserve microseconds, which Spark's CSV timestamp format would truncate.
    string_df = df.select(
        [column(name).cast("string").alias(name) for name in df.columns]
    )
    writer = string_df.observe(observation, count("*").alias("rows")).write
    with session_settings(df.sparkSession, EXECUTION_SETTINGS):
        writer.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(
            path, mode="overwrite"
        )
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = SALES_SCHEMA,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files with a common header. Columns not declared in `schema` remain strings.

    A malformed record, a mismatched header or a value that cannot be cast fails the job.
    An invalid timestamp fails it even if the caller never uses that column.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # With an unused null sentinel, empty fields are null and quoted empty fields are empty strings.
    raw_df = reader.csv(path, nullValue=uuid.uuid4().hex)
    typed_cols, timestamps_valid = [], lit(True)
    null_literals = [lit(token) for token in null_tokens]
    for name in raw_df.columns:
        data_type = schema[name].dataType if name in schema.names else StringType()
        value = when(~column(name).isin(null_literals), column(name))
        typed_cols.append(value.cast(data_type).alias(name))
        if isinstance(data_type, TimestampNTZType):
            # Never false. It puts the cast in a filter, where column pruning cannot remove it.
            timestamps_valid &= value.isNull() | (hour(value.cast(data_type)) >= 0)
    # Casts capture the ANSI mode when they are defined, and only ANSI casts raise on invalid input.
    with session_settings(spark, {"spark.sql.ansi.enabled": "true"}):
        return raw_df.where(timestamps_valid).select(typed_cols)
