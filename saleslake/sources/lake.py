"""The data lake: cleaned sales as Parquet in unpadded `year=/month=/day=/hour=` partitions."""

import json
import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    convert_timezone,
    lit,
    raise_error,
    substring_index,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from saleslake.functions.times import ALL_TIME, TimeRange, hour_parts
from saleslake.schema import HOUR_COLUMNS, SALES_SCHEMA
from saleslake.session import session_settings
from saleslake.sources.journal import Journal, new_step_name
from saleslake.sources.location import Location
from saleslake.sources.partitioned import append_to_folders, rebalance_for_write

# Only matching paths are read, which excludes query results and unrelated files under the root.
# A truck's clock can be set to any year, so the year need not have four digits.
_HOUR_FOLDER_PATTERN = re.compile(
    "year=(-?[0-9]+)/month=([0-9]+)/day=([0-9]+)/hour=([0-9]+)"
)
_DATA_FILE_PATTERN = re.compile(
    "year=-?[0-9]+/month=[0-9]+/day=[0-9]+(/hour=[0-9]+)?/[^_.][^/]*"
)


def partition_path() -> Column:
    """Build the unpadded partition path from a row's partition columns."""
    return concat_ws("/", *(concat(lit(f"{name}="), name) for name in HOUR_COLUMNS))


def folder_of(key: str) -> str:
    """Return the partition path of a file key, which is relative to the lake root."""
    return key.rpartition("/")[0]


def parse_partition_values(folder: str) -> tuple[int, ...]:
    """Parse the year, month, day and hour from a partition path, omitting absent levels."""
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/"))


def is_unpadded_hour(folder: str) -> bool:
    """Return whether the path is an hour partition in canonical form, without zero padding."""
    return bool(_HOUR_FOLDER_PATTERN.fullmatch(folder)) and not re.search(
        "=-?0[0-9]", folder
    )


def with_hour_columns(sales: DataFrame) -> DataFrame:
    """Add the partition columns. A null `sold_at` cannot be partitioned and fails the job."""
    sold_at = coalesce(
        "sold_at", raise_error("A sale without sold_at has no hour folder")
    )
    return sales.withColumns(hour_parts(sold_at))


def sale_hour_key() -> Column:
    """Encode the sale hour as a YYYYMMDDHH integer, which is cheaper to store than a path."""
    return _encode_hour_key(
        *hour_parts(col("sold_at").try_cast("timestamp_ntz")).values()
    )


def partition_hour_key() -> Column:
    """Like `sale_hour_key`, but derived from a stored row's partition columns."""
    return _encode_hour_key(*map(col, HOUR_COLUMNS))


def collect_hour_keys() -> Column:
    """Return an aggregate that collects the distinct `sale_hour_key` values."""
    return collect_set(sale_hour_key())


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Run partition discovery with one task per core instead of Spark's one per directory."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )


class Lake:
    """An append-only sales table at a path or URI. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        # Appends that have not yet been added to the ID index.
        self.arrivals = Journal(self.root / "_arrivals")
        self._schemas = self.root / "_schemas"

    def append(self, sales: DataFrame, hour_keys: list[int] | None = None) -> int:
        """Append cleaned sales without deduplicating, and return the number of rows written.

        Pass `hour_keys` if the result of `collect_hour_keys`, or a superset, is known. If the
        append fails, the next load then scans only those partitions for its IDs instead of the
        whole lake.
        """
        df = rebalance_for_write(with_hour_columns(sales), HOUR_COLUMNS)
        if not self._schemas.children() and self.data_files():
            self.record_columns(self.read().schema)
        self.record_columns(sales.schema)

        step, observation = new_step_name(), Observation()
        if hour_keys is not None:
            self.arrivals.begin(step, _build_arrival_entry(hour_keys))
            return append_to_folders(df, self.root.uri, HOUR_COLUMNS)
        self.arrivals.begin(step, {})
        df = df.observe(observation, collect_hour_keys().alias("hours"))
        rows_written = append_to_folders(df, self.root.uri, HOUR_COLUMNS)
        self.arrivals.begin(
            f"{step}-written", _build_arrival_entry(observation.get["hours"])
        )
        self.arrivals.finish(step)
        return rows_written

    def record_columns(self, schema: StructType) -> None:
        """Record new columns before files are added. Raise if an existing column changes type."""
        existing = {field.name.lower(): field for field in self.recorded_schema() or []}
        data_fields = [field for field in schema if field.name not in HOUR_COLUMNS]
        for field in data_fields:
            old = existing.get(field.name.lower(), field)
            if field.dataType.simpleString() != old.dataType.simpleString():
                raise ValueError(
                    f"The lake has {old.simpleString()}, not {field.simpleString()}"
                )
        if new_fields := [
            field for field in data_fields if field.name.lower() not in existing
        ]:
            schema_json = StructType(new_fields).toNullable().json()
            (self._schemas / f"after-{len(existing):06}-columns.json").write_text(
                schema_json
            )

    def recorded_schema(self) -> StructType | None:
        """Return all columns ever written, plus partition columns, without opening data files."""
        texts = [
            (self._schemas / name).read_text() for name in self._schemas.children()
        ]
        fields = [
            field for text in texts for field in StructType.fromJson(json.loads(text))
        ]
        return _with_hour_fields(StructType(fields)) if fields else None

    def mark(self, not_after: datetime | None = None) -> datetime | None:
        """Return the high-water mark: the start of the latest non-empty hour partition.

        Returns None for a missing or empty lake. Descends into the latest partition at each level,
        so only a few listings are needed regardless of lake size. Listing errors are raised, never
        treated as an empty lake. `not_after` skips future partitions caused by truck clock skew.
        """
        hours = _iter_hours_descending(self.root, ())
        return next(
            (hour for hour in hours if hour <= (not_after or datetime.max)), None
        )

    def is_empty(self, period: TimeRange = ALL_TIME) -> bool:
        """Return True if no partition overlapping the period contains a data file."""
        return not any(
            _has_data_files(self.root / path) for path in self.hour_folders(period)
        )

    def read(
        self, schema: StructType | None = None, period: TimeRange = ALL_TIME
    ) -> DataFrame:
        """Read the sales in a period, including their partition columns.

        Without a schema, one is merged from the Parquet footers, because later loads may have
        added columns. With a schema, columns missing from a file are read as null.
        """
        sales = self.read_folders(self.hour_folders(period), schema)
        return sales.where(period.holds(col("sold_at")))

    def read_folders(
        self, partitions: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Like `read`, but for the given hour partition paths."""
        reader = self.spark.read.format("parquet")
        non_empty = next(
            (path for path in partitions if _has_data_files(self.root / path)), None
        )
        if not self._schemas.children():
            self._check_adopted(non_empty)
        if schema is None and non_empty:
            return self._load(reader.option("mergeSchema", True), partitions)
        return self._load(
            reader.schema(_with_hour_fields(schema or SALES_SCHEMA)), partitions
        )

    def files(self, period: TimeRange = ALL_TIME) -> DataFrame:
        """Return `object_key`, `size_bytes`, `modified_at` and partition columns per data file.

        No file is opened. The partitions overlapping the period must contain at least one file.
        """
        return self.files_in(self.hour_folders(period))

    def files_in(self, partitions: list[str]) -> DataFrame:
        """Like `files`, but for the given hour partition paths."""
        local_time = col("modificationTime").cast("timestamp_ntz")
        return self._load(self.spark.read.format("binaryFile"), partitions).select(
            substring_index("path", "/", -len(HOUR_COLUMNS) - 1).alias("object_key"),
            col("length").alias("size_bytes"),
            convert_timezone(None, lit("UTC"), local_time).alias("modified_at"),
            *HOUR_COLUMNS,
        )

    def data_files(self) -> list[str]:
        """List the keys of all Parquet files in hour partitions or directly in day partitions."""
        patterns = (
            "year=*/month=*/day=*/*.parquet",
            "year=*/month=*/day=*/hour=*/*.parquet",
        )
        keys = (key for pattern in patterns for key in self.root.glob(pattern))
        return list(filter(_DATA_FILE_PATTERN.fullmatch, keys))

    def hour_folders(self, period: TimeRange = ALL_TIME) -> list[str]:
        """List the hour partitions overlapping a period, pruning other years, months and days."""
        inclusive_end = period.until and period.until - timedelta.resolution
        lower = period.since.timetuple()[:4] if period.since else (-math.inf,)
        upper = inclusive_end.timetuple()[:4] if inclusive_end else (math.inf,)

        def walk_partitions(prefix: str, depth: int) -> Iterator[str]:
            pattern = re.compile(HOUR_COLUMNS[depth - 1] + "=-?[0-9]+")
            for name in filter(pattern.fullmatch, (self.root / prefix).children()):
                path, sublevels = prefix + name, HOUR_COLUMNS[depth:]
                if (
                    not lower[:depth]
                    <= (values := parse_partition_values(path))
                    <= upper[:depth]
                ):
                    continue
                if not sublevels:
                    yield path
                elif values in (lower[:depth], upper[:depth]):
                    yield from walk_partitions(f"{path}/", depth + 1)
                else:
                    yield from self.root.glob(
                        "/".join([path, *(f"{n}=*" for n in sublevels)])
                    )

        return list(filter(_HOUR_FOLDER_PATTERN.fullmatch, walk_partitions("", 1)))

    def folders_of(self, hour_keys: list[int]) -> list[str]:
        """Find partitions, padded or not, by `sale_hour_key`. Only their parents are listed."""
        partitions = [""]
        for depth, column in enumerate(HOUR_COLUMNS, 1):
            prefixes = {_decode_hour_key(hour_key)[:depth] for hour_key in hour_keys}
            candidates = (
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in (self.root / parent).children()
                if re.fullmatch(f"{column}=-?[0-9]+", name)
            )
            partitions = [
                path for path in candidates if parse_partition_values(path) in prefixes
            ]
        return partitions

    def _check_adopted(self, sample_path: str | None) -> None:
        """Reject another loader's lake, which would read as null timestamps or as empty."""
        day_level_files = self.root.glob("year=*/month=*/day=*/*.parquet")
        sample_df = sample_path and self._load(
            self.spark.read.format("parquet"), [sample_path]
        )
        if day_level_files or (sample_df and "sold_at" not in sample_df.columns):
            raise ValueError(
                f"Files at {self.root.uri} lack sold_at or an hour; adopt the lake"
            )

    def _load(self, reader: DataFrameReader, partitions: list[str]) -> DataFrame:
        root = self.root.uri.rstrip("/")
        options = (
            {"basePath": root, "pathGlobFilter": "*.parquet"} if partitions else {}
        )
        with batched_listing(self.spark):
            return reader.load([f"{root}/{path}" for path in partitions], **options)


def _build_arrival_entry(hour_keys: list[int]) -> dict[str, list[str]]:
    return {"folders": list(map(_hour_key_to_path, hour_keys))}


def _encode_hour_key(year: Column, month: Column, day: Column, hour: Column) -> Column:
    return ((year.cast("bigint") * 100 + month) * 100 + day) * 100 + hour


def _decode_hour_key(digits: int) -> tuple[int, ...]:
    return digits // 10**6, digits // 10**4 % 100, digits // 100 % 100, digits % 100


def _hour_key_to_path(digits: int) -> str:
    return "/".join(map("{}={}".format, HOUR_COLUMNS, _decode_hour_key(digits)))


def _has_data_files(folder: Location) -> bool:
    return any(name.endswith(".parquet") for name in folder.children())


def _with_hour_fields(schema: StructType) -> StructType:
    data_fields = [field for field in schema if field.name not in HOUR_COLUMNS]
    return StructType(
        data_fields + [StructField(name, IntegerType()) for name in HOUR_COLUMNS]
    )


def _iter_hours_descending(
    folder: Location, parts: tuple[int, ...]
) -> Iterator[datetime]:
    if len(parts) == len(HOUR_COLUMNS):
        try:
            hour = datetime(*parts)
        except ValueError:
            return
        if _has_data_files(folder):
            yield hour
        return
    pattern = re.compile(HOUR_COLUMNS[len(parts)] + "=([0-9]{1,4})")
    matches = filter(None, map(pattern.fullmatch, folder.children()))
    for match in sorted(matches, key=lambda m: int(m[1]), reverse=True):
        yield from _iter_hours_descending(folder / match[0], (*parts, int(match[1])))
