"""Test data builders and assertion helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleslake.operators.star import Star
from saleslake.schema import SALES_SCHEMA, UPLOAD_SCHEMA
from saleslake.sources.location import Location
from tests.awkward_tables import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2026-03-01 for a bare `HH:MM`."""
    return datetime.fromisoformat(text if "-" in text else f"2026-03-01 {text}")


def make_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sale_row(
    transaction_id,
    sold_at="10:00",
    total="7",
    truck=1,
    name="Alpha",
    reader=True,
    rating=5,
    by="card",
) -> tuple:
    """Build a cleaned sales row."""
    amount = None if total is None else Decimal(total)
    return (
        transaction_id,
        sold_at and at(sold_at),
        amount,
        truck,
        name,
        reader,
        rating,
        1,
        by,
    )


def make_sales_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a cleaned sales DataFrame from `make_sale_row` rows."""
    return make_df(spark, SALES_SCHEMA, rows)


def make_source_sale_row(
    transaction_id, sold_at, cents=700, truck=1, method=1, arrived="23:00"
) -> tuple:
    """Build a row of the source sales table."""
    return (transaction_id, truck, method, cents, sold_at and at(sold_at), at(arrived))


def make_star_schema(spark: SparkSession, fact_rows: list[tuple]) -> Star:
    """Build a star schema from `make_source_sale_row` rows, two trucks and two payment methods."""
    return Star(
        make_df(spark, UPLOAD_SCHEMA, fact_rows),
        make_df(
            spark,
            "truck_id bigint, truck_name string, has_card_reader int, fsa_rating int, motto string",
            [(1, "Alpha", 1, 5, "Hot, fresh"), (2, "Bravo", None, 3, None)],
        ),
        make_df(
            spark,
            "payment_method_id bigint, payment_method string",
            [(1, "card"), (2, None)],
        ),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, as scalars for one column or tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_last_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def data_files(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file visible to readers to its modification time."""
    files = {
        str(file.relative_to(folder)): file for file in Path(folder).rglob("*.parquet")
    }
    return {
        name: file.stat().st_mtime_ns for name, file in files.items() if name[0] != "_"
    }


@contextmanager
def unreadable(folder: str | Path) -> Iterator[None]:
    """Temporarily overwrite a folder's data files with zeros so that reading them fails."""
    contents = {
        Path(folder, name): Path(folder, name).read_bytes()
        for name in data_files(folder)
    }
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


@contextmanager
def dying_at_rename(renames_done: int) -> Iterator[None]:
    """Simulate a storage outage after `renames_done` data file renames; expect the block to fail."""
    original_rename = Location.rename
    call_counter = count()

    def failing_rename(source: Location, target: Location) -> None:
        if source.uri.endswith(".parquet") and next(call_counter) >= renames_done:
            raise ConnectionError
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "rename", failing_rename)
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB, ignoring row order and float rounding."""
    actual, expected = result.toArrow(), run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = [
                None if x is None else pytest.approx(x, rel=1e-9, abs=1e-9)
                for x in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row]
