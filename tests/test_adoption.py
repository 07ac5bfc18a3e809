"""Test migration of legacy data lakes written by pandas-based loaders."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saleslake.plans import loads
from saleslake.plans.adoption import adopt_lake
from saleslake.plans.summaries import refresh_dashboard
from saleslake.queries.common import new_table_name
from saleslake.reports.dashboard import dashboard_datasets
from saleslake.schema import SALES_SCHEMA
from tests.support import (
    at,
    data_files,
    dying_at_rename,
    make_sale_row,
    make_sales_df,
    make_star_schema,
    make_source_sale_row,
    values,
)

# This time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = "2026-03-08 02:30"


def write_parquet_file(lake, relative_path: str, columns: dict, **options) -> None:
    path = Path(lake.root.uri, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, **options)


def make_legacy_sale(
    transaction_id: int, sold_at: str, total: float, unit: str = "us", **overrides
) -> dict:
    columns = (
        dict(zip(SALES_SCHEMA.names, make_sale_row(transaction_id), strict=True))
        | overrides
    )
    columns = {name: [value] for name, value in columns.items() if name != "sold_at"}
    return columns | {
        "at": pa.array([at(sold_at)], pa.timestamp(unit)),
        "total": [total],
    }


@pytest.fixture
def old_lake(lake):
    """Build a legacy lake with day-level, hour-level and zero-padded partitions.

    The files use three timestamp encodings and two rating types.
    """
    month_dir = "year=2026/month=3"
    write_parquet_file(
        lake,
        f"{month_dir}/day=1/a.parquet",
        make_legacy_sale(1, "09:15", 0.1 + 0.2, "ns"),
    )
    write_parquet_file(
        lake,
        f"{month_dir}/day=1/hour=10/b.parquet",
        make_legacy_sale(2, "10:00", float("nan"), till=4),
    )
    dst_gap_sale = make_legacy_sale(3, DST_GAP_TIME, 12.99, fsa_rating=5.0)
    write_parquet_file(
        lake, f"{month_dir}/day=08/hour=02/c d.parquet", dst_gap_sale, flavor="spark"
    )
    (lake.root / "query-results/answer.csv").write_text("not sales")
    return lake


def test_migrated_lake_produces_expected_dashboard_and_accepts_loads(spark, old_lake):
    table = new_table_name()
    assert adopt_lake(old_lake, "at", table) == 3
    expected_rows = [
        make_sale_row(1, "09:15", "0.3"),
        make_sale_row(2, total=None),
        make_sale_row(3, DST_GAP_TIME, "12.99"),
    ]
    assert values(spark.table(table), *SALES_SCHEMA.names) == expected_rows
    assert values(spark.table(table), "hour", "till") == [(2, None), (9, None), (10, 4)]
    expected_metrics = sorted(
        dashboard_datasets(make_sales_df(spark, expected_rows)).collect()
    )
    assert sorted(refresh_dashboard(spark, table).collect()) == expected_metrics

    source = make_star_schema(
        spark, [make_source_sale_row(1, "10:00"), make_source_sale_row(4, "10:00")]
    )
    assert loads.historical_load(source, old_lake, table).rows_appended == 1
    files_before = data_files(old_lake.root.uri)
    assert adopt_lake(old_lake, "at", table) == 0
    assert data_files(old_lake.root.uri) == files_before


def test_unmigrated_lake_rejects_reads_and_appends(spark, old_lake):
    for _ in ("with a day file", "with hour folders only"):
        with pytest.raises(ValueError, match="adopt the lake"):
            old_lake.read(SALES_SCHEMA)
        with pytest.raises(ValueError, match="adopt the lake"):
            old_lake.append(make_sales_df(spark, [make_sale_row(4)]))
        Path(old_lake.root.uri, "year=2026/month=3/day=1/a.parquet").unlink(
            missing_ok=True
        )


@pytest.mark.parametrize("renames_done", [1, 4])
def test_interrupted_migration_recovers_without_data_loss_or_duplicates(
    old_lake, renames_done
):
    with dying_at_rename(renames_done):
        adopt_lake(old_lake)
    adopt_lake(old_lake)
    assert values(old_lake.read(), "transaction_id") == [1, 2, 3]


def test_missing_timestamp_column_fails_before_modifying_files(old_lake):
    write_parquet_file(
        old_lake, "year=2026/month=3/day=1/hour=10/timeless.parquet", {"total": [1.0]}
    )
    files_before = data_files(old_lake.root.uri)
    with pytest.raises(Exception, match="timeless.parquet has no time column at"):
        adopt_lake(old_lake)
    assert data_files(old_lake.root.uri) == files_before


def test_late_legacy_file_is_migrated_without_rewriting_existing_files(spark, lake):
    source = make_star_schema(spark, [make_source_sale_row(1, "10:00")])
    loads.historical_load(source, lake)
    files_before = data_files(lake.root.uri)
    write_parquet_file(
        lake,
        "year=2026/month=3/day=1/hour=10/old.parquet",
        make_legacy_sale(2, "10:05", 1.5),
    )
    assert adopt_lake(lake) == 1
    assert files_before.items() < data_files(lake.root.uri).items()
    assert (
        loads.historical_load(
            make_star_schema(spark, [make_source_sale_row(2, "10:05")]), lake
        ).rows_known
        == 1
    )
    assert values(lake.read(), "total") == [Decimal("1.5"), 7]
