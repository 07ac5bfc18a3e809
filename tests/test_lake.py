"""Tests for lake partitioning, catalog registration and snapshots."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, udf, xxhash64

from saleslake.audits.storage import lake_partitions
from saleslake.functions.times import TimeRange
from saleslake.plans import serving
from saleslake.plans.serving import Dashboard
from saleslake.plans.summaries import refresh_dashboard
from saleslake.queries.common import new_table_name
from saleslake.reports.dashboard import dashboard_datasets, summarize_cells
from saleslake.schema import HOUR_COLUMNS, SALES_COLUMNS
from saleslake.session import session_settings
from saleslake.sources.catalog import crawl_lake, query_period, register_lake
from saleslake.sources.lake import Lake
from saleslake.sources.location import Location
from saleslake.sources.scratch import scratch_scope, get_checkpoint_root
from saleslake.sources.snapshot import SnapshotCache
from tests.support import (
    at,
    data_files,
    make_sale_row,
    make_sales_df,
    unreadable,
    values,
)


def test_append_adds_one_file_per_unpadded_partition_and_keeps_existing_files(
    spark, lake
):
    batch_df = make_sales_df(
        spark,
        [
            make_sale_row(1, "09:05"),
            make_sale_row(2, "09:55"),
            make_sale_row(3, "2026-10-12 00:00"),
        ],
    )
    assert lake.append(batch_df) == 3
    initial_files = data_files(lake.root.uri)
    assert sorted(str(Path(file).parent) for file in initial_files) == [
        "year=2026/month=10/day=12/hour=0",
        "year=2026/month=3/day=1/hour=9",
    ]
    lake.append(batch_df)
    assert initial_files.items() < data_files(lake.root.uri).items()
    assert values(lake.read(), "transaction_id") == [1, 1, 2, 2, 3, 3]
    assert values(lake_partitions(lake.files()), "partition_hour", "object_count") == [
        (at("09:00"), 2),
        (at("2026-10-12 00:00"), 2),
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    sold_at = expr("TIMESTAMP_NTZ '2026-03-01 10:00:00'").alias("sold_at")
    skewed_df = spark.range(100_000, numPartitions=8).select(
        xxhash64("id").alias("id"), sold_at
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        assert lake.append(skewed_df) == 100_000
    assert len(data_files(lake.root.uri)) >= 4


def test_null_timestamp_fails_entire_append(spark, lake):
    with pytest.raises(Exception, match="has no hour folder"):
        lake.append(make_sales_df(spark, [make_sale_row(1), make_sale_row(2, None)]))
    assert lake.is_empty()


@pytest.mark.parametrize(
    "spelling", ["{}/a lake, 100%/", "file://{}/lake", "{}//x/../lake"]
)
def test_lake_root_accepts_path_and_uri_variants(spark, tmp_path, spelling):
    lake = Lake(spark, spelling.format(tmp_path))
    lake.append(make_sales_df(spark, [make_sale_row(1)]))
    assert (lake.mark(), values(lake.read(), "hour")) == (at("10:00"), [10])


def test_missing_lake_reads_as_empty(lake):
    assert lake.mark() is None
    assert lake.read().columns == [*SALES_COLUMNS, *HOUR_COLUMNS]
    assert lake.read().count() == 0


def test_watermark_uses_chronological_order_and_ignores_invalid_paths(spark, lake):
    lake.append(
        make_sales_df(
            spark,
            [
                make_sale_row(1, "2026-09-30 23:10"),
                make_sale_row(2, "2026-10-01 05:59"),
            ],
        )
    )
    for invalid_path in (
        "query-results/answer.csv",
        "year=2026/month=12/day=1/day-only.parquet",
        "year=2027.0/month=1/day=1/hour=1/a.parquet",
        "year=2027/month=1/day=1/hour=1/_upload.tmp",
        "year=2026/month=10/day=1/hour=5/notes.txt",
    ):
        (lake.root / invalid_path).write_text("not sales")
    assert values(lake.read(), "transaction_id") == [1, 2]
    register_lake(lake, table := new_table_name())
    assert values(spark.table(table), "transaction_id") == [1, 2]
    (lake.root / "year=2026/month=11/day=31/hour=1/no-such-day.parquet").write_text(
        "not sales"
    )
    assert lake.mark() == at("2026-10-01 05:00")
    assert lake.mark(not_after=at("2026-10-01 04:59")) == at("2026-09-30 23:00")


def test_register_lake_discovers_new_partitions_and_columns(spark, lake):
    table = new_table_name()
    register_lake(lake, table)
    assert spark.table(table).count() == 0
    lake.append(make_sales_df(spark, [make_sale_row(1, "09:00")]))
    register_lake(lake, table)
    lake.append(
        make_sales_df(spark, [make_sale_row(2, "09:30"), make_sale_row(3)]).withColumn(
            "till no", lit(4)
        )
    )
    register_lake(lake, table)
    register_lake(lake, table)
    assert values(spark.table(table), "transaction_id", "hour", "till no") == [
        (1, 9, None),
        (2, 9, 4),
        (3, 10, 4),
    ]


def test_register_lake_rejects_table_with_different_location(spark, lake, tmp_path):
    table = new_table_name()
    register_lake(lake, table)
    with pytest.raises(ValueError, match="is not the table of the lake"):
        register_lake(Lake(spark, str(tmp_path / "other")), table)


def test_query_prunes_partitions_outside_period(spark, lake):
    timestamps = [
        "2025-12-31 22:59",
        "2025-12-31 23:29",
        "2025-12-31 23:30",
        "2026-01-01 00:59",
    ]
    rows = [
        make_sale_row(i, ts) for i, ts in enumerate([*timestamps, "2026-01-01 01:00"])
    ]
    lake.append(
        make_sales_df(spark, [*rows, make_sale_row(9, timestamps[3], by="cash")])
    )
    table = new_table_name()
    register_lake(lake, table)
    for file in data_files(lake.root.uri):
        if "hour=22/" in file or "hour=1/" in file:
            Path(lake.root.uri, file).write_text(
                "opening this file would fail the query"
            )

    period = TimeRange(at("2025-12-31 23:30"), at("2026-01-01 01:00"))
    sql = "SELECT transaction_id FROM {sales} WHERE payment_method = :method"
    result_df = query_period(spark, table, period, sql, {"method": "card"})
    assert values(result_df, "transaction_id") == [2, 3]
    assert values(lake.read(period=period), "transaction_id") == [2, 3, 9]
    assert lake.read(period=TimeRange(since=at("2027-01-01"))).count() == 0


def test_snapshot_ignores_appends_until_ttl_expires(spark, lake):
    lake.append(make_sales_df(spark, [make_sale_row(1)]))
    with SnapshotCache(lake.read, clock=iter([0, 299, 300]).__next__) as cache:
        initial_snapshot = cache.current()
        assert initial_snapshot.rows.count() == 1
        lake.append(make_sales_df(spark, [make_sale_row(2)]))
        assert cache.current() is initial_snapshot
        spark.catalog.clearCache()
        assert values(initial_snapshot.rows, "transaction_id") == [1]

        snapshot_path = Path(
            initial_snapshot.rows.inputFiles()[0].removeprefix("file://")
        )
        assert snapshot_path.exists()
        refreshed_snapshot = cache.current()
        assert (refreshed_snapshot.loaded_at, refreshed_snapshot.rows.count()) == (
            300,
            2,
        )
        assert not snapshot_path.exists()
    assert not refreshed_snapshot.rows.is_cached


def test_refresh_discovers_new_files_in_existing_partitions(spark, lake):
    lake.append(make_sales_df(spark, [make_sale_row(1)]))
    register_lake(lake, table := new_table_name())
    assert spark.table(table).count() == 1
    lake.append(make_sales_df(spark, [make_sale_row(2)]))
    assert ("kpi", "total_transactions", "", 2) in refresh_dashboard(
        spark, table
    ).collect()


def test_append_rejects_column_type_change(spark, lake):
    lake.append(make_sales_df(spark, [make_sale_row(1)]))
    with pytest.raises(ValueError, match="not total:double"):
        lake.append(
            make_sales_df(spark, [make_sale_row(2)]).withColumn("total", lit(7.0))
        )
    assert values(lake.read(), "transaction_id") == [1]


def test_crawl_discovers_columns_added_by_external_writers(spark, lake):
    lake.append(make_sales_df(spark, [make_sale_row(1)]))
    external_df = make_sales_df(spark, [make_sale_row(2, "11:00")]).withColumn(
        "till", lit(4)
    )
    external_df.write.parquet(f"{lake.root.uri}/year=2026/month=3/day=1/hour=11")
    crawl_lake(lake, table := new_table_name())
    assert values(spark.table(table), "transaction_id", "till") == [(1, None), (2, 4)]


def test_partition_listing_skips_directories_outside_period(spark, lake, monkeypatch):
    days = ["2025-03-01", "2026-02-01", "2026-03-01", "2026-03-02"]
    lake.append(
        make_sales_df(spark, [make_sale_row(1, f"{day} 10:00") for day in days])
    )
    listed_uris, list_children = [], Location.children
    monkeypatch.delattr(Location, "glob")
    monkeypatch.setattr(
        Location,
        "children",
        lambda self: listed_uris.append(self.uri) or list_children(self),
    )
    (partition_path,) = lake.hour_folders(TimeRange(at("09:00"), at("12:00")))
    assert partition_path == "year=2026/month=3/day=1/hour=10"
    assert all((lake.root / partition_path).uri.startswith(uri) for uri in listed_uris)


@pytest.mark.parametrize("whole_hours", [False, True])
def test_requests_share_one_scan_and_one_checkpoint(spark, lake, whole_hours):
    lake.append(
        make_sales_df(spark, [make_sale_row(1, "09:10"), make_sale_row(2, "10:20")])
    )
    register_lake(lake, table := new_table_name())
    initial_checkpoint_count = len(get_checkpoint_root(spark).children())

    def get_transaction_count(period: TimeRange) -> float:
        with scratch_scope():
            (count,) = values(
                dashboard.request(period).where("label LIKE '%actions'"), "value"
            )
        assert (
            len(get_checkpoint_root(spark).children()) == initial_checkpoint_count + 1
        )
        return count

    clock = iter([0, 100, 299, 300]).__next__
    with Dashboard(spark, table, clock, whole_hours=whole_hours) as dashboard:
        assert get_transaction_count(TimeRange()) == 2
        lake.append(make_sales_df(spark, [make_sale_row(3, "11:00")]))
        with unreadable(lake.root.uri):
            assert (
                get_transaction_count(
                    TimeRange(since=at("10:00" if whole_hours else "09:11"))
                )
                == 1
            )
            assert get_transaction_count(TimeRange()) == 2
        assert get_transaction_count(TimeRange()) == 3
    assert len(get_checkpoint_root(spark).children()) == initial_checkpoint_count


def test_request_reads_each_snapshot_row_once(spark, lake, monkeypatch):
    lake.append(
        make_sales_df(spark, [make_sale_row(1, "09:10"), make_sale_row(2, "10:20")])
    )
    register_lake(lake, table := new_table_name())
    rows_read = spark.sparkContext.accumulator(0)
    counting_predicate = udf(lambda _: rows_read.add(1) or True, "boolean")("sold_at")
    monkeypatch.setattr(
        serving,
        "summarize_cells",
        lambda df: summarize_cells(df.where(counting_predicate)),
    )
    with Dashboard(spark, table) as dashboard:
        assert ("kpi", "total_transactions", "", 2) in dashboard.request().collect()
    assert rows_read.value == 2


def test_edge_case_results_stay_valid_across_requests_without_cache_leaks(spark, lake):
    null_row = make_sale_row(None, "09:10", total=None, name=None, rating=None, by=None)
    edge_case_rows = [
        make_sale_row(2, "10:20", "-3", name=""),
        make_sale_row(3, "11:00", total=None, name="Bravo", rating=1),
    ]
    lake.append(
        make_sales_df(
            spark,
            [make_sale_row(1), make_sale_row(1), null_row, null_row, *edge_case_rows],
        )
    )
    register_lake(lake, table := new_table_name())
    periods = [TimeRange(), TimeRange(since=at("12:00")), TimeRange(until=at("10:20"))]
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with Dashboard(spark, table, clock=lambda: 0) as dashboard:
        result_dfs = [dashboard.request(period) for period in periods]
        for period, result_df in zip(periods, result_dfs):
            expected_df = dashboard_datasets(lake.read(period=period))
            assert sorted(result_df.collect()) == sorted(expected_df.collect())
        assert len(set(get_cached_rdds()) - initial_rdd_ids) <= 2
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_hourly_snapshot_rejects_period_not_aligned_to_hour(spark):
    with pytest.raises(ValueError, match="only whole hours"):
        Dashboard(spark, "sales", whole_hours=True).request(
            TimeRange(until=at("09:30"))
        )
