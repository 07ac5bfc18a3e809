"""Tests for compaction, merging and the daily summary, including failure recovery."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from saleslake.functions.times import TimeRange
from saleslake.plans import compaction, loads
from saleslake.plans.merging import merge_batch
from saleslake.plans.repair import repair_lake
from saleslake.plans.summaries import DailySummary
from saleslake.queries.common import new_table_name
from saleslake.sources import rewrites, stored_tables
from saleslake.sources.catalog import register_lake
from saleslake.sources.id_index import reindex
from saleslake.sources.stored_tables import VersionedTable
from tests.support import (
    at,
    data_files,
    dying_at_rename,
    make_sale_row,
    make_sales_df,
    make_star_schema,
    unreadable,
    make_source_sale_row,
    values,
)


def make_failing_folder_swap(folder: Path):
    """Return a folder swap stub that deletes the old files and fails before adding new ones."""

    def replace_folders(*args):
        shutil.rmtree(folder)
        raise ConnectionError

    return replace_folders


def get_hour_partition_files(lake, hour: int) -> dict[str, int]:
    return data_files(f"{lake.root.uri}/year=2026/month=3/day=1/hour={hour}")


@pytest.fixture
def fragmented(spark, lake):
    """Lake where hour 9 is compact, hour 10 has two files, and hour 11 has in-file duplicates."""
    clean_rows = [make_sale_row(1, "09:00")]
    duplicate_rows = [make_sale_row(4, "11:00", None)] * 2
    lake.append(
        make_sales_df(
            spark, [*clean_rows, make_sale_row(2), make_sale_row(3), *duplicate_rows]
        )
    )
    lake.append(make_sales_df(spark, [make_sale_row(2), make_sale_row(3, total="8")]))
    return lake


def test_compaction_merges_files_and_drops_only_exact_duplicates(fragmented):
    clean_partition_files = get_hour_partition_files(fragmented, 9)
    assert compaction.compact_lake(fragmented) == 4
    assert values(fragmented.read(), "transaction_id") == [1, 2, 3, 3, 4]
    assert get_hour_partition_files(fragmented, 9) == clean_partition_files

    files = data_files(fragmented.root.uri)
    assert len(files) == 3
    assert compaction.compact_lake(fragmented) == 0
    assert data_files(fragmented.root.uri) == files


def test_compaction_expands_time_range_to_whole_hours(fragmented):
    compaction.compact_lake(fragmented, TimeRange(at("10:30"), at("11:00")))
    assert values(fragmented.read(), "transaction_id") == [1, 2, 3, 3, 4, 4]


def test_interrupted_compaction_recovers_without_data_loss(
    spark, fragmented, monkeypatch
):
    hour_dir = Path(fragmented.root.uri, "year=2026/month=3/day=1/hour=10")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(rewrites, "swap_files", make_failing_folder_swap(hour_dir))
        compaction.compact_lake(fragmented)
    fragmented.append(
        make_sales_df(spark, [make_sale_row(5)]).withColumn("till", lit(1))
    )
    compaction.compact_lake(fragmented)
    assert values(fragmented.read(), "transaction_id") == [1, 2, 3, 3, 4, 5]
    assert values(fragmented.read().where("till = 1"), "transaction_id") == [5]


def test_load_after_interrupted_compaction_skips_existing_ids(
    spark, fragmented, monkeypatch
):
    hour_dir = Path(fragmented.root.uri, "year=2026/month=3/day=1/hour=10")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(rewrites, "swap_files", make_failing_folder_swap(hour_dir))
        compaction.compact_lake(fragmented)
    assert (
        loads.incremental_load(
            make_star_schema(spark, [make_source_sale_row(2, "10:00")]), fragmented
        ).rows_known
        == 1
    )
    assert values(fragmented.read(), "transaction_id") == [1, 2, 3, 3, 4]


@pytest.mark.parametrize("renames_done", [None, 0, 1, 2])
def test_compaction_merges_padded_and_unpadded_partitions_without_adding_rows(
    spark, lake, renames_done
):
    lake.append(make_sales_df(spark, [make_sale_row(1), make_sale_row(2)]))
    day_dir = Path(lake.root.uri, "year=2026/month=3/day=1")
    day_dir.rename(day_dir.with_name("day=01"))
    table_name = new_table_name()
    register_lake(lake, table_name)
    assert values(spark.table(table_name), "transaction_id") == [1, 2]
    lake.append(make_sales_df(spark, [make_sale_row(2), make_sale_row(3)]))
    with pytest.raises(ValueError, match="compact the lake first"):
        register_lake(lake, table_name)

    if renames_done is not None:
        with dying_at_rename(renames_done):
            compaction.compact_lake(lake)
        assert lake.read().count() <= 4
    compaction.compact_lake(lake)
    register_lake(lake, table_name)
    assert values(lake.read(), "transaction_id") == [1, 2, 3]
    assert values(spark.table(table_name), "transaction_id") == [1, 2, 3]
    assert (
        len(data_files(lake.root.uri)) == len(get_hour_partition_files(lake, 10)) == 1
    )


def test_subsequent_compaction_reads_only_changed_partitions(spark, fragmented):
    compaction.compact_lake(fragmented)
    with unreadable(fragmented.root.uri):
        assert compaction.compact_lake(fragmented) == 0
        fragmented.append(make_sales_df(spark, [make_sale_row(7, "15:00")] * 2))
        assert compaction.compact_lake(fragmented) == 1
    assert values(fragmented.read(), "transaction_id") == [1, 2, 3, 3, 4, 7]


@pytest.mark.parametrize("renames_done", [None, 1, 3])
def test_repair_moves_corrected_sales_and_preserves_other_rows(
    spark, lake, renames_done
):
    unchanged_rows = [
        make_sale_row(1, "08:00", None),
        make_sale_row(1, "08:30"),
        make_sale_row(9, "08:00"),
    ]
    stale_rows = [
        make_sale_row(2, "09:00"),
        make_sale_row(3, total="1"),
        make_sale_row(3, total="2"),
    ]
    lake.append(
        make_sales_df(
            spark, [*unchanged_rows, *stale_rows, make_sale_row(4)]
        ).withColumn("till", lit(1))
    )
    files_before = get_hour_partition_files(lake, 8)
    corrections = [
        make_source_sale_row(2, "12:00"),
        make_source_sale_row(3, "10:00", 300, arrived="11:00"),
        make_source_sale_row(3, "10:00"),
    ]
    source = make_star_schema(
        spark,
        [
            make_source_sale_row(1, "08:00", None),
            *corrections,
            make_source_sale_row(5, "10:00"),
        ],
    )

    if renames_done is None:
        assert repair_lake(source, lake) == 2
    else:
        with dying_at_rename(renames_done):
            repair_lake(source, lake)
    assert repair_lake(source, lake) == 0
    assert get_hour_partition_files(lake, 8) == files_before
    assert values(
        lake.read().where("hour > 8"), "transaction_id", "hour", "total", "till"
    ) == [
        (2, 12, 7, None),
        (3, 10, 3, None),
        (4, 10, 7, 1),
    ]


def test_subsequent_merge_reuses_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    merge_batch(
        table, make_sales_df(spark, [make_sale_row(sale_id) for sale_id in range(50)])
    )
    existing_files = set(table.read().inputFiles())
    merge_batch(
        table,
        make_sales_df(
            spark, [make_sale_row(7, total="1"), make_sale_row(50)]
        ).selectExpr("*", "1 till"),
    )
    added_files = set(table.read().inputFiles()) - existing_files
    assert values(spark.read.parquet(*added_files), "transaction_id") == [50]
    assert values(table.read(), "transaction_id", "total", "till") == [
        (sale_id, 7, 1 if sale_id == 50 else None) for sale_id in range(51)
    ]


def test_merge_aligns_schemas_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "cleaned"))
    table.replace(
        make_sales_df(
            spark, [make_sale_row(1, total="9"), make_sale_row(1, total=None)]
        ).drop("fsa_rating")
    )
    batch_df = make_sales_df(
        spark, [make_sale_row(1, total="1"), make_sale_row(2, total="2")]
    ).drop("truck_name")
    for _ in range(2):
        merge_batch(table, batch_df)
        assert values(table.read(), "origin", "total", "truck_name", "fsa_rating") == [
            ("extract", 2, None, 5),
            ("lake", 9, "Alpha", None),
        ]


def test_failed_merge_preserves_existing_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "cleaned"))
    merge_batch(table, make_sales_df(spark, [make_sale_row(1)]))
    failing_df = spark.range(1).select(
        raise_error("no disk").cast("bigint").alias("transaction_id")
    )
    with pytest.raises(Exception, match="no disk"):
        merge_batch(table, failing_df)
    assert values(table.read(), "transaction_id") == [1]
    merge_batch(table, make_sales_df(spark, [make_sale_row(2)]))
    assert values(table.read(), "transaction_id") == [1, 2]


def test_summary_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    summary.add(
        "a",
        make_sales_df(
            spark,
            [
                make_sale_row(1, "2026-02-28 10:00"),
                make_sale_row(2),
                make_sale_row(3, truck=2),
            ],
        ),
    )
    files_before = data_files(tmp_path / "sale_date=2026-02-28")
    for _ in range(2):
        summary.add(
            "b/1 of 2",
            make_sales_df(
                spark, [make_sale_row(4), make_sale_row(5, total=None, truck=3)]
            ),
        )
    assert sorted(summary.with_actions("b/1 of 2").collect()) == [
        (date(2026, 2, 28), 1, 1, 7, "unchanged"),
        (date(2026, 3, 1), 1, 2, 14, "updated"),
        (date(2026, 3, 1), 2, 1, 7, "unchanged"),
        (date(2026, 3, 1), 3, 1, 0, "inserted"),
    ]
    assert data_files(tmp_path / "sale_date=2026-02-28") == files_before


@pytest.mark.parametrize(("next_batch", "transactions"), [("b", 2), ("c", 3)])
def test_interrupted_upsert_completes_on_next_batch(
    spark, tmp_path, monkeypatch, next_batch, transactions
):
    summary = DailySummary(spark, str(tmp_path))
    single_sale_df = make_sales_df(spark, [make_sale_row(1)])
    summary.add("a", single_sale_df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        failing_swap = make_failing_folder_swap(tmp_path / "sale_date=2026-03-01")
        patch.setattr(stored_tables, "replace_folders", failing_swap)
        summary.add("b", single_sale_df)
    summary.add(next_batch, single_sale_df)
    assert values(summary.read(), "transactions") == [transactions]


def test_repair_prunes_partitions_by_id_and_tracks_moved_sale(spark, lake):
    existing_rows = [
        make_sale_row(1, "2025-01-01 10:00"),
        make_sale_row(2, "09:00"),
        make_sale_row(2, "12:00"),
        make_sale_row(3, "13:00"),
    ]
    lake.append(make_sales_df(spark, existing_rows))
    day_dir = Path(lake.root.uri, "year=2026/month=3/day=1")
    (day_dir / "hour=9").rename(day_dir / "hour=09")
    reindex(lake)
    with unreadable(Path(lake.root.uri, "year=2025")), unreadable(day_dir / "hour=13"):
        for sale_time in ("15:00", "16:00"):
            assert (
                repair_lake(
                    make_star_schema(spark, [make_source_sale_row(2, sale_time)]), lake
                )
                == 1
            )
    assert values(lake.read(), "transaction_id", "hour") == [(1, 10), (2, 16), (3, 13)]
