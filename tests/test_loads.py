"""Tests for load idempotency, time boundaries, late-arriving data and failure recovery."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import hour

from saleslake.functions.times import TimeRange
from saleslake.plans import loads
from saleslake.plans.compaction import compact_lake
from saleslake.plans.loads import LoadCounts
from saleslake.queries.common import new_table_name
from saleslake.sources import id_index
from saleslake.sources.lake import Lake
from saleslake.sources.partitioned import append_to_folders
from tests.support import (
    at,
    data_files,
    make_sale_row,
    make_sales_df,
    make_star_schema,
    unreadable,
    make_source_sale_row,
    values,
)

INITIAL_SALES = [
    make_source_sale_row(1, "09:30"),
    make_source_sale_row(2, "10:00"),
    make_source_sale_row(3, "10:20"),
]


def ids(lake: Lake) -> list[int]:
    return values(lake.read(), "transaction_id")


class PartialWriteLake(Lake):
    """Simulate a partial write by committing only sales from 12:00 onward, then raising."""

    def append(self, sales_df, hours=None):
        super().append(sales_df.where(hour("sold_at") >= 12), hours)
        raise ConnectionError


def test_incremental_runs_load_each_sale_exactly_once(spark, lake):
    table = new_table_name()
    source_rows = list(INITIAL_SALES)
    assert (
        loads.incremental_load(
            make_star_schema(spark, source_rows), lake, table
        ).rows_appended
        == 3
    )

    initial_files = data_files(lake.root.uri)
    assert (
        loads.incremental_load(
            make_star_schema(spark, source_rows), lake, table
        ).rows_appended
        == 0
    )
    assert data_files(lake.root.uri) == initial_files

    source_rows += [make_source_sale_row(4, "10:00"), make_source_sale_row(5, "11:10")]
    loads.incremental_load(make_star_schema(spark, source_rows), lake, table)
    source_rows += [
        make_source_sale_row(6, "08:00"),
        make_source_sale_row(7, "07:59:59"),
    ]
    loads.incremental_load(make_star_schema(spark, source_rows), lake, table)
    assert values(spark.table(table), "transaction_id") == [1, 2, 3, 4, 5, 6]

    loads.incremental_load(
        make_star_schema(spark, source_rows), lake, lookback=timedelta(hours=4)
    )
    assert ids(lake) == [1, 2, 3, 4, 5, 6, 7]
    assert initial_files.items() < data_files(lake.root.uri).items()
    assert [
        row[1:]
        for row in values(loads.read_run_log(lake), "run", "mark", "rows_appended")
    ] == [
        (None, 3),
        (at("10:00"), 0),
        (at("10:00"), 2),
        (at("11:00"), 1),
        (at("11:00"), 1),
    ]


@settings(max_examples=2, deadline=None, derandomize=True)
@given(st.sets(st.integers(1, 59), min_size=2, max_size=3))
def test_incremental_loads_match_historical_load_for_any_batch_split(
    spark, tmp_path_factory, split_points
):
    timestamps = [f"{8 + i // 5:02}:{i % 5 * 12:02}" for i in range(60)]
    source_rows = [
        make_source_sale_row(i % 45, ts, cents=i, arrived=ts)
        for i, ts in enumerate(timestamps)
    ]
    historical_lake, incremental_lake = (
        Lake(spark, str(tmp_path_factory.mktemp("lake"))) for _ in range(2)
    )
    loads.historical_load(make_star_schema(spark, source_rows), historical_lake)
    for batch_end in [*sorted(split_points), len(source_rows)]:
        loads.incremental_load(
            make_star_schema(spark, source_rows[:batch_end]), incremental_lake
        )
    assert sorted(incremental_lake.read().collect()) == sorted(
        historical_lake.read().collect()
    )


def test_historical_load_preserves_extra_columns_and_is_idempotent(spark, lake):
    source = make_star_schema(
        spark,
        [
            make_source_sale_row(1, "09:00"),
            make_source_sale_row(2, "2031-01-01 00:00", truck=2, method=2),
        ],
    )
    loads.historical_load(source, lake)
    assert loads.historical_load(source, lake) == LoadCounts(2, 0, 0, 2, 0, 0)
    assert values(
        lake.read(), "year", "total", "has_card_reader", "payment_method", "motto"
    ) == [
        (2026, 7, True, "card", "Hot, fresh"),
        (2031, 7, False, "unknown", None),
    ]


def test_load_counts_reconcile_with_selected_rows(spark, lake):
    loads.historical_load(
        make_star_schema(
            spark,
            [
                make_source_sale_row(1, "2025-01-01 00:00"),
                make_source_sale_row(2, "10:00"),
            ],
        ),
        lake,
    )
    orphan_rows = [
        make_source_sale_row(None, "10:00", truck=None),
        make_source_sale_row(3, "10:00", method=9),
    ]
    existing_id_rows = [make_source_sale_row(1, "10:00")] * 3
    new_rows = [
        make_source_sale_row(3, "10:00"),
        *[make_source_sale_row(4, "11:00")] * 5,
    ]
    source_rows = [
        *orphan_rows,
        make_source_sale_row(None, "10:00"),
        *existing_id_rows,
        *new_rows,
        make_source_sale_row(5, "06:59"),
    ]
    assert loads.incremental_load(
        make_star_schema(spark, source_rows), lake
    ) == LoadCounts(12, 2, 1, 3, 4, 2)


def test_backfill_loads_only_requested_period(spark, lake):
    loads.historical_load(
        make_star_schema(
            spark,
            [
                make_source_sale_row(2, "02:30", cents=100),
                make_source_sale_row(9, "23:00"),
            ],
        ),
        lake,
    )
    late_rows = [
        make_source_sale_row(0, "01:59:59"),
        make_source_sale_row(1, "02:00"),
        make_source_sale_row(2, "02:30"),
        make_source_sale_row(3, "03:00"),
    ]
    for _ in range(2):
        loads.backfill_load(
            make_star_schema(spark, late_rows),
            lake,
            TimeRange(at("02:00"), at("03:00")),
        )
        assert values(lake.read(), "transaction_id", "total") == [
            (1, 7),
            (2, 1),
            (9, 7),
        ]


def test_future_dated_sale_does_not_block_incremental_loads(spark, lake):
    source_rows = [*INITIAL_SALES, make_source_sale_row(4, "2031-01-09 12:00")]
    loads.historical_load(make_star_schema(spark, source_rows), lake)
    loads.incremental_load(
        make_star_schema(spark, [*source_rows, make_source_sale_row(5, "12:00")]),
        lake,
        now=at("15:00"),
    )
    assert ids(lake) == [1, 2, 3, 4, 5]


def test_load_fails_when_lake_root_is_not_a_directory(spark, lake):
    Path(lake.root.uri).write_text("a file where the folder should be")
    with pytest.raises(NotADirectoryError):
        loads.incremental_load(make_star_schema(spark, INITIAL_SALES), lake)


def test_interrupted_load_resumes_from_original_lower_bound(spark, lake):
    source = make_star_schema(
        spark,
        [
            make_source_sale_row(1, "01:00"),
            make_source_sale_row(2, "11:00"),
            make_source_sale_row(3, "22:00"),
        ],
    )
    for _ in range(2):
        with pytest.raises(ConnectionError):
            loads.incremental_load(source, PartialWriteLake(spark, lake.root.uri))
    assert (ids(lake), lake.mark()) == ([3], at("22:00"))

    assert loads.incremental_load(source, lake).rows_appended == 2
    assert loads.incremental_load(source, lake) == LoadCounts(1, 0, 0, 1, 0, 0)
    assert ids(lake) == [1, 2, 3]


def test_backfill_recovery_does_not_skip_next_incremental_load(spark, lake):
    source = make_star_schema(
        spark,
        [
            make_source_sale_row(1, "01:00"),
            make_source_sale_row(2, "13:00"),
            make_source_sale_row(3, "22:00"),
        ],
    )
    with pytest.raises(ConnectionError):
        backfill_period = TimeRange(at("00:00"), at("14:00"))
        loads.backfill_load(
            source, PartialWriteLake(spark, lake.root.uri), backfill_period
        )
    loads.incremental_load(source, lake)
    assert ids(lake) == [1, 2, 3]


def test_temporary_files_from_killed_job_are_not_committed(spark, lake, tmp_path):
    other_lake = Lake(spark, str(tmp_path / "elsewhere"))
    loads.historical_load(make_star_schema(spark, INITIAL_SALES), other_lake)
    stale_task_dir = Path(
        lake.root.uri, "_temporary/0/task_202603010000_0001_m_000000/year=2026"
    )
    shutil.copytree(Path(other_lake.root.uri, "year=2026"), stale_task_dir)
    loads.incremental_load(make_star_schema(spark, INITIAL_SALES), lake)
    assert ids(lake) == [1, 2, 3]


def test_deduplicates_new_existing_and_large_ids_without_scanning_sales(spark, lake):
    historical_rows = [
        make_source_sale_row(i << 30, f"2025-0{i}-01 10:00") for i in range(1, 6)
    ]
    loads.historical_load(make_star_schema(spark, historical_rows), lake)
    compact_lake(lake)
    batch_rows = [
        make_source_sale_row(key, "10:00")
        for key in (1 << 30, (5 << 30) + 1, 2**63 - 1)
    ]
    (unrelated_index_partition,) = Path(lake.root.uri).glob(f"_ids/*/id_range={3 << 8}")
    with unreadable(lake.root.uri), unreadable(unrelated_index_partition):
        counts = loads.incremental_load(
            make_star_schema(spark, batch_rows), lake, new_table_name()
        )
    assert counts == LoadCounts(3, 0, 0, 1, 0, 2)


def test_index_detects_direct_appends_and_scans_only_affected_partitions(spark, lake):
    loads.historical_load(make_star_schema(spark, INITIAL_SALES), lake)
    with unreadable(lake.root.uri):
        lake.append(
            make_sales_df(
                spark,
                [make_sale_row(4, "2020-01-01 00:00"), make_sale_row(None, "03:00")],
            )
        )
        counts = loads.incremental_load(
            make_star_schema(
                spark,
                [make_source_sale_row(4, "11:00"), make_source_sale_row(5, "11:00")],
            ),
            lake,
        )
    assert (counts.rows_known, counts.rows_appended) == (1, 1)


def test_index_recovers_from_crash_between_data_write_and_index_update(
    spark, lake, monkeypatch
):
    loads.historical_load(make_star_schema(spark, INITIAL_SALES[:1]), lake)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(id_index.IdIndex, "add")
        loads.incremental_load(make_star_schema(spark, INITIAL_SALES), lake)
    assert ids(lake) == [1, 2, 3]
    assert (
        loads.incremental_load(make_star_schema(spark, INITIAL_SALES), lake).rows_known
        == 3
    )


def test_partial_write_recovery_scans_only_affected_partitions(
    spark, lake, monkeypatch
):
    def fail_after_partial_write(df, *args):
        append_to_folders(df.where("hour = 11"), *args)
        raise ConnectionError

    loads.historical_load(make_star_schema(spark, INITIAL_SALES), lake)
    source = make_star_schema(
        spark,
        [
            *INITIAL_SALES,
            make_source_sale_row(4, "11:00"),
            make_source_sale_row(5, "12:00"),
        ],
    )
    with unreadable(lake.root.uri):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(
                "saleslake.sources.lake.append_to_folders", fail_after_partial_write
            )
            loads.incremental_load(source, lake)
        assert loads.incremental_load(source, lake) == LoadCounts(5, 0, 0, 4, 0, 1)
    assert ids(lake) == [1, 2, 3, 4, 5]


def test_index_is_rebuilt_when_append_fails_before_recording_partitions(
    spark, lake, tmp_path
):
    loads.historical_load(make_star_schema(spark, INITIAL_SALES), lake)
    lake.append(make_sales_df(spark, [make_sale_row(4, "01:00")]))
    (journal_entry,) = Path(lake.root.uri).glob("_arrivals/begun/step-*")
    journal_entry.unlink()
    lake.arrivals.begin("died", {})
    assert (
        loads.incremental_load(
            make_star_schema(spark, [make_source_sale_row(4, "11:00")]), lake
        ).rows_known
        == 1
    )


def test_reindex_drops_ids_of_manually_deleted_sales(spark, lake):
    loads.historical_load(make_star_schema(spark, INITIAL_SALES), lake)
    shutil.rmtree(Path(lake.root.uri, "year=2026/month=3/day=1/hour=9"))
    id_index.reindex(lake)
    assert (
        loads.historical_load(
            make_star_schema(spark, INITIAL_SALES), lake
        ).rows_appended
        == 1
    )


def test_incremental_loads_compact_small_index_files(spark, lake, monkeypatch):
    monkeypatch.setattr(id_index, "MAX_SMALL_FILES", 1)
    for row_count in range(1, 5):
        loads.incremental_load(
            make_star_schema(
                spark, [make_source_sale_row(i, "10:00") for i in range(row_count)]
            ),
            lake,
        )
    assert ids(lake) == [0, 1, 2, 3]
    assert len(list(Path(lake.root.uri).glob("_ids/*/id_range=0/*.parquet"))) == 2
