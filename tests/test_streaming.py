"""Test streaming jobs with restarts, replayed batches and late-arriving data."""

from pathlib import Path

import pytest

from saleslake.operators.balancing import semi_join_dimension
from saleslake.queries import streams
from saleslake.schema import EXTRACT_SCHEMA
from saleslake.streaming.activity import TradingSessions, UploadSilences
from saleslake.streaming.ingest import ExtractCleaner, ingest_uploads
from saleslake.streaming.landing import Landing, run_batches
from saleslake.streaming.totals import PeriodRevenue, TruckTotals
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_star_schema,
    make_source_sale_row,
    values,
)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def dimensions(spark):
    source = make_star_schema(spark, [])
    return source.trucks, source.payment_methods


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")


def deliver(landing: Landing, *uploads: tuple) -> None:
    landing.deliver(make_star_schema(landing.spark, list(uploads)).uploads.coalesce(1))


def remove_last_checkpoint_commit(work_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between a batch and its commit."""
    for commits_dir in Path(work_dir).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query",
    [
        streams.periodic_ingest,
        streams.stream_clean_extracts,
        streams.stream_three_hour_revenue,
        streams.stream_truck_totals,
        streams.stream_trading_sessions,
        streams.stream_upload_silences,
    ],
)
def test_batch_boundaries_do_not_change_the_result(spark, awkward_dir, query):
    sql = getattr(streams, f"{query.__name__.upper()}_SQL")
    assert_matches_sql(query(spark, awkward_dir, deliveries=4), awkward_dir, sql)


def test_ingest_accepts_late_sales_and_is_idempotent_on_replay(
    landing, dimensions, lake, work
):
    deliver(
        landing,
        make_source_sale_row(1, "10:00"),
        make_source_sale_row(2, "2031-01-01 00:00"),
    )
    ingest_uploads(landing, *dimensions, lake, work)
    deliver(
        landing,
        make_source_sale_row(1, "09:00", cents=1),
        make_source_sale_row(3, "2000-01-01 00:00"),
    )
    ingest_uploads(landing, *dimensions, lake, work)
    remove_last_checkpoint_commit(work)
    ingest_uploads(landing, *dimensions, lake, work)
    assert values(lake.read(), "transaction_id", "total") == [(1, 7), (2, 7), (3, 7)]


def test_each_extracted_row_is_cleaned_or_quarantined_exactly_once(
    spark, tmp_path, work
):
    landing = Landing(spark, str(tmp_path / "landing"), EXTRACT_SCHEMA)
    common_fields = ("700", "1", "Alpha", "1", "5", "1", "card", at("12:00"))
    rows = [("1", "2026-03-01 10:00:00", *common_fields), ("2", "NA", *common_fields)]
    landing.deliver(make_df(spark, EXTRACT_SCHEMA, rows))
    ExtractCleaner(landing, work).run()
    remove_last_checkpoint_commit(work)
    job = ExtractCleaner(landing, work)
    job.run()
    assert values(job.cleaned(), "transaction_id", "total") == [(1, 7)]
    assert job.quarantine().collect() == [("2", "NA", *common_fields)]


def test_late_sales_update_window_revenue_exactly_once(landing, dimensions, work):
    deliver(
        landing,
        make_source_sale_row(1, "09:00"),
        make_source_sale_row(2, "12:00"),
        make_source_sale_row(3, "2031-01-01 00:00"),
    )
    PeriodRevenue(landing, *dimensions, work).run()
    deliver(
        landing,
        make_source_sale_row(1, "11:59:59"),
        make_source_sale_row(4, "10:00", truck=99),
    )
    job = PeriodRevenue(landing, *dimensions, work)
    job.run()
    remove_last_checkpoint_commit(work)
    job.run()
    assert values(job.read(), "window_start", "transactions", "revenue") == [
        (at("09:00"), 2, 14),
        (at("12:00"), 1, 7),
        (at("2031-01-01 00:00"), 1, 7),
    ]


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_stream_semi_join_keeps_known_trucks_with_broadcast_or_salting(
    landing, dimensions, work, max_broadcast_keys
):
    for truck in (1, 2, 99, None):
        deliver(
            landing,
            make_source_sale_row(1, "10:00", truck=truck),
            make_source_sale_row(2, "10:00"),
        )
    matched_stream = semi_join_dimension(
        landing.stream(), dimensions[0], "truck_id", max_broadcast_keys
    )
    truck_ids = []
    run_batches(
        matched_stream,
        lambda batch, _: truck_ids.extend(values(batch, "truck_id")),
        work,
    )
    assert truck_ids == [1, 1, 1, 1, 1, 2]


def test_truck_totals_deduplicate_sales_across_batches(
    spark, tmp_path, dimensions, work
):
    landing = Landing(spark, str(tmp_path / "landing"), max_files_per_batch=1)
    deliver(
        landing,
        make_source_sale_row(1, "09:00"),
        make_source_sale_row(2, "10:00", cents=None),
    )
    deliver(
        landing,
        make_source_sale_row(1, "12:00", truck=2),
        make_source_sale_row(3, "08:00", cents=100),
    )
    job = TruckTotals(landing, *dimensions, work)
    job.run()
    remove_last_checkpoint_commit(work)
    job.run()
    assert job.read().collect() == [(1, "Alpha", 3, 8, 4.0, at("10:00"))]


def test_truck_totals_recover_from_incomplete_first_batch_write(
    landing, dimensions, work
):
    Path(work, "ledger/batch=0/_temporary").mkdir(parents=True)
    deliver(landing, make_source_sale_row(1, "09:00"))
    job = TruckTotals(landing, *dimensions, work)
    job.run()
    assert values(job.read(), "transactions") == [1]


def test_late_sale_merges_two_sessions_across_midnight(landing, work):
    deliver(
        landing,
        make_source_sale_row(1, "2026-02-28 23:00"),
        make_source_sale_row(2, "01:00"),
        make_source_sale_row(3, "02:00:01"),
    )
    job = TradingSessions(landing, work)
    job.run()
    assert job.read().count() == 3
    deliver(landing, make_source_sale_row(4, "00:00"))
    TradingSessions(landing, work).run()
    remove_last_checkpoint_commit(work)
    job.run()
    assert values(job.read(), "session_start", "session_end", "transactions") == [
        (at("2026-02-28 23:00"), at("01:00"), 3),
        (at("02:00:01"), at("02:00:01"), 1),
    ]


def test_upload_gap_stays_open_until_truck_uploads_again(landing, work):
    job = UploadSilences(landing, work)
    deliver(
        landing,
        make_source_sale_row(1, None, arrived="10:00"),
        make_source_sale_row(2, None, arrived="2026-03-02 10:00"),
    )
    deliver(
        landing, make_source_sale_row(3, None, truck=None, arrived="2026-03-03 11:30")
    )
    job.run()
    assert job.read().collect() == [(1, at("2026-03-02 10:00"), None, 25.5)]
    deliver(landing, make_source_sale_row(4, None, arrived="2026-03-03 12:00"))
    UploadSilences(landing, work).run()
    assert job.read().collect() == [
        (1, at("2026-03-02 10:00"), at("2026-03-03 12:00"), 26.0)
    ]
