"""Load source sales into the lake, one row per transaction. Every load is idempotent.

A load reads the source once, keeps the first upload of each new transaction, joins the dimensions,
then cleans and appends the result. Existing ids are looked up in the lake's index, so existing
files are neither read nor modified; `plans.repair` applies corrections from the source.
Errors propagate to the caller.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from saleslake.functions.money import sum_or_zero
from saleslake.functions.times import ALL_TIME, TimeRange
from saleslake.operators.cleaning import clean_sales
from saleslake.operators.star import INCOMPLETE, LOADABLE, ORPHANED, Star
from saleslake.sources.catalog import register_lake
from saleslake.sources.id_index import LakeIdIndex, id_extent_aggregates
from saleslake.sources.journal import Journal, new_step_name
from saleslake.sources.lake import Lake, collect_hour_keys
from saleslake.sources.rewrites import recover_interrupted_rewrites
from saleslake.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

# Trucks upload every three hours, so a sale can arrive that far behind the lake's watermark.
LOOKBACK = timedelta(hours=3)

_RUN_LOG_SCHEMA = """
    run string, mark timestamp_ntz, since timestamp_ntz, until timestamp_ntz,
    rows_selected bigint, rows_orphaned bigint, rows_incomplete bigint,
    rows_known bigint, rows_repeated bigint, rows_appended bigint
"""


@dataclass(frozen=True)
class LoadCounts:
    """Source row counts by outcome for one load. The last five fields sum to `rows_selected`."""

    rows_selected: int
    rows_orphaned: int  # no match in one of the dimensions
    rows_incomplete: int  # missing id or timestamp
    rows_known: int  # id already exists in the lake
    rows_repeated: int  # duplicate upload of an appended id
    rows_appended: int


def historical_load(source: Star, lake: Lake, table: str | None = None) -> LoadCounts:
    """Load the full source history into the lake, and update its SQL `table` if given."""
    return _load(source, lake, ALL_TIME, None, table)


def incremental_load(
    source: Star,
    lake: Lake,
    table: str | None = None,
    lookback: timedelta = LOOKBACK,
    now: datetime | None = None,
) -> LoadCounts:
    """Run the scheduled load, starting `lookback` before the watermark (the lake's latest hour).

    An empty lake gets a full load. Pass `now` to prevent a future-dated sale from becoming the
    watermark for all later runs.
    """
    watermark = lake.mark(not_after=now)
    return _load(
        source,
        lake,
        TimeRange(since=watermark and watermark - lookback),
        watermark,
        table,
    )


def backfill_load(
    source: Star, lake: Lake, period: TimeRange, table: str | None = None
) -> LoadCounts:
    """Backfill `period` to recover late-arriving sales that the scheduled runs missed."""
    return _load(source, lake, period, None, table)


def append_new_sales(source: Star, lake: Lake) -> LoadCounts:
    """Append the source transactions that are not already in the lake."""
    # Recover first, or a new index would miss ids in folders an interrupted rewrite was swapping.
    recover_interrupted_rewrites(lake)
    lake_ids = LakeIdIndex(lake)
    outcome = col("_outcome")
    upload_count = col("_copies")
    counts_by_outcome = {
        name: sum_or_zero(when(outcome == name, upload_count))
        for name in (ORPHANED, INCOMPLETE, LOADABLE)
    }
    with ScratchFolder(lake.spark) as scratch:
        classified_df, metrics = scratch.materialize_measured(
            source.triaged(),
            **counts_by_outcome,
            **id_extent_aggregates(),
            hours=collect_hour_keys()
        )
        new_df, rows_new, hours = (
            classified_df.where(outcome == LOADABLE),
            metrics[LOADABLE],
            metrics["hours"],
        )
        if rows_new and not lake_ids.index.is_empty():
            new_df = lake_ids.index.unknown(new_df, metrics)
            new_df, new_metrics = scratch.materialize_measured(
                new_df, rows=sum_or_zero(upload_count), hours=collect_hour_keys()
            )
            rows_new, hours = new_metrics["rows"], new_metrics["hours"]
        sales_df = clean_sales(
            source.with_uploads(new_df.drop("_outcome", "_copies")).joined()
        )
        rows_appended = lake_ids.append(sales_df, new_df, hours) if rows_new else 0

    return LoadCounts(
        rows_selected=metrics[ORPHANED] + metrics[INCOMPLETE] + metrics[LOADABLE],
        rows_orphaned=metrics[ORPHANED],
        rows_incomplete=metrics[INCOMPLETE],
        rows_known=metrics[LOADABLE] - rows_new,
        rows_repeated=rows_new - rows_appended,
        rows_appended=rows_appended,
    )


def get_load_schema(source: Star) -> StructType:
    """Return the output schema of loads from this source."""
    return clean_sales(source.joined()).schema


def read_run_log(lake: Lake) -> DataFrame:
    """Return one row per completed load with its run id, watermark, period and `LoadCounts`."""
    return _journal(lake).outcomes(_RUN_LOG_SCHEMA)


def _load(
    source: Star,
    lake: Lake,
    period: TimeRange,
    watermark: datetime | None,
    table: str | None,
) -> LoadCounts:
    """Resume interrupted runs over their own periods, then load `period` unless one covered it.

    Partitions written by an interrupted run have advanced the watermark past its missing rows, so
    those rows can only be recovered from the run's recorded period.
    """
    journal = _journal(lake)
    counts = None
    for run_id, bounds in journal.unfinished().items():
        log.warning("Resuming the unfinished load %s", run_id)
        resumed_counts = _run_load(source, lake, run_id, bounds, table)
        if _parse_period(bounds).covers(period):
            counts = resumed_counts
    if counts is None:
        timestamps = {"mark": watermark, "since": period.since, "until": period.until}
        run_id = new_step_name()
        bounds = {key: ts and ts.isoformat() for key, ts in timestamps.items()}
        journal.begin(run_id, bounds)
        counts = _run_load(source, lake, run_id, bounds, table)
    return counts


def _run_load(
    source: Star, lake: Lake, run_id: str, bounds: dict, table: str | None
) -> LoadCounts:
    counts = append_new_sales(
        source.where(_parse_period(bounds).holds(col("sold_at"))), lake
    )
    if table:
        register_lake(lake, table, _parse_period(bounds))
    _journal(lake).finish(run_id, {"run": run_id, **bounds, **asdict(counts)})
    log.info("Load %s with %s: %s", run_id, bounds, counts)
    return counts


def _parse_period(bounds: dict) -> TimeRange:
    iso_timestamps = bounds["since"], bounds["until"]
    return TimeRange(
        *(text and datetime.fromisoformat(text) for text in iso_timestamps)
    )


def _journal(lake: Lake) -> Journal:
    return Journal(lake.root / "_loads")
