"""Load, maintain and analyse the sales lake. A job that fails exits with status 1."""

import argparse
import logging
import os
import sys
import textwrap
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from saleslake.audits import extracts, identity, storage, transactions, uploads
from saleslake.functions.times import TimeRange
from saleslake.models import card_choice, forecast, segments, spend, strength, tiers
from saleslake.operators.cleaning import clean_extracts, rejected_rows
from saleslake.operators.dedup import dedup_transactions
from saleslake.operators.star import Star
from saleslake.plans import loads, stages
from saleslake.plans.adoption import adopt_lake
from saleslake.plans.compaction import compact_lake
from saleslake.plans.merging import merge_batch
from saleslake.plans.repair import repair_lake
from saleslake.plans.serving import Dashboard
from saleslake.plans.summaries import DailySummary, refresh_dashboard
from saleslake.reports import (
    dashboard,
    estimates,
    payments,
    rankings,
    ratings,
    revenue,
    trucks,
)
from saleslake.schema import EXTRACT_SCHEMA, SALES_SCHEMA
from saleslake.session import build_session
from saleslake.sources.catalog import crawl_lake, query_period, register_lake
from saleslake.sources.csv_files import read_csv
from saleslake.sources.csv_splitting import read_records
from saleslake.sources.database import Database
from saleslake.sources.id_index import reindex
from saleslake.sources.lake import Lake
from saleslake.sources.scratch import scratch_scope
from saleslake.sources.stored_tables import VersionedTable
from saleslake.sources.tables import read_star, write_table
from saleslake.streaming.activity import TradingSessions, UploadSilences
from saleslake.streaming.ingest import ExtractCleaner, ingest_uploads
from saleslake.streaming.landing import Landing
from saleslake.streaming.totals import PeriodRevenue, TruckTotals

log = logging.getLogger("saleslake")


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_OPTIONS = {
    "source": {
        "help": "folder of the source tables; without it SALESLAKE_DB_URL is read"
    },
    "connections": {
        "type": int,
        "default": 16,
        "help": "concurrent reads of the database",
    },
    "lake": {"help": "root of the lake"},
    "table": {"help": "name of the lake's SQL table"},
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write; without it a report shows its first rows"},
    "work": {
        "help": "folder for what a job keeps besides its result, such as stream progress"
    },
    "since": {"type": _parse_utc_time, "help": "start of the period, inclusive"},
    "until": {"type": _parse_utc_time, "help": "end of the period, exclusive"},
    "lookback-hours": {
        "type": float,
        "default": loads.LOOKBACK / timedelta(hours=1),
        "help": "how far before the lake's newest hour a load starts",
    },
    "time-column": {
        "default": "sold_at",
        "help": "what the input calls the time of a sale",
    },
    "batch": {"help": "name of the batch, which is applied only once"},
    "query": {"help": "SQL in which {sales} stands for the sales of the period"},
}


class Job:
    """Command context that lazily opens the inputs specified by the CLI options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.period = TimeRange(options.since, options.until)
        self.now = datetime.now(UTC).replace(tzinfo=None)

    def __getitem__(self, option: str) -> Any:
        """Return the value of a required option, or raise ValueError if it is not set."""
        if (value := getattr(self.options, option)) is None:
            raise ValueError(f"{self.options.command} needs --{option}")
        return value

    def source_for(self, period: TimeRange) -> Star:
        """Return the unfiltered source, with database read partitions balanced for `period`."""
        if self.options.source:
            return read_star(self.spark, self.options.source)
        return Database.from_settings(os.environ).read_star(
            self.spark, self["connections"], period
        )

    @cached_property
    def source(self) -> Star:
        return self.source_for(self.period)

    @property
    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        return self.source.trucks, self.source.payment_methods

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self["lake"])

    @cached_property
    def mark(self) -> datetime | None:
        return self.lake.mark(not_after=self.now)

    @property
    def existing_lake(self) -> Lake:
        """Return the lake, or raise FileNotFoundError if it does not exist.

        Loads may create the lake, but a report on a mistyped path must fail rather than show zeros.
        """
        if not self.lake.root.exists():
            raise FileNotFoundError(f"There is no lake at {self['lake']}")
        return self.lake

    @property
    def sales(self) -> DataFrame:
        return self.existing_lake.read(SALES_SCHEMA, self.period)

    @property
    def all_sales(self) -> DataFrame:
        return self.existing_lake.read(SALES_SCHEMA)

    @property
    def sales_with_all_columns(self) -> DataFrame:
        return self.existing_lake.read(period=self.period)

    @property
    def table(self) -> str:
        """Return the SQL table name.

        If `--lake` is set, register the table first to support non-persistent catalogs.
        """
        if self.options.lake:
            register_lake(self.existing_lake, self["table"], self.period)
        return self["table"]

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self["input"])

    @property
    def records(self) -> DataFrame:
        return read_records(self.spark, self["input"])

    @property
    def objects(self) -> DataFrame:
        return (
            self.rows if self.options.input else self.existing_lake.files(self.period)
        )

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self["input"])


def _load(job: Job) -> loads.LoadCounts:
    lookback = timedelta(hours=job["lookback_hours"])
    source = job.source_for(TimeRange(since=job.mark and job.mark - lookback))
    return loads.incremental_load(
        source, job.lake, job.options.table, lookback, job.now
    )


def _staged_run(job: Job) -> stages.StageCounts:
    return stages.staged_run(
        job.source_for(TimeRange(job.mark)), job.mark, job["work"], job.lake
    )


def _extract(job: Job) -> int:
    return stages.extract_stage(
        job.source_for(TimeRange(job.mark)), job.mark, job["output"]
    )


def _transform(job: Job) -> None:
    _log_rejected(
        stages.transform_stage(job.records, job["output"], job["time_column"])
    )


def _load_files(job: Job) -> None:
    _log_rejected(stages.load_staged_files(job["input"], job["time_column"], job.lake))


def _log_rejected(report: stages.TransformReport) -> None:
    for file in report.rejected_files.toLocalIterator():
        log.warning("Rejected %s: %s", file.file_name, file.reason)


def _partition(job: Job) -> int:
    return stages.partition_stage(
        job["input"], job.lake, time_column=job["time_column"]
    )


def _insights(job: Job) -> DataFrame:
    return dashboard.key_insights(read_csv(job.spark, job["input"], null_tokens=()))


def _serve_stdin_requests(job: Job) -> None:
    """Read one `[since],[until]` request per stdin line; write each result to a numbered folder."""
    with Dashboard(job.spark, job.table) as service:
        for request_id, line in enumerate(sys.stdin, 1):
            bounds = (
                _parse_utc_time(text) if text else None
                for text in map(str.strip, line.split(","))
            )
            write_table(
                service.request(TimeRange(*bounds)),
                f"{job['output']}/request={request_id}",
            )


def _merge(job: Job) -> None:
    merge_batch(VersionedTable(job.spark, job["output"]), clean_extracts(job.rows))


def _summarize(job: Job) -> None:
    DailySummary(job.spark, job["output"]).add(job["batch"], job.rows)


def _distinct_counts(job: Job) -> DataFrame:
    sketches = write_table(
        estimates.daily_sketches(job.sales), job["work"], "overwrite"
    )
    return estimates.distinct_counts(sketches)


def _preview(job: Job) -> DataFrame:
    sample = write_table(
        estimates.sample_transactions(job.sales), job["work"], "overwrite"
    )
    return estimates.estimate_kpis_from_sample(sample)


def _score_card_payments(job: Job) -> DataFrame:
    training_sales = job.existing_lake.read(SALES_SCHEMA, TimeRange(until=job["since"]))
    return card_choice.fit_card_model(training_sales).score(job.sales)


def _clean_stream(job: Job) -> None:
    ExtractCleaner(Landing(job.spark, job["input"], EXTRACT_SCHEMA), job["work"]).run()


def _run_and_read_stream(
    stream: PeriodRevenue | TruckTotals | TradingSessions | UploadSilences,
) -> DataFrame:
    stream.run()
    return stream.read()


Commands = dict[str, Callable[[Job], object]]

_LOADS: Commands = {
    "migrate": lambda job: loads.historical_load(
        job.source, job.lake, job.options.table
    ),
    "load": _load,
    "backfill": lambda job: loads.backfill_load(
        job.source, job.lake, TimeRange(job["since"], job["until"]), job.options.table
    ),
}

_STAGES: Commands = {
    "staged-run": _staged_run,
    "extract": _extract,
    "transform": _transform,
    "partition": _partition,
    "load-files": _load_files,
    "append": lambda job: job.lake.append(clean_extracts(job.rows)),
}

_MAINTENANCE: Commands = {
    "merge": _merge,
    "summarize": _summarize,
    "dedup": lambda job: dedup_transactions(job.sales_with_all_columns),
    "compact": lambda job: compact_lake(job.existing_lake, job.period),
    "repair": lambda job: repair_lake(job.source, job.existing_lake, job.options.table),
    "adopt": lambda job: adopt_lake(
        job.existing_lake, job["time_column"], job.options.table
    ),
    "reindex": lambda job: reindex(job.existing_lake),
    "register": lambda job: crawl_lake(job.lake, job["table"]),
}

_STREAMS: Commands = {
    "ingest": lambda job: ingest_uploads(
        job.landing, *job.dimensions, job.lake, job["work"]
    ),
    "stream-clean": _clean_stream,
    "stream-revenue": lambda job: _run_and_read_stream(
        PeriodRevenue(job.landing, *job.dimensions, job["work"])
    ),
    "stream-totals": lambda job: _run_and_read_stream(
        TruckTotals(job.landing, *job.dimensions, job["work"])
    ),
    "stream-sessions": lambda job: _run_and_read_stream(
        TradingSessions(job.landing, job["work"])
    ),
    "stream-silences": lambda job: _run_and_read_stream(
        UploadSilences(job.landing, job["work"])
    ),
}

_DASHBOARD: Commands = {
    "sql": lambda job: query_period(job.spark, job.table, job.period, job["query"]),
    "dashboard": lambda job: refresh_dashboard(job.spark, job.table),
    "dashboard-requests": _serve_stdin_requests,
    "insights": _insights,
    "filter-cube": lambda job: dashboard.filter_cube(job.sales),
    "kpis": lambda job: rankings.kpi_summary(job.sales),
    "truck-revenue": lambda job: rankings.revenue_by_truck(job.sales),
    "truck-average": lambda job: rankings.avg_value_by_truck(job.sales),
    "sales-over-time": lambda job: revenue.sales_over_time(job.sales),
    "truck-days": lambda job: revenue.daily_revenue(job.sales, "truck_name"),
    "hourly": lambda job: revenue.hourly_revenue(job.sales),
    "weekly": lambda job: revenue.weekly_revenue(job.sales),
    "periods": lambda job: revenue.revenue_by_period(job.sales),
    "daily-average": lambda job: revenue.avg_daily_revenue(job.sales),
    "ratings": lambda job: ratings.rating_stats(job.sales),
    "payment-shares": lambda job: payments.payment_method_share(job.sales),
}

_ANALYSES: Commands = {
    "payment-stats": lambda job: payments.payment_amount_stats(job.sales),
    "spend-bands": lambda job: payments.spend_distribution(job.sales),
    "card-vs-cash": lambda job: payments.card_cash_by_truck(job.sales),
    "quantiles": lambda job: estimates.amount_quantiles(job.sales),
    "popular-prices": lambda job: estimates.popular_prices(job.sales),
    "distinct-counts": _distinct_counts,
    "preview": _preview,
    "scorecard": lambda job: trucks.truck_scorecard(job.sales, job.source.trucks),
    "weekly-ranking": lambda job: rankings.weekly_truck_ranking(job.sales),
    "rolling": lambda job: trucks.rolling_truck_revenue(job.sales),
    "peak-hours": lambda job: trucks.truck_peak_hours(job.sales),
    "revenue-drop": lambda job: revenue.revenue_drop_by_truck(job.sales),
    "rating-correlation": lambda job: ratings.rating_spend_correlation(job.sales),
}

_MODELS: Commands = {
    "strength": lambda job: strength.truck_strength(job.sales),
    "tiers": lambda job: tiers.spend_tiers(job.sales),
    "segments": lambda job: segments.trading_segments(job.sales),
    "forecast": lambda job: forecast.forecast_revenue(
        job.all_sales, job["since"].date()
    ),
    "card-model": _score_card_payments,
    "regression": lambda job: spend.spend_regression(job.sales),
    "card-uplift": lambda job: spend.card_uplift(job.sales, job.source.trucks),
}

_AUDITS: Commands = {
    "hours": lambda job: storage.lake_partitions(job.objects),
    "missing-hours": lambda job: storage.missing_hours(job.objects),
    "strays": lambda job: storage.find_invalid_objects(job.rows),
    "validate": lambda job: extracts.validate_files(job.records),
    "profile": lambda job: extracts.profile_columns(job.rows),
    "quarantine": lambda job: rejected_rows(job.rows),
    "orphans": lambda job: uploads.find_orphan_keys(job.source),
    "lookback": lambda job: uploads.lookback_coverage(job.source.uploads),
    "delays": lambda job: uploads.upload_delay_by_truck(job.source.uploads),
    "reconcile": lambda job: transactions.reconcile(
        job.source.uploads, job.all_sales, job["work"]
    ),
    "duplicates": lambda job: transactions.duplicate_audit(job.sales_with_all_columns),
    "unusual": lambda job: transactions.find_amount_outliers(job.sales),
    "history": lambda job: identity.attribute_history(job.sales),
    "identities": lambda job: identity.identity_groups(job.sales, job.source.trucks),
}

_COMMAND_GROUPS = {
    "loads": _LOADS,
    "stages": _STAGES,
    "upkeep": _MAINTENANCE,
    "streams": _STREAMS,
    "dashboard": _DASHBOARD,
    "analyses": _ANALYSES,
    "models": _MODELS,
    "audits": _AUDITS,
}
COMMANDS = {
    name: handler
    for commands in _COMMAND_GROUPS.values()
    for name, handler in commands.items()
}


def _build_parser() -> argparse.ArgumentParser:
    wrapper = textwrap.TextWrapper(
        80, subsequent_indent=" " * 13, break_on_hyphens=False
    )
    overview = (
        wrapper.fill(f"  {name:<11}{' '.join(group)}")
        for name, group in _COMMAND_GROUPS.items()
    )
    parser = argparse.ArgumentParser(
        prog="saleslake",
        description=__doc__,
        epilog="\n".join(["commands:", *overview]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "command", choices=COMMANDS, metavar="command", help="see below"
    )
    for name, kwargs in _OPTIONS.items():
        parser.add_argument(f"--{name}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"saleslake {options.command}"
        )
        with scratch_scope():
            result = COMMANDS[options.command](Job(spark, options))
            if isinstance(result, DataFrame) and options.output:
                write_table(result, options.output, "overwrite")
            elif isinstance(result, DataFrame):
                result.show(50, truncate=60)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0
