"""In-process tests for the command-line interface."""

import io
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from saleslake.cli import COMMANDS, main
from saleslake.queries.common import new_table_name
from saleslake.schema import SALES_COLUMNS, STAR_TABLES
from saleslake.sources.csv_files import write_csv
from saleslake.sources.lake import Lake
from tests.support import make_star_schema, unreadable, make_source_sale_row, values

# Expected transaction IDs after each command writes to an empty lake.
LAKE_WRITERS = {
    "migrate": [1, 2],
    "load": [1, 2],
    "backfill": [2],
    "staged-run": [1, 2, 2],
    "partition": [1, 2],
    "load-files": [1, 2, 2],
    "append": [1, 2, 2],
    "ingest": [1, 2],
}
# Commands that write no Parquet table to --output, and commands whose report should be empty.
NO_REPORT_COMMANDS = {
    *LAKE_WRITERS,
    "extract",
    "transform",
    "merge",
    "compact",
    "repair",
    "adopt",
}
NO_REPORT_COMMANDS |= {"reindex", "register", "stream-clean"}
EMPTY_RESULT_COMMANDS = {
    "strays",
    "quarantine",
    "orphans",
    "unusual",
    "stream-silences",
    "revenue-drop",
}
COMMANDS_BY_INPUT = {
    "csv": {"partition", "insights"},
    "raw_csv": {"transform", "load-files", "validate"},
    "extracts": {"append", "merge", "stream-clean", "profile", "quarantine"},
    "listing": {"strays", "missing-hours"},
    "sales": {"summarize"},
    "uploads": {
        "ingest",
        "stream-revenue",
        "stream-totals",
        "stream-sessions",
        "stream-silences",
    },
}


def run(command: str, **options) -> int:
    return main([command, *(f"--{name}={value}" for name, value in options.items())])


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    """Create a directory with source tables, a lake migrated from them, and each input type."""
    base_dir = tmp_path_factory.mktemp("cli")
    source = make_star_schema(
        spark,
        [
            make_source_sale_row(1, "2026-02-28 10:00"),
            make_source_sale_row(2, "10:00"),
            make_source_sale_row(2, "10:30"),
        ],
    )
    for df, table in zip(
        (source.uploads, source.trucks, source.payment_methods), STAR_TABLES
    ):
        df.write.parquet(str(base_dir / f"{table}.parquet"))
    assert run("migrate", source=base_dir, lake=base_dir / "lake") == 0

    lake = Lake(spark, str(base_dir / "lake"))
    string_cols = [col(name).cast("string") for name in SALES_COLUMNS]
    inputs = {
        "uploads": source.uploads,
        "extracts": source.joined().select(
            *string_cols, col("uploaded_at").alias("extracted_at")
        ),
        "sales": lake.read(),
        "listing": lake.files(),
    }
    for input_type, df in inputs.items():
        df.write.parquet(str(base_dir / input_type))
    write_csv(lake.read().select(*SALES_COLUMNS), str(base_dir / "csv"))
    write_csv(source.joined(), str(base_dir / "raw_csv"))
    return base_dir


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_runs(spark, prepared, tmp_path, monkeypatch, command):
    monkeypatch.setattr("sys.stdin", io.StringIO(",\n"))
    lake_path = (tmp_path if command in LAKE_WRITERS else prepared) / "lake"
    exit_code = run(
        command,
        source=prepared,
        lake=lake_path,
        table=new_table_name(),
        output=tmp_path / "output",
        work=tmp_path / "work",
        since="2026-03-01",
        until="2026-04-01",
        batch="first",
        query="SELECT 1 AS one FROM {sales}",
        **{
            "input": prepared / input_type
            for input_type, commands in COMMANDS_BY_INPUT.items()
            if command in commands
        },
    )
    assert exit_code == 0
    stored_ids = values(Lake(spark, str(lake_path)).read(), "transaction_id")
    assert stored_ids == LAKE_WRITERS.get(command, [1, 2])
    if command not in NO_REPORT_COMMANDS:
        assert spark.read.parquet(str(tmp_path / "output")).isEmpty() == (
            command in EMPTY_RESULT_COMMANDS
        )


def test_sql_queries_migrated_lake(spark, prepared, tmp_path):
    query = "SELECT sum(total) AS revenue FROM {sales}"
    output_path = tmp_path / "answer"
    run(
        "sql",
        lake=prepared / "lake",
        table=new_table_name(),
        query=query,
        output=output_path,
    )
    assert values(spark.read.parquet(str(output_path)), "revenue") == [14]


def test_sql_skips_non_data_files_and_prunes_partitions(spark, prepared, tmp_path):
    lake_path = tmp_path / "lake"
    output_path = tmp_path / "answer"
    query = "SELECT * FROM {sales}"
    run("migrate", source=prepared, lake=lake_path)
    (lake_path / "year=2026/month=3/day=1/hour=10/notes.txt").write_text("not sales")
    period = {"since": "2026-03-01", "until": "2026-03-02"}
    with unreadable(lake_path / "year=2026/month=2"):
        for table in [new_table_name()] * 2:
            assert (
                run(
                    "sql",
                    lake=lake_path,
                    table=table,
                    query=query,
                    output=output_path,
                    **period,
                )
                == 0
            )
    assert values(spark.read.parquet(str(output_path)), "transaction_id") == [2]


def test_insights_preserves_truck_named_none(spark, tmp_path):
    input_path = tmp_path / "cleaned.csv"
    output_path = tmp_path / "insights"
    input_path.write_text(
        "truck_name,payment_method,total\nNone,card,9\nNone,card,4\nAlpha,cash,7\n"
    )
    assert run("insights", input=input_path, output=output_path) == 0
    metrics = {
        (row[0], row[1]): row[2]
        for row in spark.read.parquet(str(output_path)).collect()
    }
    assert metrics.items() >= {
        (("", "top_truck"), "None"),
        (("", "top_truck_revenue"), "$13.00"),
        (("", "total_revenue"), "$20.00"),
        (("card", "share"), "66.67%"),
        (("card", "median"), "$6.50"),
    }


def test_pipeline_produces_same_dashboard_for_either_time_column_name(spark, tmp_path):
    def run_pipeline(base_dir: Path, time_column: str) -> list:
        base_dir.mkdir()
        csv_body = (
            "1,2026-03-01 10:00:00,250,Alpha,card\n" * 2
            + "2,2026-03-02 11:00:00,100,Bravo,\n"
        )
        header = f"transaction_id,{time_column},total,truck_name,payment_method\n"
        (base_dir / "raw.csv").write_text(header + csv_body + "3,junk,999,Alpha,card\n")
        options = {"time-column": time_column}
        run(
            "transform",
            input=base_dir / "raw.csv",
            output=base_dir / "cleaned",
            **options,
        )
        run("partition", input=base_dir / "cleaned", lake=base_dir / "lake")
        run("compact", lake=base_dir / "lake")
        run(
            "dashboard",
            lake=base_dir / "lake",
            table=new_table_name(),
            output=base_dir / "figures",
        )
        return sorted(spark.read.parquet(str(base_dir / "figures")).collect())

    metrics = run_pipeline(tmp_path / "old", "at")
    assert metrics == run_pipeline(tmp_path / "new", "sold_at")
    assert ("kpi", "total_revenue", "", 3.5) in metrics
    assert ("daily_method_revenue", "2026-03-02", "unknown", 1) in metrics


def test_dashboard_handles_one_request_per_stdin_line(
    spark, prepared, tmp_path, monkeypatch
):
    monkeypatch.setattr("sys.stdin", io.StringIO(",\n2026-03-01,\n,2020-01-01\n"))
    run(
        "dashboard-requests",
        lake=prepared / "lake",
        table=new_table_name(),
        output=tmp_path,
    )
    revenue_df = spark.read.parquet(str(tmp_path)).where("label = 'total_revenue'")
    assert values(revenue_df, "request", "value") == [(1, 14), (2, 7), (3, 0)]


def test_failure_returns_nonzero_exit_code(prepared, tmp_path, caplog):
    assert run("kpis", lake=tmp_path / "mistyped") == 1
    assert run("migrate", source=tmp_path / "nowhere", lake=tmp_path / "lake") == 1
    assert run("backfill", source=prepared, lake=tmp_path / "lake") == 1
    assert "backfill needs --since" in caplog.text
