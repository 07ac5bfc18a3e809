"""Test the pipeline stages that exchange data through CSV. The malformed files are synthetic."""

import pytest
from pyspark.sql.functions import udf

from saleslake.plans import stages
from saleslake.plans.compaction import compact_lake
from saleslake.plans.stages import StageCounts
from saleslake.schema import HOUR_COLUMNS, SALES_COLUMNS
from saleslake.session import session_settings
from saleslake.sources.csv_files import read_csv
from saleslake.sources.csv_splitting import read_records
from tests.support import at, make_star_schema, make_source_sale_row, values

SOURCE_SALES = [
    make_source_sale_row(1, "10:00"),
    make_source_sale_row(2, "10:00:01"),
    make_source_sale_row(2, "11:00"),
    make_source_sale_row(None, "11:00"),
]


def test_staged_run_extracts_rows_strictly_after_watermark(spark, lake, tmp_path):
    counts = stages.staged_run(
        make_star_schema(spark, SOURCE_SALES),
        at("10:00"),
        str(tmp_path / "staging"),
        lake,
    )
    assert counts == StageCounts(extracted=3, cleaned=2, appended=2)
    assert (
        values(read_csv(spark, str(tmp_path / "staging/extracted")), "total")
        == [700] * 3
    )
    assert (
        values(lake.read(), "transaction_id", "total", "motto")
        == [(2, 7, "Hot, fresh")] * 2
    )


def test_staged_run_writes_nothing_without_new_rows(spark, lake, tmp_path):
    counts = stages.staged_run(
        make_star_schema(spark, SOURCE_SALES),
        at("11:00"),
        str(tmp_path / "staging"),
        lake,
    )
    assert counts == StageCounts()
    assert not list(tmp_path.iterdir())


def test_extract_scans_uploads_once_when_broadcast_is_disabled(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    counting_filter = udf(lambda _: rows_read.add(1) or True, "boolean")(
        "transaction_id"
    )
    uploads = spark.range(800, numPartitions=8).selectExpr(
        "id AS transaction_id",
        "id % 2 + 1 AS truck_id",
        "id DIV 400 + 1 AS payment_method_id",
    )
    source = make_star_schema(spark, []).with_uploads(uploads.where(counting_filter))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert stages.extract_stage(source, None, str(tmp_path / "extracted")) == 800
    # The emptiness check rereads one of the eight input partitions.
    assert 800 <= rows_read.value <= 900


@pytest.mark.parametrize(
    "keys", [{"truck": 9}, {"truck": None}, {"method": 9}, {"method": None}]
)
def test_orphan_rows_do_not_block_valid_sales_or_overwrite_previous_extract(
    spark, tmp_path, keys
):
    orphan = make_source_sale_row(7, "12:00", **keys)
    output_dir = str(tmp_path / "extracted")
    assert (
        stages.extract_stage(
            make_star_schema(spark, [orphan, *SOURCE_SALES]), at("10:00"), output_dir
        )
        == 3
    )
    assert (
        stages.extract_stage(
            make_star_schema(spark, [orphan, *SOURCE_SALES]), at("11:00"), output_dir
        )
        == 0
    )
    assert stages.extract_stage(make_star_schema(spark, []), None, output_dir) == 0
    assert values(read_csv(spark, output_dir), "transaction_id") == [2, 2, None]


def test_transform_cleans_each_file_using_its_own_header(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    output_dir = str(tmp_path / "cleaned")
    staging_dir.mkdir()
    (staging_dir / "a.csv").write_text(
        'total,transaction_id,till.no\n250,1.0,"x\ny"\n250,NA,z\n'
    )
    (staging_dir / "b.csv").write_text("payment_method,has_card_reader,total\n,,99\n")
    (staging_dir / "flag.csv").write_text(
        "transaction_id,has_card_reader\n3,1\n4,yes\n"
    )
    (staging_dir / "quote.csv").write_text('transaction_id,truck_name\n5,ok\n6,"open\n')

    report = stages.transform_stage(read_records(spark, str(staging_dir)), output_dir)
    rejected = [
        name.rpartition("/")[2] for name in values(report.rejected_files, "file_name")
    ]
    assert (report.rows_written, rejected) == (2, ["flag.csv", "quote.csv"])
    columns = ("transaction_id", "has_card_reader", "payment_method", "`till.no`")
    assert values(read_csv(spark, output_dir), *columns) == [
        (1, None, None, "x\ny"),
        (None, False, "unknown", None),
    ]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_records(spark, str(tmp_path / "nowhere"))


def test_partition_stage_fails_on_invalid_timestamp(lake, tmp_path):
    (tmp_path / "cleaned.csv").write_text(
        "sold_at,total\n2026-03-01 10:00:00,7\nsoon,7\n"
    )
    with pytest.raises(Exception, match="'soon' .* cannot be cast to .TIMESTAMP_NTZ"):
        stages.partition_stage(str(tmp_path / "cleaned.csv"), lake)
    assert lake.is_empty()


def test_transform_supports_wide_schemas_and_ignores_columns_from_malformed_files(
    spark, tmp_path
):
    staging_dir = tmp_path / "staged"
    output_dir = str(tmp_path / "cleaned")
    staging_dir.mkdir()
    numbers = list(map(str, range(1001)))
    (staging_dir / "wide.csv").write_text(
        f"c{',c'.join(numbers)}\n{','.join(numbers)}\n"
    )
    (staging_dir / "broken.csv").write_text(f"x{',x'.join(numbers)}\n\"open\n")
    assert (
        stages.transform_stage(
            read_records(spark, str(staging_dir)), output_dir
        ).rows_written
        == 1
    )
    (row,) = read_csv(spark, output_dir).collect()
    assert [row[f"c{number}"] for number in numbers] == numbers and "x0" not in row


def test_compaction_removes_duplicates_after_transform_and_partition_stages(
    spark, lake, tmp_path
):
    duplicate_lines = "1,2026-03-01 10:00:00\n" * 2
    (tmp_path / "in.csv").write_text(f"transaction_id,at\n{duplicate_lines}2,junk")
    cleaned_dir = str(tmp_path / "cleaned")
    stages.transform_stage(
        read_records(spark, str(tmp_path / "in.csv")), cleaned_dir, time_column="at"
    )
    assert stages.partition_stage(cleaned_dir, lake) == 2
    compact_lake(lake)
    assert values(lake.read(), "transaction_id", "sold_at") == [(1, at("10:00"))]


def test_partition_stage_accepts_custom_time_column(lake, tmp_path):
    (tmp_path / "cleaned.csv").write_text("at,total\n2026-03-01 10:00:00,7.5\n")
    stages.partition_stage(str(tmp_path / "cleaned.csv"), lake, time_column="at")
    assert values(lake.read(), "sold_at", "total", "hour") == [(at("10:00"), 7.5, 10)]


def test_load_staged_files_skips_rejected_files(lake, tmp_path):
    staging_dir = tmp_path / "staged"
    timestamp = "2026-03-01 10:00:00"
    files = {
        "good": f'at,total,hour,sold_at\r\n{timestamp},250,late,"two\r\nlines"\r\nNA,1\r\n',
        "bad_flag": f"at,has_card_reader\n{timestamp},yes\n",
        "broken_quoting": f'at,truck_name\n{timestamp},12" Subs\n',
        "no_time_column": f"sold_at\n{timestamp}\n",
        "surplus_fields": f"at\n{timestamp},1\n",
    }
    staging_dir.mkdir()
    for name, text in files.items():
        (staging_dir / name).write_bytes(text.encode())
    report = stages.load_staged_files(str(staging_dir), "at", lake)
    reasons = {
        name.rpartition("/")[2]: reason
        for name, reason in report.rejected_files.collect()
    }
    assert reasons == {name: name for name in files if name != "good"}
    assert lake.read().columns == [*SALES_COLUMNS, "hour_", "sold_at_", *HOUR_COLUMNS]
    assert values(lake.read(), "sold_at", "total", "hour_", "sold_at_") == [
        (at("10:00"), 2.5, "late", "two\r\nlines")
    ]
