"""Tests for CSV reading and writing. All malformed files are synthetic."""

import csv
import io
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saleslake.functions.parsing import NULL_TOKENS
from saleslake.operators.csv_records import (
    build_column_mapping,
    file_headers,
    scan_records,
)
from saleslake.session import session_settings
from saleslake.sources.csv_files import read_csv, write_csv
from saleslake.sources.csv_splitting import read_records
from tests.awkward_tables import TEXTS
from tests.support import make_df, make_sale_row, make_sales_df, values

RECORDS_SCHEMA = "file_name string, record_no bigint, record_text string"
tricky_text = st.text(alphabet='ab,"\\\n\r #\t\0é\U0001f366', max_size=6)


def as_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_single_file_df(spark, *records: str):
    return make_df(
        spark, RECORDS_SCHEMA, [("file", i, text) for i, text in enumerate(records)]
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(tricky_text, tricky_text), min_size=60))
def test_arbitrary_strings_round_trip(spark, tmp_path_factory, pairs):
    output_dir = tmp_path_factory.mktemp("csv") / "out"
    rows = [(a, str(i), b) for i, (a, b) in enumerate([*pairs, *zip(TEXTS, TEXTS)])]
    df = make_df(spark, "a string, no string, `b.c` string", rows)
    assert write_csv(df, str(output_dir)) == len(rows)
    assert set(read_csv(spark, str(output_dir), null_tokens=()).collect()) == set(rows)

    stdlib_rows = set()
    for path in output_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows |= {
                tuple(row.values()) for row in csv.DictReader(csv_file, strict=True)
            }
    assert stdlib_rows == {tuple(value or "" for value in row) for row in rows}


def test_typed_values_round_trip_and_write_overwrites_output(spark, tmp_path):
    rows = [
        make_sale_row(1, "2026-03-08 02:30:00.000001", "-0.0001"),
        make_sale_row(2, total=None, rating=None),
    ]
    write_csv(make_sales_df(spark, [make_sale_row(9)]), str(tmp_path / "out"))
    write_csv(make_sales_df(spark, rows), str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out")).collect()) == rows


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(make_sales_df(spark, [make_sale_row(1)]), str(tmp_path))


@pytest.mark.parametrize("ansi_mode", ["true", "false"])
def test_invalid_timestamp_fails_read_even_when_not_selected(
    spark, tmp_path, ansi_mode
):
    (tmp_path / "a.csv").write_text(
        "sold_at,total\r\n2026-03-01 10:00:00,1\r\nnoon,2\r\n"
    )
    with (
        session_settings(spark, {"spark.sql.ansi.enabled": ansi_mode}),
        pytest.raises(Exception, match="'noon' .* cannot be cast to .TIMESTAMP_NTZ"),
    ):
        read_csv(spark, str(tmp_path)).select("total").collect()


def test_read_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("truck_id,total\n1,2\n")
    (tmp_path / "b.csv").write_text("total,truck_id\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(tricky_text, tricky_text), min_size=60))
def test_parses_records_written_by_stdlib_csv(spark, pairs):
    parsed_df = scan_records(
        make_single_file_df(spark, "b,a", *map(as_record, pairs)), ("a", "b")
    )
    assert values(parsed_df, "record_no", "b", "a", "malformed") == [
        (i, *(None if text in NULL_TOKENS else text for text in pair), False)
        for i, pair in enumerate(pairs, 1)
    ]


def test_large_field_with_quotes_is_not_truncated(spark):
    text = 'say "hi", ' * 100_000
    assert values(
        scan_records(make_single_file_df(spark, "a", as_record([text])), ("a",)), "a"
    ) == [text]


def test_conflicting_headers_map_to_unique_column_names(spark):
    column_mapping = build_column_mapping(
        file_headers(make_single_file_df(spark, "Total,total,file_name,,till.no"))
    )
    assert {
        name: column for name, column in column_mapping.items() if name != column
    } == {
        "Total": "Total_",
        "file_name": "file_name_",
        "": "_",
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_input_splits(spark, tmp_path, line_end):
    records = ["a,b", "", *(as_record([i, 'x\n"y"\r\n' * (i % 4)]) for i in range(60))]
    (tmp_path / "whole.csv").write_bytes((line_end.join(records) + line_end).encode())
    (tmp_path / "torn.csv").write_bytes(
        line_end.join(["a,b", '1,"open', "2,x"]).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        rows = values(
            read_records(spark, str(tmp_path)), "file_name", "record_no", "record_text"
        )
    assert [row[1:] for row in rows if row[0].endswith("whole.csv")] == list(
        enumerate(records)
    )
    assert [row[2] for row in rows if row[0].endswith("torn.csv")] == [
        "a,b",
        '1,"open',
        "2,x",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unescaped_or_unclosed_quote_does_not_corrupt_other_records(
    spark, tmp_path, line_end
):
    rng = Random(4)
    valid_records = [
        "1,x",
        '2,"a\nb"',
        '3,"a\n\n""b"",\nc"',
        '"a\nb","c\nd"',
        '4,"x,y"',
        '",\n",","',
    ]
    records_by_file = {
        "strays": [
            f'{i},12" Subs' if i in (17, 9000) else f"{i},x" for i in range(10_000)
        ],
        "long": [*(f'{i},"two\nlines"' for i in range(100)), '100,12" Subs'],
        "unclosed": [
            '0,"open',
            *["1,x"] * 3000,
            '2,"quoted, and closed"',
            '3,"open again',
            "4,x",
        ],
        "mixed": rng.choices([*valid_records, '5,12" Subs'], k=2000),
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(line_end.join(["a,b", *records, ""]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records_df = read_records(spark, str(tmp_path))
    rows = values(
        records_df.where("record_no > 0"), "file_name", "record_no", "record_text"
    )
    malformed_record_paths = values(
        scan_records(records_df, ("a",)).where("malformed"), "file_name"
    )
    expected_counts = {
        "strays": 2,
        "long": 1,
        "unclosed": 2,
        "mixed": records_by_file["mixed"].count('5,12" Subs'),
    }
    for name, records in records_by_file.items():
        assert [row[1:] for row in rows if row[0].endswith(name)] == list(
            enumerate(records, 1)
        )
        assert (
            sum(path.endswith(name) for path in malformed_record_paths)
            == expected_counts[name]
        )
