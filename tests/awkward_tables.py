"""Small synthetic edge-case tables with ties, nulls, boundary timestamps and malformed text."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from saleslake.functions.parsing import NULL_TOKENS
from saleslake.schema import EXTRACT_SCHEMA, SALES_COLUMNS, SALES_SCHEMA, UPLOAD_SCHEMA

SCHEMAS = {
    "fact_transaction": to_arrow_schema(UPLOAD_SCHEMA),
    "lake_transaction": to_arrow_schema(SALES_SCHEMA),
    "extracted_transaction": to_arrow_schema(EXTRACT_SCHEMA),
    "dim_truck": pa.schema(
        {
            "truck_id": pa.int64(),
            "truck_name": pa.string(),
            "truck_description": pa.string(),
            "has_card_reader": pa.int32(),
            "fsa_rating": pa.int32(),
        }
    ),
    "dim_payment_method": pa.schema(
        {"payment_method_id": pa.int64(), "payment_method": pa.string()}
    ),
    "extract_csv": pa.schema(
        {"file_name": pa.string(), "record_no": pa.int64(), "record_text": pa.string()}
    ),
    "lake_object": pa.schema(
        {
            "object_key": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us"),
        }
    ),
}

TEXTS = [
    *(
        None,
        "",
        "NA",
        "null",
        "Alpha",
        "alpha",
        "Alpha ",
        " ",
        "Caf\u00e9",
        "Cafe\u0301",
    ),
    *("Ａ", "\U0001f366", 'The "Best", Ices', '"', '""', "back\\slash\\", "#1"),
    *(
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "\n",
        "nul\0",
        "\ufeffmarked",
        "long " * 1500,
    ),
]
METHODS = ["cash", "card", None, "Card", "cash ", "card", "NA", "espèces"]
CENTS = [None, 0, 10, 10, 30, 250, 250, 499, 500, 700, 700, 1250, -50, -300, 123450]

# With OFFSETS applied, the last timestamp covers the DST gap in the test session's time zone.
BASE_TIMESTAMPS = [
    datetime(2025, 12, 27, 23),
    datetime(2025, 12, 31, 18),
    datetime(2026, 1, 2, 12),
    datetime(2026, 1, 4, 23),
    datetime(2026, 1, 5, 23),
    datetime(2026, 3, 8, 1),
]
OUTLIER_TIMESTAMPS = [
    datetime(1, 1, 1, 4),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2031, 1, 9, 12, 9),
    datetime(9999, 12, 30, 23),
]
OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 90, 120, 180)] + [
    timedelta(minutes=60, microseconds=1),
    timedelta(minutes=30, microseconds=-1),
]
DELAYS = [timedelta(hours=hours) for hours in (0, 1, 3, 24, 100, -2)] + [
    timedelta(hours=3, microseconds=1),
    timedelta(hours=24, microseconds=1),
    timedelta(microseconds=-1),
]

NUMBER_TEXTS = [
    *(
        None,
        "7",
        "7.0",
        "+7.00",
        " 007 ",
        "-7",
        "-0",
        "7.5",
        "12.345",
        "-0.005",
        "0.0049",
    ),
    *("7.", ".5", "1e3", "0x1", "1_0", "1,250", "７", "7\n", "\t7", "- 7", "Infinity"),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 50,
        "1." + "0" * 50,
    ),
]
TIME_TEXTS = [
    *(
        None,
        "2026-02-30 10:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 10:00:60",
        "2026-01-01",
    ),
    *(
        "2026-01-01T10:00:00",
        "2026-1-1 10:00:00",
        "2026-01-01 10:00:00.5",
        "0000-01-01 00:00:00",
    ),
    *(
        " 2026-01-01 10:00:00",
        "2026-01-01 10:00:00\n",
        "2024-02-29 23:59:59",
        "clock not set",
    ),
]
FLAG_TEXTS = [None, "0", "1", "1.0", "0.5", "-1", "-0.9", " 2 ", "00", "010", "NaN", ""]

OBJECT_KEYS = [
    "year=2025/month=9/day=30/hour=23/a.parquet",
    "archive/year=2025/month=10/day=01/hour=05/b.parquet",
    "year=2025/month=10/day=1/hour=5/_c.tmp",
    "year=2025/month=10/day=1/hour=6/empty.parquet",
    "year=2025/month=12/day=31/hour=189/d.PARQUET",
    "year=2025/month=10/day=1/hour=9/year=2027/month=1/day=1/hour=1/nested.parquet",
    "year=2026/month=11/day=31/hour=1/year=2027/month=1/day=1/hour=1/nested.parquet",
    "year=2026/month=12/day=1/hour=24/e.parquet",
    "year=0000/month=1/day=1/hour=1/f.parquet",
    "year=2026/month=12/day=1/g.parquet",
    "YEAR=2026/MONTH=3/DAY=1/HOUR=12/h.parquet",
    "year=２０２６/month=1/day=1/hour=1/i.parquet",
    "results/query.csv",
]


def rows(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp(base_timestamps: list[datetime] = BASE_TIMESTAMPS) -> datetime:
        return choice(base_timestamps) + choice(OFFSETS)

    def maybe_replace(value, edge_cases: list):
        return value if rng.random() < 0.8 else choice(edge_cases)

    def make_upload() -> tuple:
        sold_at = random_timestamp()
        return (
            maybe_replace(rng.randrange(100, 400), [None, 150, 150, 7]),
            maybe_replace(rng.randrange(len(TEXTS) - 1), [None, 999, 4, 4]),
            maybe_replace(rng.randrange(len(METHODS)), [None, 99, 0, 1]),
            choice(CENTS),
            maybe_replace(sold_at, [None, None, *OUTLIER_TIMESTAMPS]),
            sold_at + choice(DELAYS),
        )

    def make_sale() -> tuple:
        truck_id = maybe_replace(rng.randrange(1, 30), [4])
        method_id = choice([0, 1, 0, 1, 3])
        cents = choice(CENTS)
        return (
            maybe_replace(rng.randrange(250), [7]),
            random_timestamp(BASE_TIMESTAMPS[:4]),
            (
                None
                if cents is None or truck_id == 5
                else Decimal(cents) / choice([100, 100, 400])
            ),
            truck_id,
            maybe_replace(
                TEXTS[truck_id % len(TEXTS)], [None, None, TEXTS[(truck_id - 1) % 8]]
            ),
            maybe_replace(truck_id % 3 > 0, [True]),
            maybe_replace(truck_id % 6, [None, 2]),
            method_id,
            "voucher" if truck_id == 5 else METHODS[method_id],
        )

    def make_raw_row() -> dict[str, str | None]:
        return {
            "transaction_id": maybe_replace(
                str(rng.randrange(200, 320)), [*NUMBER_TEXTS, "NULL"]
            ),
            "sold_at": maybe_replace(
                f"{random_timestamp():%Y-%m-%d %H:%M:%S}", [*TIME_TEXTS, "N/A"]
            ),
            "total": choice([*NUMBER_TEXTS, *NULL_TOKENS]),
            "truck_id": maybe_replace("4", ["4.0", "NA", "x"]),
            "truck_name": choice(TEXTS),
            "has_card_reader": choice(FLAG_TEXTS),
            "fsa_rating": choice(NUMBER_TEXTS),
            "payment_method_id": maybe_replace("1", [" 2", "None"]),
            "payment_method": choice([*METHODS, "none", "None"]),
        }

    def make_csv_record(columns: list[str]) -> str:
        values = make_raw_row()
        fields = [values.get(name, choice(TEXTS)) or "" for name in columns]
        needs_quotes = [any(char in field for char in ',"\r\n') for field in fields]
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if must_quote or rng.random() < 0.1
                else field
            )
            for field, must_quote in zip(fields, needs_quotes)
        )

    sales_cols = list(SALES_COLUMNS)
    layouts = {
        "plain": sales_cols,
        "reversed": ["truck_description", *reversed(sales_cols)],
        "odd names": [*sales_cols, "total", "Total", "till.no", "file_name", ""],
        **{
            f"no {omitted}": [name for name in sales_cols if name != omitted]
            for omitted in sales_cols
        },
    }
    csv_files = {
        name: [
            ",".join(columns),
            *(make_csv_record(columns) for _ in range(15)),
            "",
            "77,2026-01-01 10:00:00",
        ]
        for name, columns in layouts.items()
    }
    header = ",".join(sales_cols)
    csv_files |= {
        "header only": [header, ""],
        "quoted header": ['"total","sold_at","a,b"', '5,2026-01-01 10:00:00,""'],
        "broken header": ['total,"sold_at', "5"],
        "surplus": [
            header,
            make_csv_record(sales_cols),
            make_csv_record(sales_cols) + ",",
        ],
        "bad quotes": [
            header,
            make_csv_record(sales_cols),
            '1,"open',
            '1,mis"placed',
            '"a"b,2',
            ' "a",2',
        ],
        "bad flag": ["transaction_id,has_card_reader", "1,1", ",yes"],
    }

    uploads = [make_upload() for _ in range(400)]
    sales = [make_sale() for _ in range(400)]
    extracts = [(*make_raw_row().values(), choice(BASE_TIMESTAMPS)) for _ in range(400)]
    return {
        "fact_transaction": uploads + uploads[:30],
        "lake_transaction": sales + sales[:30],
        "extracted_transaction": extracts + extracts[:30],
        "dim_truck": [
            (
                truck_id,
                name,
                choice(TEXTS),
                choice([None, 0, 1, 2, -1]),
                choice([None, 0, 3, 5]),
            )
            for truck_id, name in enumerate(TEXTS)
        ],
        "dim_payment_method": list(enumerate(METHODS)),
        "extract_csv": [
            (name, 3 + 2 * i, text)
            for name, records in csv_files.items()
            for i, text in reversed(list(enumerate(records)))
        ],
        "lake_object": [
            (key, 0 if "empty" in key else len(key), random_timestamp())
            for key in OBJECT_KEYS
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `output_dir` as Parquet. Any missing from `tables` is written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
