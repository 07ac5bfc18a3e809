"""Shared SQL fragments. Each is a CTE unless noted otherwise."""

# Column lists.
SALES_SELECT_LIST = """transaction_id, sold_at, total::DOUBLE AS total, truck_id, truck_name,
    has_card_reader, fsa_rating, payment_method_id, payment_method"""
HOUR_SELECT_LIST = """year(sold_at)::INT AS year, month(sold_at)::INT AS month,
    day(sold_at)::INT AS day, hour(sold_at)::INT AS hour"""

# Expressions.
REVENUE = "coalesce(sum(total), 0)"
NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')"
NUMBER_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"


def text(value: str) -> str:
    """Build an expression that converts null tokens to NULL."""
    return f"CASE WHEN {value} NOT IN {NULL_TOKENS} THEN {value} END"


def whole(value: str, sql_type: str = "BIGINT") -> str:
    """Build an expression that parses a string as an integer."""
    return rf"TRY_CAST(regexp_extract({value}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS {sql_type})"


def time(value: str) -> str:
    """Build an expression that parses a timestamp only if it round-trips to the same string."""
    parsed = f"try_strptime({value}, '%Y-%m-%d %H:%M:%S')"
    round_trips = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {value}"
    return f"CASE WHEN {round_trips} AND year({parsed}) >= 1 THEN {parsed} END"


def bad_flag(value: str) -> str:
    """Build an expression that checks whether a value is present but non-numeric."""
    return f"coalesce(NOT regexp_full_match({text(value)}, {NUMBER_PATTERN}), false)"


def ratio_expr(amount: str, count: str) -> str:
    """Build an expression that divides `amount` by `count` so that equivalent fractions compare equal."""
    return f"(({amount}) * 10000)::DOUBLE / nullif(({count})::DOUBLE * 10000, 0)"


def format_ratio_expr(numerator: str, denominator: str = "1") -> str:
    """Build an expression that formats an exact ratio as `1,234.50`, rounding half to even."""
    dividend = f"(abs({numerator}) * 100000)::HUGEINT"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * 1000)"
    rounds_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    hundredths = f"({dividend} // {divisor} + ({rounds_up})::INT)::BIGINT"
    sign = f"CASE WHEN {numerator} < 0 AND {hundredths} > 0 THEN '-' ELSE '' END"
    return f"({sign} || format('{{:,}}.{{:02d}}', {hundredths} // 100, {hundredths} % 100))"


# Column list that cleans and casts the staged string columns.
CLEANED_TEXT = f"""{whole("transaction_id")} AS transaction_id, {time("sold_at")} AS sold_at,
    CASE WHEN regexp_full_match(total, {NUMBER_PATTERN})
         THEN (TRY_CAST(total AS DECIMAL(18, 2))::DECIMAL(30, 2) * 0.01)::DECIMAL(18, 4)
    END AS total,
    {whole("truck_id")} AS truck_id, {text("truck_name")} AS truck_name,
    coalesce(regexp_matches(split_part(has_card_reader, '.', 1), '[1-9]'), false)
        AS has_card_reader,
    {whole("fsa_rating", "INT")} AS fsa_rating,
    {whole("payment_method_id")} AS payment_method_id,
    coalesce({text("payment_method")}, 'unknown') AS payment_method"""

CLEANED_EXTRACTS = f"""
parsed_extracts AS (SELECT {CLEANED_TEXT}, extracted_at FROM extracted_transaction),
cleaned_extracts AS (
    SELECT * FROM parsed_extracts WHERE transaction_id IS NOT NULL AND sold_at IS NOT NULL)"""

JOINED = """
joined AS (
    SELECT transaction_id, sold_at, total, truck_id, truck_name, has_card_reader, fsa_rating,
           payment_method_id, payment_method, uploaded_at, truck_description
    FROM fact_transaction
    JOIN dim_truck USING (truck_id) JOIN dim_payment_method USING (payment_method_id))"""

LOADABLE = f"""{JOINED},
loadable AS (
    SELECT * REPLACE (
        (total::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 4) AS total,
        coalesce(has_card_reader <> 0, false) AS has_card_reader,
        coalesce(payment_method, 'unknown') AS payment_method)
    FROM joined WHERE transaction_id IS NOT NULL AND sold_at IS NOT NULL)"""

# Predicate on `loadable`.
NOT_IN_LAKE = "transaction_id NOT IN (SELECT transaction_id FROM lake_transaction)"


def first_uploads_sql(condition: str = "true") -> str:
    """Build CTEs that filter loadable rows by `condition` and keep each transaction's earliest upload."""
    return f"""{LOADABLE},
survivors AS (
    SELECT * FROM loadable WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY uploaded_at, sold_at, total NULLS LAST, truck_id, payment_method_id) = 1)"""


OBJECT_HOURS = r"""
object_folders AS (
    SELECT *, regexp_extract(object_key, 'year=(\d{4})/month=(\d\d?)/day=(\d\d?)/hour=(\d\d?)',
                             ['y', 'm', 'd', 'h']) AS folder
    FROM lake_object),
object_hours AS (
    SELECT *, CASE WHEN folder.y <> '0000' THEN try_strptime(
        concat_ws(' ', folder.y, folder.m, folder.d, folder.h), '%Y %m %d %H') END AS partition_hour
    FROM object_folders)"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

CSV_BODIES = f"""
csv_fields AS (
    SELECT *, record_no = min(record_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(record_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN list_transform(
            regexp_extract_all(record_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM extract_csv),
csv_headers AS (SELECT file_name, coalesce(fields, []) AS names FROM csv_fields WHERE is_header),
csv_bodies AS (
    SELECT file_name, record_no, names, coalesce(len(fields) > len(names), true) AS malformed,
           CASE WHEN NOT malformed THEN fields END AS fields
    FROM csv_fields JOIN csv_headers USING (file_name)
    WHERE NOT is_header AND record_text <> '')"""


def csv_value(column_name: str) -> str:
    """Build an expression that looks up a `csv_bodies` field by its header name."""
    return text(f"fields[list_position(names, '{column_name}')]")
