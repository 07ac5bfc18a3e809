"""Split an RFC 4180 record into fields.

`from_csv` requires a schema up front and silently repairs stray quotes. Staged files have varying
schemas, and malformed quoting must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers give linear match time and constant stack depth for fields of any length.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",]*+)'
_FIELD_WITH_STRAY_QUOTES = rf'(?:{_OPEN_FIELD}"|(?!"))[^,]*+'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(record, lit(","))
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD), regexp_extract_all(terminated, lit(f"({_FIELD}),"))
    )


def opens_field(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf"^(?:{_FIELD_WITH_STRAY_QUOTES},)*+{_OPEN_FIELD}\z"
    )


def closes_open_field(line: Column) -> Column:
    """Check whether a line starting inside a quoted field ends the record with valid quoting.

    Return false if the quoting is malformed, or null if a field is still open at the end of the line.
    """
    prefixed_line = concat(lit('"'), line)
    is_still_open = ~line.contains('"') | prefixed_line.rlike(
        rf"^(?:{_FIELD},)*+{_OPEN_FIELD}\z"
    )
    return when(~is_still_open, prefixed_line.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\r?\z"))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
