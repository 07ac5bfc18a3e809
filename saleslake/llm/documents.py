"""Document keys and helpers for joining operator results back to the input rows.

Operators work on narrow rows that carry a document's `KEY`: its id and a hash of its text. Rows
with the same id but different texts are therefore distinct documents, rows with the same id and
text are one document, and rows with a null id sort last.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from saleslake.functions.columns import column

KEY = ["doc", "variant"]
KEY_FIELDS = "doc long, variant long"
_NULL_ID_SENTINEL = 2**63 - 1
# `to_json` truncates timestamps to milliseconds by default, so distinct rows could share a digest.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def content_digest(text: Column) -> Column:
    """Return the SHA-256 of a text, for use as a join or grouping key in place of the text."""
    return unhex(sha2(text, 256))


def row_digest(docs: DataFrame) -> Column:
    """Return a SHA-256 over all columns, which matches only for identical rows."""
    other_cols = (column(name) for name in docs.columns if name != "text")
    fields = struct(
        content_digest(col("text").cast("string")).alias("text"), *other_cols
    )
    # Make the digest non-nullable, or a join would evaluate it again for its null check.
    return coalesce(
        content_digest(to_json(fields, _TIMESTAMP_FORMAT_OPTIONS)), lit(b"")
    )


def key_columns() -> dict[str, Column]:
    """Return the non-null `KEY` expressions, derived from `doc_id` and `text`."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)),
        "variant": xxhash64(text_or_empty()),
    }


def doc_id_of(doc: Column | str) -> Column:
    """Recover `doc_id` from the first key column, mapping the sentinel back to null."""
    return nullif(doc, lit(_NULL_ID_SENTINEL))


def keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `KEY` columns, any `extra_cols`, and `text` with nulls replaced by empty strings."""
    keys = (expr.alias(name) for name, expr in key_columns().items())
    return docs.select(*keys, *extra_cols, text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_on_expressions(
    docs: DataFrame,
    right: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "inner",
    first_by: Column | None = None,
) -> DataFrame:
    """Join `right` to `docs` on key expressions, avoiding column name collisions.

    `join_keys` maps each join column of `right` to an expression on `docs`. The other columns of
    `right` are added. With `first_by`, `docs` is deduplicated to the row with the smallest value
    per key. Map-side aggregation drops the rest before the shuffle, so skewed keys are safe.
    """
    aliases = {name: unique_column_name(docs, name) for name in right.columns}
    join_cols = [aliases[name] for name in join_keys]
    keyed = docs.withColumns({aliases[name]: expr for name, expr in join_keys.items()})
    if first_by is not None:
        first_row = min_by(struct(*map(column, docs.columns)), first_by)
        keyed = (
            keyed.groupBy(*join_cols)
            .agg(first_row.alias("first"))
            .select("first.*", *join_cols)
        )
    joined = keyed.join(right.toDF(*aliases.values()), join_cols, how)
    added_cols = {
        name: col(aliases[name]) for name in right.columns if name not in join_keys
    }
    return joined.withColumns(added_cols).drop(*aliases.values())
