"""Deduplicate transactions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, struct

from saleslake.functions.columns import column
from saleslake.operators.balancing import join_group_aggregates

_ID_BUCKETS = 64


def sortable_row(columns: Sequence[str]) -> Column:
    """Build a struct that sorts ascending by each column in turn, with nulls last."""
    fields = []
    for index, name in enumerate(columns):
        fields += [column(name).isNull().alias(f"_is_null_{index}"), column(name)]
    return struct(*fields)


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key, sorted by `order_cols` and then the other columns, nulls last.

    Any `order_cols` missing from `df` are ignored. `count_as` names an extra column holding the
    row count per key. This uses an aggregate rather than a window, so partial aggregation reduces
    a heavily duplicated key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    sort_cols = list(
        dict.fromkeys(
            [*(name for name in order_cols if name in value_cols), *value_cols]
        )
    )
    count_exprs = [count("*").alias(count_as)] if count_as else []
    deduped_df = df.groupBy(*key_cols).agg(
        F.min(sortable_row(sort_cols)).alias("_first"), *count_exprs
    )
    first_row = col("_first")
    output_cols = [
        name if name in key_cols else first_row[name].alias(name) for name in df.columns
    ]
    return deduped_df.select(*output_cols, *([count_as] if count_as else []))


def dedup_transactions(sales_df: DataFrame) -> DataFrame:
    """Return the earliest row of each transaction, with its original row count in `copies`.

    Without an id column, duplicates cannot be identified and all rows are kept.
    """
    if "transaction_id" not in sales_df.columns:
        return sales_df.withColumn("copies", lit(1).cast("bigint"))
    return first_per_key(sales_df, ["transaction_id"], ["sold_at"], count_as="copies")


def drop_existing_transactions(
    batch_df: DataFrame, existing_df: DataFrame, span: int | None
) -> DataFrame:
    """Return the batch rows whose transaction id is not in `existing_df`.

    The batch is read several times; `span` is its `id_span`.
    """
    existing_ids_df = filter_to_batch_ids(
        existing_df.select("transaction_id"), batch_df, span
    ).distinct()
    return batch_df.join(existing_ids_df, "transaction_id", "left_anti")


def filter_to_batch_ids(
    existing_df: DataFrame, batch_df: DataFrame, span: int | None
) -> DataFrame:
    """Return the existing rows whose transaction id is in the batch.

    Ids increase over time, so a batch contains one dense id range plus a few re-sent outliers.
    Filtering on those ranges lets predicate pushdown use Parquet statistics to skip nearly all of
    a large history.
    """
    predicates = (
        col("transaction_id").between(*bounds) for bounds in _id_ranges(batch_df, span)
    )
    candidates_df = existing_df.where(reduce(or_, predicates, lit(False)))
    return join_group_aggregates(
        candidates_df,
        batch_df.select("transaction_id").distinct(),
        ["transaction_id"],
        "semi",
    )


def id_span() -> Column:
    """Return an aggregate of the maximum id minus the minimum, for `drop_existing_transactions`."""
    return F.max("transaction_id").cast("decimal(20,0)") - F.min("transaction_id")


def _id_ranges(batch_df: DataFrame, span: int | None) -> list[list[int]]:
    """Return at most 33 inclusive ranges that cover all ids in the batch."""
    id_col = col("transaction_id").cast("bigint")
    bucket = shiftright(id_col, (int(span or 0) // _ID_BUCKETS).bit_length())
    buckets_df = (
        batch_df.where(id_col.isNotNull())
        .groupBy(bucket)
        .agg(F.min(id_col), F.max(id_col))
    )
    ranges, prev_bucket_id = [], None
    for bucket_id, min_id, max_id in sorted(buckets_df.collect()):
        if prev_bucket_id == bucket_id - 1:
            ranges[-1][1] = max_id
        else:
            ranges.append([min_id, max_id])
        prev_bucket_id = bucket_id
    return ranges
