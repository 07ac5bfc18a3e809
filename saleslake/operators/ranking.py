"""Assign ordered row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from saleslake.operators.balancing import join_group_aggregates
from saleslake.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_cols: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `position`, sorted by `order_cols`, in each group of non-null `within` keys.

    A `row_number` window would sort the whole fleet in one task. Instead, a distributed sort
    range-partitions the rows, each partition numbers its own rows, and only the partition counts
    are collected to compute offsets. `order_cols` must not produce ties.
    """
    sorted_df = df.orderBy(*within, *order_cols)
    indexed_df = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    row_index = col("position").bitwiseAND(2**_ROW_BITS - 1)

    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    partition_offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    ranked_df = indexed_df.withColumn("position", partition_offset + row_index)
    if not within:
        return ranked_df

    group_offsets_df = ranked_df.groupBy(*within).agg(
        (F.min("position") - 1).alias("_before")
    )
    group_position = (col("position") - col("_before")).alias("position")
    return join_group_aggregates(ranked_df, group_offsets_df, within).select(
        *df.columns, group_position
    )
