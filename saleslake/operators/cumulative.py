"""Running totals and exact order statistics for groups that are too large for one task.

Each group is split into blocks, which are consecutive ranges of its sort column. One window sums
across the blocks of a group and another within each block, so no task processes a whole group.
Group keys and sort values must not be null. The input is read twice, so materialize it first if
it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exists,
    expr,
    floor,
    lit,
    when,
)

# Maps a group's size to a 1-based rank in ascending order.
RankFunction = Callable[[Column], Column]


def quantile_rank(quantile: Fraction) -> RankFunction:
    """Return a rank function that computes `ceil(quantile * n)` in exact integer arithmetic."""
    numerator = quantile.numerator
    denominator = quantile.denominator
    return lambda n: call_function(
        "div", n * numerator + (denominator - 1), lit(denominator)
    )


def amount_block(amount_col: str) -> Column:
    """Bucket amounts into blocks of ten currency units (at most 100,000 distinct amounts each)."""
    return floor(floor(amount_col) / 10)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    block: Column,
) -> DataFrame:
    """Add the `running_total` of `weight_col`, including the current row, and the `group_total`.

    Rows are ordered by `block` and then by `order_col`, which must be unique within a block.
    """
    bucketed_df = df.withColumn("_block", block)
    return _accumulate(
        bucketed_df,
        _block_offsets(bucketed_df, group_cols, weight_col),
        group_cols,
        order_col,
        weight_col,
    )


def values_at_ranks(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    block: Column,
    rank_fns: Mapping[str, RankFunction],
) -> DataFrame:
    """Return one row per group with the value at each named rank, in ascending order.

    `histogram_df` has one row per group and value, with a `count`. Only the blocks that contain a
    target rank are sorted.
    """
    bucketed_df = histogram_df.withColumn("_block", block)
    target_ranks = {
        name: rank_fn(col("group_total")) for name, rank_fn in rank_fns.items()
    }
    contains_target_rank = exists(
        array(*target_ranks.values()),
        lambda rank: (col("_before") < rank)
        & (rank <= col("_before") + col("_weight")),
    )
    offsets_df = _block_offsets(bucketed_df, group_cols, "count").where(
        contains_target_rank
    )
    agg_exprs = [
        F.min(when(col("running_total") >= rank, col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        _accumulate(bucketed_df, offsets_df, group_cols, value_col, "count")
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def exact_median(
    histogram_df: DataFrame, group_cols: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Return the median amount per group, averaging the two middle values for even counts."""
    median_rank = quantile_rank(Fraction(1, 2))
    rank_fns = {"_lower": median_rank, "_upper": lambda n: median_rank(n + 1)}
    bounds_df = values_at_ranks(
        histogram_df, group_cols, amount_col, amount_block(amount_col), rank_fns
    )
    return bounds_df.select(
        *group_cols, ((col("_lower") + col("_upper")) * expr("0.5")).alias(output_col)
    )


def _block_offsets(
    bucketed_df: DataFrame, group_cols: Sequence[str], weight_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    blocks_df = bucketed_df.groupBy(*group_cols, "_block").agg(
        F.sum(weight_col).alias("_weight")
    )
    return blocks_df.withColumns(
        {
            "_before": F.sum("_weight").over(group_window.orderBy("_block"))
            - col("_weight"),
            "group_total": F.sum("_weight").over(group_window),
        }
    )


def _accumulate(
    bucketed_df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
) -> DataFrame:
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed_df.join(offsets_df, [*group_cols, "_block"])
        .withColumn(
            "running_total", col("_before") + F.sum(weight_col).over(running_window)
        )
        .drop("_block", "_before", "_weight")
    )
