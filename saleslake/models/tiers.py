"""Cluster each payment method's sale amounts into low, middle and high tiers."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    when,
)

from saleslake.operators.cumulative import (
    amount_block,
    quantile_rank,
    with_running_total,
)
from saleslake.sources.scratch import IterationCheckpoint, ScratchFolder, materialize

# Quantiles of each payment method's amounts used as the initial cluster centres.
INITIAL_QUANTILES = (Fraction(1, 6), Fraction(1, 2), Fraction(5, 6))
MAX_ITERATIONS = 20

_TIERS = range(1, len(INITIAL_QUANTILES) + 1)


def spend_tiers(sales: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Cluster each payment method's amounts by k-medians, returning one row per non-empty tier.

    Each amount is assigned to its nearest centre, with ties going to the lower tier, and each
    centre is then updated to the lower median of its amounts. A tier is a contiguous range of the
    sorted amounts, so the cumulative histogram is computed once and iterations only look up ranks.
    """
    valid_sales = sales.where(col("total").isNotNull())
    with ScratchFolder(sales.sparkSession) as scratch:
        counts = scratch.materialize(
            valid_sales.groupBy("payment_method", "total").count()
        )
        histogram = materialize(
            with_running_total(
                counts, ["payment_method"], "total", "count", amount_block("total")
            )
        )
    initial_centres = [
        _amount_at_rank(quantile_rank(q)(col("group_total"))) for q in INITIAL_QUANTILES
    ]
    state = histogram.groupBy("payment_method").agg(
        array(*initial_centres).alias("moved_to")
    )

    update_centres = _make_k_medians_step(histogram)
    num_changed = count_if(col("centres") != col("moved_to"))
    checkpoint = IterationCheckpoint()
    for _ in range(max_iterations):
        observation = Observation()
        state = checkpoint.advance(
            update_centres(state).observe(
                observation, num_changed.alias("methods_moving")
            )
        )
        if not observation.get["methods_moving"]:
            break

    return (
        histogram.join(state, "payment_method")
        .withColumn("tier", _nearest_tier())
        .groupBy(
            "payment_method",
            "tier",
            element_at("moved_to", col("tier")).alias("centre"),
        )
        .agg(
            F.sum("count").alias("transactions"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )


def _make_k_medians_step(histogram: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one k-medians iteration on a state DataFrame.

    The state holds each payment method's previous (`centres`) and updated (`moved_to`) centres.
    """
    median_ranks, medians = [], []
    for tier in _TIERS:
        count = when(col("tier") == tier, col("count"))
        count_below = F.min(col("running_total") - count)
        median_ranks.append(count_below + quantile_rank(Fraction(1, 2))(F.sum(count)))
        median = _amount_at_rank(element_at("middles", tier))
        medians.append(coalesce(median, element_at("centres", tier)))
    ranks_col = array(median_ranks).alias("middles")
    new_centres = array(medians).alias("moved_to")
    nearest_tier = _nearest_tier()
    keys = ["payment_method", "centres"]

    def update_centres(state: DataFrame) -> DataFrame:
        centres = state.selectExpr("payment_method", "moved_to AS centres")
        assigned = histogram.join(centres, "payment_method").withColumn(
            "tier", nearest_tier
        )
        ranks_df = assigned.groupBy(keys).agg(ranks_col)
        return histogram.join(ranks_df, "payment_method").groupBy(keys).agg(new_centres)

    return update_centres


def _amount_at_rank(rank: Column) -> Column:
    return F.min(when(col("running_total") >= rank, col("total")))


def _nearest_tier() -> Column:
    distances = array(
        *(F.abs(col("total") - element_at("centres", tier)) for tier in _TIERS)
    )
    return array_position(distances, array_min(distances)).cast("int")
