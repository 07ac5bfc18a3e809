"""Mitigate data skew and low parallelism where Spark does not do so automatically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from saleslake.functions.columns import computed_once

# A hash table of this many 64-bit keys takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
SALT_BUCKETS = 64


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer partitions than cores, such as that of a small file.

    Use before expensive per-row work, such as writing CSV. Large inputs already have enough
    partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows, allowing for skewed join keys.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys, so the first key is recomputed to force one.
    """
    return df.join(
        agg_df.withColumn(keys[0], computed_once(col(keys[0]))), list(keys), how
    )


def semi_join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose key exists in a dimension table.

    Intended for stateful streams, which have no adaptive skew handling. Up to `max_broadcast_keys`
    keys are broadcast. Above that, the join is salted to spread hot keys across partitions.
    """
    keys = dimension.select(key)
    if keys.count() <= max_broadcast_keys:
        return df.join(broadcast(keys), key, "left_semi")
    salted_keys = keys.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    return salted_df.join(salted_keys.hint("merge"), [key, "_salt"], "left_semi").drop(
        "_salt"
    )
