"""Reconstruct truck name and attribute history, since the source stores only current values."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from saleslake.operators.balancing import join_group_aggregates
from saleslake.operators.components import component_roots
from saleslake.sources.scratch import materialize

TRACKED_COLUMNS = ("truck_name", "fsa_rating", "has_card_reader")

# Sorting a partition of this size takes a few hundred megabytes of memory.
ROWS_PER_PARTITION = 1_000_000


def attribute_history(
    sales: DataFrame, slice_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Build SCD Type 2 history per truck, with a new `version` whenever TRACKED_COLUMNS change.

    A window partitioned by truck would sort all sales of the busiest truck in one task. To avoid
    that skew, sales are range-partitioned evenly into up to about `slice_rows` rows each. Runs of
    unchanged values are detected within each partition, then merged across partition boundaries
    using one summary row per truck and partition.
    """
    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(sales.count() / slice_rows))
    local_runs = materialize(_runs_within_partitions(sales, num_partitions))
    truck_window = Window.partitionBy("truck_id").orderBy("slice")
    continues_run = (
        col("opening").eqNullSafe(lag("closing").over(truck_window)).cast("int")
    )
    offsets = (
        local_runs.groupBy("truck_id", "slice")
        .agg(
            min_by("values", "run").alias("opening"),
            max_by("values", "run").alias("closing"),
            F.max("run").alias("runs"),
        )
        .withColumn("new_runs", col("runs") - continues_run)
        .withColumn("shift", F.sum("new_runs").over(truck_window) - col("runs"))
        .select("truck_id", "slice", "shift")
    )
    # Also emit each run under the previous version, which uses its start time as `valid_to`.
    version = col("shift") + col("run")
    is_own_version = col("role") == 0
    return (
        local_runs.join(offsets, ["truck_id", "slice"])
        .select("*", posexplode(array(version, version - 1)).alias("role", "version"))
        .where(col("version") > 0)
        .groupBy("truck_id", "version")
        .agg(
            F.min(when(is_own_version, col("values"))).alias("values"),
            F.min(when(is_own_version, col("started_at"))).alias("valid_from"),
            F.min(when(~is_own_version, col("started_at"))).alias("valid_to"),
            F.sum(when(is_own_version, col("rows"))).alias("row_count"),
        )
        .select(
            "truck_id", "version", "values.*", "valid_from", "valid_to", "row_count"
        )
    )


def identity_groups(sales: DataFrame, trucks: DataFrame) -> DataFrame:
    """Group trucks that have ever shared a name, which reports grouped by name would conflate.

    Groups are connected components over shared names. Each truck is linked only to the smallest
    id that has used the same name, which avoids a quadratic number of edges for common names.
    """
    columns = ["truck_id", "truck_name"]
    truck_names = materialize(
        sales.select(columns).unionByName(trucks.select(columns)).distinct()
    )
    named_trucks = truck_names.where(col("truck_name").isNotNull())
    min_id_by_name = named_trucks.groupBy("truck_name").agg(
        F.min("truck_id").alias("first_holder")
    )
    roots = component_roots(
        join_group_aggregates(named_trucks, min_id_by_name, ["truck_name"]).drop(
            "truck_name"
        )
    )

    # Each name belongs to exactly one group, so count it once, under its smallest truck id.
    members = (
        truck_names.select("truck_id", lit(0).alias("names"))
        .union(min_id_by_name.select("first_holder", lit(1)))
        .groupBy("truck_id")
        .agg(F.sum("names").alias("names"))
        .join(roots.withColumnRenamed("node", "truck_id"), "truck_id", "left")
        .withColumn("group_id", coalesce("root", "truck_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_trucks"), F.sum("names").alias("group_names")
    )
    return join_group_aggregates(members, group_sizes, ["group_id"]).select(
        "truck_id", *group_sizes.columns
    )


def _runs_within_partitions(sales: DataFrame, num_partitions: int) -> DataFrame:
    sort_keys = ["sold_at", "transaction_id", *map(asc_nulls_last, TRACKED_COLUMNS)]
    partition_window = Window.partitionBy("truck_id", "slice").orderBy(*sort_keys)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_changed = ~col("values").eqNullSafe(lag("values").over(partition_window))
    return (
        # The input partition id breaks ties, so exact duplicates can span range partitions.
        sales.select("truck_id", "sold_at", "transaction_id", *TRACKED_COLUMNS)
        .withColumn("split", spark_partition_id())
        .repartitionByRange(num_partitions, "truck_id", *sort_keys, "split")
        .withColumns(
            {"slice": spark_partition_id(), "values": struct(*TRACKED_COLUMNS)}
        )
        # Keep one task per range partition; the window's own shuffle would use a fixed task count.
        .repartitionById(num_partitions, "slice")
        .withColumn("changed", has_changed)
        .withColumn("run", count_if("changed").over(cumulative_window))
        .groupBy("truck_id", "slice", "run", "values")
        .agg(F.min("sold_at").alias("started_at"), count("*").alias("rows"))
    )
