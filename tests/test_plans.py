"""Test physical plans for column pruning, predicate pushdown and skew handling."""

import re
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from saleslake.audits import extracts, identity, storage
from saleslake.models.tiers import spend_tiers
from saleslake.operators.balancing import join_group_aggregates, spread
from saleslake.operators.cleaning import clean_extracts
from saleslake.operators.components import component_roots
from saleslake.operators.dedup import dedup_transactions, drop_existing_transactions
from saleslake.queries.common import read_lake_sales, read_staged_extracts
from saleslake.reports import payments, rankings, revenue
from saleslake.session import session_settings
from saleslake.sources import scratch
from saleslake.sources.tables import read_star, read_table
from tests.support import at, make_df

# Makes a few megabytes behave like a table that is far too large to broadcast.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


def plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir):
    sales = read_lake_sales(spark, sample_dir)
    hourly_plan = plan(revenue.hourly_revenue(sales))
    assert (
        "ReadSchema: struct<sold_at:timestamp_ntz,total:decimal(18,4)>" in hourly_plan
    )
    assert hourly_plan.count("Exchange") == 1 and "partial_sum" in hourly_plan
    assert "EqualTo(payment_method,card)" in plan(payments.amounts_for_method(sales))


def test_outlier_id_does_not_cause_full_history_scan(spark, sample_dir):
    batch = make_df(
        spark, "transaction_id bigint", [(key,) for key in [5, *range(9000, 9500)]]
    )
    lookup_plan = plan(
        drop_existing_transactions(batch, read_lake_sales(spark, sample_dir), span=9494)
    )
    pushed_bounds = re.findall(r"OrEqual\(transaction_id,(\d+)\)", lookup_plan)
    assert pushed_bounds == ["5", "5", "9000", "9499"]
    assert "ReadSchema: struct<transaction_id:bigint>" in lookup_plan


def test_dimensions_are_broadcast_only_below_threshold(spark, sample_dir):
    assert plan(read_star(spark, sample_dir).joined()).count("BroadcastHashJoin") == 2
    with session_settings(spark, LARGE_CLUSTER_CONF):
        assert "Broadcast" not in plan(read_star(spark, sample_dir).joined())


def test_dedup_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    deduplicated = dedup_transactions(read_lake_sales(spark, sample_dir))
    _, map_side_plan = plan(deduplicated).split("Exchange")
    assert "partial_min" in map_side_plan


@pytest.mark.parametrize(
    "report",
    [
        rankings.revenue_by_truck,
        rankings.weekly_truck_ranking,
        payments.payment_amount_stats,
        payments.spend_distribution,
        identity.attribute_history,
    ],
)
def test_ordered_reports_have_no_single_partition_stage(
    spark, sample_dir, monkeypatch, report
):
    plans, write_table = [], scratch.write_table

    def write_table_spy(df: DataFrame, path: str) -> DataFrame:
        plans.append(plan(df))
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    plans.append(plan(report(read_lake_sales(spark, sample_dir))))
    assert "Sort [" in "".join(plans) and "lake_transaction" in "".join(plans)
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", "".join(plans))


def test_cleaning_parses_id_and_timestamp_once(spark, sample_dir):
    cleaning_plan = plan(clean_extracts(read_staged_extracts(spark, sample_dir)))
    assert (
        cleaning_plan.count("RLIKE(transaction_id")
        == cleaning_plan.count("RLIKE(sold_at")
        == 1
    )


def test_file_validation_uses_skew_join_in_default_session(spark):
    records = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS file_name",
        "id AS record_no",
        "sha(string(id)) AS record_text",
    )
    settings = LARGE_CLUSTER_CONF | {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"
    }
    with session_settings(spark, settings):
        files = extracts.validate_files(records)
        assert len(files.collect()) == 500
        assert "skew=true" in plan(files)


def test_object_key_is_parsed_once_despite_hour_filter(spark, sample_dir):
    partitions = storage.lake_partitions(read_table(spark, sample_dir, "lake_object"))
    parse_nodes = [
        node for node in plan(partitions).splitlines() if "regexp_extract" in node
    ]
    assert len(parse_nodes) == 1


def test_join_group_aggregates_uses_skew_join_for_hot_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(90_000, numPartitions=8).select(key, xxhash64("id").alias("value"))
    with session_settings(spark, LARGE_CLUSTER_CONF):
        joined = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 90_000
        assert "skew=true" in plan(joined)


def test_history_merges_duplicates_into_one_version_across_partitions(spark):
    duplicates = spark.range(90_000, numPartitions=8).selectExpr(
        "1L AS truck_id",
        "TIMESTAMP_NTZ '2026-03-01 10:00:00' AS sold_at",
        "7L AS transaction_id",
        "if(id = 5, 'Bravo', 'Alpha') AS truck_name",
        "5 AS fsa_rating",
        "true AS has_card_reader",
    )
    assert sorted(identity.attribute_history(duplicates).collect()) == [
        (1, 1, "Alpha", 5, True, at("10:00"), at("10:00"), 89_999),
        (1, 2, "Bravo", 5, True, at("10:00"), None, 1),
    ]


@pytest.mark.parametrize("size", [30_000, 90_000])
def test_history_bounds_rows_per_sort_task_regardless_of_input_size(
    spark, monkeypatch, size
):
    sales = spark.range(size, numPartitions=8).selectExpr(
        "1L AS truck_id",
        "TIMESTAMP_NTZ '2026-03-01 10:00:00' + INTERVAL 1 HOUR * (id DIV 10000) AS sold_at",
        "id AS transaction_id",
        "'Alpha' AS truck_name",
        "int(id DIV 10000 % 2) AS fsa_rating",
        "true AS has_card_reader",
    )
    rows_per_task = []
    write_table = scratch.write_table

    def write_table_spy(runs: DataFrame, path: str) -> DataFrame:
        task_counts = (
            runs.withColumn("task", spark_partition_id()).groupBy("task").sum("rows")
        )
        rows_per_task.extend(row_count for _, row_count in task_counts.collect())
        return write_table(runs, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    history = identity.attribute_history(sales, slice_rows=2_000)
    assert sum(rows_per_task) == size and max(rows_per_task) < 3_000
    start_times = [at(f"{10 + i}:00") for i in range(size // 10_000)]
    assert sorted(history.collect()) == [
        (1, i + 1, "Alpha", i % 2, True, start, end, 10_000)
        for i, (start, end) in enumerate(pairwise([*start_times, None]))
    ]


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert spread(df) is df
    assert 2 * spread(df.coalesce(1)).rdd.getNumPartitions() >= parallelism


def test_scratch_folder_is_created_under_checkpoint_root_and_deleted_on_exit(spark):
    with scratch.ScratchFolder(spark) as scratch_folder:
        assert scratch_folder.materialize(spark.range(3)).count() == 3
        assert scratch_folder.name in scratch.get_checkpoint_root(spark).children()
    assert not scratch_folder.location.exists()


def test_scratch_tables_are_cleaned_up_between_iterations_and_on_scope_exit(
    spark, sample_dir
):
    checkpoint_root = Path(scratch.get_checkpoint_root(spark).uri.removeprefix("file:"))
    initial_table_count = len(list(checkpoint_root.glob("*/table-*")))
    with scratch.scratch_scope():
        assert (
            component_roots(spark.range(40).selectExpr("id", "id + 1 AS next")).count()
            == 40
        )
        assert spend_tiers(read_lake_sales(spark, sample_dir)).count() > 0
        assert len(list(checkpoint_root.glob("*/table-*"))) == initial_table_count + 3
    assert len(list(checkpoint_root.glob("*/table-*"))) == initial_table_count


def test_cluster_requires_configured_checkpoint_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
