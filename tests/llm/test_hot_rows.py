"""Data skew tests: copies of a heavily duplicated row must not all end up in one task."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from saleslake.llm.decontamination import contamination
from saleslake.llm.line_chunks import remove_repeated_chunks
from saleslake.llm.near_duplicates import drop_near_duplicates
from saleslake.llm.pii.examples import generate_synthetic_examples
from saleslake.llm.pii.model import BoostingConfig, train_pii_model
from saleslake.llm.pii.spans import find_pii
from saleslake.llm.repeated_spans import remove_repeated_spans
from saleslake.llm.sharding import assign_shards, with_shards
from saleslake.session import session_settings
from saleslake.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import make_df

COPIES = 6000
HOT_ID = 0
TEXTS = [
    "\n".join(generate_text((i // 2, line), 4) for line in range(8)) for i in range(20)
]

# Make Spark plan a small table like a large one, without forcing skew join optimization.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(HOT_ID, TEXTS[0])] * COPIES + list(enumerate(TEXTS, 1))
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield materialize(documents(spark, rows))


def leaks(docs: DataFrame) -> DataFrame:
    items = make_df(docs.sparkSession, "item_id long, text string", [(1, TEXTS[0])])
    return contamination(docs, items)


def personal_data(docs: DataFrame) -> DataFrame:
    model = train_pii_model(
        generate_synthetic_examples(docs.sparkSession, 200), BoostingConfig(trees=2)
    )
    # The email address is synthetic test data.
    return find_pii(
        docs.withColumn("text", concat("text", lit(" ann@example.org"))), model
    )


OPERATORS = {
    "line chunks": remove_repeated_chunks,
    "repeated spans": remove_repeated_spans,
    "leaks": leaks,
    "personal data": personal_data,
    "slots": lambda docs: assign_shards(docs, 3),
    "sharded rows": lambda docs: with_shards(docs, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_spread_across_tasks(docs, name):
    result = OPERATORS[name](docs).withColumn("task", spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in result if row.doc_id == HOT_ID)
    assert len(result) == COPIES + len(TEXTS) and rows_per_task.total() == COPIES
    assert max(rows_per_task.values()) < 0.7 * COPIES


def test_assigns_unique_slot_to_each_duplicate(docs):
    shard_rows = with_shards(docs, 3).where(col("shard") == 0).orderBy("slot").collect()
    assert [row.slot for row in shard_rows] == list(range(COPIES + 2))
    assert [row.doc_id for row in shard_rows] == [HOT_ID] * COPIES + [1, 2]


def test_drops_duplicates_before_shuffling_text(docs, capsys):
    deduplicated_df = drop_near_duplicates(docs)
    deduplicated_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "partial_min_by" in pre_shuffle_plan
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        HOT_ID,
        *range(3, len(TEXTS), 2),
    ]
