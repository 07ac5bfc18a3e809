"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in
shared storage, so losing an executor recomputes at most one stage. Stages keep, drop or duplicate
whole rows and pass unknown columns through. Empty input produces empty output. See each stage's
operator for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm.decontamination import drop_contaminated
from saleslake.llm.language import drop_rejected, train_language_model
from saleslake.llm.mixing import mix, word_sizes
from saleslake.llm.near_duplicates import drop_near_duplicates
from saleslake.llm.queries import SHARDS, plan_production_mix
from saleslake.llm.sharding import with_shards
from saleslake.sources.scratch import ScratchFolder, scratch_scope
from saleslake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and drop texts with no letters or a low-confidence prediction.

    Unlabelled rows are filtered by the same rules, and existing labels are not modified.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Upsampled rows keep their original id.
    """
    return mix(docs, plan_production_mix(word_sizes(docs)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `slot`. Identical texts share a shard; null text is treated as empty."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, retaining only the final checkpoint."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with scratch_scope():
            docs = checkpoint.materialize(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
