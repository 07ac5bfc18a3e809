"""Queries that run each operator on a full table in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from saleslake.llm.decontamination import contamination
from saleslake.llm.language import predicted_language, train_language_model
from saleslake.llm.line_chunks import remove_repeated_chunks
from saleslake.llm.mixing import cyclic_weights, plan_mix, with_repeats, word_sizes
from saleslake.llm.near_duplicates import near_duplicate_clusters
from saleslake.llm.permutation_index import PermutationIndex
from saleslake.llm.pii.candidates import KINDS
from saleslake.llm.pii.examples import generate_synthetic_examples
from saleslake.llm.pii.model import train_pii_model
from saleslake.llm.pii.spans import find_pii
from saleslake.llm.repeated_spans import remove_repeated_spans
from saleslake.llm.sharding import assign_shards
from saleslake.llm.token_counts import TokenCache, count_tokens
from saleslake.llm.vocabulary import Vocabulary
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.tables import read_table

SHARDS = 40
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
NEIGHBOURS = 5
QUERY_EVERY = 50


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = train_language_model(docs.where(~held_out))
    prediction = predicted_language(spark, model, col("text"))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def plan_production_mix(sizes: DataFrame) -> DataFrame:
    """Plan a data mix with a budget of 1.5 times the corpus and at most two epochs per source."""
    return plan_mix(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_BUDGET_SHARE, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    sizes = word_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    mixed = with_repeats(sizes, plan_production_mix(sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document. Without a `cache_dir` the cache starts empty."""
    vocabulary = Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
    cache = TokenCache(
        spark, cache_dir or ScratchFolder(spark).path("token_cache"), vocabulary
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), cache)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-aligned item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, benchmark)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal counts and a digest for each document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's spans of personal data, with counts and a digest of the certain ones."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    model = train_pii_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_pii(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return PermutationIndex.build(vectors).search(queries, NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_clusters(read_table(spark, data_dir, "documents"))
