"""Count tokens with a persistent cache, encoding each distinct text once per tokenizer.

The cache is a Parquet table of content digests and counts, partitioned by tokenizer version.
Each run joins its digests against that partition, encodes one document per missing digest, and
appends the new counts. A run with no cache misses neither shuffles nor encodes any text.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, raise_error

from saleslake.llm.documents import content_digest, doc_id_of, keyed_texts
from saleslake.llm.sharing import share
from saleslake.llm.vocabulary import Vocabulary
from saleslake.operators.balancing import join_group_aggregates
from saleslake.sources.location import Location
from saleslake.sources.scratch import ScratchFolder, materialize
from saleslake.sources.tables import write_table

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCache:
    """Cache of token counts for one vocabulary version, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str, vocabulary: Vocabulary) -> None:
        self.spark = spark
        self.vocabulary = vocabulary
        self._folder = Location(spark, path) / f"tokenizer={vocabulary.version}"
        self._folder.make_folder()

    def entries(self) -> DataFrame:
        """Read the cached (`digest`, `n_tokens`) rows. Concurrent runs may leave duplicates."""
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self._folder.uri)

    def add(self, texts: DataFrame) -> None:
        """Tokenize (`digest`, `text`) rows and append their counts to the cache."""
        broadcast_vocab = share(self.spark, self.vocabulary)

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = broadcast_vocab.value.count(batch["text"])
                yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

        counts = texts.select("digest", "text").mapInArrow(
            count_batch_tokens, _CACHE_SCHEMA
        )
        write_table(counts, self._folder.uri, "append")


def count_tokens(
    docs: DataFrame,
    cache: TokenCache,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each input row.

    Text is normalised before it is hashed and counted: null becomes empty, then `normalize` is
    applied if given. There is no other default normalisation, since case, whitespace and Unicode
    form all affect byte-level token counts. Null and duplicate ids are preserved. An interrupted
    run leaves only valid counts in the cache and is safe to retry.
    """
    texts = keyed_texts(docs)
    if normalize:
        texts = texts.withColumn("text", coalesce(normalize(col("text")), lit("")))
    texts = texts.withColumn("digest", content_digest(col("text")))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialize(texts.select("doc", "digest", n_bytes))

    distinct_digests = doc_digests.groupBy("digest").agg(F.min("doc").alias("doc"))
    with ScratchFolder(docs.sparkSession) as scratch:
        cache_misses, metrics = scratch.materialize_measured(
            distinct_digests.join(cache.entries(), "digest", "left_anti"),
            count=count("*"),
        )
        if metrics["count"]:
            # Include the id in the join key to spread duplicate texts across tasks and avoid skew.
            join_keys = ["doc", "digest"]
            cache.add(
                texts.join(cache_misses, join_keys, "left_semi").dropDuplicates(
                    join_keys
                )
            )

    counts = cache.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    n_tokens = coalesce(
        "n_tokens", raise_error("The token cache lost a count; run again")
    )
    joined = join_group_aggregates(doc_digests, counts, ["digest"], "left")
    return joined.select(
        doc_id_of("doc").alias("doc_id"), "n_bytes", n_tokens.alias("n_tokens")
    )
