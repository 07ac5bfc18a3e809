"""Detect benchmark contamination in training documents, including edited copies.

1. Count the benchmark's words over the whole corpus to estimate the surprisal of each n-gram. Rare
   n-grams become seeds, as does the rarest one in each short window of an item.
2. Join documents to the seeds. A fixed-size Bloom filter drops nearly all document n-grams before
   the shuffle, and the join removes false positives, so the benchmark may be of any size.
3. Use each seed hit to locate a candidate passage, and align it with the item by Smith-Waterman.

A passage repeated in many documents inflates its own word frequencies. Seeds are therefore spread
over the whole item, so that an excerpt remains detectable however often it has leaked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    log2,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    struct,
    when,
)

from saleslake.llm.alignment import MATCH, local_alignment_score
from saleslake.llm.arrays import list_array, merge_spans, chunk_slices
from saleslake.llm.documents import (
    KEY,
    KEY_FIELDS,
    join_on_expressions,
    doc_id_of,
    key_columns,
    keyed_texts,
    text_or_empty,
)
from saleslake.llm.hash_filter import BloomFilter, broadcast_filter, bloom_join
from saleslake.llm.words import split_words
from saleslake.operators.balancing import join_group_aggregates
from saleslake.sources.scratch import ScratchFolder, materialize


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of `seed_words` words is a seed if its total surprisal reaches `rare_bits`, unless it
    is a template: one that occurs at least `template_uses` times in the benchmark, such as a shared
    instruction. The rarer half of each item is always seeded, as is the rarest non-template n-gram
    in each window of `stretch_words` words. An alignment must score the equivalent of `min_share`
    of the item's words, at least `min_words` (or all of a shorter item), capped at `enough_words`.
    """

    seed_words: int = 3
    rare_bits: float = 30.0
    template_uses: int = 10
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    @property
    def stretch_words(self) -> int:
        """The number of consecutive words left intact when an edit splits the shortest leak."""
        return max(min(self.min_words, self.enough_words) // 2 + 1, self.seed_words)

    def needed_score(self, item_length: int) -> float:
        """Return the minimum Smith-Waterman score for an item of this length to count as leaked."""
        required_words = max(
            self.min_share * item_length, min(self.min_words, item_length)
        )
        return MATCH * min(required_words, self.enough_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id` and `score` for each pair of document and leaked item.

    `benchmark` has an `item_id` and a `text`. The score is 1 for a copy that differs only in case,
    spacing and punctuation. Null texts are treated as empty, and items shorter than a seed never
    match. Rows with the same id and text count once in either table, and null ids are preserved.
    """
    leaks = _compute_leaks(docs, benchmark, matching)
    return leaks.select(doc_id_of("doc").alias("doc_id"), "item_id", "score")


def contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `item_id` and `score` per input row.

    Ties are broken by the smallest item id. Clean documents have a null item id and a score of 0.
    """
    best_match = F.min(
        struct((-col("score")).alias("order"), "item_id", "score")
    ).alias("best")
    leak_stats = (
        _compute_leaks(docs, benchmark, matching)
        .groupBy(*KEY)
        .agg(best_match, count("*").alias("items"))
    )
    return join_group_aggregates(
        keyed_texts(docs).select(*KEY), leak_stats, KEY, "left"
    ).select(
        doc_id_of("doc").alias("doc_id"),
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.score", lit(0.0)).alias("score"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving other rows unchanged."""
    contaminated_keys = materialize(
        _compute_leaks(docs, benchmark, matching).select(*KEY).distinct()
    )
    return join_on_expressions(docs, contaminated_keys, key_columns(), "left_anti")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    texts = keyed_texts(docs)
    distinct_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    with ScratchFolder(docs.sparkSession) as scratch:
        items = scratch.materialize(
            distinct_items.withColumn("item", monotonically_increasing_id())
        )
        item_words = scratch.materialize(
            items.select("item", "text").mapInArrow(
                partial(_extract_item_words, matching),
                "item long, words array<long>, grams array<long>",
            )
        )
        seeds = scratch.materialize(
            _select_rare_seeds(item_words, texts, matching, scratch)
        )
        hits = texts.mapInArrow(
            partial(_find_seed_hits, broadcast_filter(seeds, "gram"), matching),
            f"{KEY_FIELDS}, gram long, found_at long",
        )
        starts = collect_set(col("found_at") - col("place")).alias("starts")
        candidates = scratch.materialize(
            hits.join(seeds, "gram")
            .groupBy(*KEY, "item")
            .agg(starts)
            .join(item_words.drop("grams"), "item")
            .groupBy(*KEY)
            .agg(collect_list(struct("item", "words", "starts")).alias("suspects"))
        )
        leaks = bloom_join(texts, candidates, KEY).mapInArrow(
            partial(_align_candidates, matching),
            f"{KEY_FIELDS}, item long, score double",
        )
        return materialize(
            leaks.distinct().join(items, "item").select(*KEY, "item_id", "score")
        )


def _extract_item_words(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's word hashes and the n-gram hash at each position (null if incomplete)."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            words = split_words(batch["text"][rows])
            ngrams, is_complete = words.grams(matching.seed_words)
            flat_arrays = pa.array(words.hashes.view("i8")), pa.array(
                ngrams.view("i8"), mask=~is_complete
            )
            list_arrays = [list_array(words.offsets, values) for values in flat_arrays]
            yield pa.record_batch(
                [batch["item"][rows], *list_arrays], ["item", "words", "grams"]
            )


def _select_rare_seeds(
    item_words: DataFrame,
    texts: DataFrame,
    matching: MatchConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return one row per seed: `gram`, `item` and `place` (its word offset in the item)."""
    exploded = (
        item_words.select("item", posexplode(arrays_zip("words", "grams")))
        .select("item", "pos", "col.words", "col.grams")
        .toDF("item", "place", "word", "gram")
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, broadcast_filter(exploded, "word")),
        "word long, count long",
    )
    counts, metrics = scratch.materialize_measured(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        total=F.sum("count"),
    )
    word_surprisal = log2(
        ((metrics["total"] or 0) + 1) / (coalesce("count", lit(0)) + 1)
    )
    item_window = Window.partitionBy("item")
    surprisal = F.sum(word_surprisal).over(
        item_window.orderBy("place").rowsBetween(0, matching.seed_words - 1)
    )
    ngrams = join_group_aggregates(exploded, counts, ["word"], "left").withColumn(
        "bits", surprisal
    )
    template_flags = exploded.groupBy("gram").agg(
        (count("*") >= matching.template_uses).alias("template")
    )
    is_rare = (col("bits") >= matching.rare_bits) & ~col("template")

    # Store each full window's rarest position on its first row; n-grams look back to check for it.
    max_offset = matching.stretch_words - matching.seed_words
    lookahead = item_window.orderBy("place").rowsBetween(0, max_offset)
    lookback = item_window.orderBy("place").rowsBetween(-max_offset, 0)
    candidate = when(~col("template"), struct("bits", "place"))
    rarest_position = when(
        count("*").over(lookahead) > max_offset,
        F.max(candidate).over(lookahead)["place"],
    )
    is_rarest = array_contains(collect_list("rarest").over(lookback), col("place"))
    return (
        join_group_aggregates(ngrams, template_flags, ["gram"])
        .withColumn("rarest", rarest_position)
        .withColumn("is_rarest", is_rarest)
        .withColumn(
            "rarer_share",
            percent_rank().over(item_window.orderBy("template", desc("bits"))),
        )
        .where(is_rare | col("is_rarest") | (col("rarer_share") <= 0.5))
        .select("gram", "item", "place")
    )


def _count_words(
    wanted: Broadcast[BloomFilter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of words that pass the filter, totalling the rest under a null key."""
    for batch in filter(len, batches):
        matched_hashes, total = [], 0
        for rows in chunk_slices(batch["text"]):
            hashes = split_words(batch["text"][rows]).hashes
            matched_hashes.append(hashes[wanted.value.may_contain(hashes)])
            total += len(hashes)
        words, counts = np.unique(np.concatenate(matched_hashes), return_counts=True)
        words = pa.concat_arrays(
            [pa.array(words.view(np.int64)), pa.nulls(1, pa.int64())]
        )
        yield pa.record_batch(
            {"word": words, "count": np.append(counts, total - counts.sum())}
        )


def _find_seed_hits(
    seeds: Broadcast[BloomFilter],
    matching: MatchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            words = split_words(batch["text"][rows])
            ngrams, is_complete = words.grams(matching.seed_words)
            hits = np.flatnonzero(is_complete & seeds.value.may_contain(ngrams))
            row_idx = words.offsets.searchsorted(hits, "right") - 1
            yield pa.record_batch(
                {name: batch[name][rows].take(row_idx) for name in KEY}
                | {
                    "gram": ngrams[hits].view(np.int64),
                    "found_at": hits - words.offsets[row_idx],
                }
            )


def _align_candidates(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            chunk, leaks = batch[rows], []
            words = split_words(chunk["text"])
            for row_idx, candidates in enumerate(chunk["suspects"].to_pylist()):
                for candidate in candidates:
                    item = np.array(candidate["words"], np.int64).view(np.uint64)
                    score = _best_alignment_score(
                        item, words.of_text(row_idx), np.sort(candidate["starts"])
                    )
                    if score >= matching.needed_score(len(item)):
                        leaks.append(
                            (row_idx, candidate["item"], score / (MATCH * len(item)))
                        )
            if leaks:
                row_idx, item, score = map(pa.array, zip(*leaks, strict=True))
                keys = {name: chunk[name].take(row_idx) for name in KEY}
                yield pa.record_batch(keys | {"item": item, "score": score})


def _best_alignment_score(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> int:
    """Return the best score over candidate passages, each padded by the item length on both ends."""
    passages = merge_spans(np.maximum(starts - len(item), 0), starts + 2 * len(item))
    return max(
        local_alignment_score(item, text[start:end])
        for start, end in zip(*passages, strict=True)
    )
