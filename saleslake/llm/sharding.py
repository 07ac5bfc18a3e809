"""Assign documents to shards of near-equal byte size using Karmarkar-Karp differencing.

Documents with identical text form a group that is never split across shards. The algorithm is
sequential, so it is applied hierarchically: each task partitions a block of groups into one bucket
per shard, and those buckets become the items of the next level, until the remaining items fit in
a single task. A few blocks pass through unmerged, so that the final level has small items with
which to balance the very large ones.
"""

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    crc32,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from saleslake.llm.documents import (
    join_on_expressions,
    content_digest,
    doc_id_of,
    keyed_texts,
    row_digest,
)
from saleslake.operators.ranking import with_position
from saleslake.sources.scratch import ScratchFolder, materialize

# Bytes that a record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16
_UNBUNDLED_BLOCKS = 2
_LAST_LEVEL_BLOCKS = 4
# Duplicates of a row are generated in chunks of this size to spread the work across tasks.
_COPIES_PER_PIECE = 256


def assign_shards(
    docs: DataFrame, num_shards: int, block_groups: int = 2048
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    The size is the text's UTF-8 length plus `RECORD_OVERHEAD_BYTES`. Slots are numbered from 0 in
    each shard, ordered by id with nulls last. Null text is treated as empty, and duplicate rows
    each get a slot in their group's shard. A group larger than the average shard size gets its own
    shard, and with fewer groups than shards the last shards stay empty. The result does not depend
    on input partitioning.
    """
    return _assign_slots(keyed_texts(docs), num_shards, block_groups).select(
        doc_id_of("doc").alias("doc_id"), "size", "text_crc32", "shard", "slot"
    )


def with_shards(
    docs: DataFrame, num_shards: int, block_groups: int = 2048
) -> DataFrame:
    """Add `shard` and `slot` columns, assigned as in `assign_shards`.

    Exact duplicate rows, such as those repeated by a dataset mix, are shuffled as a single row.
    """
    slots = _assign_slots(
        keyed_texts(docs, row_digest(docs).alias("row")), num_shards, block_groups
    )
    slot_range = struct(F.min("slot").alias("first"), F.max("slot").alias("last"))
    ranges = materialize(slots.groupBy("row", "shard").agg(slot_range.alias("slot")))
    return _explode_slots(
        join_on_expressions(docs, ranges, {"row": row_digest(docs)}, first_by=lit(0))
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with a contiguous slot range per file."""
    sharded = with_shards(docs, num_shards).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def largest_differencing(sizes: Sequence[int], num_parts: int) -> list[int]:
    """Return each item's part index, with parts numbered by descending total size.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between heaviest and lightest part are merged, pairing the heaviest part of one with the
    lightest of the other, until one remains. A partial partition stores its non-empty parts as
    (load, representative item).
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # Each side's heaviest parts fill the other's empty parts; the rest are merged pairwise.
        unpaired_first = num_parts - len(second)
        unpaired_second = num_parts - len(first)
        combined = first[:unpaired_first] + second[:unpaired_second]
        for (load, item), (other_load, other_item) in zip(
            first[unpaired_first:], reversed(second[unpaired_second:]), strict=True
        ):
            combined.append((load + other_load, item))
            merges.append((other_item, item))
        combined.sort(reverse=True)
        min_load = combined[-1][0] if len(combined) == num_parts else 0
        heapq.heappush(heap, (min_load - combined[0][0], tiebreaker, combined))

    assignments = [0] * len(sizes)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for other_item, item in reversed(merges):
        assignments[other_item] = assignments[item]
    return assignments


def _assign_slots(texts: DataFrame, num_shards: int, block_groups: int) -> DataFrame:
    """Assign a `shard` and `slot` to each row, ordering slots by the non-text columns."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    order_cols = texts.drop("text").columns
    text_stats = texts.select(
        *order_cols,
        # A unique tiebreaker lets the sort split duplicate rows across tasks.
        monotonically_increasing_id().alias("row_no"),
        content_digest(col("text")).alias("item"),
        (octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
    )
    with ScratchFolder(texts.sparkSession) as scratch:
        stats_df = scratch.materialize(text_stats)
        groups = stats_df.groupBy("item").agg(F.sum("size").alias("size"))
        # A level only reduces the item count if each block has far more items than output buckets.
        assignments = _balance_shards(
            groups, num_shards, max(block_groups, 8 * num_shards), scratch
        )
        sharded = stats_df.join(scratch.materialize(assignments), "item").drop("item")
        numbered = with_position(sharded, [*order_cols, "row_no"], within=["shard"])
    return numbered.withColumn("slot", col("position") - 1)


def _explode_slots(df: DataFrame) -> DataFrame:
    """Explode each row into one row per slot from `slot.first` to `slot.last`, inclusive."""
    first = col("slot.first")
    last = col("slot.last")

    def build_chunk(start: Column) -> Column:
        end = least(start + _COPIES_PER_PIECE - 1, last)
        return struct(start.alias("first"), end.alias("last"))

    chunks = transform(sequence(first, last, lit(_COPIES_PER_PIECE)), build_chunk)
    is_single_chunk = last - first < _COPIES_PER_PIECE
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    chunked = (
        df.where(~is_single_chunk)
        .withColumn("slot", explode(chunks))
        .repartition(parallelism, "slot")
    )
    ranges = df.where(is_single_chunk).union(chunked)
    return ranges.withColumn("slot", explode(sequence(first, last)))


def _balance_shards(
    items: DataFrame, num_shards: int, block_size: int, scratch: ScratchFolder
) -> DataFrame:
    """Recursively balance (`item`, `size`) rows across shards and return (`item`, `shard`)."""
    items, metrics = scratch.materialize_measured(items, count=count("*"))
    num_blocks = -(-metrics["count"] // block_size)
    if num_blocks <= _LAST_LEVEL_BLOCKS:
        parts = _split_blocks(
            items.withColumn("block", lit(0).cast("long")), num_shards
        )
        return parts.select("item", col("part").alias("shard"))

    with_block = items.withColumn(
        "block", pmod(xxhash64("item", lit(num_blocks)), lit(num_blocks))
    )
    is_passthrough = col("block") < _UNBUNDLED_BLOCKS
    bucket_id = concat_ws("/", lit(metrics["count"]), "block", "part").cast("binary")
    bucketed = _split_blocks(with_block.where(~is_passthrough), num_shards).select(
        "item", "size", bucket_id.alias("up")
    )
    passthrough = with_block.where(is_passthrough).select(
        "item", "size", col("item").alias("up")
    )
    members = scratch.materialize(bucketed.unionByName(passthrough))
    buckets = members.groupBy(col("up").alias("item")).agg(F.sum("size").alias("size"))
    bucket_shards = _balance_shards(
        buckets, num_shards, block_size, scratch
    ).withColumnRenamed("item", "up")
    return members.join(bucket_shards, "up").select("item", "shard")


def _split_blocks(items: DataFrame, num_parts: int) -> DataFrame:
    def split_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        assignments = largest_differencing(block["size"].to_pylist(), num_parts)
        return block.append_column("part", pa.array(assignments, pa.int32()))

    schema = "item binary, size long, block long, part int"
    return items.groupBy("block").applyInArrow(split_block, schema)
