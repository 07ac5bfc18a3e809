"""Cluster exact and near-duplicate documents.

Identical texts are first deduplicated into one node. Nodes that share an Order MinHash sketch are
candidates, and clusters are the connected components of the candidate pairs verified by sequence
alignment. Buckets are never capped or expanded into all their pairs:

1. The earliest node in each bucket is its leader and is aligned with the other members. This
   resolves nearly every group of duplicates with one alignment per member.
2. A bucket is unresolved if its other nodes still span several components. A node can link to
   another component only if enough of its shingles occur outside its own. Filtering on that count
   prunes documents that only share boilerplate, without losing any edges.
3. Unresolved buckets with the same leader overlap heavily, so they are partitioned into blocks
   together. The first block is compared with every other block, which connects any dense group the
   leader missed. Each task processes a tile (a pair of blocks) and returns only the edges that
   merge components.
4. Nodes that remain in different components are compared block by block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from saleslake.llm.arrays import list_array, chunk_slices
from saleslake.llm.documents import (
    KEY,
    KEY_FIELDS,
    join_on_expressions,
    content_digest,
    doc_id_of,
    key_columns,
    keyed_texts,
    row_digest,
)
from saleslake.llm.hash_filter import bloom_join
from saleslake.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from saleslake.operators.balancing import join_group_aggregates
from saleslake.operators.components import component_roots
from saleslake.sources.scratch import ScratchFolder, materialize, scratch_scope

# Per-text overhead in shingles, since a tile's runtime also grows with its number of texts.
_SHINGLES_PER_TEXT = 500
_SKETCHED = f"{KEY_FIELDS}, digest binary, size long, buckets array<long>"
_LINKS = "node long, other long"


def near_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), tile_shingles: int = 500_000
) -> DataFrame:
    """Return `doc_id`, its cluster's `class_id` and `is_duplicate` for each input row.

    A cluster is identified by its smallest id, and all its other documents are duplicates. Case and
    punctuation are ignored. Null text is treated as empty, and texts without words only match
    identical texts. Rows with the same id and text count as one document. Null ids sort last, and a
    cluster containing only null ids has a null id. `tile_shingles` limits memory per task and does
    not affect the result.
    """
    return _assign_clusters(docs, method, tile_shingles).select(
        doc_id_of("doc").alias("doc_id"),
        doc_id_of("first.doc").alias("class_id"),
        (struct(*KEY) != col("first")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), tile_shingles: int = 500_000
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_clusters`.

    Ties between rows with the same id and text are broken the same way regardless of partitioning.
    """
    canonical_keys = (
        _assign_clusters(docs, method, tile_shingles).select("first.*").distinct()
    )
    return join_on_expressions(
        docs, canonical_keys, key_columns(), first_by=row_digest(docs)
    )


def _assign_clusters(
    docs: DataFrame, method: OrderMinHash, tile_shingles: int
) -> DataFrame:
    """Return each row's key along with the key of the `first` document in its cluster."""
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    result_folder = ScratchFolder(spark)
    with scratch_scope():
        hashed_texts = texts.withColumn("digest", content_digest(col("text")))
        rows = materialize(hashed_texts.mapInArrow(partial(_sketch, method), _SKETCHED))
        nodes = materialize(_distinct_texts(rows))
        followers = materialize(_bucket_followers(nodes))
        candidates = followers.select(
            explode(array("node", "leader")).alias("node")
        ).distinct()
        candidates = materialize(
            nodes.join(candidates, "node").select("node", *KEY, "size")
        )
        texts = materialize(
            bloom_join(texts, candidates, KEY).dropDuplicates(KEY).drop(*KEY)
        )

        roots = _find_components(followers, texts, method, tile_shingles)
        clustered = _with_roots(nodes.select("node", "digest", *KEY), roots)
        canonical_keys = clustered.groupBy("root").agg(
            F.min(struct(*KEY)).alias("first")
        )
        cluster_lookup = join_group_aggregates(
            clustered, canonical_keys, ["root"]
        ).select("digest", "first")
        return result_folder.materialize(
            rows.join(cluster_lookup, "digest").select(*KEY, "first")
        )


def _find_components(
    followers: DataFrame, texts: DataFrame, method: OrderMinHash, tile_shingles: int
) -> DataFrame:
    """Return the connected components of verified candidate pairs as (`node`, `root`) rows."""
    roots = component_roots(_links_to_leaders(followers, texts, method))
    members = _filter_cross_component_keys(_with_roots(followers, roots), "bucket")
    members = materialize(members.drop("bucket").distinct())
    if members.isEmpty():
        return roots

    members = members.join(_filter_linkable_members(members, texts, method), "node")
    first_pass_partners = when(col("block") == 0, col("blocks")).otherwise(1)
    # The main component's blocks are numbered last and are never paired with each other.
    full_pass_partners = when(col("in_main"), col("side_blocks")).otherwise(
        col("blocks")
    )
    for partners in (first_pass_partners, full_pass_partners):
        members = materialize(_assign_blocks(members, tile_shingles / 2))
        if members.isEmpty():
            break
        roots = component_roots(
            roots.union(_links_in_tiles(members, partners, texts, method))
        )
        unresolved = members.where(col("block") > 0).select("leader", "node", "size")
        members = _with_roots(unresolved, roots)
    return roots


def _sketch(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            shingles = method.shingle(batch["text"][rows])
            sketches = method.sketch(shingles).view(np.int64)
            buckets = list_array(
                np.arange(len(sketches) + 1) * method.sketches, sketches.ravel()
            )
            metadata = batch[rows].drop_columns("text")
            with_size = metadata.append_column(
                "size", pa.array(np.diff(shingles.offsets))
            )
            yield with_size.append_column("buckets", buckets)


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the earliest key. `node` ids are only stable once materialized."""
    shared_cols = (first(name).alias(name) for name in ("variant", "size", "buckets"))
    deduplicated = rows.groupBy("digest").agg(F.min("doc").alias("doc"), *shared_cols)
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return a (`bucket`, `leader`, `node`) row for each non-leader node in each bucket."""
    members = nodes.where("size > 0").select(
        explode("buckets").alias("bucket"), "node", "doc"
    )
    leaders = (
        members.groupBy("bucket")
        .agg(min_by("node", "doc").alias("leader"), count("*").alias("nodes"))
        .where(col("nodes") > 1)
    )
    with_leader = join_group_aggregates(members, leaders, ["bucket"])
    return with_leader.where(col("node") != col("leader")).select(
        "bucket", "leader", "node"
    )


def _links_to_leaders(
    followers: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    other_texts = texts.select("node", "size", "text").toDF(
        "other", "other_size", "other_text"
    )
    size_cols = ("size", "other_size")
    return (
        followers.select("node", col("leader").alias("other"))
        .distinct()
        .join(texts, "node")
        .join(other_texts, "other")
        .where(
            least(*size_cols) + ROUNDING_TOLERANCE
            >= method.threshold * greatest(*size_cols)
        )
        .mapInArrow(partial(_align_pairs, method), _LINKS)
    )


def _align_pairs(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            pairs = batch[rows]
            shingles = method.shingle(
                pa.concat_arrays([pairs["text"], pairs["other_text"]])
            )
            num_pairs = len(pairs)
            is_similar = [
                bool(method.are_similar(shingles, i, num_pairs + i))
                for i in range(num_pairs)
            ]
            yield pairs.select(["node", "other"]).filter(is_similar)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one component."""
    key_flags = rows.groupBy(key).agg((F.min("root") != F.max("root")).alias("differ"))
    return join_group_aggregates(rows, key_flags.where("differ"), [key], "left_semi")


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return `node` and `size` for members sharing enough shingles with other components to match."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                shingles = method.shingle(batch["text"][rows])
                shingle_lists = list_array(
                    shingles.offsets, shingles.labelled.view(np.int64)
                )
                yield batch[rows].select(["node", "root"]).append_column(
                    "shingles", shingle_lists
                )

    candidates = members.select("node", "root").distinct().join(texts, "node")
    shingled = candidates.mapInArrow(
        extract_shingles, "node long, root long, shingles array<long>"
    )
    shingles = materialize(shingled).select(
        "node", "root", explode("shingles").alias("shingle")
    )
    overlap_counts = (
        _filter_cross_component_keys(shingles, "shingle").groupBy("node").count()
    )
    meets_threshold = col("count") + ROUNDING_TOLERANCE >= method.threshold * col(
        "size"
    )
    return materialize(
        overlap_counts.join(texts, "node").where(meets_threshold).select("node", "size")
    )


def _assign_blocks(members: DataFrame, shingles_per_block: float) -> DataFrame:
    """Hash-partition each leader's members into blocks, dropping groups with only one component.

    The largest component is the main one. The others share the first `side_blocks` blocks.
    """
    weight = F.sum(col("size") + _SHINGLES_PER_TEXT)
    layout = (
        members.groupBy("leader", "root")
        .agg(weight.alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("main_root"),
            ceil(F.max("weight") / shingles_per_block).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / shingles_per_block).alias(
                "side_blocks"
            ),
        )
        .where(col("side_blocks") > 0)
    )
    side_blocks = col("side_blocks")
    node_hash = xxhash64("node")
    in_main = col("root") == col("main_root")
    main_block = side_blocks + pmod(node_hash, "main_blocks")
    return join_group_aggregates(members, layout, ["leader"]).withColumns(
        {
            "in_main": in_main,
            "blocks": side_blocks + col("main_blocks"),
            "block": when(in_main, main_block).otherwise(pmod(node_hash, side_blocks)),
        }
    )


def _links_in_tiles(
    members: DataFrame, partners: Column, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find edges between roots by pairing each member's block with the first `partners` blocks."""

    def find_edges(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same edges.
        return _link_tile(tile.sort_by("node"), method)

    return (
        members.join(texts.drop("size"), "node")
        .withColumn("partner", explode(sequence(lit(0), partners - 1)))
        .where(col("block") != col("partner"))
        .withColumn("tile", array_sort(array("block", "partner")))
        .select("leader", "tile", "node", "root", "text")
        .groupBy("leader", "tile")
        .applyInArrow(find_edges, _LINKS)
    )


def _link_tile(tile: pa.Table, method: OrderMinHash) -> pa.Table:
    """Build a spanning forest of similar pairs, skipping alignment for already connected texts."""
    roots = tile["root"].to_numpy()
    shingles = method.shingle(tile["text"].combine_chunks())
    sizes = np.diff(shingles.offsets)
    unique_shingles, shingle_ids = np.unique(shingles.labelled, return_inverse=True)
    unique_roots, root_counts = np.unique(roots, return_counts=True)

    component = roots.copy()
    is_unvisited = np.ones(len(roots), bool)
    edges = []
    for row in np.flatnonzero(roots != unique_roots[root_counts.argmax()]):
        is_unvisited[row] = False
        has_shingle = np.zeros(len(unique_shingles), np.int32)
        has_shingle[shingle_ids[shingles.of_text(row)]] = 1
        overlap = np.add.reduceat(has_shingle[shingle_ids], shingles.offsets[:-1])
        is_candidate = is_unvisited & (
            overlap + ROUNDING_TOLERANCE
            >= method.threshold * np.maximum(sizes, sizes[row])
        )
        for other in np.flatnonzero(is_candidate & (component != component[row])):
            if component[other] != component[row] and method.are_similar(
                shingles, row, other
            ):
                edges.append((roots[row], roots[other]))
                component[component == component[other]] = component[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])
