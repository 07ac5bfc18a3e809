"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Nearby vectors rank a set of pivots in a similar order (Amato and Savino, "Approximate similarity
search in metric spaces using inverted files", 2008). Each vector is therefore represented by its
ordered nearest pivots, and added to each pivot's posting list with that pivot's rank. A query reads
only the posting lists of its own nearest pivots to compute Spearman's footrule distance. The
closest candidates by that distance are then reranked by exact cosine similarity.

Distinct rows are hash-partitioned into segments of bounded size, each with its own inverted file,
so a frequent pivot, vector or id cannot cause task skew. Queries run against the segments in blocks.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from saleslake.llm.arrays import lengths_to_offsets, concat_ranges
from saleslake.sources.scratch import ScratchFolder, materialize

_VECTORS_PER_PRODUCT = 512
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. `pivots` limits the size of the sample that is collected and broadcast.

    Each vector stores its `prefix` nearest pivots. A query reranks `rerank` candidates per segment.
    """

    pivots: int = 4096
    prefix: int = 128
    segment_rows: int = 4096
    rerank: int = 160
    seed: int = 0


@dataclass(frozen=True)
class PermutationIndex:
    """A nearest neighbour index over (`vec_id`, `embedding`) rows.

    Rows are excluded from both indexing and querying if the id is null, or if the vector is null,
    is all zeros, contains a null or non-finite value, or does not have the most common dimension.
    Rows with the same id count as one candidate or query, scored by their best match.
    """

    entries: DataFrame  # `vec_id`, `embedding` and the ordered `nearest_pivots`
    pivots: Broadcast[np.ndarray]
    size: int
    settings: IndexConfig

    @classmethod
    def build(cls, vectors: DataFrame, settings: IndexConfig = IndexConfig()) -> Self:
        """Sample distinct vectors as pivots and index all valid rows."""
        valid_vectors = _filter_valid_vectors(vectors)
        length = (
            valid_vectors.agg(mode(F.size("embedding"), deterministic=True)).first()[0]
            or 0
        )
        valid_vectors = valid_vectors.where(F.size("embedding") == length)
        hashed = valid_vectors.withColumn(
            "draw", xxhash64(lit(settings.seed), "embedding")
        )
        pivot_hashes = (
            hashed.select("draw").distinct().orderBy("draw").limit(settings.pivots)
        )
        sample = (
            hashed.join(broadcast(pivot_hashes), "draw")
            .dropDuplicates(["draw"])
            .toArrow()
        )
        pivots = _l2_normalize(
            _to_matrix(sample.sort_by("draw")["embedding"], length)
        ).astype(np.float32)
        pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
        entries, metrics = ScratchFolder(vectors.sparkSession).materialize_measured(
            _build_index_entries(valid_vectors, pivots, settings.prefix),
            rows=count("*"),
        )
        return cls(entries, pivots, metrics["rows"], settings)

    def search(self, queries: DataFrame, k: int, exact: bool = False) -> DataFrame:
        """Return each query's top `k` matches: `query_id`, one-based `rank`, `vec_id` and `score`.

        The score is the cosine similarity of the original vectors in double precision, with ties
        broken by smallest id. A query never matches its own id. Set `exact` for brute-force search.
        """
        settings = self.settings
        length = self.pivots.value.shape[1]
        valid_queries = _filter_valid_vectors(queries).where(
            F.size("embedding") == length
        )
        shortlist = None if exact else max(settings.rerank, k)

        def search_segment(asked: pa.Table, segment: pa.Table) -> pa.Table:
            return _search_segment(
                asked, segment.sort_by("vec_id"), length, k, shortlist
            )

        with ScratchFolder(queries.sparkSession) as scratch:
            query_entries, metrics = scratch.materialize_measured(
                _build_index_entries(valid_queries, self.pivots, settings.prefix),
                rows=count("*"),
            )
            num_blocks = max(1, -(-metrics["rows"] // settings.segment_rows))
            num_segments = max(1, -(-self.size // settings.segment_rows))
            query_entries = query_entries.withColumns(
                {
                    "block": _hash_partition_id(num_blocks),
                    "segment": _explode_partition_ids(num_segments),
                }
            )
            index_entries = self.entries.withColumns(
                {
                    "block": _explode_partition_ids(num_blocks),
                    "segment": _hash_partition_id(num_segments),
                }
            )
            tiles = query_entries.groupBy("block", "segment").cogroup(
                index_entries.groupBy("block", "segment")
            )
            matches = tiles.applyInArrow(search_segment, _FOUND).repartition("query_id")
            pairs = matches.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score")
            )
            rank_window = Window.partitionBy("query_id").orderBy(
                desc("score"), "vec_id"
            )
            ranked = pairs.select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            return materialize(ranked.where(col("rank") <= k))

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return recall@k of `search` against exact search, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", lit(1.0).alias("found")
        )
        ground_truth = self.search(queries, k, exact=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            coalesce(avg(coalesce("found", lit(0.0))), lit(1.0))
        ).first()[0]


class InvertedFile:
    """Posting lists mapping each pivot to the vectors whose prefix contains it, and its rank there."""

    def __init__(self, nearest_pivots: np.ndarray) -> None:
        self._vectors, self._prefix = nearest_pivots.shape
        order = np.argsort(nearest_pivots, axis=None, kind="stable")
        self._rows, ranks = np.divmod(order, self._prefix)
        self._places = ranks.astype(np.int32)
        self._offsets = lengths_to_offsets(np.bincount(nearest_pivots.ravel()))

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance, ranking missing pivots just after the prefix."""
        prefix = self._prefix
        starts = self._offsets.take(query_pivots, mode="clip")
        lengths = self._offsets.take(query_pivots + 1, mode="clip") - starts
        postings = concat_ranges(starts, lengths)
        max_ranks = np.maximum(
            self._places[postings], np.arange(prefix, dtype="i4").repeat(lengths)
        )
        # Each shared pivot subtracts 2 * (prefix - max rank) from the distance of disjoint prefixes.
        weighted_overlap = np.bincount(
            self._rows[postings], prefix - max_ranks, self._vectors
        )
        return prefix * (prefix + 1) - 2 * weighted_overlap.astype(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id", "embedding"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(lists: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), length)


def _rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two and return the scaled vectors and their L2 norms.

    The scaling is exact and avoids overflow and underflow when squaring.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = _rescale(vectors)
    return vectors / norms[:, None]


def _build_index_entries(
    rows: DataFrame, pivots: Broadcast[np.ndarray], prefix: int
) -> DataFrame:
    """Deduplicate rows and add their `nearest_pivots`."""
    num_pivots, length = pivots.value.shape
    prefix = min(prefix, num_pivots)

    @arrow_udf("array<int>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        vectors = _l2_normalize(_to_matrix(embeddings, length)).astype(np.float32)
        nearest = np.empty((len(vectors), prefix), np.int32)
        for start in range(0, len(vectors), _VECTORS_PER_PRODUCT):
            batch = slice(start, start + _VECTORS_PER_PRODUCT)
            distances = -vectors[batch] @ pivots.value.T
            top_indices = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            order = np.take_along_axis(distances, top_indices, axis=1).argsort(axis=1)
            nearest[batch] = np.take_along_axis(top_indices, order, axis=1)
        offsets = pa.array(np.arange(len(vectors) + 1) * prefix, pa.int32())
        return pa.ListArray.from_arrays(offsets, nearest.ravel())

    return rows.distinct().withColumn(
        "nearest_pivots", find_nearest_pivots("embedding")
    )


def _search_segment(
    asked: pa.Table, segment: pa.Table, length: int, k: int, shortlist: int | None
) -> pa.Table:
    """Return the top `k` matches in `segment` for each query in `asked`.

    The segment must be sorted by id. `shortlist` is the number of candidates to rerank, or None to
    score every vector.
    """
    best_scores: dict[tuple[int, int], float] = {}
    if len(asked) and len(segment):
        ids = segment["vec_id"].to_numpy()
        prefix = len(segment["nearest_pivots"][0])
        vectors, norms = _rescale(_to_matrix(segment["embedding"], length))
        postings = InvertedFile(_to_matrix(segment["nearest_pivots"], prefix))
        # Rows with duplicate ids must not crowd other candidates out of the shortlist.
        num_duplicates = len(ids) - len(np.unique(ids))
        for query_id, query_pivots, query, query_norm in zip(
            asked["vec_id"].to_pylist(),
            _to_matrix(asked["nearest_pivots"], prefix),
            *_rescale(_to_matrix(asked["embedding"], length)),
            strict=True,
        ):
            rows = np.flatnonzero(ids != query_id)
            if shortlist and (num_candidates := shortlist + num_duplicates) < len(rows):
                sort_keys = postings.footrule(query_pivots)[rows] * len(ids) + rows
                rows = rows[np.argpartition(sort_keys, num_candidates)[:num_candidates]]
            scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * query_norm)
            for i in np.lexsort((rows, -scores))[: k + num_duplicates]:
                pair = (query_id, int(ids[rows[i]]))
                best_scores[pair] = max(
                    float(scores[i]), best_scores.get(pair, -np.inf)
                )
    pairs = np.array(list(best_scores), np.int64).reshape(-1, 2)
    scores = np.array(list(best_scores.values()), np.float64)
    return pa.table({"query_id": pairs[:, 0], "vec_id": pairs[:, 1], "score": scores})
