"""Deduplicate repeated multi-line passages across a corpus using content-defined chunking.

A candidate boundary occurs wherever a rolling hash of the last few line hashes is divisible by
`average_lines`. It is accepted unless it would produce too short a chunk, so copies of a passage
are chunked identically between their first and last common boundaries. Only fingerprints are
shuffled to find candidate duplicates. Candidates are then compared byte for byte, and the first
occurrence of each is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from saleslake.functions.columns import computed_once
from saleslake.llm.documents import KEY, doc_id_of, keyed_texts
from saleslake.operators.balancing import join_group_aggregates
from saleslake.sources.scratch import ScratchFolder, materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking settings. Every chunk has at least `min_lines` non-blank lines."""

    window_lines: int = 2
    average_lines: int = 3
    min_lines: int = 2
    fingerprint_bits: int = 64


def line_chunks(
    texts: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split keyed texts into chunks with a zero-based `first` line, `length` and `fingerprint`.

    The chunks cover every line of a text. Only texts below the minimum chunk size produce none.
    """
    lines = col("lines")
    hashes = col("hashes")
    ends = col("ends")

    def is_candidate_boundary(line_count: Column) -> Column:
        # Cyclic polynomial hash: rotate each line's hash by its distance from the boundary.
        rotated_hashes = (
            _rotate_left(coalesce(get(hashes, line_count - 1 - lag), lit(0)), lag)
            for lag in range(chunking.window_lines)
        )
        rolling_hash = reduce(lambda a, b: a.bitwiseXOR(b), rotated_hashes)
        return pmod(rolling_hash, lit(chunking.average_lines)) == 0

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        digest = xxhash64(F.slice(hashes, start + 1, end - start))
        return struct(
            start.alias("first"),
            (end - start).alias("length"),
            shiftrightunsigned(digest, 64 - chunking.fingerprint_bits).alias(
                "fingerprint"
            ),
        )

    return (
        _with_lines(texts)
        .where(size(F.filter(lines, _is_non_blank)) >= chunking.min_lines)
        .withColumn(
            "hashes", computed_once(transform(lines, lambda line: xxhash64(line)))
        )
        .withColumn(
            "ends",
            computed_once(
                _chunk_ends(lines, is_candidate_boundary, chunking.min_lines)
            ),
        )
        .select(*KEY, inline(transform(ends, build_chunk)))
    )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove every multi-line chunk that exactly duplicates an earlier chunk in the corpus.

    Chunks are ordered by document id, then by position in the document. Returns one row per input
    row: `doc_id`, the remaining `text`, `n_lines`, `n_removed_lines` and `n_removed_chunks`.

    Lines are split on line feeds. Null text is treated as empty, and empty text is one blank line.
    Rows with the same id and text count as one document and get the same result. Null ids sort last.
    """
    texts = keyed_texts(docs)
    spans_agg = collect_set(struct("first", "length"))
    with ScratchFolder(docs.sparkSession) as scratch:
        chunks = scratch.materialize(line_chunks(texts, chunking))
        duplicate_fingerprints = (
            chunks.groupBy("fingerprint").count().where(col("count") > 1)
        )
        candidates = join_group_aggregates(
            chunks, duplicate_fingerprints, ["fingerprint"], "left_semi"
        )
        candidates = materialize(
            candidates.groupBy(*KEY).agg(spans_agg.alias("suspects"))
        )

    def with_bytes(span: Column) -> Column:
        lines = F.slice("lines", span["first"] + 1, span["length"])
        return span.withField("bytes", array_join(lines, "\n"))

    # Both joins with `texts` need the same shuffle, which Spark runs once and may split.
    first_occurrences = (
        _with_lines(texts.join(candidates, KEY))
        .select(*KEY, inline(transform("suspects", with_bytes)))
        .groupBy("bytes")
        .agg(F.min(struct(*KEY, "first", "length")).alias("original"))
        .select("original.*")
        .groupBy(*KEY)
        .agg(spans_agg.alias("originals"))
    )
    annotated = join_group_aggregates(
        texts, candidates.join(first_occurrences, KEY, "left"), KEY, "left"
    )
    return _remove_duplicate_chunks(
        annotated.withColumn("copies", computed_once(_copies()))
    )


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", computed_once(split("text", "\n")))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _chunk_ends(
    lines: Column, is_candidate: Callable[[Column], Column], min_lines: int
) -> Column:
    """Return exclusive chunk end offsets, with at least `min_lines` non-blank lines per chunk.

    A text is encoded as an x per non-blank line and a number per candidate boundary, e.g.
    "x1,xx3,x". A regex scans this in linear time, whereas a fold would copy its accumulated list
    of offsets at every step.
    """

    def encode_line(line: Column, index: Column) -> Column:
        end = concat((index + 1).cast("string"), lit(","))
        return concat_ws(
            "", when(_is_non_blank(line), "x"), when(is_candidate(index + 1), end)
        )

    encoded = array_join(transform(lines, encode_line), "")
    min_lines_regex = f"(?:[^x]*+x){{{min_lines}}}"
    ends = regexp_extract_all(
        encoded, lit(rf"\G{min_lines_regex}\D*+(\d++)(?={min_lines_regex})")
    )
    return array_union(ends.cast("array<int>"), array(size(lines)))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _copies() -> Column:
    """Return the candidate spans that are not first occurrences, sorted by position.

    Spans are packed into longs because `array_except` runs in linear time on numeric arrays.
    """

    def pack_spans(col_name: str) -> Column:
        spans = coalesce(col_name, array())
        return transform(
            spans, lambda span: shiftleft(span.first.cast("long"), 32) + span.length
        )

    def unpack_span(packed: Column) -> Column:
        start = shiftright(packed, 32)
        length = packed % 2**32
        return struct(
            start.cast("int").alias("first"), length.cast("int").alias("length")
        )

    duplicates = array_except(pack_spans("suspects"), pack_spans("originals"))
    return transform(sort_array(duplicates), unpack_span)


def _remove_duplicate_chunks(annotated: DataFrame) -> DataFrame:
    def get_lines_before_duplicate(index: Column) -> Column:
        prev_span = get("copies", index - 1)
        next_span = get("copies", index)
        start = coalesce(prev_span["first"] + prev_span["length"], lit(0))
        return F.slice(
            "lines", start + 1, coalesce(next_span["first"], size("lines")) - start
        )

    kept_lines = flatten(
        transform(sequence(lit(0), size("copies")), get_lines_before_duplicate)
    )
    num_removed_lines = aggregate(
        "copies", lit(0), lambda acc, span: acc + span["length"]
    )
    return _with_lines(annotated).select(
        doc_id_of("doc").alias("doc_id"),
        array_join(kept_lines, "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        num_removed_lines.cast("long").alias("n_removed_lines"),
        size("copies").cast("long").alias("n_removed_chunks"),
    )
