"""Deduplicate long byte substrings using longest-previous-factor arrays.

The longest previous factor (LPF) at a position is the longest substring that starts there and also
at an earlier position. Among the sorted suffixes, the best earlier match is the nearest one with a
smaller position on either side (Crochemore and Ilie, 2008). Bytes are removed where the LPF is at
least `min_bytes`, so suffixes only need to be sorted by a prefix of that length, called a window.

A suffix array of the whole corpus would be many times its size. It is therefore partitioned so that
identical windows always share a bucket, and buckets that cannot contain a match are never built:

1. A window's anchor is its minimizer (the n-gram with the lowest hash), so identical windows have
   identical anchors. Consecutive windows with the same anchor form a block. A block whose anchor
   occurs only once contains no duplicates.
2. The remaining blocks are bucketed by anchor. Identical blocks are deduplicated before the
   shuffle, keeping the earliest, and a bucket that is still oversized is split using more of the
   bytes around the anchor.
3. Tasks sort the suffixes of their buckets and compute the LPF array.

Hashes only prune and partition the work. Removals are based on byte comparisons, so the result is
exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from saleslake.llm.arrays import (
    HIGH_32_MASK,
    LOW_32_MASK,
    ngram_hashes,
    list_array,
    merge_spans,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    raw_bytes,
    sliding_reduce,
    rebatch_by_key,
)
from saleslake.llm.documents import (
    KEY,
    KEY_FIELDS,
    content_digest,
    doc_id_of,
    keyed_texts,
)
from saleslake.sources.scratch import ScratchFolder, materialize

_ANCHOR_BYTES = 32
# Each split of an oversized bucket divides the maximum windows per block by this factor.
_SPLIT_FACTOR = 9
_BLOCKS_PER_SORT = 500

# `lead` is the byte offset of the anchor from the start of its block.
_ANCHORS_SCHEMA = (
    f"{KEY_FIELDS}, start int, windows int, lead int, anchor long, surplus boolean"
)
_BLOCKS_SCHEMA = f"{KEY_FIELDS}, start int, lead int, bytes binary"
_RUNS_SCHEMA = f"{KEY_FIELDS}, start int, windows int"
_RESULT_SCHEMA = (
    "doc long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, bucket_blocks: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Matches may overlap but never cross documents. Returns one row per input row: `doc_id`,
    `n_bytes`, the removed `spans` (UTF-8 offsets, end exclusive) and the `kept` bytes. A span
    boundary may fall inside a multi-byte character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with the
    same id and text count as one document and get the same result. Null ids are ordered last.
    `bucket_blocks` limits how much a task sorts at once and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with ScratchFolder(docs.sparkSession) as scratch:
        candidates = _blocks_with_shared_anchors(texts, min_bytes, scratch)
        # An exact duplicate of an earlier text has no new windows, so skip extracting its blocks.
        to_sort = scratch.materialize(
            candidates.join(_first_key_per_text(texts), KEY, "left_semi")
        )
        blocks = texts.join(to_sort, KEY).mapInArrow(
            partial(_extract_block_bytes, min_bytes), _BLOCKS_SCHEMA
        )
        new_windows = (
            _assign_buckets(blocks, min_bytes, bucket_blocks, scratch)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(_find_new_windows, min_bytes), _RUNS_SCHEMA)
            .groupBy(*KEY)
            .agg(collect_list(struct("start", "windows")).alias("new"))
        )
        windows_by_doc = materialize(candidates.join(new_windows, KEY, "left"))
    deduplicated = texts.join(windows_by_doc, KEY, "left").mapInArrow(
        partial(_remove_spans, min_bytes), _RESULT_SCHEMA
    )
    return deduplicated.select(
        doc_id_of("doc").alias("doc_id"), "n_bytes", "spans", "kept"
    )


def longest_previous_factors(windows: np.ndarray) -> np.ndarray:
    """Return each byte matrix row's longest common prefix (LCP) length with any earlier row."""
    width = windows.shape[1]
    suffix_array = np.argsort(windows.view(f"S{width}").ravel())
    sorted_windows = windows[suffix_array]
    mismatches = sorted_windows[1:] != sorted_windows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        width,
    )

    left_lcp = _match_with_previous_smaller(suffix_array, lcp)
    right_lcp = _match_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors = np.empty_like(left_lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    Uses vectorized pointer jumping to skip larger positions while tracking the minimum LCP.
    """
    match_lengths = np.append(0, lcp)
    neighbour = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[neighbour[active]] > positions[active]]):
        skipped = neighbour[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        neighbour[active] = neighbour[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths


def _anchor_bytes(width: int) -> int:
    return min(_ANCHOR_BYTES, (width + 1) // 2)


def _blocks_with_shared_anchors(
    texts: DataFrame, width: int, output_scratch: ScratchFolder
) -> DataFrame:
    """Return, per document, the `blocks` whose anchor occurs more than once in the corpus.

    Two occurrences in a batch prove that an anchor is shared, so further ones are flagged `surplus`
    and skip the shuffle by anchor. The flags depend on row order, so the anchors are materialized
    to keep them consistent across reads.
    """
    with ScratchFolder(texts.sparkSession) as scratch:
        anchors = scratch.materialize(
            texts.mapInArrow(partial(_extract_anchors, width), _ANCHORS_SCHEMA)
        )
        occurrences = count("*").over(Window.partitionBy("anchor"))
        return output_scratch.materialize(
            anchors.where(~col("surplus"))
            .withColumn("occurrences", occurrences)
            .where(col("occurrences") > 1)
            .unionByName(anchors.where("surplus"), allowMissingColumns=True)
            .groupBy(*KEY)
            .agg(collect_set(struct("start", "windows", "lead")).alias("blocks"))
        )


def _first_key_per_text(texts: DataFrame) -> DataFrame:
    by_digest = texts.groupBy(content_digest(col("text")))
    return by_digest.agg(F.min(struct(*KEY)).alias("first")).select("first.*")


def _extract_anchors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_blocks = [
            _find_blocks(batch["text"], rows, width)
            for rows in chunk_slices(batch["text"])
        ]
        row, start, num_windows, anchor_offset, anchor = map(
            np.concatenate, zip(*chunk_blocks, strict=True)
        )
        order = np.argsort(anchor)
        is_surplus = np.zeros(len(anchor), bool)
        is_surplus[order[2:]] = anchor[order[2:]] == anchor[order[:-2]]
        location_columns = {
            "start": start,
            "windows": num_windows,
            "lead": anchor_offset,
        }
        yield pa.record_batch(
            {name: batch[name].take(row) for name in KEY}
            | {
                name: values.astype(np.int32)
                for name, values in location_columns.items()
            }
            | {"anchor": anchor.view(np.int64), "surplus": is_surplus}
        )


def _find_blocks(texts: pa.Array, rows: slice, width: int) -> tuple[np.ndarray, ...]:
    """Return the row, start, window count, anchor offset and anchor of each block in `rows`."""
    data, offsets = raw_bytes(texts[rows])
    hashes = ngram_hashes(data, _anchor_bytes(width))
    indexed_hashes = (hashes & HIGH_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = sliding_reduce(
        indexed_hashes,
        width - _anchor_bytes(width) + 1,
        lambda a, b, _: np.minimum(a, b),
    )

    has_windows = np.diff(offsets) >= width
    is_boundary = np.zeros(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1][has_windows]] = True
    is_boundary[offsets[1:][has_windows] - width + 1] = True
    boundaries = np.flatnonzero(is_boundary)

    row = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + width <= offsets[row + 1]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    num_windows = np.diff(boundaries)[in_bounds]
    anchor_pos = (minimizers[start] & LOW_32_MASK).astype(np.int64)
    return (
        row + rows.start,
        start - offsets[row],
        num_windows,
        anchor_pos - start,
        hashes[anchor_pos],
    )


def _extract_block_bytes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each block's bytes, keeping only the earliest duplicate within a chunk of rows."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            chunk, earliest = batch[rows], {}
            keys = zip(*(chunk[name].to_pylist() for name in KEY), strict=True)
            blocks_by_row = _fields_by_row(chunk["blocks"])
            for key, text, blocks in zip(
                keys, chunk["text"].to_pylist(), blocks_by_row, strict=True
            ):
                for start, num_windows, anchor_offset in blocks.T.tolist():
                    block = text[start : start + num_windows + width - 1]
                    location = (*key, start, anchor_offset)
                    earliest[block] = min(location, earliest.get(block, location))
            if earliest:
                doc, variant, start, anchor_offset = np.array(list(earliest.values())).T
                location_columns = [
                    doc,
                    variant,
                    start.astype(np.int32),
                    anchor_offset.astype(np.int32),
                ]
                yield pa.record_batch(
                    [*location_columns, list(earliest)],
                    [*KEY, "start", "lead", "bytes"],
                )


def _assign_buckets(
    blocks: DataFrame, width: int, bucket_blocks: int, scratch: ScratchFolder
) -> DataFrame:
    """Bucket distinct blocks, at most `bucket_blocks` per bucket, co-locating identical windows."""
    finalized = []
    bin_width = width - _anchor_bytes(width) + 1
    while True:
        blocks = scratch.materialize(
            _deduplicate_blocks(_split_by_anchor_offset(blocks, width, bin_width))
        )
        bucket_sizes = blocks.groupBy("bucket").count()
        oversized, metrics = scratch.materialize_measured(
            bucket_sizes.where(col("count") > bucket_blocks).select("bucket"),
            buckets=count("*"),
        )
        if bin_width == 1 or not metrics["buckets"]:
            return reduce(DataFrame.unionByName, finalized, blocks).drop("lead")
        finalized.append(blocks.join(oversized, "bucket", "left_anti"))
        blocks = blocks.join(oversized, "bucket", "left_semi")
        bin_width = -(-bin_width // _SPLIT_FACTOR)


def _split_by_anchor_offset(blocks: DataFrame, width: int, bin_width: int) -> DataFrame:
    """Split blocks by binning their windows on anchor offset, with `bin_width` offsets per bin.

    `bucket` hashes the bin index (`lane`) and the bytes covered by all windows in that bin. Windows
    in the widest bin share only the anchor, and a bin of width 1 holds a single window.
    """
    anchor_offset = col("lead")
    bin_start = col("lane") * bin_width
    bin_end = least(bin_start + bin_width - 1, lit(width - _anchor_bytes(width)))
    last_anchor_offset = anchor_offset - (length("bytes") - width)
    max_offset = least(anchor_offset, bin_end)
    min_offset = greatest(last_anchor_offset, bin_start)
    shared_bytes = substring(
        "bytes", anchor_offset - bin_start + 1, width - bin_end + bin_start
    )
    bins = sequence(
        (last_anchor_offset / bin_width).cast("int"),
        (anchor_offset / bin_width).cast("int"),
    )
    return blocks.withColumn("lane", explode(bins)).select(
        xxhash64("lane", shared_bytes).alias("bucket"),
        substring(
            "bytes", anchor_offset - max_offset + 1, width + max_offset - min_offset
        ).alias("bytes"),
        *KEY,
        (col("start") + anchor_offset - max_offset).alias("start"),
        max_offset.alias("lead"),
    )


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    first = F.min(struct(*KEY, "start", "lead")).alias("first")
    return (
        blocks.groupBy("bucket", "bytes")
        .agg(first)
        .select("bucket", "bytes", "first.*")
    )


def _find_new_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows, whose LPF is shorter than `width`."""
    for blocks in rebatch_by_key(batches, "bucket", _BLOCKS_PER_SORT):
        blocks = blocks.sort_by([(name, "ascending") for name in (*KEY, "start")])
        data, offsets = raw_bytes(blocks["bytes"].combine_chunks())
        suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
        factors = longest_previous_factors(sliding_window_view(data, width)[suffixes])
        new_positions = suffixes[factors < width]
        row = offsets.searchsorted(new_positions, "right") - 1
        # Add the row index so that a run never continues from one block into the next.
        run_starts = np.flatnonzero(np.diff(new_positions + row, prepend=-2) > 1)
        row, num_windows = row[run_starts], np.diff(
            run_starts, append=len(new_positions)
        )
        start = (
            blocks["start"].to_numpy()[row] + new_positions[run_starts] - offsets[row]
        )
        yield pa.record_batch(
            {name: blocks[name].to_numpy()[row] for name in KEY}
            | {"start": start.astype(np.int32), "windows": num_windows.astype(np.int32)}
        )


def _remove_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"], 1 << 22):
            chunk = batch[rows]
            texts = chunk["text"].to_pylist()
            runs_by_row = zip(
                _fields_by_row(chunk["blocks"]),
                _fields_by_row(chunk["new"]),
                strict=True,
            )
            spans = [
                _repeated_spans(candidate_runs, new_runs, width)
                for candidate_runs, new_runs in runs_by_row
            ]
            deduplicated_texts = [
                b"".join(
                    text[a:b] for a, b in zip([0, *ends], [*starts, None], strict=True)
                )
                for text, (starts, ends) in zip(texts, spans, strict=True)
            ]
            flat_spans = pa.StructArray.from_arrays(
                list(np.hstack(spans)), ["start", "end"]
            )
            spans = list_array(
                lengths_to_offsets([len(starts) for starts, _ in spans]), flat_spans
            )
            columns = [chunk["doc"], list(map(len, texts)), spans, deduplicated_texts]
            yield pa.record_batch(columns, ["doc", "n_bytes", "spans", "kept"])


def _repeated_spans(
    candidate_runs: np.ndarray, new_runs: np.ndarray, width: int
) -> np.ndarray:
    """Return the start and end offsets of spans covered by candidate windows not in `new_runs`."""
    if candidate_runs[1].sum() == new_runs[1].sum():
        return np.empty((2, 0), np.int64)
    starts = np.sort(np.append(candidate_runs[0], new_runs[0] + new_runs[1]))
    ends = np.sort(np.append(candidate_runs[0] + candidate_runs[1], new_runs[0]))
    is_repeated = starts < ends
    return np.array(
        merge_spans(starts[is_repeated], ends[is_repeated] + width - 1), np.int64
    )


def _fields_by_row(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of integer structs to a matrix with a row per field (empty if null)."""
    fields = np.array([field.to_numpy() for field in lists.flatten().flatten()])
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [
        fields[:, start:end] for start, end in zip(offsets, offsets[1:], strict=False)
    ]
