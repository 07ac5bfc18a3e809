"""NumPy and Arrow helpers for processing record batches within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Packing a hash into the high 32 bits and its position into the low 32 lets one minimum find both.
LOW_32_MASK = np.uint64(2**32 - 1)
HIGH_32_MASK = ~LOW_32_MASK

# Sized so that arrays with one 64-bit value per byte of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with a SplitMix64-style finaliser."""
    for multiplier in _MIX_CONSTANTS:
        values = values ^ (values >> np.uint64(31))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Starts and ends must both be sorted ascending."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each window of `width` by doubling; `combine` takes two windows and their offset."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive unsigned values."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left * np.uint64(pow(HASH_MULTIPLIER, step, 2**64)) + right

    return mix64(sliding_reduce(values.astype(np.uint64), width, combine_hashes))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that group non-null texts into chunks of about `chunk_bytes` each."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of non-null texts and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` into tables of about `batch_size` rows, keeping groups whole."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        keys = buffer[key].to_numpy()
        while len(keys) > batch_size and (
            end := keys.searchsorted(keys[batch_size - 1], "right")
        ) < len(keys):
            yield buffer[:end]
            buffer, keys = buffer[end:], keys[end:]
    if buffer:
        yield buffer
