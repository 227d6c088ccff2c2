"""Executor-side NumPy helpers for batches of texts concatenated into a single buffer."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text processed per batch. Bounds the size of temporary arrays and keeps them in the CPU cache.
SLICE_BYTES = 1 << 19
# The odd integer nearest to 2**64 divided by the golden ratio. Its multiples are evenly distributed over 64 bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def batch_by_size[T](
    values: Iterable[T], limit: int = SLICE_BYTES, size: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield consecutive ``values`` in batches of total size at most ``limit``. An oversized value gets its own batch."""
    batch, batch_size = [], 0
    for value in values:
        batch_size += size(value)
        if batch and batch_size > limit:
            yield batch
            batch, batch_size = [], size(value)
        batch.append(value)
    if batch:
        yield batch


def make_batched_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    max_batch_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a non-null binary column. ``func`` must return one result per text in a batch."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in batch_by_size(texts.to_pylist(), max_batch_bytes)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs (i, 0) through (i, counts[i] - 1) for every i, as two parallel arrays."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(counts)[segment_indices],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is True inside any of the given half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
