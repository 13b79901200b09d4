"""Numpy helpers for the work inside tasks: ragged arrays, hashing and local union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one stops."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`lengths[i]` consecutive numbers from each `starts[i]`, end to end."""
    stops = lengths.cumsum()
    numbers = (starts + lengths - stops).repeat(lengths)
    numbers += np.arange(len(numbers))
    return numbers


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values, and 0 for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return changes.nonzero()[0]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def iter_chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with at most `size` elements each; a longer row stands alone."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, stop
        first = stop


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For every position of a byte array, the eight bytes from there on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span."""
    lengths = stops - starts
    counts = (lengths + 7) >> 3
    offsets = concat_ranges(np.zeros_like(counts), counts) << 3
    chunks = sliding_uint64_view(data)[starts.repeat(counts) + offsets]
    remaining = lengths.repeat(counts) - offsets
    chunks &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    chunks += remaining.view(np.uint64) * GOLDEN_GAMMA
    totals = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(chunks), out=totals[1:])
    return np.diff(totals[lengths_to_offsets(counts)])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + count]
        combined *= GOLDEN_GAMMA
        combined ^= combined >> 29
    return combined


def union_find(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of `size` nodes, the smallest node that the edges connect it with."""
    parent = np.arange(size)
    while len(first):
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        first, second = parent[first], parent[second]
        apart = first != second
        first, second = first[apart], second[apart]
    return parent


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and row bounds of an Arrow list column without nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by a numeric `key`, so that no key spans two of them."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group)])
            pending = []
        pending.append(batch.slice(last_group))
    if pending:
        yield pa.Table.from_batches(pending)
