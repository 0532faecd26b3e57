"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row `offsets`."""

import numpy as np
import pyarrow as pa

# SplitMix64 finalizer multipliers and the 64-bit golden ratio constant.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so each output bit depends on all input bits."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sequence_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. The result depends on column order and count."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= GOLDEN
        hashes += column
    return mix64(hashes)


def sliding_window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return `width` arrays, where array i holds the i-th element of every sliding window of that width."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(width)]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    sort_indices = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[sort_indices]))
    counts = np.empty(len(values), np.int64)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row, returning 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), np.int64)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_rows], dtype=np.int64
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values as raw bytes, which Spark can transfer without per-element processing."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary_array(binary_array: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack the rows packed by `to_binary_array` into a flat NumPy array."""
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)
