"""Conversions between Arrow columns and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors of length ``width`` into a matrix. A null vector becomes a row of zeros."""
    vectors = as_contiguous_array(vectors)
    lengths = vectors.value_lengths().drop_null().to_numpy()
    if (lengths != width).any():
        raise ValueError(
            f"expected vectors of width {width}, found {lengths[lengths != width][0]}"
        )
    matrix = np.zeros((len(vectors), width), dtype)
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    matrix[valid_mask] = (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(lengths), width)
    )
    return matrix


def from_matrix(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each matrix row to a list. With ``valid_mask``, rows fill its true positions and the rest are null."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), bool)
    offsets = pa.array(lengths_to_offsets(valid_mask * matrix.shape[1]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(~valid_mask)
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value of 32-bit floats, avoiding per-element serialisation in Spark."""
    data = np.ascontiguousarray(matrix, np.float32)
    offsets = pa.array(
        np.arange(len(data) + 1) * data.shape[1] * data.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def unpack_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack the output of `pack_rows` into a read-only matrix."""
    if len(column) == 0:
        return np.zeros((0, width), np.float32)
    packed = as_contiguous_array(column).cast(pa.binary())
    _, offsets, data = packed.buffers()
    start = int(np.frombuffer(offsets, np.int32)[packed.offset])
    return np.frombuffer(data, np.float32, len(packed) * width, start).reshape(
        len(packed), width
    )


def segment_sum(matrix: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the contiguous row segments that begin at ``starts``.

    Segments of equal length are summed in one batch, which is much faster than ``reduceat`` for wide rows.
    """
    lengths = np.diff(starts, append=len(matrix))
    sums = matrix[starts]
    for length in np.unique(lengths[lengths > 1]):
        segment_ids = np.flatnonzero(lengths == length)
        sums[segment_ids] = matrix[starts[segment_ids, None] + np.arange(length)].sum(
            axis=1
        )
    return sums


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. All-zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
