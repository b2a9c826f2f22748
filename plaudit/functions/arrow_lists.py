"""Helpers for converting between flat NumPy arrays and Arrow rows and lists."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def group_into_lists(
    row_indices: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray
) -> pa.StructArray:
    """Group flat values into a struct array with one list per field.

    Value ``i`` goes to row ``row_indices[i]``. The indices must be sorted in ascending order.
    """
    offsets = pa.array(np.searchsorted(row_indices, np.arange(n_rows + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, values) for values in fields.values()]
    return pa.StructArray.from_arrays(lists, list(fields))


def find_group_starts(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal ``key_cols``. Nulls compare equal."""
    is_start = np.arange(len(batch)) == 0
    for name in key_cols:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_start)
