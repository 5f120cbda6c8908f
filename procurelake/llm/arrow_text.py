"""Bounded slices of Arrow batches, so a task holds a few megabytes of text at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def return_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers for later tasks. Without this each of them keeps the most that any task
    has needed, and an executor has several.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def _sizes(values: pa.Array) -> np.ndarray:
    """What each value counts for: bytes of text, or list items. In lists of structs, both are added up."""
    if not pa.types.is_list(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    items = pc.list_value_length(values).fill_null(0).to_numpy()
    if not pa.types.is_struct(values.type.value_type):
        return items
    flat = values.flatten()
    weights = np.ones(len(flat), np.int64)
    for field in flat.type:
        if pa.types.is_string(field.type):
            weights += pc.binary_length(flat.field(field.name)).fill_null(0).to_numpy()
    return np.diff(np.concatenate([[0], np.cumsum(weights)])[np.concatenate([[0], np.cumsum(items)])])


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``most`` bytes of text, or values if it has lists.

    A row that is larger on its own makes a slice of its own.
    """
    for batch in batches:
        values = batch.column(column)
        ends = np.concatenate([[0], np.cumsum(_sizes(values), dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
        del batch, values, ends
        return_memory()
