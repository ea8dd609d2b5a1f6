"""Helpers for sizing tasks and regrouping the Arrow record batches they receive."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about `target_rows` rows, keeping task memory independent of input size.

    A table exceeds `target_rows` by at most one batch, and the last table may be smaller.
    """
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def group_row_indices(
    table: pa.Table, key_cols: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group by `key_cols` and yield each key with its row indices in ascending order."""
    encoded = [
        table[name].combine_chunks().dictionary_encode("encode") for name in key_cols
    ]
    # Downcast the dictionary codes because NumPy sorts narrow integer types in linear time.
    codes = [
        column.indices.to_numpy().astype(np.min_scalar_type(len(column.dictionary)))
        for column in encoded
    ]
    order = np.lexsort(codes[::-1])
    is_group_start = np.arange(len(order)) == 0
    for sorted_codes in (column_codes[order] for column_codes in codes):
        is_group_start[1:] |= sorted_codes[1:] != sorted_codes[:-1]
    for start, end in pairwise([*np.flatnonzero(is_group_start).tolist(), len(order)]):
        yield tuple(table[name][order[start]].as_py() for name in key_cols), order[
            start:end
        ]


def downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that fits, returning any other array unchanged."""
    if not (len(values) and values.min() >= 0 and values.max() < 2**32):
        return values
    counts = values.astype(np.min_scalar_type(int(values.max())))
    return counts if np.array_equal(counts, values) else values


def choose_task_count(n_shards: int, n_cores: int, max_shards_per_task: int) -> int:
    """Return the number of tasks to distribute shards across, capped at `n_shards`.

    The count is rounded up to a multiple of `n_cores` to balance the load, since a pass waits for its slowest task.
    """
    return min(
        n_shards, n_cores * math.ceil(n_shards / (n_cores * max_shards_per_task))
    )
