"""Small helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Text handed back to Spark per output batch, so that very long texts never
#: pile up in one batch. A worker holds a batch several times over and keeps
#: that memory for later tasks.
BATCH_BYTES = 1 << 20


def texts(column: pa.Array) -> list[str]:
    """The column's strings; null counts as the empty text."""
    return [t or "" for t in column.to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * most / max(batch.column(column).nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
