"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by one task; a single longer text is handled alone.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with at most `max_bytes` of text; null texts read as empty."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start).cast(pa.string())
        start = stop


def with_columns(rows: pa.RecordBatch, keep: list[str], **columns: pa.Array) -> pa.RecordBatch:
    """The columns `keep` of `rows` followed by new ones."""
    kept = [rows.column(rows.schema.get_field_index(name)) for name in keep]
    return pa.RecordBatch.from_arrays([*kept, *columns.values()], names=[*keep, *columns])
