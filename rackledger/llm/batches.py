"""Slice Arrow batches to keep the working memory of Python tasks independent of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about :data:`SLICE_BYTES` in the ``text`` column."""
    return slice_batches(batches, lambda batch: pc.binary_length(batch["text"]))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], pa.Array],
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about :data:`SLICE_BYTES`, as measured by ``get_row_sizes``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            get_row_sizes(batch).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
