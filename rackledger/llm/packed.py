"""Pack numeric arrays into one row per bucket and input batch, which is far cheaper to shuffle than a row per value."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "bucket int, content binary"


def pack(keys: np.ndarray, num_buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Partition the 64-bit values of ``columns`` by ``keys`` and serialize each non-empty bucket as one row."""
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    parts = np.split(
        np.stack([values[order].view(np.int64) for values in columns]), starts, axis=1
    )[1:]
    contents = pa.array([part.tobytes() for part in parts], pa.binary())
    return pa.record_batch(
        {"bucket": nonempty_buckets.astype(np.int32), "content": contents}
    )


def unpack(contents: Iterable[pa.BinaryScalar], num_columns: int) -> np.ndarray:
    """Deserialize packed rows into an int64 matrix of shape ``(num_columns, n)``."""
    parts = (
        np.frombuffer(content.as_buffer(), np.int64).reshape(num_columns, -1)
        for content in contents
    )
    return np.concatenate([np.empty((num_columns, 0), np.int64), *parts], axis=1)
