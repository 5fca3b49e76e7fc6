"""Bit masks over 64-bit fingerprints."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit

FINGERPRINT_BITS = 64


def segment_masks(num_segments: int) -> list[int]:
    """Return masks that split a fingerprint into contiguous segments whose widths differ by at most one bit."""
    boundaries = [FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    return [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]


def to_signed_long(mask: int) -> int:
    """Reinterpret an unsigned 64-bit mask as a signed long."""
    return mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask


def as_long(mask: int) -> Column:
    return lit(to_signed_long(mask)).cast("bigint")
