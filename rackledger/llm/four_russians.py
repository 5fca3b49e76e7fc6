"""Exact integer inner products using table lookups instead of multiplication (the Method of Four Russians).

A candidate is stored as the two's complement bit planes of its components, packed eight dimensions per byte. Each byte
encodes a subset of its eight dimensions, and an anchor's lookup table holds the sum of its components for each of the
256 subsets. Summing a plane's lookups gives that plane's inner product; shifting and adding the planes gives the score.

Vectors are passed as matrices with one row per vector. Components are integers of any magnitude, stored as doubles.
"""

import numpy as np

GROUP_SIZE = 8

# Batch size chosen so that the partial sums against a tile of anchors fit in the CPU cache.
_CANDIDATES_PER_STEP = 1024


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack vectors into bytes indexed by (plane, group, vector). Planes run from the sign bit to the lowest bit."""
    magnitude_bits = int(np.abs(vectors).max(initial=0)).bit_length()
    components = _as_integers(vectors, 2**magnitude_bits).T
    planes = (
        (components >> bit & 1).astype(np.uint8)
        for bit in range(magnitude_bits, -1, -1)
    )
    return np.stack([np.packbits(plane, axis=0, bitorder="little") for plane in planes])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build subset sum tables indexed by (group, subset, anchor), in a dtype wide enough to sum over all groups."""
    components = _as_integers(anchors, _subset_sum_bound(anchors)).T.reshape(
        -1, GROUP_SIZE, len(anchors)
    )
    tables = np.zeros((len(components), 2**GROUP_SIZE, len(anchors)), components.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 2**bit : 2 ** (bit + 1)] = (
            tables[:, : 2**bit] + components[:, bit, None]
        )
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute inner products, indexed by (anchor, candidate), for candidates encoded with :func:`bit_planes`.

    The result uses the narrowest dtype that holds the scores, and the dtype's minimum is below every score.
    """
    tables = subset_sums(anchors)
    num_candidates = planes.shape[2]
    scores = np.empty(
        (len(anchors), num_candidates),
        _integer_type(_subset_sum_bound(anchors) << len(planes)),
    )
    for start in range(0, num_candidates, _CANDIDATES_PER_STEP):
        batch = slice(start, start + _CANDIDATES_PER_STEP)
        total = -_sum_table_lookups(tables, planes[0, :, batch]).astype(scores.dtype)
        for plane in planes[1:, :, batch]:
            total <<= 1
            total += _sum_table_lookups(tables, plane)
        scores[:, batch] = total.T
    return scores


def _sum_table_lookups(tables: np.ndarray, plane: np.ndarray) -> np.ndarray:
    total = tables[0].take(plane[0], axis=0)
    for table, subsets in zip(tables[1:], plane[1:]):
        total += table.take(subsets, axis=0)
    return total


def _subset_sum_bound(anchors: np.ndarray) -> int:
    """Return an upper bound on the magnitude of any anchor's subset sums, with a margin for floating-point error."""
    return int(np.abs(anchors).sum(axis=1).max(initial=0) * (1 + 2**-30)) + 1


def _integer_type(bound: int) -> np.dtype:
    return np.min_scalar_type(-bound - 1)


def _as_integers(vectors: np.ndarray, bound: int) -> np.ndarray:
    dtype = _integer_type(bound)
    return (
        np.frompyfunc(int, 1, 1)(vectors) if dtype.hasobject else vectors.astype(dtype)
    )
