"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``, in ascending order."""
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    if left == right:
        return indices
    return [indices[i] for i in _hirschberg_lcs(np.array(left), np.array(right))]


def _hirschberg_lcs(left: np.ndarray, right: np.ndarray) -> list[int]:
    if len(left) == 1 or not len(right):
        return [0] if left[0] in right else []
    mid = len(left) // 2
    split = np.argmax(
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    suffix_indices = _hirschberg_lcs(left[mid:], right[split:])
    return _hirschberg_lcs(left[:mid], right[:split]) + [
        mid + i for i in suffix_indices
    ]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.where(right == value, lengths[:-1] + 1, lengths[1:]), out=lengths[1:]
        )
    return lengths
