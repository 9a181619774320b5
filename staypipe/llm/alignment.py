"""Longest common subsequence (LCS) of two sequences in linear memory (Hirschberg, CACM 1975)."""

from collections.abc import Sequence

import numpy as np


def _lcs_prefix_lengths(left: Sequence[int], right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _align(indices: list[int], left: list[int], right: list[int]) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    inner = slice(prefix_len, -suffix_len or None)
    matched = indices[:prefix_len] + indices[len(indices) - suffix_len :]
    indices = indices[inner]
    left = left[inner]
    right = right[inner]
    if not left or not right:
        return matched
    if len(left) == 1:
        return matched + indices if left[0] in right else matched
    mid, right_arr = len(left) // 2, np.array(right)
    forward = _lcs_prefix_lengths(left[:mid], right_arr)
    backward = _lcs_prefix_lengths(left[mid:][::-1], right_arr[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    first_half = _align(indices[:mid], left[:mid], right[:split])
    return matched + first_half + _align(indices[mid:], left[mid:], right[split:])


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of one longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    indices = [i for i, item in enumerate(left) if item in common]
    return set(
        _align(
            indices,
            [left[i] for i in indices],
            [item for item in right if item in common],
        )
    )
