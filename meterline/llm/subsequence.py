"""Longest common subsequence (LCS) of two sequences, in linear space."""

from collections.abc import Iterator, Sequence

import numpy as np


def lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of one longest common subsequence with ``right``."""
    common_values = set(left) & set(right)
    positions = [
        position for position, value in enumerate(left) if value in common_values
    ]
    left_common = [left[position] for position in positions]
    right_common = [x for x in right if x in common_values]
    if left_common == right_common:
        return positions
    return [
        positions[index]
        for index in _align(np.array(left_common), np.array(right_common), 0)
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield the LCS indices in ``left``, shifted by ``offset``, using Hirschberg's algorithm.

    Each step halves ``left`` and splits ``right`` where the combined LCS length is greatest.
    """
    min_length = min(len(left), len(right))
    prefix_length = int(
        np.argmax(np.append(left[:min_length] != right[:min_length], True))
    )
    yield from range(offset, offset + prefix_length)
    left = left[prefix_length:]
    right = right[prefix_length:]
    offset = offset + prefix_length
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        totals = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(np.argmax(totals))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
