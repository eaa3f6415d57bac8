"""Exact edit distance between a pattern and the best-matching substring of a text."""

from itertools import pairwise


def substring_edit_distance(pattern: bytes, text: bytes, max_edits: int) -> int | None:
    """Return the minimum edit distance to any substring of ``text``, or None if over ``max_edits``."""
    if pattern in text:
        return 0
    # Pigeonhole filter: max_edits edits leave at least one of max_edits + 1 segments intact.
    boundaries = (len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2))
    if not any(pattern[start:end] in text for start, end in pairwise(boundaries)):
        return None
    distance = _myers_distance(pattern, text)
    return distance if distance <= max_edits else None


def _myers_distance(pattern: bytes, text: bytes) -> int:
    """Run Myers' bit-parallel algorithm, storing each DP column's vertical deltas as bit vectors."""
    match_masks = [0] * 256
    for pos, byte in enumerate(pattern):
        match_masks[byte] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_plus, vert_minus = full_mask, 0
    distance = min_distance = len(pattern)
    for byte in text:
        match_or_minus = match_masks[byte] | vert_minus
        diag_zero = (
            ((match_or_minus & vert_plus) + vert_plus) ^ vert_plus
        ) | match_or_minus
        horiz_plus = vert_minus | (full_mask & ~(diag_zero | vert_plus))
        horiz_minus = vert_plus & diag_zero
        distance += (horiz_plus >> last_row) - (horiz_minus >> last_row)
        min_distance = min(min_distance, distance)
        vert_minus = horiz_plus << 1 & diag_zero & full_mask
        vert_plus = (horiz_minus << 1 | ~(horiz_plus << 1 | diag_zero)) & full_mask
    return min_distance
