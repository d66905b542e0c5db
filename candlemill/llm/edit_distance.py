"""Bounded edit distance in linear time, for small distance limits."""


def bounded_edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`.

    Uses the banded bit-parallel algorithm of Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances" (2003). Only the central 2 * limit + 1 diagonals of the
    distance matrix are needed. Each is one bit, so a column takes a few integer operations.
    """
    length_diff = len(first) - len(second)
    if abs(length_diff) > limit:
        return None
    pattern, text = _strip_common_affixes(first, second)
    band_mask = (1 << 2 * limit + 1) - 1
    high_bit = 1 << 2 * limit
    # Bit vectors of the negative and positive vertical deltas in the current column's band.
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to its match mask in the band and the column of the mask's last update.
    match_masks: dict[str, tuple[int, int]] = {}
    distance = abs(length_diff)
    for column in range(-limit, len(text)):
        if column + limit < len(pattern):
            mask, last_column = match_masks.get(pattern[column + limit], (0, column))
            match_masks[pattern[column + limit]] = (
                mask >> column - last_column | high_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = match_masks.get(text[column], (0, column))
        matches = mask >> column - last_column
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += 1 - (diag_zero >> limit + length_diff & 1)
        if distance > limit:
            return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = diag_zero >> 1 & horiz_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
    return distance


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    prefix_len = common_prefix(first, second)
    first = first[prefix_len:]
    second = second[prefix_len:]
    suffix_len = common_prefix(first[::-1], second[::-1])
    return first[: len(first) - suffix_len], second[: len(second) - suffix_len]


def common_prefix(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
