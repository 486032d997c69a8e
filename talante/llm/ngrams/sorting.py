"""Sorting helpers for grouping equal hashes, which is the main cost of counting and lookups."""

import numpy as np


def approx_argsort(values: np.ndarray) -> np.ndarray:
    """Return sort indices for 64-bit integers, ignoring the low bits needed to store an index.

    Packing each value's index into those bits allows a plain sort, which is several times faster
    than `argsort`.
    """
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    packed = values & ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact sort indices of 64-bit integers, along with the sorted values."""
    order = approx_argsort(values)
    sorted_values = values.take(order)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        # A stable sort is fast on nearly sorted input.
        correction = np.argsort(sorted_values, kind="stable")
        return order.take(correction), sorted_values.take(correction)
    return order, sorted_values
