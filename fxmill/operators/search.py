"""Vectorised searches within the arrays of one chunk."""

import numpy as np


def first_below(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is below its threshold, or ``len(values)``.

    Uses a range-minimum segment tree, so the whole batch of queries takes a logarithmic number of array operations.
    """
    leaf_count = 1 << len(values).bit_length()
    min_tree = np.zeros(2 * leaf_count, dtype=values.dtype)
    min_tree[leaf_count : leaf_count + len(values)] = values
    has_padding = np.zeros(2 * leaf_count, dtype=bool)
    has_padding[leaf_count + len(values) :] = True
    width = leaf_count // 2
    while width:
        left = slice(2 * width, 4 * width, 2)
        right = slice(2 * width + 1, 4 * width, 2)
        min_tree[width : 2 * width] = np.minimum(min_tree[left], min_tree[right])
        has_padding[width : 2 * width] = has_padding[right]
        width //= 2

    def can_skip(subtrees: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (min_tree[subtrees] >= thresholds[queries]) & ~has_padding[subtrees]

    nodes = starts.astype(np.int64) + leaf_count
    ascending = np.arange(len(nodes))
    while len(ascending := ascending[can_skip(nodes[ascending], ascending)]):
        next_nodes = nodes[ascending] + 1
        nodes[ascending] = next_nodes // (next_nodes & -next_nodes)
    descending = np.arange(len(nodes))
    while len(descending := descending[nodes[descending] < leaf_count]):
        left_children = 2 * nodes[descending]
        nodes[descending] = left_children + can_skip(left_children, descending)
    return nodes - leaf_count


def last_at_most(
    values: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the last index before each end whose integer value is at most its threshold, or -1."""
    return (
        len(values) - 1 - first_below(values[::-1], len(values) - ends, thresholds + 1)
    )
