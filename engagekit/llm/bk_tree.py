"""BK-trees over 64-bit fingerprints, built and searched in whole levels with numpy.

Many small trees are handled at once: a forest with one tree per shard.
"""

from __future__ import annotations

import numpy as np

_DISTANCES = 65
_FRONTIER = 1 << 20


def merge_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it is connected to by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]


def build(points: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the forest: sorted keys ``parent * 65 + distance`` and the child under each.

    ``root[i]`` is the first point of the shard of point i and the root of its tree.
    """
    at = root.copy()
    moving = np.flatnonzero(root != np.arange(len(points)))
    keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(moving):
        distance = np.bitwise_count(points[moving] ^ points[at[moving]])
        key, first, group = np.unique(at[moving] * _DISTANCES + distance, return_index=True, return_inverse=True)
        child = moving[first]
        keys.append(key)
        children.append(child)
        at[moving] = child[group]
        moving = moving[at[moving] != moving]
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return keys[order], children[order]


def linked_to(points: np.ndarray, shard: np.ndarray, radius: int) -> np.ndarray:
    """For each point the first point of its shard it is joined to by links within ``radius`` bits.

    ``shard`` is sorted.  The search of a point enters only the edges whose
    distance differs from its own distance to the node by at most the radius.
    """
    n = len(points)
    root = np.searchsorted(shard, shard)
    keys, children = build(points, root)
    everyone = np.flatnonzero(root != np.arange(n))
    everyone = np.union1d(everyone, root[everyone])
    pending = [(everyone, root[everyone])]
    label = np.arange(n)
    while pending:
        who, node = pending.pop()
        if len(who) > _FRONTIER:
            half = len(who) // 2
            pending += [(who[:half], node[:half]), (who[half:], node[half:])]
            continue
        distance = np.bitwise_count(points[who] ^ points[node]).astype(np.int64)
        near = distance <= radius
        if near.any():
            label = merge_labels(n, np.concatenate([np.arange(n), who[near]]), np.concatenate([label, node[near]]))
        low = np.searchsorted(keys, node * _DISTANCES + np.maximum(distance - radius, 0))
        high = np.searchsorted(keys, node * _DISTANCES + np.minimum(distance + radius, _DISTANCES - 1), side="right")
        width = high - low
        if width.any():
            within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            pending.append((np.repeat(who, width), children[np.repeat(low, width) + within]))
    return label
