"""All pairs of similar sets among sets held in memory.

An inverted index lists, for each element, the sets that hold it in their rare-element
prefix, ordered by set size; a lookup skips the part of a list whose sizes rule a link out.
Once a set's overlaps are known, those of highly similar sets follow from them by looking
only at the few elements in which the two differ.
"""

from __future__ import annotations

import numpy as np


class Similarity:
    """Jaccard similarity of at least ``top / bottom``, in whole numbers."""

    def __init__(self, top: int, bottom: int):
        self.top, self.bottom = top, bottom

    def linked(self, overlap, size, other):
        return self.bottom * overlap >= self.top * (size + other - overlap)

    def least_size(self, size):
        """The smallest set (hence also overlap) that can link with one of this size."""
        return -(-self.top * size // self.bottom)

    def most_size(self, size):
        return self.bottom * size // self.top

    def most_apart(self, both):
        """Elements in exactly one of two linked sets whose sizes add up to ``both``."""
        return (self.bottom - self.top) * both // (self.bottom + self.top)


def _slack(size):
    """Elements by which a set may exceed the one that its overlaps are derived from."""
    return size // 32 + 1


def _gather(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions start..end-1 of every range, one after another."""
    n = ends - starts
    return np.repeat(starts - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())


def similar_sets(sets: list[np.ndarray], like: Similarity):
    """Yield (i, linked) for every set i: the indices of all other sets linked with it.

    ``sets`` are sorted arrays of distinct values, none empty.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    edges = np.concatenate(([0], np.cumsum(sizes)))
    _, tokens, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    tokens = rank[tokens]  # rare elements first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    tokens = tokens[np.lexsort((tokens, owner))]
    position = np.arange(len(tokens)) - edges[owner]

    def index(keep):
        by = np.flatnonzero(keep)
        by = by[np.argsort(tokens[by], kind="stable")]
        return owner[by], np.searchsorted(tokens[by], np.arange(len(counts) + 1))

    prefix = sizes - like.least_size(sizes) + _slack(sizes) + 1
    listed, list_at = index(position < prefix[owner])
    holders, hold_at = index(np.ones(len(tokens), bool))
    low = np.searchsorted(sizes, like.least_size(sizes) - _slack(sizes))
    high = np.searchsorted(sizes, like.most_size(sizes + _slack(sizes)), side="right")
    # A list is ordered by size, so one key (element, set) finds where its useful part begins and ends.
    n = len(sizes)
    keys = np.repeat(np.arange(len(counts)), np.diff(list_at)) * n + listed
    mark, done = np.zeros(len(counts), np.int8), np.zeros(n, bool)

    for x in range(n):
        if done[x]:
            continue
        own = tokens[edges[x] : edges[x + 1]]
        probe = own[: prefix[x]]
        found = listed[_gather(np.searchsorted(keys, probe * n + low[x]), np.searchsorted(keys, probe * n + high[x]))]
        near = np.unique(found)
        mark[own] = 1
        overlap = np.add.reduceat(mark[tokens[_gather(edges[near], edges[near + 1])]], np.concatenate(([0], np.cumsum(sizes[near])[:-1])), dtype=np.int64)
        mark[own] = 0
        links = near[like.linked(overlap, sizes[x], sizes[near])]
        done[x] = True
        yield order[x], order[links[links != x]]
        extra = sizes[near] - overlap
        for y in near[(extra <= _slack(sizes[x]) // 2) & (sizes[x] - overlap <= _slack(sizes[x]) // 2) & ~done[near]]:
            theirs = tokens[edges[y] : edges[y + 1]]
            changed = overlap.copy()
            for gone, sign in ((np.setdiff1d(own, theirs, True), -1), (np.setdiff1d(theirs, own, True), 1)):
                for t in gone:
                    with_t = holders[hold_at[t] : hold_at[t + 1]]
                    at = np.searchsorted(near, with_t)
                    at[at == len(near)] = 0
                    changed[at[near[at] == with_t]] += sign
            links = near[like.linked(changed, sizes[y], sizes[near])]
            done[y] = True
            yield order[y], order[links[links != y]]
