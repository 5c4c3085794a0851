"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp)."""

from __future__ import annotations

import heapq

import numpy as np


def partition(sizes: np.ndarray, k: int) -> np.ndarray:
    """The part, from 0 to ``k`` - 1, of each size, so that the parts' sums are nearly equal.

    Every size starts as a partition of its own with one filled part. The two partitions with the
    largest spreads are merged, the fullest part of one with the emptiest of the other, until one is
    left. Ties go to the partition that came first, so equal inputs get equal parts.
    """
    n = len(sizes)
    if not n:
        return np.empty(0, np.int64)
    # Only filled parts are kept, in ascending order of their sums, each with the number of its group of
    # sizes. Where two filled parts meet, both groups join a new one.
    heap = [(-int(size), i, np.array([size], np.int64), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    joined = np.arange(2 * n)
    groups = order = n
    while len(heap) > 1:
        _, _, a, of_a = heapq.heappop(heap)
        _, _, b, of_b = heapq.heappop(heap)
        width = min(k, len(a) + len(b))
        free = width - len(a)
        sums, of = np.zeros(width, np.int64), np.empty(width, np.int64)
        sums[free:], of[free:] = a, of_a
        sums[: len(b)] += b[::-1]
        of[: min(free, len(b))] = of_b[::-1][:free]
        if both := max(0, len(b) - free):
            new = np.arange(groups, groups + both)
            joined[of[free : len(b)]] = joined[of_b[::-1][free:]] = new
            of[free : len(b)] = new
            groups += both
        by_sum = np.argsort(sums, kind="stable")
        sums = sums[by_sum]
        heapq.heappush(heap, ((int(sums[0]) if width == k else 0) - int(sums[-1]), order, sums, of[by_sum]))
        order += 1
    while (joined[joined] != joined).any():
        joined = joined[joined]
    part = np.empty(2 * n, np.int64)
    part[heap[0][3]] = np.arange(len(heap[0][3]))
    return part[joined[:n]]
