"""Find the point in a series that is farthest from a chord without scanning every point.

The point farthest from a line is a vertex of the convex hull. The series is indexed by a segment tree whose nodes store
the upper and lower hulls of their ranges, so each query needs one binary search per hull in only a few nodes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable

from motefield.shipping import runs_on_executors

_LEAF_POINTS = 8

# A hull's vertex indices and the ascending slopes between them. Upper hull slopes are negated.
_Hull = tuple[list[int], list[float]]


@runs_on_executors
class HullTree:
    """A segment tree of convex hulls over a series with ascending times ``t`` and values ``v``.

    Errors are measured in whole multiples of ``1 / units``.
    """

    def __init__(self, t: list[int], v: list[float], units: float):
        self._t, self._v, self._units = t, v, units
        self._leaves = 1 << (len(t) // _LEAF_POINTS).bit_length()
        self._hulls: dict[int, tuple[_Hull, _Hull]] = {}

    def farthest(self, left: int, right: int) -> tuple[float, int]:
        """Return the maximum vertical error strictly between ``left`` and ``right``, and its first index."""
        t, v, units = self._t, self._v, self._units
        t0 = t[left]
        v0 = v[left]
        dt = t[right] - t[left]
        dv = v[right] - v[left]
        slope = dv / dt

        def get_error(index: int) -> float:
            return (
                abs(v[index] - (v0 + dv * ((t[index] - t0) / dt))) * units + 0.5
            ) // 1

        def get_max_error(node: int) -> float:
            (upper, upper_slopes), (lower, lower_slopes) = self._hulls.get(
                node
            ) or self._build(node)
            return max(
                get_error(upper[bisect_left(upper_slopes, -slope)]),
                get_error(lower[bisect_left(lower_slopes, slope)]),
            )

        first_leaf = left // _LEAF_POINTS + 1
        end_leaf = right // _LEAF_POINTS
        head = range(left + 1, min(first_leaf * _LEAF_POINTS, right))
        nodes = self._cover(first_leaf, end_leaf)
        tail = range(max(end_leaf * _LEAF_POINTS, head.stop), right)
        errors = [
            *map(get_error, head),
            *map(get_max_error, nodes),
            *map(get_error, tail),
        ]
        max_error = max(errors)
        offset = errors.index(max_error) - len(head)
        if 0 <= offset < len(nodes):
            return max_error, self._first_with(
                max_error, nodes[offset], get_max_error, get_error
            )
        return max_error, head[offset] if offset < 0 else tail[offset - len(nodes)]

    def _first_with(
        self, max_error: float, node: int, get_max_error: Callable, get_error: Callable
    ) -> int:
        while node < self._leaves:
            node = 2 * node + (get_max_error(2 * node) < max_error)
        return max(self._places(node), key=get_error)

    def _places(self, leaf: int) -> range:
        return range(
            (leaf - self._leaves) * _LEAF_POINTS,
            (leaf - self._leaves + 1) * _LEAF_POINTS,
        )

    def _cover(self, first_leaf: int, end_leaf: int) -> list[int]:
        """Return the minimal set of nodes that exactly covers the leaf range, ordered left to right."""
        low = first_leaf + self._leaves
        high = end_leaf + self._leaves
        left_nodes = []
        right_nodes = []
        while low < high:
            if low & 1:
                left_nodes.append(low)
            if high & 1:
                right_nodes.append(high - 1)
            low, high = (low + 1) >> 1, high >> 1
        return left_nodes + right_nodes[::-1]

    def _build(self, node: int) -> tuple[_Hull, _Hull]:
        if node >= self._leaves:
            upper = lower = self._places(node)
        else:
            left_hulls, right_hulls = (
                self._hulls.get(child) or self._build(child)
                for child in (2 * node, 2 * node + 1)
            )
            upper = left_hulls[0][0] + right_hulls[0][0]
            lower = left_hulls[1][0] + right_hulls[1][0]
        self._hulls[node] = self._chain(upper, -1), self._chain(lower, 1)
        return self._hulls[node]

    def _chain(self, indices: Iterable[int], sign: int) -> _Hull:
        """Build the lower (``sign=1``) or upper (``sign=-1``) hull using Andrew's monotone chain algorithm."""
        t, v, vertices, slopes = self._t, self._v, [], []
        for index in indices:
            while vertices:
                slope = (
                    sign * (v[index] - v[vertices[-1]]) / (t[index] - t[vertices[-1]])
                )
                if not slopes or slope > slopes[-1]:
                    slopes.append(slope)
                    break
                del vertices[-1], slopes[-1]
            vertices.append(index)
        return vertices, slopes
