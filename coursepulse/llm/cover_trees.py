"""Cover trees over the rows of a matrix, and exact top-k search on two of them.

A node covers its rows with a ball around one of them. Its children are picked
farthest first, so they lie at least as far apart as the radius that they leave
uncovered. For a node of queries and a node of data the largest inner product
follows from their centres and radii; a pair that can't reach the worst k-th
score of its queries is never looked into.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
LEAF_ROWS = 64
_SCORED_AT_ONCE = 4096


def farthest_first(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``count`` rows, each the farthest from those before it.

    Also returns every row's nearest pick and its distance. Stops early when
    all rows equal a pick.
    """
    picks, nearest = [0], np.zeros(len(points), np.int64)
    gap = np.linalg.norm(points - points[0], axis=1)
    while len(picks) < count:
        far = int(gap.argmax())
        if gap[far] == 0:
            break
        new = np.linalg.norm(points - points[far], axis=1)
        closer = new < gap
        nearest[closer], gap[closer] = len(picks), new[closer]
        picks.append(far)
    return np.array(picks), nearest, gap


class CoverTree:
    """Nodes in breadth-first order; node ``i`` covers ``rows[first[i]:last[i]]``."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.rows = np.arange(len(points))
        first, last, centre, radius, child, children = [0], [len(points)], [], [], [], []
        node = 0
        while node < len(first):
            rows = self.rows[first[node]:last[node]]
            own = points[rows]
            picks, nearest, gap = farthest_first(own, FAN_OUT if len(rows) > leaf_rows else 1)
            centre.append(own[0])
            radius.append(np.linalg.norm(own - own[0], axis=1).max())
            child.append(len(first))
            children.append(len(picks) if len(picks) > 1 else 0)
            if len(picks) > 1:
                order = np.argsort(nearest, kind="stable")
                self.rows[first[node]:last[node]] = rows[order]
                ends = first[node] + np.cumsum(np.bincount(nearest, minlength=len(picks)))
                first += [first[node], *ends[:-1].tolist()]
                last += ends.tolist()
            node += 1
        self.first, self.last = np.array(first), np.array(last)
        self.centre, self.radius = np.array(centre), np.array(radius)
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.child, self.children = np.array(child), np.array(children)

    def below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children of ``nodes`` and, for each, its parent's place in ``nodes``."""
        counts = self.children[nodes]
        parent = np.repeat(np.arange(len(nodes)), counts)
        return self.child[nodes][parent] + np.arange(len(parent)) - (np.cumsum(counts) - counts)[parent], parent


def best_product(a_centre, a_norm, a_radius, b_centre, b_norm, b_radius) -> np.ndarray:
    """Upper bound of the inner product of rows in ball ``a[i]`` and ball ``b[i]``."""
    bound = np.einsum("ij,ij->i", a_centre, b_centre) + a_radius * b_norm + b_radius * a_norm + a_radius * b_radius
    # Room for rounding; a looser bound only prunes less.
    return bound + 1e-9 * (a_norm + a_radius) * (b_norm + b_radius)


def top_of(row: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest scores, ties to the smaller key."""
    order = np.lexsort((key, -score, row))
    ordered = row[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def search(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best data rows by inner product, its own id left out.

    Only scores of at least ``floor`` count. Returns query positions, data
    positions and scores. Inputs hold integers; the result is exact.
    """
    reach = np.linalg.norm(queries.astype(float), axis=1).max() * np.linalg.norm(data.astype(float), axis=1).max()
    if reach >= 2 ** 63:
        raise OverflowError("inner products leave the range of 64-bit integers")
    kind = np.float64 if reach < 2 ** 52 else np.int64
    q_tree, d_tree = CoverTree(queries.astype(float)), CoverTree(data.astype(float))
    left, right = queries.astype(kind), data[d_tree.rows].astype(kind)
    right_ids = data_ids[d_tree.rows]
    worst = floor.astype(float)
    lowest = np.array([worst[q_tree.rows[a:b]].min() for a, b in zip(q_tree.first, q_tree.last)])

    def bounds(q, d):
        return best_product(q_tree.centre[q], q_tree.norm[q], q_tree.radius[q], d_tree.centre[d], d_tree.norm[d], d_tree.radius[d])

    leaves, q, d = [], np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(q):
        bound = bounds(q, d)
        near = bound >= lowest[q]
        q, d, bound = q[near], d[near], bound[near]
        inner_q, inner_d = q_tree.children[q] > 0, d_tree.children[d] > 0
        done = ~inner_q & ~inner_d
        leaves.append((q[done], d[done], bound[done]))
        open_q = inner_q & (~inner_d | (q_tree.radius[q] >= d_tree.radius[d]))
        open_d = inner_d & ~open_q
        next_q, of_q = q_tree.below(q[open_q])
        next_d, of_d = d_tree.below(d[open_d])
        q, d = np.concatenate((next_q, q[open_d][of_d])), np.concatenate((d[open_q][of_q], next_d))
    q, d, bound = (np.concatenate(x) for x in zip(*leaves))
    order = np.lexsort((-bound, q))
    q, d, bound = q[order], d[order], bound[order]
    found = []
    for leaf in np.unique(q):
        rows = q_tree.rows[q_tree.first[leaf]:q_tree.last[leaf]]
        a, b = np.searchsorted(q, [leaf, leaf + 1])
        nodes, reachable = d[a:b], bound[a:b]
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)]
        while len(nodes):
            # The most promising nodes first; their scores prune the others.
            sizes = np.cumsum(d_tree.last[nodes] - d_tree.first[nodes])
            now = max(1, int(np.searchsorted(sizes, _SCORED_AT_ONCE if len(best[0]) else _SCORED_AT_ONCE // 4)))
            at = np.concatenate([np.arange(d_tree.first[n], d_tree.last[n]) for n in nodes[:now]])
            scores = left[rows] @ right[at].T
            own = query_ids[rows][:, None] == right_ids[at]
            limit = worst[rows]
            if len(at) > k + 1:
                # One more than k, since a query may meet itself.
                kth = np.partition(scores, len(at) - k - 1, axis=1)[:, len(at) - k - 1]
                limit = np.where(own.sum(axis=1) <= 1, np.maximum(limit, kth), limit)
            i, j = np.nonzero((scores >= limit[:, None]) & ~own)
            best = [np.concatenate(x) for x in zip(best, (i, at[j], scores[i, j]))]
            top = top_of(best[0], best[2], right_ids[best[1]], k)
            best = [x[top] for x in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(rows)) == k)
            lasts = np.searchsorted(best[0], full, side="right") - 1
            worst[rows[full]] = np.maximum(worst[rows[full]], best[2][lasts])
            keep = reachable[now:] >= worst[rows].min()
            nodes, reachable = nodes[now:][keep], reachable[now:][keep]
        found.append((rows[best[0]], d_tree.rows[best[1]], best[2].astype(np.int64)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))
