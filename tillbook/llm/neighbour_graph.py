"""Approximate nearest neighbours on robust-pruned directed graphs.

The table is dealt into shards of bounded size. In each shard, vectors join a
graph in batches: a greedy search on the graph so far proposes neighbours, and
relaxed distance pruning keeps those that no closer neighbour already leads to.
Edges so stay few and point in many directions. A query searches the graph of
every shard with a beam, and the best of all shards are put in order.

Largest inner product is turned into smallest distance by one more component
that brings all vectors to the same length. Equal vectors share one node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SEED_ROWS = 128  # nodes that begin a graph, each compared with all others
_TOGETHER = 512  # searches that run side by side


@dataclass
class Graph:
    """Unit vectors, the neighbours of each (-1 where there are fewer), and where searches start."""

    vectors: np.ndarray
    neighbours: np.ndarray
    start: int


def prune(vectors: np.ndarray, nodes: np.ndarray, found: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Choose up to ``degree`` of the candidates ``found`` (-1: none) of each node.

    The nearest is taken; others that are closer to it than to the node, by the
    factor ``slack``, are dropped; then the next nearest is taken, and so on.
    """
    out = np.full((len(nodes), degree), -1, np.int32)
    for a in range(0, len(nodes), 256):
        own, near = nodes[a:a + 256], found[a:a + 256]
        block = vectors[near]
        far = 1 - np.matmul(block, vectors[own][:, :, None])[:, :, 0]
        far[(near < 0) | (near == own[:, None])] = np.inf
        order = np.argsort(far, axis=1, kind="stable")
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        block = np.take_along_axis(block, order[:, :, None], 1)
        between = 1 - np.matmul(block, block.transpose(0, 2, 1))
        open_ = far < np.inf
        rows = np.arange(len(own))
        for place in range(degree):
            pick = open_.argmax(axis=1)
            some = open_[rows, pick]
            if not some.any():
                break
            out[a:a + 256, place] = np.where(some, near[rows, pick], -1)
            open_ &= slack * between[rows, pick] > far
            open_[rows, pick] = False
    return out


def search(graph: Graph, queries: np.ndarray, beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query, best first, and their inner products.

    In every turn, the ``expand`` best nodes not yet looked at are replaced by
    themselves and their neighbours, and the beam keeps the best of all.
    """
    ids = np.full((len(queries), beam), -1, np.int32)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    for a in range(0, len(queries), _TOGETHER):
        own = queries[a:a + _TOGETHER]
        n = len(own)
        seen = np.zeros((n, len(graph.vectors) + 1), bool)  # the last column stands for "no neighbour"
        seen[:, [graph.start, -1]] = True
        best, score = ids[a:a + n], scores[a:a + n]
        best[:, 0], score[:, 0] = graph.start, own @ graph.vectors[graph.start]
        done = best < 0
        rows = np.arange(n)  # queries that are still on their way
        while len(rows):
            waiting = np.where(done[rows], -np.inf, score[rows])
            pick = np.argpartition(-waiting, expand - 1, axis=1)[:, :expand]
            fresh = np.take_along_axis(waiting, pick, 1) > -np.inf
            going = fresh.any(axis=1)
            rows, pick, fresh = rows[going], pick[going], fresh[going]
            if not len(rows):
                break
            nodes = np.where(fresh, best[rows[:, None], pick], -1)
            done[rows[:, None], pick] = True
            near = graph.neighbours[nodes].reshape(len(rows), -1)
            near[np.repeat(nodes < 0, graph.neighbours.shape[1], axis=1)] = -1
            row, column = np.nonzero(~seen[rows[:, None], near])
            node = near[row, column]
            # A node may be the neighbour of several: look at it once.
            key = row.astype(np.int64) * len(graph.vectors) + node
            _, first = np.unique(key, return_index=True)
            row, node = row[first], node[first]
            seen[rows[row], node] = True
            value = np.einsum("ij,ij->i", graph.vectors[node], own[rows[row]])
            better = value > score[rows].min(axis=1)[row]
            row, node, value = row[better], node[better], value[better]
            count = np.bincount(row, minlength=len(rows))
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            width = int(count.max(initial=0))
            if not width:
                continue
            more = np.full((len(rows), width), -np.inf, np.float32)
            more_ids = np.full((len(rows), width), -1, np.int32)
            more[row, place], more_ids[row, place] = value, node
            all_scores = np.concatenate([score[rows], more], axis=1)
            keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            score[rows] = np.take_along_axis(all_scores, keep, 1)
            best[rows] = np.take_along_axis(np.concatenate([best[rows], more_ids], axis=1), keep, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], more_ids < 0], axis=1), keep, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def build(vectors: np.ndarray, degree: int, beam: int, slack: float) -> Graph:
    """A graph over unit vectors that all differ."""
    count = len(vectors)
    order = np.random.default_rng(0).permutation(count).astype(np.int32)
    start = int(np.argmax(vectors @ vectors.mean(axis=0)))
    graph = Graph(vectors, np.full((count + 1, degree), -1, np.int32), start)
    order = np.concatenate([[start], order[order != start]]).astype(np.int32)
    done = min(_SEED_ROWS, count)
    seeds = order[:done]
    graph.neighbours[seeds] = prune(vectors, seeds, np.tile(seeds, (done, 1)), degree, slack)
    while done < count:
        nodes = order[done:done + max(_SEED_ROWS, done // 4)]
        done += len(nodes)
        found, _ = search(graph, vectors[nodes], beam)
        graph.neighbours[nodes] = prune(vectors, nodes, found, degree, slack)
        _link_back(graph, nodes, degree, slack)
    _link_unreached(graph, beam)
    return graph


def _reached(graph: Graph) -> np.ndarray:
    """Which nodes a walk along the edges from the start can come to."""
    seen = np.zeros(len(graph.neighbours), bool)  # the last one stands for "no neighbour"
    seen[[graph.start, -1]] = True
    edge = np.array([graph.start])
    while len(edge):
        near = np.unique(graph.neighbours[edge])
        edge = near[~seen[near]]
        seen[edge] = True
    return seen[:-1]


def _link_unreached(graph: Graph, beam: int) -> None:
    """Give every node that no search could find an edge from the nearest node that one can.

    Edges are only added, so no other node gets lost.
    """
    lost = np.flatnonzero(~_reached(graph))
    if not len(lost):
        return
    found, _ = search(graph, graph.vectors[lost], beam)
    for node, near in zip(lost, found):
        near = near[near >= 0]
        free = (graph.neighbours[near] < 0).any(axis=1)
        if not free.any():  # all are full: one more place for each node
            graph.neighbours = np.pad(graph.neighbours, ((0, 0), (0, 1)), constant_values=-1)
            free[:] = True
        source = near[free.argmax()]
        graph.neighbours[source, (graph.neighbours[source] < 0).argmax()] = node


def _link_back(graph: Graph, nodes: np.ndarray, degree: int, slack: float) -> None:
    """Add an edge to each of ``nodes`` from every neighbour, pruning those that get too many."""
    to, at = graph.neighbours[nodes], np.repeat(nodes, degree).reshape(-1, degree)
    target, source = to[to >= 0], at[to >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    changed, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    most = 2 * degree
    index = np.repeat(np.arange(len(changed)), count)
    near = place < most
    found = np.full((len(changed), degree + most), -1, np.int32)
    found[:, :degree] = graph.neighbours[changed]
    found[index[near], degree + place[near]] = source[near]
    size = (found >= 0).sum(axis=1)
    full = size > degree
    packed = np.take_along_axis(found, np.argsort(found < 0, axis=1, kind="stable"), 1)[:, :degree]
    packed[full] = prune(graph.vectors, changed[full], found[full], degree, slack)
    graph.neighbours[changed] = packed
