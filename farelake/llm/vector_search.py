"""Exact inner-product search with M-trees and best-first descent.

For a vector ``x`` and a query ``q``, ``q.x = (|q|^2 + |x|^2 - |q-x|^2) / 2``, so distance
bounds on a ball of vectors bound their products.  Every task builds the tree of its share
of the vectors: pages of vectors around a centre, with a covering radius, the greatest
norm and each entry's distance to its parent.  Nodes are visited by their best possible
product with any query of a block, each with only those queries that it may still serve.
The triangle inequality over stored parent distances rules out entries before their own
distance is computed, and a page meets all its queries in one matrix product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.vector_shares import Best, ask_shares, ranked

PAGE = 512
FAN_OUT = 16


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x ** 2).sum(-1))


class Node:
    """A ball: its members are vectors (a page) or smaller balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, random: np.random.Generator):
        self.centre = vectors.mean(0)
        apart = _norms(vectors - self.centre)
        self.radius, self.norm = float(apart.max()), float(_norms(vectors).max())
        self.nodes: list[Node] = []
        if len(ids) > PAGE and self.radius > 0:
            pivots = vectors[random.choice(len(ids), min(FAN_OUT, len(ids) // PAGE + 1), replace=False)]
            near = ((pivots ** 2).sum(1) - 2 * vectors @ pivots.T).argmin(1)
            parts = [p for p in (np.flatnonzero(near == k) for k in range(len(pivots))) if len(p)]
            if len(parts) > 1:
                self.nodes = [Node(ids[p], vectors[p], random) for p in parts]
                self.apart = np.array([_norms(n.centre - self.centre) for n in self.nodes])
                self.radii = np.array([n.radius for n in self.nodes])
                self.norms = np.array([n.norm for n in self.nodes])
                return
        self.ids, self.vectors, self.apart = ids, vectors, apart


def _most(q_norm, norm, least_distance):
    """Upper bound of the product with vectors up to ``norm`` at ``least_distance`` or more."""
    return np.minimum(q_norm * norm, (q_norm ** 2 + norm ** 2 - least_distance ** 2) / 2) + 0.5


def search(root: Node, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Best:
    """The ``k`` best products of every query with a tree's vectors, its own id left out."""
    best, lengths = Best(len(queries), k), _norms(queries)
    everyone = np.arange(len(queries))
    line = [(-np.inf, 0, root, everyone, np.full(len(queries), np.inf))]
    turn = 0
    while line:
        _, _, node, rows, bound = heapq.heappop(line)
        rows = rows[bound >= best.floor[rows]]
        away = _norms(queries[rows] - node.centre)
        near = _most(lengths[rows], node.norm, np.maximum(away - node.radius, 0)) >= best.floor[rows]
        rows, away = rows[near], away[near]
        if not len(rows):
            continue
        length, floor = lengths[rows][:, None], best.floor[rows][:, None]
        gap = np.abs(away[:, None] - node.apart)
        if node.nodes:
            reach = _most(length, node.norms, np.maximum(gap - node.radii, 0))
            for i, child in enumerate(node.nodes):
                served = reach[:, i] >= floor[:, 0]
                if served.any():
                    turn += 1
                    heapq.heappush(line, (-reach[served, i].max(), turn, child, rows[served], reach[served, i]))
            continue
        columns = (_most(length, node.norm, gap) >= floor).any(0)
        ids = node.ids[columns]
        scores = queries[rows] @ node.vectors[columns].T
        scores[query_ids[rows][:, None] == ids] = -np.inf
        best.add(rows, scores, ids)
    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both frames have ``vec_id`` and ``vector`` (whole numbers as doubles).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  A
    query is not its own result.  Vectors of another length than the query's don't take
    part, repeated rows count once.  An empty table gives an empty result.
    """
    def answer(members: pa.Table, x: np.ndarray, asked: pa.Table, q: np.ndarray) -> dict[str, np.ndarray]:
        root = Node(members.column("vec_id").to_numpy(), x, np.random.default_rng(5))
        ids = asked.column("vec_id").to_numpy()
        best = search(root, ids, q, k)
        at = best.found()
        return {"query_id": ids[at[0]], "vec_id": best.ids[at], "score": best.scores[at].astype(np.int64)}

    found = ask_shares(vectors.select("vec_id", "vector"), queries.select("vec_id", "vector"), answer,
                       "query_id long, vec_id long, score long")
    return ranked(found, k, "query_id").select("query_id", "rank", "vec_id", "score")
