"""Approximate nearest neighbours by inner product with vantage-point trees.

A vector ``x`` gets one more component, ``sqrt(m^2 - |x|^2)`` with ``m`` the greatest norm
of its share, and a query gets 0 there.  Then the nearest point is the one with the
largest inner product.  Each node of a tree splits its points by their distance to a
vantage point.  A query first goes down to its own page.  It then visits every other
branch that the triangle inequality doesn't rule out.  The inequality is relaxed by a
factor: at 1 the search is exact, above it branches near the border are left out too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.vector_shares import Best, ask_shares, ranked

PAGE = 256
# Rounding of a matrix product against the sum of one pair's products.
SLACK = 1e-9


class VantageTree:
    """The points of one share; a node is a page of rows or a vantage point with two branches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, random: np.random.Generator):
        squares = (vectors ** 2).sum(1)
        self.ids, self.vectors, self.most = ids, vectors, float(squares.max())
        self.points = np.column_stack((vectors, np.sqrt(self.most - squares)))
        self.random = random
        self.root = self.split(np.arange(len(ids)))

    def split(self, rows: np.ndarray):
        if len(rows) > PAGE:
            vantage = self.points[self.random.choice(rows)]
            away = np.sqrt(((self.points[rows] - vantage) ** 2).sum(1))
            border = float(np.median(away))
            inside = away <= border
            if not inside.all():
                return vantage, border, self.split(rows[inside]), self.split(rows[~inside])
        return rows


class Search:
    """Queries of one block on their way through a tree."""

    def __init__(self, tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.tree, self.ids, self.queries, self.factor = tree, query_ids, queries, factor
        self.points = np.column_stack((queries, np.zeros(len(queries))))
        self.squares = (queries ** 2).sum(1)
        self.best = Best(len(queries), k)
        self.own_page = np.full(len(queries), -1)
        self.compared = 0
        everyone = np.arange(len(queries))
        self.descend(tree.root, everyone)
        self.visit(tree.root, everyone)

    def away(self, vantage: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - vantage) ** 2).sum(1))

    def compare(self, page: np.ndarray, rows: np.ndarray) -> None:
        x, q, ids = self.tree.vectors[page], self.queries[rows], self.tree.ids[page]
        self.compared += len(page) * len(rows)
        scores = q @ x.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        self.best.add(rows, scores, ids, lambda i, j: np.einsum("ij,ij->i", q[i], x[j]), SLACK)

    def descend(self, node, rows: np.ndarray) -> None:
        """Every query's own page: the nearer branch at each node."""
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            self.own_page[rows] = node[0]
            self.compare(node, rows)
            return
        vantage, border, inside, outside = node
        near = self.away(vantage, rows) <= border
        self.descend(inside, rows[near])
        self.descend(outside, rows[~near])

    def visit(self, node, rows: np.ndarray) -> None:
        """All branches that may hold a better point than the queries have found."""
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            rows = rows[self.own_page[rows] != node[0]]
            if len(rows):
                self.compare(node, rows)
            return
        vantage, border, inside, outside = node
        beyond = self.away(vantage, rows) - border
        for branch, gap in ((inside, beyond), (outside, -beyond)):
            reach = np.sqrt(np.maximum(self.squares[rows] + self.tree.most - 2 * self.best.floor[rows], 0))
            self.visit(branch, rows[self.factor * gap <= reach + 1e-6])


def near_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 6.0) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for every query.

    Both frames have ``vec_id`` and ``vector`` (doubles).  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, nearest first, ties to the smaller id.  ``factor`` 1
    finds the true nearest; a higher one compares fewer vectors and may miss some.  A query
    is not its own result.  Vectors of zeros take no part, nor do vectors of another length
    than the query's.  Repeated rows count once.  An empty table gives an empty result.
    """
    def answer(members: pa.Table, x: np.ndarray, asked: pa.Table, q: np.ndarray) -> dict[str, np.ndarray]:
        tree = VantageTree(members.column("vec_id").to_numpy(), x, np.random.default_rng(5))
        ids = asked.column("vec_id").to_numpy()
        best = Search(tree, ids, q, k, factor).best
        at = best.found()
        return {"query_id": ids[at[0]], "vec_id": best.ids[at], "score": best.scores[at]}

    real = lambda df: df.where("exists(vector, v -> v <> 0)").select("vec_id", "vector")
    found = ask_shares(real(vectors), real(queries), answer, "query_id long, vec_id long, score double")
    return ranked(found, k, "query_id").select("query_id", "rank", "vec_id", "score")
