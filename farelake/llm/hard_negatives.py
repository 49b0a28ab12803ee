"""Hard negatives for contrastive training: look-alikes of another label.

The search prunes by length and coordinates.  The vectors of a share lie in buckets of
similar length.  To reach a score, a vector of a bucket must lie within some angle of the
anchor, so each of its coordinates must lie in a range around the anchor's.  A bucket
keeps its vectors sorted by every coordinate.  The ranges of the anchor's largest
coordinates, its focus, give sets of vectors; only their intersection is compared exactly.
Where the ranges rule out little, the anchors of a bucket are compared with all of it in
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.vector_shares import Best, ask_shares, ranked

BUCKET = 2_000
FOCUS = 4
# Ranges that leave more than this share of a bucket aren't worth intersecting.
NARROW = 0.2


class Bucket:
    """Vectors of similar length, sorted by each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, float(lengths.max())
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, 0)
        self.sorted = np.take_along_axis(directions, self.order, 0)

    def candidates(self, directions: np.ndarray, lengths: np.ndarray,
                   least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Anchors and the vectors to compare them with, for scores of ``least`` or more."""
        most = lengths * self.longest
        cosine = np.where(least > 0, least / np.maximum(most, 1e-300), -1.0)
        rows = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(rows):
            return
        focus = np.argsort(-np.abs(directions[rows]), 1, kind="stable")[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(directions[rows], focus, 1), -1, 1))
        angle = np.arccos(np.clip(cosine[rows], -1, 1))[:, None]
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        first, last = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        for f in np.unique(focus):
            at = focus == f
            first[at] = np.searchsorted(self.sorted[:, f], low[at], "left")
            last[at] = np.searchsorted(self.sorted[:, f], high[at], "right")
        narrow = (last - first).min(1, initial=len(self.ids)) < NARROW * len(self.ids)
        if not narrow.all():
            yield rows[~narrow], np.arange(len(self.ids))
        for i in np.flatnonzero(narrow):
            inside = np.zeros(len(self.ids), np.int8)
            for f, a, b in zip(focus[i], first[i], last[i]):
                inside[self.order[a:b, f]] += 1
            common = np.flatnonzero(inside == focus.shape[1])
            if len(common):
                yield rows[i:i + 1], common


def buckets(members: pa.Table, vectors: np.ndarray) -> list[Bucket]:
    """The vectors of a share in buckets, longest first."""
    ids, labels = (members.column(c).to_numpy() for c in ("vec_id", "label"))
    lengths = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[i:i + BUCKET] for i in range(0, len(order), BUCKET)]
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


class Anchors:
    """A block of anchors with their labels, lengths and directions."""

    def __init__(self, asked: pa.Table, vectors: np.ndarray):
        self.ids, self.labels = (asked.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors, self.lengths = vectors, np.sqrt((vectors ** 2).sum(1))
        self.directions = vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def scores(self, bucket: Bucket, rows: np.ndarray, columns: np.ndarray, same: bool) -> np.ndarray:
        """Products of anchors with vectors of the same label, or of all others; else minus infinity."""
        out = self.vectors[rows] @ bucket.vectors[columns].T
        alike = self.labels[rows][:, None] == bucket.labels[columns]
        out[alike != same] = -np.inf
        if same:
            out[self.ids[rows][:, None] == bucket.ids[columns]] = -np.inf
        return out


def positives(vectors: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other vectors of each anchor's label: query_id, vec_id, score, rank."""
    def answer(members: pa.Table, x: np.ndarray, asked: pa.Table, q: np.ndarray) -> dict[str, np.ndarray]:
        own, best = Anchors(asked, q), Best(len(q), k)
        for bucket in buckets(members, x):
            for rows, columns in bucket.candidates(own.directions, own.lengths, best.floor):
                best.add(rows, own.scores(bucket, rows, columns, True), bucket.ids[columns])
        at = best.found()
        return {"query_id": own.ids[at[0]], "vec_id": best.ids[at], "score": best.scores[at].astype(np.int64)}

    return ranked(ask_shares(vectors, anchors, answer, "query_id long, vec_id long, score long"), k, "query_id")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The best vectors of other labels that score close to, but below, a positive.

    Both frames have ``vec_id``, ``label`` and ``vector`` (whole numbers as doubles).  An
    anchor's positives are the ``n_positives`` best other vectors of its label.  Negatives
    score from ``least_percent`` to ``most_percent`` of a positive's score.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``, the best ``n_negatives`` for each anchor and positive; ties go to
    the smaller id.  Rows with a null label take no part, nor do vectors of another length
    than the anchor's.  Repeated rows count once.  An anchor without a positive, or a
    positive without such a negative, gives no row; so does an empty table.
    """
    vectors, anchors = (df.where("label IS NOT NULL").select(
        "vec_id", F.col("label").cast("long").alias("label"), "vector") for df in (vectors, anchors))
    near = positives(vectors, anchors, n_positives)
    near = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.col("vec_id").alias("id"), "score"))).alias("near"))
    asked = anchors.join(near.select("vec_id", "near.id", F.col("near.score").alias("reached")), "vec_id")

    def answer(members: pa.Table, x: np.ndarray, asked: pa.Table, q: np.ndarray) -> dict[str, np.ndarray]:
        own, n = Anchors(asked, q), len(q)
        ids, reached = np.full((n, n_positives), -1), np.full((n, n_positives), -1)
        for i, (a, b) in enumerate(zip(asked.column("id").to_pylist(), asked.column("reached").to_pylist())):
            ids[i, :len(a)], reached[i, :len(b)] = a, b
        least, most = -(-least_percent * reached // 100), most_percent * reached // 100
        best = [Best(n, n_negatives) for _ in range(n_positives)]
        for bucket in buckets(members, x):
            wanted = np.stack([np.maximum(least[:, p], b.floor) for p, b in enumerate(best)], 1)
            wanted = np.where(least <= most, wanted, np.inf)
            for rows, columns in bucket.candidates(own.directions, own.lengths, wanted.min(1)):
                scores = own.scores(bucket, rows, columns, False)
                for p, b in enumerate(best):
                    fits = (scores >= least[rows, p, None]) & (scores <= most[rows, p, None])
                    b.add(rows, np.where(fits, scores, -np.inf), bucket.ids[columns])
        at = [b.found() for b in best]
        join = lambda parts: np.concatenate(list(parts))
        return {"query_id": join(own.ids[i] for i, _ in at),
                "positive_id": join(ids[i, p] for p, (i, _) in enumerate(at)),
                "positive_score": join(reached[i, p] for p, (i, _) in enumerate(at)),
                "vec_id": join(b.ids[k] for b, k in zip(best, at)),
                "score": join(b.scores[k] for b, k in zip(best, at)).astype(np.int64)}

    found = ask_shares(vectors, asked, answer, "query_id long, positive_id long, positive_score long, "
                                               "vec_id long, score long")
    return ranked(found, n_negatives, "query_id", "positive_id").select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
