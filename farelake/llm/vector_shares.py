"""Searches over a table of vectors: shares of the vectors meet blocks of the queries.

Every task holds one share and one block, both of bounded size, so an index over a share
fits in memory and answers many queries at once.  The best results of all shares are then
the results of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.storage import run_folder, stored

SHARE = 20_000
LEAST_SHARE = 2_000
QUERY_BLOCK = 16_000
# Queries that are compared with the vectors of a share in one matrix product.
TOGETHER = 1_000


def sound_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and the columns of ``keep``.

    Left out are rows without an id and vectors that are null or hold a null or
    non-finite component.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & ~bad).select("vec_id", x.alias("vector"), *keep)


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """The ``vectors`` with ``floor(scale * x)`` in place of each component ``x``."""
    return vectors.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double")))


def by_length(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of a table and their vectors as a matrix, once for each vector length."""
    lists = table.column("vector").combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    for n in np.unique(lengths):
        rows = pa.array(np.flatnonzero(lengths == n))
        yield table.take(rows), lists.take(rows).flatten().to_numpy().reshape(len(rows), n)


def ask_shares(vectors: DataFrame, queries: DataFrame,
               answer: Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray], dict[str, np.ndarray]],
               schema: str) -> DataFrame:
    """Answer every query from every share of the vectors.

    ``answer`` gets the rows and the matrix of a share and those of up to
    :data:`TOGETHER` queries with vectors of the same length.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-search")
    vectors = stored(vectors.distinct(), folder, "vectors")
    queries = stored(queries.distinct(), folder, "queries")
    n, cores = vectors.count(), spark.sparkContext.defaultParallelism
    shares = max(n // SHARE + 1, min(cores, n // LEAST_SHARE))
    blocks = queries.count() // QUERY_BLOCK + 1
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    members = vectors.select(part(shares).alias("share"), each(blocks).alias("block"), "*")
    asked = queries.select(each(shares).alias("share"), part(blocks).alias("block"), "*")

    def answered(candidates: pa.Table, questions: pa.Table) -> pa.Table:
        shares = {x.shape[1]: (rows, x) for rows, x in by_length(candidates)}
        found = []
        for rows, x in by_length(questions):
            if x.shape[1] in shares:
                found += [pa.table(answer(*shares[x.shape[1]], rows.slice(i, TOGETHER), x[i:i + TOGETHER]))
                          for i in range(0, len(x), TOGETHER)]
        return pa.concat_tables(found) if found else empty

    empty = pa.table({f.name: pa.array([], pa.float64() if f.dataType.typeName() == "double" else pa.int64())
                      for f in spark.createDataFrame([], schema).schema})
    return (members.groupBy("share", "block").cogroup(asked.groupBy("share", "block"))
            .applyInArrow(answered, schema))


def ranked(found: DataFrame, k: int, *query: str) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank`` from 1, ties to the smaller id."""
    order = Window.partitionBy(*query).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Best:
    """The ``k`` highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def floor(self) -> np.ndarray:
        """The score that a candidate of each query must reach."""
        return self.scores[:, -1]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray,
            exact: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None, slack: float = 0.0) -> None:
        """Take in ``scores`` of the queries ``rows`` (one each) with the vectors ``ids``.

        A score of minus infinity never counts.  With ``exact``, scores may be off by up to
        ``slack`` and those that could count are computed again from their places.
        """
        least = self.floor[rows]
        if scores.shape[1] > 4 * self.k:
            enough = np.count_nonzero(scores >= least[:, None], 1) > 4 * self.k
            if enough.any():
                k_th = -np.partition(-scores[enough], self.k - 1, 1)[:, self.k - 1]
                least = least.copy()
                least[enough] = np.maximum(least[enough], k_th)
        at, column = np.nonzero((scores >= least[:, None] - slack) & (scores > -np.inf))
        if not len(at):
            return
        fresh = exact(at, column) if exact else scores[at, column]
        touched = np.unique(rows[at])
        query = np.concatenate((rows[at], np.repeat(touched, self.k)))
        score = np.concatenate((fresh, self.scores[touched].ravel()))
        vec_id = np.concatenate((ids[column], self.ids[touched].ravel()))
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.scores[query[kept], place[kept]] = score[kept]
        self.ids[query[kept], place[kept]] = vec_id[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Query and place of every result."""
        return np.nonzero(self.scores > -np.inf)
