"""Deduplication: one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str | Column],
                 order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row least by ``order_by`` (ascending, nulls last).

    Written as ``row_number() = 1`` so Catalyst plans a partial
    WindowGroupLimit before the shuffle: each map task forwards at most one
    row per key, which also bounds the work a hot key sends to one reducer.
    The choice is a total order on the kept columns, so the result does not
    depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("_dedup_rank", F.row_number().over(w)) \
             .filter(F.col("_dedup_rank") == 1).drop("_dedup_rank")
