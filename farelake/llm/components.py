"""Connected components of a link table by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    The component is its smallest node.  In each round every node joins its
    neighbour of least random rank, and links between merged nodes vanish; a
    constant share of the nodes goes each round, for chains as for stars.  Links
    and labels stay in tables under ``folder``.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), folder, "links-0")
    labels = stored(links.select(F.col("a").alias("node"))
                    .union(links.select("b")).distinct()
                    .withColumn("at", F.col("node")), folder, "labels-0")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
        best = (both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                .select("a", F.least(rank("a"), "near")["id"].alias("into")))
        best = stored(best, folder, f"merged-{turn}")
        labels = stored(
            labels.join(best.withColumnRenamed("a", "at"), "at", "left")
                  .select("node", F.coalesce("into", "at").alias("at")), folder, f"labels-{turn}")
        links = stored(
            links.join(best, "a").select(F.col("into").alias("x"), F.col("b"))
                 .join(best.withColumnRenamed("a", "b"), "b")
                 .select(F.least("x", "into").alias("a"), F.greatest("x", "into").alias("b"))
                 .where("a <> b").distinct(), folder, f"links-{turn}")
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
