"""Merkle fixity audit of WARC archives held in two copies.

Records are hashed, and the hashes of a fixed range of file offsets form the leaves of a
tree over the file: a leaf hashes its records in offset order, a node above hashes
``FAN_OUT`` neighbouring nodes.  Two copies are compared from their roots down.  Only
children of nodes that differ are read on the next level, so sound archives cost one
comparison each, and damage is traced to single records.

Ranges are fixed by offset, not by count, so one huge archive is many leaves and a missing
record changes only its own branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import run_folder, stored

FAN_OUT = 16
RANGE_BYTES = 1 << 18


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``length`` and SHA-256 ``digest`` of each stored record.

    ``records`` needs ``archive`` (file name), ``offset`` (of the record in the file) and
    ``record`` (its stored bytes, as listed by the archive's index).  Rows without an
    archive or offset are left out; a null record counts as no bytes.
    """
    data = F.coalesce(F.col("record"), F.lit("").cast("binary"))
    return (records.where("archive IS NOT NULL AND offset IS NOT NULL")
            .select("archive", F.col("offset").cast("long"), F.octet_length(data).cast("long").alias("length"),
                    F.sha2(data, 256).alias("digest")))


def _joined_hash(order: str) -> F.Column:
    """Hash of a group's distinct digests in order."""
    return F.sha2(F.to_json(F.sort_array(F.collect_set(F.struct(order, "digest")))), 256)


def hash_tree(hashes: DataFrame, folder: str, name: str, levels: int,
              range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """Tree levels from the leaves up: ``archive``, ``node`` and ``digest``."""
    level = (hashes.withColumn("node", F.floor(F.col("offset") / range_bytes))
             .groupBy("archive", "node").agg(_joined_hash("offset").alias("digest")))
    tree = [stored(level, folder, f"{name}-0")]
    for k in range(1, levels):
        level = (tree[-1].withColumn("up", F.floor(F.col("node") / FAN_OUT))
                 .groupBy("archive", "up").agg(_joined_hash("node").alias("digest"))
                 .withColumnRenamed("up", "node"))
        tree.append(stored(level, folder, f"{name}-{k}"))
    return tree


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side holds."""
    right = b.select(*keys, F.col("digest").alias("other"))
    return a.select(*keys, "digest").join(right, keys, "full").where(
        ~F.col("digest").eqNullSafe(F.col("other")))


def damaged_records(original: DataFrame, replica: DataFrame,
                    range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records in which two copies of the same archives differ.

    Both frames are as for :func:`record_hashes`.  Returns ``archive``, ``offset``,
    ``status`` (``changed``, ``missing`` from the replica or ``extra`` in it), and the
    ``length`` and ``digest`` on either side (``replica_`` for the replica's).  Repeated
    rows count once.  Two empty tables give an empty result.
    """
    folder = run_folder(original.sparkSession, "fixity")
    sides = [stored(record_hashes(x), folder, f"hashes-{i}") for i, x in enumerate((original, replica))]
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in sides)
    levels, nodes = 1, last // range_bytes + 1
    while nodes > 1:
        levels, nodes = levels + 1, -(-nodes // FAN_OUT)
    trees = [hash_tree(x, folder, f"tree-{i}", levels, range_bytes) for i, x in enumerate(sides)]

    open_nodes = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for k in range(levels - 2, -1, -1):
        parents = stored(open_nodes.withColumnRenamed("node", "up"), folder, f"open-{k + 1}")
        below = [t[k].withColumn("up", F.floor(F.col("node") / FAN_OUT))
                 .join(parents, ["archive", "up"], "left_semi") for t in trees]
        open_nodes = _differing(*below, ["archive", "node"]).select("archive", "node")
    leaves = stored(open_nodes, folder, "open-0")

    a, b = [x.distinct().withColumn("node", F.floor(F.col("offset") / range_bytes))
            .join(leaves, ["archive", "node"], "left_semi") for x in sides]
    b = b.select("archive", "offset", F.col("length").alias("replica_length"),
                 F.col("digest").alias("replica_digest"))
    status = (F.when(F.col("replica_digest").isNull(), "missing")
              .when(F.col("digest").isNull(), "extra").otherwise("changed"))
    return (a.join(b, ["archive", "offset"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
            .select("archive", "offset", status.alias("status"), "length", "digest",
                    "replica_length", "replica_digest"))
