"""Bounded labelled samples for fitting classifiers."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most texts of a sample, all classes together, and most bytes of one class.
SAMPLE_TEXTS = 20_000
CLASS_BYTES = 32 << 20


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def labelled_texts(docs: DataFrame, label: str, per_class: int, labels: DataFrame | None = None,
                   text: str = "text", sample_texts: int = SAMPLE_TEXTS,
                   class_bytes: int = CLASS_BYTES) -> dict[object, pa.Array]:
    """Up to ``per_class`` different whole texts of each value of ``label``, in a random order.

    ``label`` is a column of ``docs``, or of ``labels``, which then shares ``doc_id`` with
    it.  Rows with a null text or label are left out.  An empty table gives no class.

    The order hashes the text, so the choice does not depend on how the table is
    partitioned, and copies of a text count once.  A class takes no further text after
    ``class_bytes`` bytes.  With many classes each gets an equal share of
    ``sample_texts``, but at least one text.

    Only ids and hashes are shuffled.  A second scan fetches the chosen texts.
    """
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col("doc_id" if labels else label), F.xxhash64(text).alias("_digest"),
        F.octet_length(text).cast("long").alias("_bytes"))
    if labels:
        rows = rows.join(labels.select("doc_id", label), "doc_id")
    different = (rows.where(F.col(label).isNotNull()).groupBy(label, "_digest")
                 .agg(F.min("_bytes").alias("_bytes")))
    order = Window.partitionBy(label).orderBy("_digest")
    before = F.sum("_bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bytes")
    chosen = (different.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_class)
              .withColumn("_before", before).where(F.col("_before") < class_bytes)
              .select("_place", "_digest", label).collect())
    classes = len({r[2] for r in chosen})
    chosen = sorted(chosen, key=lambda r: r[:2])[:max(sample_texts, classes)]
    if not chosen:
        return {}
    wanted = docs.sparkSession.createDataFrame([(r[1],) for r in chosen], "_digest long").distinct()
    found = (docs.select(F.xxhash64(text).alias("_digest"), F.col(text).alias("_text"))
             .join(F.broadcast(wanted), "_digest").groupBy("_digest").agg(F.min("_text").alias("_text"))
             .toArrow())
    at = {digest: i for i, digest in enumerate(found.column("_digest").to_pylist())}
    members = defaultdict(list)
    for _, digest, value in chosen:
        members[value].append(at[digest])
    texts = found.column("_text").combine_chunks()
    return {value: texts.take(pa.array(members[value])) for value in sorted(members)}
