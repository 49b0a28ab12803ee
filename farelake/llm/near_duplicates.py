"""Near-duplicate documents by min-max hashing, with every link confirmed.

Each permutation of the shingle hashes yields its minimum and its maximum, two
samples of the set similarity for one hash evaluation.  Bands of samples put
similar documents into common buckets.  The work then stays near-linear in a
bucket's size:

1. Documents with equal shingle sets are one class; one document stands for it.
2. Each bucket draws a leader, and each document is compared with the leaders that look
   most like it, which joins most of a group in one step.
3. Only documents of buckets that still hold several components are searched for
   further pairs, across components.  They meet by their rarest shingles, and every
   pair that can reach the threshold is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.shingles import PLACES, min_max_signatures, mixed, shingle_sets
from farelake.llm.storage import run_folder, stored, without_ids
from farelake.llm.text_bytes import text_blocks

BAND_ROWS = 6
SKETCH_BITS = 256
# Leaders of its buckets, most alike first, that a document is compared with before the
# buckets that still hold several components are searched in full.
CLOSEST_LEADERS = 3
SET = ("n_shingles", "set_a", "set_b")


def band_count(similarity: float, missed: float = 1e-7) -> int:
    """Bands needed for a pair at ``similarity`` to share none with chance ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-similarity ** BAND_ROWS) / 2) * 2


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, (rows + 1) * width, max(width, 1), dtype=np.int32)[:rows + 1]),
        pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def _signatures(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Set size, set digest, band buckets and bit sketch of each document."""
    values = bands * BAND_ROWS
    places = PLACES[:BAND_ROWS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                hashes, begin = shingle_sets(data, bounds, words)
                signature = min_max_signatures(hashes, begin, values // 2)
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(mixed(hashes), out=sums[0, 1:])
                np.cumsum(mixed(hashes ^ PLACES[9]), out=sums[1, 1:])
                digests = sums[:, begin[1:]] - sums[:, begin[:-1]]
                grouped = signature.reshape(-1, bands, BAND_ROWS).astype(np.uint64)
                buckets = mixed((grouped * places).sum(2) + np.arange(bands, dtype=np.uint64)
                                * PLACES[10])
                spread = mixed(signature.astype(np.uint64) * PLACES[11])
                bits = np.zeros((len(signature), SKETCH_BITS), np.uint8)
                bits[:, :values] = (spread[:, :SKETCH_BITS] >> np.uint64(63)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(begin) - 1),
                    pa.array(np.diff(begin).astype(np.int64)),
                    pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    _lists(buckets), _lists(np.packbits(bits, axis=1).view(np.uint64))],
                    ["doc_id", *SET, "buckets", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_shingles long, set_a long, set_b long, "
              "buckets array<long>, sketch array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each document."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                hashes, begin = shingle_sets(data, bounds, words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("node").slice(row, len(begin) - 1),
                    pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)),
                                             pa.array(hashes.view(np.int64)))],
                    ["node", "shingles"])

    return docs.mapInArrow(scan, "node long, shingles array<long>")


def _may_match(percent: int, values: int) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` leave the threshold possible.

    Sketch bits differ with chance ``(1 - similarity) / 2``; the cut lies six
    standard deviations beyond what the threshold gives.
    """
    bits = min(values, SKETCH_BITS)
    chance = (1 - percent / 100) / 2
    most = bits * chance + 6 * math.sqrt(bits * chance * (1 - chance))
    apart = sum((F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i))))
                 for i in range(SKETCH_BITS // 64)), F.lit(0))
    sizes = (F.least("x.n_shingles", "y.n_shingles") * 100
             >= F.greatest("x.n_shingles", "y.n_shingles") * percent)
    return sizes & (apart <= int(most))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets reach the threshold."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(shared * 100 >= (F.size("of_a") + F.size("of_b") - shared) * percent)
            .select("a", "b"))


def _across_components(docs: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may reach the threshold; none that does is left out.

    ``docs`` holds ``node``, ``component`` and ``shingles``.  Sets are read from their rarest
    shingle on, all in one order.  What comes before the first common shingle of two sets is not
    shared, which bounds their similarity.  Shingles of a single component only count as not
    shared.  So texts made from one original by different changes don't meet through the
    original's shingles unless their changes are few enough.
    """
    held = stored(docs.select("node", "component", F.size("shingles").alias("n"),
                              F.explode("shingles").alias("shingle")), folder, "open-shingles")
    common = (held.groupBy("shingle")
              .agg(F.count("*").alias("held_by"), F.min("component").alias("low"),
                   F.max("component").alias("high"))
              .where("low < high").select("shingle", "held_by"))
    rarest_last = Window.partitionBy("node").orderBy(F.desc("held_by"), F.desc("shingle"))
    heads = stored(held.join(common, "shingle")
                   .withColumn("left", F.row_number().over(rarest_last))
                   .where(F.col("left") * 100 >= F.col("n") * percent)
                   .select("shingle", "node", "component", "n", "left"), folder, "rare-shingles")
    most = F.least("x.left", "y.left")
    return (heads.alias("x").join(heads.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                  & (F.col("x.component") < F.col("y.component"))
                                  & (most * 100 >= (F.col("x.n") + F.col("y.n") - most) * percent))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .distinct())


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by word-shingle similarity of ``percent`` or more.

    ``docs`` needs an integer ``doc_id`` and ``text``; only these are read.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether the document is that one).
    A null, empty or blank text has no shingles and no links.  Rows that repeat a
    ``doc_id`` are each judged on their own text.  A null ``doc_id`` takes no part in
    links and is its own, null component that is kept.  An empty table gives an empty
    result.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    bands = band_count(percent / 100)
    signed = stored(_signatures(docs, words, bands), folder, "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy(*SET).agg(F.min("doc_id").alias("doc_id")), folder, "classes")
    nodes = stored(usable.join(classes, [*SET, "doc_id"]).dropDuplicates(["doc_id", *SET])
                   .withColumnRenamed("doc_id", "node"), folder, "nodes")

    rows = nodes.select("node", F.explode("buckets").alias("bucket"))
    several = (rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
               .where("low < high").select("bucket"))
    shared = stored(rows.join(several, "bucket"), folder, "shared-buckets")
    members = shared.select("node").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node")
    sets = stored(_full_sets(texts, words).where(F.size("shingles") > 0), folder, "sets")
    looks = nodes.select("node", "n_shingles", "sketch")

    possible = _may_match(percent, bands * BAND_ROWS)
    apart = sum((F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i))))
                 for i in range(SKETCH_BITS // 64)), F.lit(0))
    drawn = F.struct(F.xxhash64("bucket", "node"), F.col("node").alias("node"))
    leaders = shared.groupBy("bucket").agg(F.min(drawn)["node"].alias("leader"))
    likely = (shared.join(leaders, "bucket").where("node <> leader")
              .select("leader", "node").distinct()
              .join(looks.alias("y"), "node")
              .join(looks.withColumnRenamed("node", "leader").alias("x"), "leader")
              .where(possible)
              .groupBy("node").agg(F.sort_array(F.collect_list(
                  F.struct(apart.alias("apart"), "leader"))).alias("best"))
              .select(F.explode(F.slice("best", 1, CLOSEST_LEADERS)).alias("one"), F.col("node").alias("b"))
              .select(F.col("one.leader").alias("a"), "b"))
    joined = stored(connected_components(_confirmed(likely, sets, percent), f"{folder}/led"), folder, "joined")
    placed = (shared.join(joined, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component")))

    open_buckets = (placed.groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("bucket"))
    rest = placed.join(open_buckets, "bucket").select("node", "component").distinct()
    more = _confirmed(_across_components(rest.join(sets, "node"), percent, folder), sets, percent)
    inside = lambda c: joined.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in"))
    bridges = (more.join(inside("a"), "a", "left").join(inside("b"), "b", "left")
               .select(F.coalesce("a_in", "a").alias("a"), F.coalesce("b_in", "b").alias("b")))
    bridged = connected_components(bridges, f"{folder}/bridged").select(
        F.col("node").alias("at"), F.col("component").alias("whole"))

    named = (classes.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("at", F.coalesce("component", "doc_id")).join(bridged, "at", "left")
             .select(*SET, F.coalesce("whole", "at").alias("component")))
    return (signed.select("doc_id", *SET).join(named, list(SET), "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the smallest ``doc_id``.

    All columns are kept.  Rows without a ``doc_id`` stay.  Of rows that repeat a
    ``doc_id``, all stay if one of them does.
    """
    groups = near_duplicate_groups(docs, words, percent)
    gone = (groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("kept").alias("kept"))
            .where("NOT kept"))
    return without_ids(docs, gone)
