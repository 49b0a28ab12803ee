"""Finds passages of a benchmark in documents, with DataFrame functions only.

1. Windows as long as a benchmark item are laid where a document shares enough word
   shingles with it.  A window that begins elsewhere is no better than the one at the next
   shared shingle.  Equal windows of a document count once.
2. Every window gets a 64-bit SimHash fingerprint.  Fingerprints are cut into blocks, and
   those within a radius must agree with an item's in one block but for a few bits.  An
   index of the items by such blocks gives all items within the radius.
3. These candidates are confirmed by the weighted similarity of word shingles, the weight
   of a shingle being how often it occurs.  Edits at a passage's end can move its
   fingerprint out of the radius, so a window is also compared with the item it was laid
   for.  The radius thus loses no match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import run_folder, stored, without_ids
from farelake.operators.joins import bounded_broadcast

BLOCKS = 4
BLOCK_BITS = 16
ONES = 0x0000_0001_0000_0001  # the lowest bit of each of two 32-bit counters
HALF = 0x4000_0000


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, size: int) -> Column:
    """Hashes of all ``size``-word shingles in order; empty for a shorter text."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.coalesce(F.transform(places, lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(size)])), F.array().cast("array<long>"))


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: the majority of the word hashes' bits at each place.

    Bits ``k`` and ``k+32`` are counted together in the two 32-bit parts of one long, so 32
    sums count all 64 bits, for up to a billion words.
    """
    room = (F.lit(HALF - 1) - F.floor(F.size(hashes) / 2)) * F.lit(ONES)

    def places(k: int) -> Column:
        total = F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, h: acc + F.shiftrightunsigned(
            h, k).bitwiseAND(F.lit(ONES)))
        return F.shiftleft(F.shiftrightunsigned(total + room, 30).bitwiseAND(F.lit(ONES)), k)

    return reduce(Column.bitwiseOR, [places(k) for k in range(32)])


def fingerprint_blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into blocks."""
    return F.array(*[F.shiftrightunsigned(fingerprint, BLOCK_BITS * b).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
                     for b in range(BLOCKS)])


def within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """``window`` and ``item`` of all fingerprints (column ``print``) at most ``radius`` bits apart.

    Some block of such a pair differs in at most ``radius // BLOCKS`` bits.  The index holds
    each block of an item with up to half of these bits changed, and a window looks up its
    own blocks with the others changed.
    """
    bits = radius // BLOCKS

    def lookups(table: DataFrame, most: int) -> DataFrame:
        near = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= most]
        changed = F.transform(F.lit(near), lambda m: F.col("value").bitwiseXOR(m.cast("long")))
        return (table.select("*", F.posexplode(fingerprint_blocks(F.col("print"))).alias("block", "value"))
                .withColumn("value", F.explode(changed)))

    index = lookups(items.select("item", "print"), bits - bits // 2).withColumnRenamed("print", "item_print")
    return (lookups(windows.select("window", "print"), bits // 2)
            .join(bounded_broadcast(index), ["block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select("window", "item").distinct())


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the lesser over sum of the greater number of times each value occurs."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    once = lambda values: F.size(F.array_distinct(values)) == F.size(values)
    shared = F.array_intersect(a, b)
    # Values can only recur in common where both sides repeat some.
    common = F.when(once(a) | once(b), F.size(shared)).otherwise(F.aggregate(
        shared, F.lit(0), lambda acc, x: acc + F.least(times(a, x), times(b, x))))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 5,
                      similarity: float = 0.8, radius: int = 11) -> DataFrame:
    """Documents with a window of an item's length that is at least ``similarity`` like it.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` ``item_id`` and ``text``.
    Returns one row per document and item: ``doc_id``, ``item_id``, ``start`` (word the
    best window begins at), ``n_words``, ``distance`` (of the fingerprints) and
    ``similarity``.  Null ids, null or empty texts and texts of fewer than ``size`` words
    match nothing.  Repeated rows count once; rows sharing an id are all searched.  At the
    end of a document a window may be shorter than the item.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    hashed = lambda text: F.transform(text_words(text), lambda w: F.xxhash64(w))
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
             .distinct().withColumn("seeds", shingles(text_words(F.col("text")), size))
             .where(F.size("seeds") > 0)
             .select("item_id", "seeds", hashed(F.col("text")).alias("words"))
             .withColumn("print", simhash(F.col("words")))
             .withColumn("shingles", shingles(F.col("words"), size))
             .withColumn("item", F.monotonically_increasing_id()))
    items = stored(items, folder, "items")

    n_shingles = F.size("seeds")
    seeds = items.select("item", n_shingles.alias("n_shingles"), F.greatest(
        F.ceil(n_shingles * similarity - 1e-6), F.lit(1)).cast("int").alias("least"),
        F.explode(F.array_distinct("seeds")).alias("shingle"))
    known = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", "text", F.xxhash64("text").alias("digest")))
    enough = F.filter("places", lambda at, i: F.get(
        "places", i + F.col("least") - 1) - at < F.col("n_shingles"))
    hits = (known.select("doc_id", "digest", text_words(F.col("text")).alias("words"))
            .select("doc_id", "digest", F.posexplode(shingles(F.col("words"), size)).alias("at", "shingle"))
            .join(bounded_broadcast(seeds), "shingle")
            .groupBy("doc_id", "digest", "item", "n_shingles", "least")
            .agg(F.sort_array(F.collect_set("at")).alias("places"))
            .select("doc_id", "digest", "item", (F.col("n_shingles") + size - 1).alias("length"),
                    enough.alias("starts"))
            .where(F.size("starts") > 0))
    hits = stored(hits, folder, "hits")

    held = stored(known.join(hits.select("doc_id", "digest").distinct(), ["doc_id", "digest"])
                  .select("doc_id", "digest", hashed(F.col("text")).alias("words")).distinct(), folder, "held")
    cut = lambda at, length: F.slice("words", at + 1, length)
    different = (held.join(hits, ["doc_id", "digest"])
                 .select("doc_id", "digest", "item", "length", F.explode(F.transform("starts", lambda at: F.struct(
                     F.xxhash64(cut(at, F.col("length"))).alias("content"), at.alias("start")))).alias("at"))
                 .groupBy("doc_id", "digest", "item", "length", "at.content").agg(F.min("at.start").alias("start"))
                 .groupBy("doc_id", "digest").agg(F.collect_list(F.struct("item", "start", "length")).alias("laid")))
    windows = (held.join(different, ["doc_id", "digest"])
               .select("doc_id", F.explode(F.transform("laid", lambda w: F.struct(
                   w["item"].alias("item"), w["start"].alias("start"),
                   cut(w["start"], w["length"]).alias("words")))).alias("at"))
               .select("doc_id", "at.*").withColumn("print", simhash(F.col("words")))
               .withColumn("shingles", shingles(F.col("words"), size))
               .withColumn("window", F.monotonically_increasing_id()))
    windows = stored(windows, folder, "windows")

    pairs = within_radius(windows, items, radius).union(windows.select("window", "item")).distinct()
    of_item = items.select("item", "item_id", F.col("shingles").alias("item_shingles"),
                           F.col("print").alias("item_print"))
    found = (pairs.join(windows.drop("item"), "window").join(of_item, "item")
             .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
             .where(F.col("similarity") >= similarity)
             .withColumn("n_words", F.size("words"))
             .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))))
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("closeness"),
                          (-F.col("start")).alias("before"), "n_words")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words",
                    (-F.col("best.closeness")).alias("distance"), "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_matches` finds; same columns."""
    return without_ids(docs, benchmark_matches(docs, benchmark, **options))
