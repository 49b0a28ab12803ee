"""Line-level deduplication over levelled sorted runs of line hashes.

A run is a table of ``(hash_a, hash_b, owner)`` rows, bucketed and sorted by
the 128 hash bits.  A batch of documents reduces its lines to one row per
distinct line, merge-anti-joins every run, and what is new becomes a run of
level 0.  When a level holds ``fan_in`` runs they are compacted into one run
of the next level, so a batch meets a logarithmic number of runs.  The owner
of a line is the document that keeps it; every other document loses it.

Everything is DataFrame code; only hashes and ids are shuffled by line, and
texts move once, to meet the positions of the lines they lose.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.storage import others, run_folder, stored

# Characters stripped from both ends of a line before it is compared.
BLANKS = " \t\n\u000b\f\r"

HASHES = ("hash_a", "hash_b")

# The most common lines, whose owners are sent to every task, so that the documents of one
# such line needn't meet in one.
COMMON_LINES = 1_000


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_key(line: Column) -> Column:
    """The line without surrounding blanks and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The runs of one corpus, kept as bucketed tables over shared files.

    A run has ``hash_a``, ``hash_b``, ``owner`` and ``times``, how many lines of its batch
    were equal.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 2,
                 buckets: int | None = None):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self._prefix = f"line_run_{uuid.uuid4().hex[:12]}"
        self._made = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"{self._prefix}_{self._made}"
        self._made += 1
        (rows.repartition(self.buckets, *HASHES).write
             .bucketBy(self.buckets, *HASHES).sortBy(*HASHES)
             .format("parquet").option("path", f"{self.folder}/{name}").saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def add(self, first_seen: DataFrame) -> None:
        """Add a batch's ``(hash_a, hash_b, owner, times)`` rows, one per line.

        Lines that an earlier batch holds keep their earlier owner.
        """
        for name in [n for level in self.levels for n in level]:
            run = self.spark.table(name).select(*HASHES).hint("merge")
            first_seen = first_seen.join(run, list(HASHES), "left_anti")
        self._write(first_seen, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            names, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.unionByName, map(self.spark.table, names)), level + 1)
            for name in names:
                self.spark.sql(f"DROP TABLE {name}")
            level += 1

    def owners(self) -> DataFrame:
        """The owner of every line seen so far."""
        return reduce(DataFrame.unionByName,
                      [self.spark.table(n) for level in self.levels for n in level])

    def forget(self) -> None:
        """Drop the tables from the catalog; their files stay in the run's folder."""
        for name in [n for level in self.levels for n in level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []


def _with_owners(lines: DataFrame, owners: DataFrame, folder: str) -> DataFrame:
    """``lines`` with the ``owner`` of each."""
    common = stored(owners.where("times > 1").orderBy(F.desc("times"), *HASHES).limit(COMMON_LINES)
                    .select(*HASHES, "owner"), folder, "common")
    rare = lines.join(F.broadcast(common), list(HASHES), "left_anti")
    return lines.join(F.broadcast(common), list(HASHES)).unionByName(
        rare.join(owners.select(*HASHES, "owner"), list(HASHES)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4,
                        fan_in: int = 2) -> DataFrame:
    """Keep each line of at least ``min_chars`` characters in one document only.

    ``docs`` needs ``doc_id`` and ``text``.  Lines are compared by
    :func:`line_key`; the smallest ``doc_id`` holding a line keeps all its
    occurrences there.  The corpus enters the runs in ``batches`` ranges of
    ascending ids.

    Returns the columns of ``docs`` with the remaining lines in ``text``,
    ``n_lines`` (before dropping) and ``n_dropped``; input columns of these two
    names are replaced.  A null text stays null and counts as one empty line.
    Rows without a ``doc_id`` are returned unchanged and own no line.  Rows that
    share a ``doc_id`` count as one document.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-dedup")
    keys = F.transform(text_lines(F.col("text")), line_key)
    lines = stored(
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", F.xxhash64("text").alias("version"),
                    F.posexplode(keys).alias("position", "key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "version", "position", F.xxhash64("key").alias("hash_a"),
                    F.xxhash64(F.lit(1), "key").alias("hash_b")),
        folder, "lines")

    cuts = docs.agg(F.percentile_approx(
        "doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    runs = LineRuns(spark, folder, fan_in)
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch.groupBy(*HASHES).agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("times")))

    dropped = stored(
        _with_owners(lines, runs.owners(), folder).where("doc_id <> owner")
        .groupBy("doc_id", "version").agg(F.collect_set("position").alias("positions")), folder, "dropped")
    runs.forget()

    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "positions")
    text = F.when(F.col("positions").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    return (rows.join(dropped, ["doc_id", "version"], "left")
            .withColumn("lines", text_lines(F.col("row.text")))
            .select(*[text.alias(c) if c.lower() == "text" else F.col(f"row.`{c}`")
                      for c in others(docs, "n_lines", "n_dropped")],
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped")))
