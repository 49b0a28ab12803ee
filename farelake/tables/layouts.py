"""The three storage layouts of a trip table and the questions asked of them.

* plain: one table, no partitioning;
* partitioned: one directory per pickup date;
* clustered: partitioned by date and sorted by a key inside each date, so a
  key filter skips row groups by their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.union import union_all
from farelake.tables import catalog

DATE_COLUMN = "pickup_date"


@dataclass(frozen=True)
class Layouts:
    """Names of a trip table's stored layouts in one database."""

    database: str
    plain: str | None
    partitioned: str | None
    clustered: str | None
    date_column: str = DATE_COLUMN

    def table(self, spark: SparkSession, which: str) -> DataFrame:
        return spark.table(catalog.qualified(self.database, getattr(self, which)))


def store_layouts(df: DataFrame, base_name: str, ts_column: str, cluster_column: str,
                  database: str, *, plain: bool = True, partitioned: bool = True,
                  clustered: bool = True, date_column: str = DATE_COLUMN) -> Layouts:
    """Store the chosen layouts of ``df``, each replacing an earlier one."""
    names = {"plain": None, "partitioned": None, "clustered": None}
    if plain:
        names["plain"] = f"{base_name}_plain"
        catalog.ctas_replace(df, names["plain"], database)
    if partitioned:
        names["partitioned"] = f"{base_name}_partitioned"
        catalog.ctas_partitioned(df, names["partitioned"], ts_column, date_column, database)
    if clustered:
        names["clustered"] = f"{base_name}_partitioned_clustered"
        catalog.ctas_clustered(df, names["clustered"], ts_column, date_column,
                               cluster_column, database)
    return Layouts(database, names["plain"], names["partitioned"], names["clustered"],
                   date_column)


def agreed(answers: Sequence[DataFrame]) -> DataFrame:
    """The answer that several layouts give to one question, each row once.

    Every answer must hold each of its rows once.  Reading the result fails if
    a row is missing from any answer.
    """
    rows = union_all(answers)
    found = F.count(F.lit(1))
    return (rows.groupBy(*rows.columns).agg(found.alias("_layouts"))
            .where(F.when(F.col("_layouts") == len(answers), True).otherwise(
                F.raise_error(F.lit("the layouts give different answers"))))
            .drop("_layouts"))


def scan_footprint(table: DataFrame, question: str, layout: str, table_name: str,
                   scan_filter, match_filter) -> DataFrame:
    """Files and bytes a question reads from one layout.

    ``scan_filter`` is the part of the question the layout can prune on
    (a partition-column predicate, or ``True`` for a plain table);
    ``match_filter`` is the whole question.  Returns one row: the files and
    bytes left after pruning (what the scan opens) and the files and bytes
    that actually hold matching rows (what ideal skipping would read).  Built
    from each row's ``_metadata`` file path and size, so it is one
    distributed job over the pruned files.
    """
    files = (table.filter(scan_filter)
                  .select(F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size"),
                          match_filter.alias("hit"))
                  .groupBy("file", "size").agg(F.max(F.col("hit").cast("int")).alias("hit")))
    return files.agg(
        F.count(F.lit(1)).alias("files_scanned"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes_scanned"),
        F.count_if(F.col("hit") == 1).alias("files_with_matches"),
        F.coalesce(F.sum(F.when(F.col("hit") == 1, F.col("size"))), F.lit(0))
         .alias("bytes_with_matches"),
    ).select(F.lit(question).alias("question"), F.lit(layout).alias("layout"),
             F.lit(table_name).alias("table_name"), "files_scanned", "bytes_scanned",
             "files_with_matches", "bytes_with_matches")
