"""Merging the small files of tables partitioned by date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.tables.catalog import qualified

TARGET_BYTES = 128 * 1024 * 1024


def files_per_date(table: DataFrame, column: str) -> DataFrame:
    """Rows (``trips``), data files and their ``bytes`` per date.  No data column is read."""
    files = (table.select(column, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size"))
             .groupBy(column, "file", "size").agg(F.count(F.lit(1)).alias("rows")))
    return files.groupBy(column).agg(F.sum("rows").alias("trips"), F.count("file").alias("files"),
                                     F.sum("size").alias("bytes"))


def _merge_once(spark: SparkSession, name: str, column: str, database: str, target_bytes: int) -> int:
    full = qualified(database, name)
    table = spark.table(full)
    wanted = F.ceil(F.col("bytes") / target_bytes).alias("_wanted")
    found = (files_per_date(table, column).select(column, "trips", "files", wanted)
             .where(F.col(column).isNotNull() & (F.col("files") > F.col("_wanted"))).collect())
    if not found:
        return 0
    # One row a date, so the plan stays small however many trips there are.
    plan = spark.createDataFrame([(r[column], r["_wanted"]) for r in found],
                                 f"`{column}` date, _wanted bigint")
    rows = (table.where(F.col(column).isin([r[column] for r in found]))
            .select("*", F.col("_metadata.row_index").alias("_row"))
            .join(F.broadcast(plan), column))
    root = spark.sql(f"DESCRIBE EXTENDED {full}").where("col_name = 'Location'").first()["data_type"]
    merged = f"{root.rstrip('/')}/_merged-{uuid.uuid4().hex[:12]}"
    (rows.repartition(F.col(column), F.col("_row") % F.col("_wanted")).select(*table.columns)
         .write.partitionBy(column).parquet(merged))
    written = {r[column]: r["trips"] for r in
               files_per_date(spark.read.schema(table.schema).parquet(merged), column).collect()}
    if written != {r[column]: r["trips"] for r in found}:
        raise RuntimeError(f"{full} changed while its files were merged; nothing was replaced")
    for day in written:
        spark.sql(f"ALTER TABLE {full} PARTITION (`{column}` = DATE '{day}') "
                  f"SET LOCATION '{merged}/{column}={day}'")
    return len(written)


def compact_dates(spark: SparkSession, name: str, column: str, database: str,
                  target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of each date of a table partitioned by the date ``column``.

    A date ends with as many files as ``target_bytes`` asks for, or fewer; dates that have no
    more are left alone, so compacting again rewrites nothing.  Returns how many were rewritten.

    Merged files are written beside the old ones, counted, and then each date's partition is
    pointed at them, one catalog change a date.  Whoever reads the table therefore finds every
    row exactly once, also after a stop at any moment.  The old files stay for queries that still
    read them; remove them when none does.  Don't load the table meanwhile.
    """
    rewritten = 0
    # Merged files may be smaller together, so that still fewer would do.
    while merged := _merge_once(spark, name, column, database, target_bytes):
        rewritten += merged
    return rewritten
