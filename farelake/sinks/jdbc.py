"""Relational database tables through JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelake.operators.rowindex import row_index
from farelake.sources.csv import read_csv_inferred

# Rows per INSERT batch: bounds memory on the executors and on the server.
DEFAULT_BATCH_ROWS = 100_000


def replace_table(df: DataFrame, url: str, table: str,
                  properties: Mapping[str, str] | None = None,
                  batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
    """Recreate ``table`` (``schema.table`` allowed) empty and fill it with
    ``df``'s rows, no index column, each executor inserting its own
    partitions in batches of ``batch_rows``.  Errors propagate."""
    (df.write.format("jdbc").mode("overwrite")
       .option("url", url).option("dbtable", table)
       .option("batchsize", str(batch_rows))
       .options(**dict(properties or {}))
       .save())


def csv_to_jdbc(spark, csv_paths, url: str, table: str,
                properties: Mapping[str, str] | None = None,
                batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Load trip CSV files into a database table with a leading row index.

    Types are inferred over every row, timestamps parsed; rows are numbered
    0, 1, 2 ... in file order (``index``); the table is recreated empty and
    filled in batches by every executor at once.  Returns the loaded rows.
    """
    rows = row_index(read_csv_inferred(spark, csv_paths))
    replace_table(rows, url, table, properties, batch_rows)
    return rows
