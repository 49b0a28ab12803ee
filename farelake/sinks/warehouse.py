"""Sending a frame into a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.tables.catalog import qualified


def frame_to_table(df: DataFrame, table: str, database: str | None = None,
                   select: str = "SELECT * FROM {frame}") -> DataFrame:
    """Pass ``df`` through a SQL select and store the result as a table,
    replacing an earlier one.  ``select`` names the frame ``{frame}``."""
    spark = df.sparkSession
    full = qualified(database, table)
    spark.sql(select, frame=df).write.mode("overwrite").saveAsTable(full)
    return spark.table(full)
