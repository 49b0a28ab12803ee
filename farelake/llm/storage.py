"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import run_folder


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs no more than its own tasks.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def others(df: DataFrame, *taken: str) -> list[str]:
    """Columns of ``df`` whose names, in any case, are not in ``taken``."""
    names = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in names]


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; all columns, whatever their names.

    Rows without a ``doc_id`` stay.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


__all__ = ["others", "read_table", "run_folder", "stored", "without_ids"]
