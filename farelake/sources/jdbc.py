"""Reading relational database tables in parallel ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                         lower: int, upper: int, partitions: int,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on ``column``.

    The bounds only set the stride: the first range also takes values below
    ``lower`` and nulls, the last values above ``upper``, so no row is lost
    or read twice.
    """
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
            .option("preferTimestampNTZ", "true")
            .options(**dict(properties or {}))
            .load())
