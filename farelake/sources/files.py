"""Reading the source tables of a trip lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables kept as one Parquet file (or folder) each under a lake folder.
GREEN = "green_tripdata"
YELLOW = "yellow_tripdata"
YELLOW_EPOCH = "yellow_tripdata_epoch"
FHV = "fhv_tripdata"
ZONES = "taxi_zone_lookup"


def table_path(folder: str, name: str) -> str:
    """Location of a source table inside a lake folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table of a lake folder."""
    return spark.read.parquet(table_path(folder, name))
