"""The green trip ETL: monthly CSV in, cleaned rows out to three sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.cleaning import clean_green_trips
from farelake.plans.quality_checks import assert_cleaned
from farelake.schemas import GREEN_FILE_SCHEMA
from farelake.session import cut_lineage
from farelake.sinks import jdbc, lake, warehouse
from farelake.sources.csv import monthly_file_paths, read_csv_typed

LAKE_FOLDER = "green_taxi_data"
DATABASE_TABLE = "green_taxi"
PARTITION_COLUMN = "lpep_pickup_date"


@dataclass(frozen=True)
class JdbcTarget:
    """A relational database table to replace."""

    url: str
    table: str = DATABASE_TABLE
    properties: Mapping[str, str] | None = None


def green_etl(spark: SparkSession, csv_folder: str, lake_root: str, warehouse_table: str,
              database: str | None = None, year: int = 2022,
              months: Sequence[int] = (10, 11, 12), jdbc_target: JdbcTarget | None = None
              ) -> DataFrame:
    """Load, clean, check and export green trips.

    Reads ``green_tripdata_{year}-{MM}.csv.gz`` for each month (a missing
    month fails), typed by header name; cleans; stores the cleaned rows once
    in the shared checkpoint folder so every sink receives the same rows;
    asserts the cleaning held (stopping before any export if not); then
    replaces the database table (when a target is given), writes the lake
    partitioned by pickup date and stores the warehouse table.  Returns the
    cleaned rows.
    """
    paths = monthly_file_paths(csv_folder, "green", year, months)
    cleaned = cut_lineage(clean_green_trips(read_csv_typed(spark, paths, GREEN_FILE_SCHEMA)))
    assert_cleaned(cleaned)
    if jdbc_target is not None:
        jdbc.replace_table(cleaned, jdbc_target.url, jdbc_target.table, jdbc_target.properties)
    lake.write_partitioned(cleaned, f"{lake_root.rstrip('/')}/{LAKE_FOLDER}", [PARTITION_COLUMN])
    warehouse.frame_to_table(cleaned, warehouse_table, database)
    return cleaned
