"""Month-at-a-time loading of the trip fact."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans import core, staging
from farelake.schemas import FACT_TRIP_COLUMNS
from farelake.session import cut_lineage
from farelake.tables.catalog import qualified

MONTH_COLUMN = "pickup_month"


def with_month(trips: DataFrame) -> DataFrame:
    """Trips with their pickup month ('yyyy-MM') in ``MONTH_COLUMN``; one already there stays."""
    if MONTH_COLUMN in trips.columns:
        return trips
    return trips.withColumn(MONTH_COLUMN, F.date_format("pickup_datetime", "yyyy-MM"))


def split_by_month(trips: DataFrame, column: str) -> DataFrame:
    """Raw trips stored once in a folder per pickup month, for loading many months one by one.

    Each load then reads its own month's folder, however the trips were ordered before.
    They are dealt by month first, so a task sorts and writes few months and each folder
    holds few files.
    Trips without a pickup time belong to no month and are left out.
    """
    dated = trips.filter(F.col(column).isNotNull()).withColumn(MONTH_COLUMN, F.date_format(column, "yyyy-MM"))
    return cut_lineage(dated.hint("rebalance", MONTH_COLUMN), [MONTH_COLUMN])


def _picked_up_in(trips: DataFrame, column: str, months: list[str]) -> DataFrame:
    if MONTH_COLUMN in trips.columns:
        trips = trips.filter(F.col(MONTH_COLUMN).isin(months))
    kind = trips.schema[column].dataType
    inside = F.lit(False)
    for month in months:
        first = date.fromisoformat(f"{month}-01")
        after = (first + timedelta(days=31)).replace(day=1)
        inside |= ((F.col(column) >= F.lit(str(first)).cast(kind))
                   & (F.col(column) < F.lit(str(after)).cast(kind)))
    return trips.filter(inside)


def fact_of_months(green: DataFrame, yellow: DataFrame, zones: DataFrame,
                   months: list[str]) -> DataFrame:
    """The trip fact of some pickup months ('yyyy-MM'), from raw green and yellow trips.

    Trips repeat only within one pickup time, so other months are left out in
    the scan, before staging.  Of trips split by month (``split_by_month``) only
    the folders of ``months`` are read.
    """
    return core.fact_trips(
        staging.stg_green_tripdata(_picked_up_in(green, "lpep_pickup_datetime", months)),
        staging.stg_yellow_tripdata(_picked_up_in(yellow, "pickup_datetime", months)), zones)


def pickup_months(green: DataFrame, yellow: DataFrame) -> list[str]:
    """The pickup months ('yyyy-MM') that occur in raw green and yellow trips, in order."""
    pickups = green.select(F.col("lpep_pickup_datetime").alias("pickup_datetime")).union(
        yellow.select("pickup_datetime"))
    return sorted(r[0] for r in with_month(pickups.dropna()).select(MONTH_COLUMN).distinct().collect())


def load_fact_months(spark: SparkSession, fact: DataFrame, table: str, database: str,
                     months: list[str]) -> DataFrame:
    """Load the fact rows of ``months`` ('yyyy-MM') into a stored table partitioned by
    pickup month.

    Only the loaded months' partitions are replaced; other months stay, so
    reloading a month is idempotent.  A listed month without rows ends up empty.
    Months are replaced one by one, so for many of them ``fact`` is best stored
    by ``MONTH_COLUMN`` before: each then reads its own rows alone.
    """
    rows = with_month(fact).filter(F.col(MONTH_COLUMN).isin(months)).hint("rebalance", MONTH_COLUMN)
    full = qualified(database, table)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        rows.write.partitionBy(MONTH_COLUMN).format("parquet").saveAsTable(full)
        return stored_fact(spark, table, database)
    columns = [c for c in spark.table(full).columns if c != MONTH_COLUMN]
    for month in months:
        rows.filter(F.col(MONTH_COLUMN) == month).select(*columns).createOrReplaceTempView("month_to_load")
        spark.sql(f"INSERT OVERWRITE {full} PARTITION ({MONTH_COLUMN} = '{month}') "
                  "SELECT * FROM month_to_load")
        spark.catalog.dropTempView("month_to_load")
    return stored_fact(spark, table, database)


def load_month(spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame,
               month: str, table: str, database: str) -> DataFrame:
    """Load one pickup month from its own raw trips, replacing what is stored of it."""
    return load_fact_months(spark, fact_of_months(green, yellow, zones, [month]), table, database,
                            [month])


def stored_fact(spark: SparkSession, table: str, database: str) -> DataFrame:
    """The stored fact's rows, without the month partition column."""
    return spark.table(qualified(database, table)).select(*FACT_TRIP_COLUMNS)
