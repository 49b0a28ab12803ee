"""Corrected monthly files: what a new delivery of a yellow trip file changes downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans import core, incremental, marts, staging
from farelake.plans.warehouse import MART
from farelake.session import cut_lineage
from farelake.sources.files import YELLOW
from farelake.tables.catalog import ctas_replace, qualified

FILE_COLUMNS = ["data_file_year", "data_file_month"]
FACT = "fact_trips"
REPORT = "revenue_restatement"


def build_from_files(spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame,
                     database: str) -> None:
    """Store yellow trips by the file they came in, the trip fact by pickup month, and the mart."""
    yellow = ctas_replace(yellow, YELLOW, database, partition_by=FILE_COLUMNS)
    fact = core.fact_trips(staging.stg_green_tripdata(green), staging.stg_yellow_tripdata(yellow), zones)
    month = F.date_format("pickup_datetime", "yyyy-MM")
    ctas_replace(fact.withColumn(incremental.MONTH_COLUMN, month), FACT, database,
                 partition_by=[incremental.MONTH_COLUMN])
    ctas_replace(marts.dm_monthly_zone_revenue(incremental.stored_fact(spark, FACT, database)), MART, database)


def restated_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows whose trips or total revenue differ between two versions of the mart.

    Trips are 0 and revenue is null on the side that lacks a row.
    """
    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*marts.MART_KEYS, F.col("total_monthly_trips").alias(f"trips_{name}"),
                           F.col("revenue_monthly_total_amount").alias(f"revenue_{name}"))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    trips = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("trips_before", "trips_after")]
    revenue = [F.max(c).alias(c) for c in ("revenue_before", "revenue_after")]
    return both.groupBy(*marts.MART_KEYS).agg(*trips, *revenue).where(
        "trips_before <> trips_after OR NOT revenue_before <=> revenue_after")


def _in_files(files: list) -> Column:
    inside = F.lit(False)
    for file in files:
        inside |= (F.col(FILE_COLUMNS[0]) == file[0]) & (F.col(FILE_COLUMNS[1]) == file[1])
    return inside


def redeliver_yellow_files(spark: SparkSession, delivered: DataFrame, green: DataFrame, zones: DataFrame,
                           database: str) -> DataFrame:
    """Replace the monthly yellow files that ``delivered`` holds and bring fact and mart up to date.

    Only pickup months with trips in the old or new version of these files are computed again,
    late trips included; a trip of another file whose repeated key was hidden by the old version
    appears again.  Returns the stored report of restated figures (``restated_revenue``), which
    the next delivery replaces.

    The files' own rows are replaced last.  After a stop, deliver the files again: fact and mart
    then end up right, but the report lacks figures that had been replaced before the stop.
    """
    stored = spark.table(qualified(database, YELLOW))
    month = incremental.MONTH_COLUMN
    arrived = incremental.with_month(delivered).select(*FILE_COLUMNS, month).distinct().collect()
    files = list(dict.fromkeys(r[:2] for r in arrived))
    delivered = delivered.select(*stored.columns)
    replaced, others = stored.where(_in_files(files)), stored.where(~_in_files(files))
    left = incremental.with_month(replaced).select(month).distinct().collect()
    months = sorted({r[month] for r in [*arrived, *left]} - {None})

    # Stored by month, because each month is loaded by itself.
    fact = cut_lineage(incremental.with_month(
        incremental.fact_of_months(green, others.union(delivered), zones, months)), [month])
    mart = spark.table(qualified(database, MART))
    touched = F.coalesce(F.date_format("revenue_month", "yyyy-MM").isin(months), F.lit(False))
    after = cut_lineage(marts.dm_monthly_zone_revenue(fact))
    report = ctas_replace(restated_revenue(mart.where(touched), after), REPORT, database)
    ctas_replace(cut_lineage(mart.where(~touched).unionByName(after)), MART, database)
    incremental.load_fact_months(spark, fact, FACT, database, months)

    for file in files:
        delivered.where(_in_files([file])).drop(*FILE_COLUMNS).createOrReplaceTempView("file_to_load")
        partition = ", ".join(f"{c} = {v}" for c, v in zip(FILE_COLUMNS, file))
        spark.sql(f"INSERT OVERWRITE {qualified(database, YELLOW)} PARTITION ({partition}) "
                  "SELECT * FROM file_to_load")
        spark.catalog.dropTempView("file_to_load")
    return report
