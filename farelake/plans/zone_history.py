"""The history of the zone dimension: one row per zone and period with the same values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import cut_lineage
from farelake.tables.catalog import ctas_replace, qualified

VALUES = ("borough", "zone", "service_zone")
PERIOD = ("locationid", *VALUES, "valid_from", "valid_to")


def updated_history(history: DataFrame | None, zones: DataFrame, loaded: date) -> DataFrame:
    """``history`` after the version ``zones`` of the dimension, which holds from ``loaded``.

    A zone whose values are the same keeps its period.  A changed one, or one that is
    missing now, ends its period on that day; a changed or new one begins another.
    """
    day = F.lit(str(loaded)).cast("date")
    opened = zones.select("locationid", *VALUES, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if history is None:
        return opened
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("locationid", *VALUES)]
    unchanged = same[0] & same[1] & same[2] & same[3]
    current = history.where("valid_to IS NULL")
    kept = current.alias("old").join(zones.alias("new"), unchanged, "left_semi")
    ended = current.alias("old").join(zones.alias("new"), unchanged, "left_anti").withColumn("valid_to", day)
    begun = opened.alias("new").join(current.alias("old"), unchanged, "left_anti")
    return history.where("valid_to IS NOT NULL").unionByName(kept).unionByName(ended).unionByName(begun)


def load_zone_version(spark: SparkSession, zones: DataFrame, loaded: date, table: str,
                      database: str) -> DataFrame:
    """Bring the stored history up to date with a version of the zone dimension.

    Loading the latest version again changes nothing; an older one than the latest fails.
    """
    full = qualified(database, table)
    history = spark.table(full) if spark.catalog.tableExists(f"{database}.{table}") else None
    if history is not None:
        latest = history.select(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if latest and loaded < latest:
            raise ValueError(f"the history already holds a version of {latest}")
    # The new state is written aside first, as a table can't be replaced while it is read.
    return ctas_replace(cut_lineage(updated_history(history, zones, loaded).select(*PERIOD)), table, database)


def trips_by_period(history: DataFrame, fact: DataFrame) -> DataFrame:
    """``history`` with ``trips``, the fact's pickups in each zone during each period."""
    daily = (fact.groupBy(F.col("pickup_locationid").alias("locationid"), F.to_date("pickup_datetime").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    during = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    found = history.join(daily, "locationid").where(during).groupBy("locationid", "valid_from").agg(F.sum("n").alias("n"))
    return (history.join(found, ["locationid", "valid_from"], "left")
            .select(*PERIOD, F.coalesce("n", F.lit(0)).cast("long").alias("trips")))
