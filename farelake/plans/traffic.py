"""How trips spread over months, services, bases and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import trunc_month
from farelake.operators.union import union_all

MICROS_PER_MINUTE = 60_000_000


def all_services(fact: DataFrame, fact_fhv: DataFrame) -> DataFrame:
    """Place and time of every taxi and for-hire trip, the latter as service 'FHV'."""
    columns = ["service_type", "pickup_borough", "pickup_zone", "dropoff_zone",
               "pickup_datetime", "dropoff_datetime"]
    return union_all([fact.select(*columns),
                      fact_fhv.withColumn("service_type", F.lit("FHV")).select(*columns)])


def dm_monthly_fhv_zone_trips(fact_fhv: DataFrame) -> DataFrame:
    """Per pickup zone name, pickup month and dispatching base: trips and the shared share.

    A trip is shared if its flag is exactly 1; any other flag, or none, is not.
    """
    shared = F.count_if(F.col("sr_flag") == 1)
    return (fact_fhv.groupBy("pickup_zone", trunc_month(F.col("pickup_datetime"))
                             .alias("pickup_month"), "dispatching_base_num")
            .agg(F.count(F.lit(1)).alias("total_monthly_trips"),
                 (shared / F.count(F.lit(1))).alias("shared_ride_share")))


def fhv_base_daily_trips(fhv: DataFrame) -> DataFrame:
    """Per day and dispatching base (exact text): raw rows and their distinct pickup times.

    Rows are first counted per pickup time, so the busiest base is spread over
    many groups and no task holds its pickup times as one set.
    """
    times = (fhv.where("dispatching_base_num IS NOT NULL")
             .groupBy("dispatching_base_num", "pickup_datetime")
             .agg(F.count(F.lit(1)).alias("rows")))
    return (times.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "dispatching_base_num")
            .agg(F.sum("rows").alias("trips"),
                 F.count("pickup_datetime").alias("distinct_pickup_times")))


def dm_monthly_service_share(trips: DataFrame) -> DataFrame:
    """Per pickup month, borough and service: trips and their share of all services' trips.

    The share is taken over the counted groups, a few rows per month and borough.
    """
    counted = (trips.groupBy(trunc_month(F.col("pickup_datetime")).alias("pickup_month"),
                             "pickup_borough", "service_type")
               .agg(F.count(F.lit(1)).alias("total_monthly_trips")))
    together = F.sum("total_monthly_trips").over(
        Window.partitionBy("pickup_month", "pickup_borough"))
    return counted.withColumn("trip_share", F.col("total_monthly_trips") / together)


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Per service and pair of zone names: trips, and the median and 90th percentile minutes.

    Trips are first counted per exact duration, so a popular route sends each
    duration once, not each trip.  Trips without a dropoff time count as trips only.
    """
    route = ["service_type", "pickup_zone", "dropoff_zone"]
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    counted = (trips.groupBy(*route, micros.alias("micros"))
               .agg(F.count(F.lit(1)).alias("rows")))

    def minutes(quantile: float):
        return F.percentile("micros", quantile, F.col("rows")) / MICROS_PER_MINUTE

    return counted.groupBy(*route).agg(F.sum("rows").alias("trips"),
                                       minutes(0.5).alias("median_minutes"),
                                       minutes(0.9).alias("p90_minutes"))
