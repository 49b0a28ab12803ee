"""The monthly zone revenue mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import trunc_month

MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]

# Mart sum column -> fact column.
MART_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}

MART_COLUMNS = [*MART_KEYS, *MART_SUMS, "total_monthly_trips",
                "avg_monthly_passenger_count", "avg_monthly_trip_distance"]


def mart_keys(fact: DataFrame) -> list[Column]:
    """Grouping expressions: pickup zone name, pickup month, service."""
    return [F.col("pickup_zone").alias("revenue_zone"),
            trunc_month(F.col("pickup_datetime")).alias("revenue_month"),
            F.col("service_type")]


def mart_partials() -> list[Column]:
    """Mergeable aggregates the mart is computed from (sums and counts)."""
    return [
        *[F.sum(src).alias(name) for name, src in MART_SUMS.items()],
        F.count("tripid").alias("total_monthly_trips"),
        F.sum("passenger_count").alias("_passenger_sum"),
        F.count("passenger_count").alias("_passenger_n"),
        F.sum("trip_distance").alias("_distance_sum"),
        F.count("trip_distance").alias("_distance_n"),
    ]


def mart_finish(partials: DataFrame) -> DataFrame:
    """Turn sums and counts into the mart's columns."""
    return partials.select(
        *MART_KEYS, *MART_SUMS, "total_monthly_trips",
        F.when(F.col("_passenger_n") > 0,
               F.col("_passenger_sum").cast("double") / F.col("_passenger_n"))
         .alias("avg_monthly_passenger_count"),
        F.when(F.col("_distance_n") > 0,
               F.col("_distance_sum").cast("double") / F.col("_distance_n"))
         .alias("avg_monthly_trip_distance"),
    )


def dm_monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, pickup month and service: eight revenue sums,
    the trip count and the mean passenger count and trip distance.

    Zones are grouped by name, so ids sharing a name merge.  Sums are exact
    decimals and null when every value is null.  One hash aggregate with
    map-side partial aggregation; the output has one row per key, however
    the trips are skewed over zones.
    """
    return mart_finish(fact.groupBy(*mart_keys(fact)).agg(*mart_partials()))
