"""Core models: the zone dimension and the two trip facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import string_replace
from farelake.operators.joins import join_known_zones
from farelake.operators.union import union_all
from farelake.schemas import FACT_FHV_COLUMNS, FACT_TRIP_COLUMNS


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    """Every zone of the lookup; 'Boro' becomes 'Green' in the service zone."""
    return zone_lookup.select(
        F.col("locationid").cast("long").alias("locationid"),
        F.col("borough"),
        F.col("zone"),
        string_replace(F.col("service_zone"), "Boro", "Green").alias("service_zone"),
    )


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips, tagged by service, with both zones.

    A trip whose pickup or dropoff id is null, unknown to the dimension or in
    an 'Unknown' borough is dropped.  Nothing is deduplicated after the
    union, so a trip id may appear once per service.  The dimension is
    broadcast (its size is checked), so the trips stream through two hash
    lookups without a shuffle.
    """
    trips = union_all([
        stg_green.withColumn("service_type", F.lit("Green")),
        stg_yellow.withColumn("service_type", F.lit("Yellow")),
    ])
    joined = join_known_zones(trips, zones, "pickup_locationid", "dropoff_locationid")
    return joined.select(*FACT_TRIP_COLUMNS)


def fact_trips_fhv(stg_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with both zones; location ids are not output."""
    joined = join_known_zones(stg_fhv, zones, "pulocationid", "dolocationid")
    return joined.select(*FACT_FHV_COLUMNS)
