"""Analytical questions over raw trips (file names) and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import duration_minutes, round_numeric
from farelake.operators.aggregates import approx_distinct, count_matching
from farelake.operators.filters import in_date_range, on_date
from farelake.operators.joins import bounded_broadcast, join_aggregate_to_dim
from farelake.operators.ordering import top_k

GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"

DEFAULT_DAY = "2022-09-18"
DEFAULT_THRESHOLD = 50000
DEFAULT_ZONE_ID = 74
DEFAULT_VENDOR_RANGE = ("2022-01-21", "2022-01-28")
DEFAULT_LOCATION_RANGE = ("2022-06-01", "2022-06-30")


def same_day_trip_count(green: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Trips that both start and end on ``day``: one row, ``count``."""
    both = on_date(F.col(GREEN_PICKUP), day) & on_date(F.col(GREEN_DROPOFF), day)
    return green.filter(both).agg(F.count(F.lit(1)).alias("count"))


def longest_trip_day(green: DataFrame) -> DataFrame:
    """Pickup day of the longest trip: ``minutes`` (2 places), ``daystart``.

    Per pickup date the largest signed duration is kept (a grouped max with
    map-side combining), rounded half away from zero; the day with the
    largest value wins, the earliest day on ties.
    """
    per_day = green.groupBy(F.to_date(GREEN_PICKUP).alias("daystart")).agg(
        F.max(duration_minutes(F.col(GREEN_PICKUP), F.col(GREEN_DROPOFF))).alias("_longest"))
    rounded = per_day.select(round_numeric(F.col("_longest")).alias("minutes"), "daystart")
    return top_k(rounded, 1, [F.col("minutes").desc_nulls_last(), F.col("daystart").asc()])


def boroughs_over_revenue(green: DataFrame, zones: DataFrame, day=DEFAULT_DAY,
                          threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Pickup boroughs whose total on ``day`` is strictly above ``threshold``.

    Trips are summed per pickup id before the join, so only one row per id
    meets the (broadcast) lookup; sums are exact decimals.
    """
    per_id = (green.filter(on_date(F.col(GREEN_PICKUP), day))
                   .groupBy("PULocationID")
                   .agg(F.sum(F.col("total_amount").cast(T.DecimalType(38, 9))).alias("_total")))
    joined = join_aggregate_to_dim(per_id, zones.select("locationid", "borough"),
                                   "PULocationID", "locationid")
    per_borough = joined.groupBy(F.col("borough").alias("Borough")).agg(
        F.sum("_total").alias("_total"))
    return (per_borough.filter(F.col("_total") > F.lit(threshold))
                       .select(F.col("_total").cast("double").alias("total_amount"), "Borough"))


def top_tip_from_zone(green: DataFrame, zones: DataFrame, zone: str | None = None,
                      zone_id: int = DEFAULT_ZONE_ID) -> DataFrame:
    """Best-tipped trip starting in a zone (by exact name; every id with that
    name counts), with both zone names.  Null tips rank first; ties go to the
    least row by the other columns.  The default zone is the name of
    ``zone_id``, looked up in the table, not collected.
    """
    z = zones.select("locationid", "zone")
    # ``target`` holds at most one row (zone ids are unique, or one literal),
    # so broadcasting it is bounded by construction.
    if zone is None:
        target = z.filter(F.col("locationid") == zone_id).select(F.col("zone").alias("_target"))
    else:
        target = z.sparkSession.range(1).select(F.lit(zone).alias("_target"))
    pickup_zones = z.join(F.broadcast(target), z["zone"] == target["_target"]).select(
        F.col("locationid").alias("_pu_id"), F.col("zone").alias("ZonePU"))
    dropoff_zones = bounded_broadcast(z).select(
        F.col("locationid").alias("_do_id"), F.col("zone").alias("ZoneDO"))
    candidates = (green.join(bounded_broadcast(pickup_zones),
                             F.col("PULocationID") == F.col("_pu_id"))
                       .join(dropoff_zones, F.col("DOLocationID") == F.col("_do_id")))
    out = candidates.select(GREEN_PICKUP, "PULocationID", "DOLocationID", "tip_amount",
                            "ZonePU", "ZoneDO")
    return top_k(out, 1, [F.col("tip_amount").desc_nulls_first(), F.col(GREEN_PICKUP).asc(),
                          F.col("PULocationID").asc(), F.col("DOLocationID").asc(),
                          F.col("ZonePU").asc(), F.col("ZoneDO").asc()])


def zero_fare_count(green: DataFrame) -> DataFrame:
    """Trips whose fare is exactly 0 (negative zero too): one row."""
    return green.agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fares"))


def vendors_in_range(trips: DataFrame, start=DEFAULT_VENDOR_RANGE[0],
                     end=DEFAULT_VENDOR_RANGE[1], *, date_column: str | None = None,
                     ts_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Distinct ``VendorID`` of trips picked up in [start, end] (null is one value).

    On a date-partitioned table pass ``date_column``: the filter then prunes
    to the asked days' directories.
    """
    day = F.col(date_column) if date_column else F.to_date(ts_column)
    return trips.filter(in_date_range(day, start, end)).select("VendorID").distinct()


def vendor_trips_in_range(trips: DataFrame, start=DEFAULT_VENDOR_RANGE[0],
                          end=DEFAULT_VENDOR_RANGE[1], vendor=1, *,
                          date_column: str | None = None,
                          ts_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Number of one vendor's trips picked up in [start, end]: one row, ``trips``."""
    day = F.col(date_column) if date_column else F.to_date(ts_column)
    return (trips.filter(in_date_range(day, start, end) & (F.col("VendorID") == vendor))
                 .agg(F.count(F.lit(1)).alias("trips")))


def pickup_locations_in_range(trips: DataFrame, start=DEFAULT_LOCATION_RANGE[0],
                              end=DEFAULT_LOCATION_RANGE[1], *,
                              date_column: str | None = None,
                              ts_column: str = GREEN_PICKUP) -> DataFrame:
    """Distinct pickup ids of trips picked up in [start, end], as ``locationid``."""
    day = F.col(date_column) if date_column else F.to_date(ts_column)
    return (trips.filter(in_date_range(day, start, end))
                 .select(F.col("PULocationID").cast("long").alias("locationid")).distinct())


def count_distinct_pickup_locations(trips: DataFrame, year: int = 2022,
                                    ts_column: str = GREEN_PICKUP) -> DataFrame:
    """Exact number of distinct non-null pickup ids among one year's trips."""
    return (trips.filter(in_date_range(F.col(ts_column), f"{year}-01-01", f"{year}-12-31"))
                 .agg(F.count_distinct("PULocationID").alias("locations")))


def approx_distinct_pickup_locations(green: DataFrame, start=DEFAULT_LOCATION_RANGE[0],
                                     end=DEFAULT_LOCATION_RANGE[1]) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup ids in a date range."""
    return (green.filter(in_date_range(F.col(GREEN_PICKUP), start, end))
                 .agg(approx_distinct(F.col("PULocationID")).alias("locations")))


def approx_distinct_tripids(fact: DataFrame) -> DataFrame:
    """Exact fact row count next to an estimate of its distinct trip ids."""
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                    approx_distinct(F.col("tripid")).alias("distinct_tripids"))


def approx_distinct_fhv_trips(fhv: DataFrame) -> DataFrame:
    """Per dispatching base (exact text): rows and estimated distinct pickups.

    Sketches merge map-side, so the base holding a tenth of all rows costs
    one sketch per map task, not a tenth of the rows in one reducer.
    """
    return (fhv.filter(F.col("dispatching_base_num").isNotNull())
               .groupBy("dispatching_base_num")
               .agg(F.count(F.lit(1)).alias("rows"),
                    approx_distinct(F.col("pickup_datetime")).alias("distinct_trips")))


def cleaning_predicate_counts(green: DataFrame) -> DataFrame:
    """How many raw green trips meet each cleaning predicate, and all rows."""
    return count_matching(green, {
        "null_vendor": F.col("VendorID").isNull(),
        "zero_passengers": F.col("passenger_count") == 0,
        "zero_distance": F.col("trip_distance") == 0,
        "rows": F.lit(True),
    })
