"""Questions on how the fleets run: trips under way, silent providers, demand to come."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import safe_cast_integer
from farelake.operators.joins import known_zones
from farelake.operators.union import union_all

NTZ = "timestamp_ntz"
DAY = timedelta(days=1)


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips on the road at once on each day, per service and pickup borough.

    ``trips`` needs ``service_type``, ``pickup_borough`` and both times.  A trip is under way
    from its pickup, included, to its dropoff, excluded; trips over midnight count on every
    day they touch.  Returns ``service_type``, ``pickup_borough``, ``trip_date``,
    ``peak_trips`` and ``peak_from``, the first moment with that number.

    Starts and ends at one moment are summed before the shuffle, so a busy borough's day
    holds no more rows than the day has moments.
    """
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("dropoff_datetime"))
    daily = (trips.where("dropoff_datetime > pickup_datetime")
             .select("service_type", "pickup_borough", "pickup_datetime", "dropoff_datetime", F.explode(
                 F.sequence(F.to_date("pickup_datetime"), F.to_date(last))).alias("trip_date")))
    begins = F.greatest(F.col("pickup_datetime"), F.col("trip_date").cast(NTZ))
    ends = F.when(F.to_date("dropoff_datetime") == F.col("trip_date"), F.col("dropoff_datetime"))
    changes = F.array(F.struct(begins.alias("at"), F.lit(1).alias("change")),
                      F.struct(ends.alias("at"), F.lit(-1).alias("change")))
    group = ["service_type", "pickup_borough", "trip_date"]
    moments = (daily.select(*group, F.explode(changes).alias("one")).where("one.at IS NOT NULL")
               .groupBy(*group, "one.at").agg(F.sum("one.change").alias("change")))
    so_far = Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.min(F.struct((-F.col("under_way")).alias("less"), "at")).alias("peak")
    return (moments.withColumn("under_way", F.sum("change").over(so_far)).groupBy(*group).agg(peak)
            .select(*group, (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_from")))


def provider_pickups(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """``service_type``, ``provider`` and ``pickup`` of every raw trip with a provider.

    Taxi vendors are whole numbers; bases count as one whatever their case and the white
    space around them.
    """
    def rows(trips: DataFrame, service: str, provider: Column, pickup: str) -> DataFrame:
        return trips.select(F.lit(service).alias("service_type"), provider.alias("provider"),
                            F.col(pickup).cast(NTZ).alias("pickup"))

    vendor = lambda trips, c: safe_cast_integer(F.col(c), trips.schema[c].dataType).cast("string")
    base = F.upper(F.regexp_replace("dispatching_base_num", r"^\s+|\s+$", ""))
    return union_all([rows(green, "Green", vendor(green, "VendorID"), "lpep_pickup_datetime"),
                      rows(yellow, "Yellow", vendor(yellow, "vendor_id"), "pickup_datetime"),
                      rows(fhv, "FHV", base, "pickup_datetime")]).where("provider <> ''")


def provider_outages(pickups: DataFrame, year: int = 2022, hours: int = 6) -> DataFrame:
    """Every stretch of ``year`` of more than ``hours`` hours without a pickup of a provider.

    The year's bounds count as pickups of each provider that has one in the year.  Returns
    ``service_type``, ``provider``, ``silent_from``, ``silent_to`` and ``silent_hours``.

    Pickups are first reduced to the first and last of each hour, as no silence fits
    between them, so a busy provider sends a few thousand rows to its task.
    """
    first, after = (F.lit(f"{y}-01-01 00:00:00").cast(NTZ) for y in (year, year + 1))
    group = ["service_type", "provider"]
    hourly = (pickups.where((F.col("pickup") >= first) & (F.col("pickup") < after))
              .groupBy(*group, F.to_date("pickup").alias("day"), F.hour("pickup").alias("hour"))
              .agg(F.min("pickup").alias("first"), F.max("pickup").alias("last")))
    bounds = hourly.select(*group).distinct().select(
        *group, F.explode(F.array(first, after)).alias("first")).withColumn("last", F.col("first"))
    order = Window.partitionBy(*group).orderBy("first", "last")
    silent = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.col("silent_to")) / 3.6e9
    return (hourly.select(*group, "first", "last").unionByName(bounds)
            .select(*group, F.lag("last").over(order).alias("silent_from"), F.col("first").alias("silent_to"))
            .withColumn("silent_hours", silent).where(F.col("silent_hours") > hours))


def zone_demand_forecast(fact: DataFrame, zones: DataFrame, first_day: date = date(2022, 12, 25),
                         days: int = 7, weeks: int = 12) -> DataFrame:
    """Hourly pickups of each known zone over ``days`` days from ``first_day``, and their forecast.

    The forecast is the mean over the same hour of the ``weeks`` weeks before, so only
    earlier trips count.  Returns ``pickup_locationid``, ``pickup_hour``, ``trips`` (0
    without any) and ``predicted_trips`` for every zone and hour.
    """
    begin = datetime.combine(first_day, datetime.min.time())
    moment = lambda t: F.lit(str(t)).cast(NTZ)
    inside = (F.col("pickup_datetime") >= moment(begin - weeks * 7 * DAY)) & (
        F.col("pickup_datetime") < moment(begin + days * DAY))
    hour = F.timestamp_add("HOUR", F.hour("pickup_datetime"), F.to_date("pickup_datetime").cast(NTZ))
    hourly = (fact.where(inside).groupBy("pickup_locationid", hour.alias("at"))
              .agg(F.count(F.lit(1)).alias("trips")))
    seen = hourly.where(F.col("at") >= moment(begin)).withColumnRenamed("at", "pickup_hour")
    # A trip of an earlier week counts for the same weekday and hour of the forecast.
    since = F.timestamp_diff("HOUR", F.col("at"), moment(begin))
    later = F.timestamp_add("HOUR", (F.ceil(since / 168) * 168).cast("int"), F.col("at"))
    usual = (hourly.where(F.col("at") < moment(begin)).groupBy("pickup_locationid", later.alias("pickup_hour"))
             .agg((F.sum("trips") / weeks).alias("predicted_trips")))
    hours = F.array(*[moment(begin + timedelta(hours=h)) for h in range(24 * days)])
    grid = (known_zones(zones).select(F.col("locationid").cast("long").alias("pickup_locationid")).distinct()
            .select("pickup_locationid", F.explode(hours).alias("pickup_hour")))
    keys = ["pickup_locationid", "pickup_hour"]
    return (grid.join(seen, keys, "left").join(usual, keys, "left")
            .select(*keys, F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                    F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips")))
