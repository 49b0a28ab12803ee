"""Fleet questions and the zone history on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.plans import fleet, zone_history
from farelake.tables import catalog
from tests import rows

TRIPS = "service_type string, pickup_borough string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2022, 3, day, hour, minute)


def test_peak_counts_trips_over_midnight_and_frees_a_place_at_dropoff(spark):
    trips = [("Green", "Queens", *t) for t in (
        (at(1, 10), at(1, 11)), (at(1, 11), at(1, 12)),       # the second begins as the first ends
        (at(1, 23), at(3, 1)), (at(1, 23, 30), at(2)),         # over midnight; ends at midnight
        (at(2, 5), at(2, 6)), (at(4, 1), at(4, 1)), (at(4, 2), at(4, 1)), (at(4, 3), None))]
    found = {(r.trip_date.day, r.peak_trips, r.peak_from) for r in fleet.peak_trips_under_way(
        spark.createDataFrame(trips, TRIPS)).collect()}
    assert found == {(1, 2, at(1, 23, 30)), (2, 2, at(2, 5)), (3, 1, at(3))}


def test_outages_reach_the_bounds_of_the_year(spark):
    first, last = dt.datetime(2022, 1, 1, 6), dt.datetime(2022, 1, 1, 12, 0, 1)
    pickups = [("FHV", "B1", t) for t in (first, first, last, dt.datetime(2021, 5, 1))] + [
        ("FHV", "B2", dt.datetime(2023, 1, 1))]
    table = spark.createDataFrame(pickups, "service_type string, provider string, pickup timestamp_ntz")
    found = sorted(tuple(r)[2:4] for r in fleet.provider_outages(table).collect())
    assert found == [(first, last), (last, dt.datetime(2023, 1, 1))]


def test_forecast_learns_from_earlier_weeks_only(spark):
    start = dt.datetime(2022, 12, 25)
    pickups = [(1, start - dt.timedelta(days=7 * w) + dt.timedelta(hours=30, minutes=5)) for w in range(1, 5)]
    later = [(1, start + dt.timedelta(hours=30)), (2, start + dt.timedelta(hours=2)), (4, start)]
    table = lambda r: spark.createDataFrame(r, "pickup_locationid long, pickup_datetime timestamp_ntz")
    one = fleet.zone_demand_forecast(table(pickups + later), rows.zones(spark), weeks=4)
    other = fleet.zone_demand_forecast(table(pickups), rows.zones(spark), weeks=4)
    assert one.count() == 3 * 168  # every known zone and hour
    assert one.drop("trips").exceptAll(other.drop("trips")).isEmpty()
    assert [tuple(r) for r in one.where("predicted_trips > 0").collect()] == [
        (1, start + dt.timedelta(hours=30), 1, 1.0)]
    assert one.agg(F.sum("trips")).first()[0] == 2


def test_zone_history_keeps_each_period(spark):
    database = catalog.use_database(spark, "zone_history_check")
    load = lambda zones, day: zone_history.load_zone_version(spark, zones, day, "history", database)
    first = rows.zones(spark)
    changed = first.withColumn("borough", F.when(F.col("locationid") == 1, F.lit(None)).otherwise(F.col("borough")))
    days = [dt.date(2022, m, 1) for m in (1, 2, 3, 4)]
    load(first, days[0])
    load(changed, days[1])
    load(first.where("locationid <> 2"), days[2])
    history = load(first.where("locationid <> 2"), days[2])
    periods = lambda h, k: sorted((r.valid_from, r.valid_to) for r in h.where(f"locationid = {k}").collect())
    assert history.count() == 6
    assert periods(history, 1) == [(days[0], days[1]), (days[1], days[2]), (days[2], None)]
    assert periods(history, 2) == [(days[0], days[2])] and periods(history, 3) == [(days[0], None)]
    assert periods(load(first, days[3]), 2) == [(days[0], days[2]), (days[3], None)]
    with pytest.raises(ValueError):
        load(first, days[1])
