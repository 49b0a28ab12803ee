"""Analytical questions and data tests on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from farelake.operators import quality
from farelake.operators.quality import DataTestFailure
from farelake.plans import analytics, quality_checks, staging
from tests import rows


def test_same_day_count_excludes_trips_past_midnight(spark):
    late = dt.datetime(2022, 9, 18, 23, 50)
    df = rows.green(spark, [
        rows.green_row(),
        rows.green_row(lpep_pickup_datetime=late,
                       lpep_dropoff_datetime=late + dt.timedelta(minutes=20)),
    ])
    assert analytics.same_day_trip_count(df).first()["count"] == 1


def test_same_day_count_is_zero_on_empty(spark):
    df = rows.green(spark, [rows.green_row(lpep_pickup_datetime=dt.datetime(2022, 1, 1),
                                           lpep_dropoff_datetime=dt.datetime(2022, 1, 1))])
    assert analytics.same_day_trip_count(df).first()["count"] == 0


def test_boroughs_threshold_is_strict(spark):
    df = rows.green(spark, [rows.green_row(PULocationID=1, total_amount=60.0),
                            rows.green_row(PULocationID=2, total_amount=50.0)])
    out = analytics.boroughs_over_revenue(df, rows.zones(spark), threshold=50).collect()
    assert [(r.Borough, r.total_amount) for r in out] == [("Manhattan", 60.0)]


def test_top_tip_ranks_null_first(spark):
    df = rows.green(spark, [rows.green_row(PULocationID=2, tip_amount=5.0),
                            rows.green_row(PULocationID=3, tip_amount=None),
                            rows.green_row(PULocationID=1, tip_amount=None)])
    out = analytics.top_tip_from_zone(df, rows.zones(spark), zone="Beta").collect()
    assert len(out) == 1 and out[0].tip_amount is None and out[0].PULocationID == 3
    assert out[0].ZonePU == "Beta" and out[0].ZoneDO == "Beta"


def test_top_tip_default_zone_comes_from_lookup(spark):
    df = rows.green(spark, [rows.green_row(PULocationID=1, tip_amount=2.0),
                            rows.green_row(PULocationID=2, tip_amount=9.0)])
    out = analytics.top_tip_from_zone(df, rows.zones(spark), zone_id=1).collect()
    assert out[0].tip_amount == 2.0


def test_longest_trip_day_breaks_ties_on_earliest_day(spark):
    d1, d2 = dt.datetime(2022, 3, 2, 8), dt.datetime(2022, 3, 1, 8)
    df = rows.green(spark, [
        rows.green_row(lpep_pickup_datetime=d1, lpep_dropoff_datetime=d1 + dt.timedelta(minutes=30)),
        rows.green_row(lpep_pickup_datetime=d2, lpep_dropoff_datetime=d2 + dt.timedelta(minutes=30)),
    ])
    out = analytics.longest_trip_day(df).collect()
    assert [(str(r.minutes), r.daystart) for r in out] == [("30.00", d2.date())]


def test_date_range_includes_last_second_excludes_next_midnight(spark):
    df = rows.green(spark, [
        rows.green_row(PULocationID=1, lpep_pickup_datetime=dt.datetime(2022, 6, 30, 23, 59, 59)),
        rows.green_row(PULocationID=2, lpep_pickup_datetime=dt.datetime(2022, 7, 1, 0, 0, 0)),
    ])
    out = analytics.pickup_locations_in_range(df).collect()
    assert [r.locationid for r in out] == [1]


def test_accepted_values_counts_each_value(spark):
    df = spark.createDataFrame([(0,), (0,), (7,), (None,), (1,)], "payment_type long")
    out = {r.payment_type: r.failures for r in
           quality.check_accepted_values(df, "payment_type", [1, 2, 3, 4, 5, 6]).collect()}
    assert out == {0: 2, 7: 1}


def test_relationships_reports_only_absent_ids(spark):
    stg = staging.stg_green_tripdata(rows.green(spark, [
        rows.green_row(VendorID=1, DOLocationID=4),
        rows.green_row(VendorID=2, DOLocationID=99),
        rows.green_row(VendorID=3, DOLocationID=None),
    ]))
    out = quality_checks.staged_location_orphans(stg, rows.zones(spark)).collect()
    assert [(r.column_name, r.locationid) for r in out] == [("dropoff_locationid", 99)]


def test_quality_report_and_enforce(spark):
    stg = staging.stg_green_tripdata(rows.green(spark, [rows.green_row(DOLocationID=99)]))
    ystg = staging.stg_yellow_tripdata(rows.yellow(spark, [rows.yellow_row(payment_type="0")]))
    mart = spark.createDataFrame([(None,)], "revenue_monthly_total_amount decimal(38,9)")
    report = quality_checks.declared_test_report(stg, ystg, rows.zones(spark), mart)
    status = {(r.table_name, r.check_name, r.column_name): r.status for r in report.collect()}
    assert status[("stg_green_tripdata", "relationships", "dropoff_locationid")] == "error"
    assert status[("stg_yellow_tripdata", "accepted_values", "payment_type")] == "warn"
    assert status[("stg_green_tripdata", "unique", "tripid")] == "pass"
    assert len(status) == 11
    with pytest.raises(DataTestFailure):
        quality.enforce(report)


def test_cleaned_assertions_stop_the_job(spark):
    bad = spark.createDataFrame([(0.0, 1.0, 1)], "passenger_count double, trip_distance double, vendor_id long")
    with pytest.raises(DataTestFailure):
        quality_checks.assert_cleaned(bad)
    good = spark.createDataFrame([(1.0, 1.0, 1)], "passenger_count double, trip_distance double, vendor_id long")
    assert all(r.passed for r in quality_checks.assert_cleaned(good).collect())


def test_forbidden_values_per_column(spark):
    df = rows.green(spark, [rows.green_row(passenger_count=0.0), rows.green_row(trip_distance=0.0),
                            rows.green_row(passenger_count=None, trip_distance=-1.0)])
    out = {r.column_name: r.failures for r in quality_checks.forbidden_zero_counts(df).collect()}
    assert out == {"passenger_count": 1, "trip_distance": 1}


def test_approx_distinct_within_five_percent(spark, sf01):
    from farelake.plans import jobs
    from farelake.sources.files import FHV, read_table
    from pyspark.sql import functions as F
    est = {r.dispatching_base_num: r.distinct_trips
           for r in jobs.approx_distinct_fhv_trips(spark, sf01).collect()}
    exact = {r.dispatching_base_num: r.n for r in read_table(spark, sf01, FHV)
             .filter(F.col("dispatching_base_num").isNotNull())
             .groupBy("dispatching_base_num").agg(F.count_distinct("pickup_datetime").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    row = jobs.approx_distinct_tripids(spark, sf01).first()
    fact = jobs.fact_trips(spark, sf01)
    n = fact.select("tripid").distinct().count()
    assert row.fact_rows == fact.count() and abs(row.distinct_tripids - n) <= 0.05 * n
