"""Edge cases of cleaning, staging, facts and the mart on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farelake.plans import cleaning, core, marts, staging
from tests import rows
from tests.rows import T0


def test_cleaning_keeps_nulls_and_negatives_drops_zeros(spark):
    df = rows.green(spark, [
        rows.green_row(passenger_count=None),
        rows.green_row(trip_distance=-1.5),
        rows.green_row(passenger_count=0.0),
        rows.green_row(trip_distance=0.0),
        rows.green_row(VendorID=None),
    ])
    out = cleaning.clean_green_trips(df).collect()
    assert len(out) == 2
    assert out[0].vendor_id == 2 and out[0].lpep_pickup_date == T0.date()


def test_dedup_keeps_one_whole_row_whatever_the_partitioning(spark):
    rows_ = [rows.green_row(fare_amount=f, tip_amount=t) for f, t in
             [(10.0, 3.0), (9.0, None), (9.0, 2.0), (11.0, 0.0)]]
    picks = set()
    for parts in (1, 3, 7):
        df = rows.green(spark, rows_).repartition(parts)
        out = staging.stg_green_tripdata(df).collect()
        assert len(out) == 1
        picks.add((out[0].fare_amount, out[0].tip_amount))
    assert picks == {(Decimal("9.000000000"), Decimal("2.000000000"))}


def test_dedup_is_idempotent(spark):
    df = rows.green(spark, [rows.green_row(), rows.green_row(), rows.green_row(VendorID=1)])
    once = staging.stg_green_tripdata(df)
    assert once.count() == 2
    assert once.exceptAll(once.dropDuplicates()).count() == 0


def test_yellow_unreadable_vendor_kept_with_null_id(spark):
    df = rows.yellow(spark, [rows.yellow_row(vendor_id="x"), rows.yellow_row(vendor_id=None)])
    out = staging.stg_yellow_tripdata(df).collect()
    assert len(out) == 1
    assert out[0].vendorid is None and out[0].tripid is not None
    assert out[0].trip_type == 1 and out[0].ehail_fee == Decimal(0)


def test_payment_type_rules(spark):
    cases = [None, "x", "7", "2"]
    df = rows.yellow(spark, [rows.yellow_row(payment_type=p, pickup_datetime=T0 + dt.timedelta(minutes=i))
                             for i, p in enumerate(cases)])
    out = staging.stg_yellow_tripdata(df).orderBy("pickup_datetime").collect()
    assert [(r.payment_type, r.payment_type_description) for r in out] == [
        (0, "EMPTY"), (0, "EMPTY"), (7, "EMPTY"), (2, "Cash")]


def test_test_run_limit(spark):
    df = rows.green(spark, [rows.green_row(lpep_pickup_datetime=T0 + dt.timedelta(seconds=i))
                            for i in range(150)])
    assert staging.stg_green_tripdata(df, is_test_run=True).count() == 100
    assert staging.stg_green_tripdata(df, is_test_run=False).count() == 150
    limited = staging.stg_green_tripdata(df, is_test_run=True).select("tripid")
    smallest = staging.stg_green_tripdata(df).select("tripid").orderBy("tripid").limit(100)
    assert limited.exceptAll(smallest).count() == 0


def test_fact_keeps_same_tripid_per_service_and_drops_bad_zones(spark):
    z = core.dim_zones(rows.zones(spark))
    g = staging.stg_green_tripdata(rows.green(spark, [
        rows.green_row(VendorID=1),
        rows.green_row(VendorID=2, DOLocationID=4),    # Unknown borough
        rows.green_row(VendorID=3, DOLocationID=99),   # no such zone
        rows.green_row(VendorID=4, DOLocationID=None),  # missing
    ]))
    y = staging.stg_yellow_tripdata(rows.yellow(spark, [rows.yellow_row(vendor_id="1")]))
    fact = core.fact_trips(g, y, z).collect()
    assert len(fact) == 2
    assert fact[0].tripid == fact[1].tripid
    assert {r.service_type for r in fact} == {"Green", "Yellow"}


def test_dim_zones_renames_boro(spark):
    out = {r.locationid: r.service_zone for r in core.dim_zones(rows.zones(spark)).collect()}
    assert out == {1: "Yellow Zone", 2: "Green Zone", 3: "Green Zone", 4: "N/A"}


def test_mart_merges_zone_names_and_keeps_null_sums(spark):
    z = core.dim_zones(rows.zones(spark))
    g = staging.stg_green_tripdata(rows.green(spark, [
        rows.green_row(PULocationID=2),
        rows.green_row(PULocationID=3, lpep_pickup_datetime=T0 + dt.timedelta(hours=1)),
    ]))
    y = staging.stg_yellow_tripdata(rows.yellow(spark, [rows.yellow_row(pickup_location_id="2")]))
    mart = marts.dm_monthly_zone_revenue(core.fact_trips(g, y, z))
    out = {r.service_type: r for r in mart.collect()}
    assert out["Green"].total_monthly_trips == 2
    assert out["Green"].revenue_zone == "Beta"
    assert out["Green"].revenue_monthly_ehail_fee is None
    assert out["Yellow"].revenue_monthly_ehail_fee == Decimal(0)
    assert out["Green"].revenue_month == dt.datetime(2022, 9, 1)


def test_mart_trip_counts_sum_to_fact_rows(spark, sf001):
    from farelake.plans import jobs
    fact = jobs.fact_trips(spark, sf001)
    mart = marts.dm_monthly_zone_revenue(fact)
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == fact.count()


def test_fhv_staging_keeps_case_and_space_distinct(spark):
    from farelake.schemas import FHV_SCHEMA
    # Made-up base licences for the test.
    fhv = spark.createDataFrame([
        ("B00001", T0, T0, 1, 2, None, "B00001"),
        ("b00001", T0, T0, 1, 2, None, None),
        ("B00001 ", T0, T0, None, None, 1.0, None),
        (None, T0, T0, 1, 2, None, None),
    ], FHV_SCHEMA)
    out = staging.stg_fhv_tripdata(fhv).collect()
    assert len(out) == 3
    assert {r.pickup_year for r in out} == {2022}
