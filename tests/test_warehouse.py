"""Lasting views, the load audit and stored test reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelake.operators.quality import DataTestFailure
from farelake.plans import core, jobs, load_audit, quality_checks, staging, staging_views
from farelake.schemas import STAGED_TRIP_COLUMNS
from farelake.session import run_folder
from farelake.sources.files import FHV, GREEN, YELLOW, ZONES, read_table
from farelake.tables import catalog
from tests import rows


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def trip_folder(spark, green=(), yellow=(), fhv=()) -> str:
    """A folder of small trip tables with four zones, the fourth unknown."""
    from farelake.schemas import FHV_SCHEMA
    folder = run_folder(spark, "trips")
    rows.green(spark, [rows.green_row(**r) for r in green]).write.parquet(f"{folder}/{GREEN}.parquet")
    rows.yellow(spark, [rows.yellow_row(**r) for r in yellow]).write.parquet(f"{folder}/{YELLOW}.parquet")
    spark.createDataFrame(list(fhv), FHV_SCHEMA).write.parquet(f"{folder}/{FHV}.parquet")
    rows.zones(spark).write.parquet(f"{folder}/{ZONES}.parquet")
    return folder


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_staging_views_hold_the_staging_models(spark, tables, request):
    folder = request.getfixturevalue(tables)
    database = catalog.use_database(spark, f"views_{tables}")
    staging_views.publish_staging_views(spark, folder, database)
    other = spark.newSession()
    assert not other.catalog.listTables(database)[0].isTemporary
    for name in staging_views.STAGING_VIEWS:
        model = getattr(jobs, name)(spark, folder)
        seen = other.table(f"{database}.{name}")
        assert seen.schema.simpleString() == model.schema.simpleString()
        assert same_rows(spark.table(f"{database}.{name}"), model)
        assert seen.count() == model.count()


def test_staging_views_show_new_rows_and_are_replaced(spark):
    database = catalog.use_database(spark, "views_grow")
    first = trip_folder(spark, green=[{}])
    staging_views.publish_staging_views(spark, first, database)
    other = spark.newSession()
    view = f"{database}.stg_green_tripdata"
    assert other.table(view).count() == 1
    rows.green(spark, [rows.green_row(VendorID=1), rows.green_row(VendorID=None)]).write.mode(
        "append").parquet(f"{first}/{GREEN}.parquet")
    assert other.table(view).count() == 2
    staging_views.publish_staging_views(spark, trip_folder(spark), database)
    assert other.table(view).count() == 0
    with pytest.raises(TypeError):
        catalog.materialize(spark, spark.range(1), "numbers", "view", database)


def test_every_source_trip_has_one_outcome(spark):
    """Made-up trips, one group for each way a trip can end."""
    fhv = ("B00001", rows.T0, rows.T0, 1, 2, None, None)
    folder = trip_folder(
        spark,
        green=[{}, {}, {}, {"fare_amount": 1.0}, {"VendorID": None},
               {"VendorID": 1, "PULocationID": 4, "DOLocationID": 999},
               {"VendorID": 3, "DOLocationID": None}],
        yellow=[{"vendor_id": "x"}, {"vendor_id": "x"}, {"vendor_id": None, "pickup_location_id": "9"}],
        fhv=[fhv, (None, *fhv[1:]), ("b00001", *fhv[1:])])
    database = catalog.use_database(spark, "audit_small")
    for _ in range(2):
        audit = load_audit.trip_load_audit(spark, folder, database)
        found = {(r.service_type, r.outcome): r.trips for r in audit.collect()}
        assert found == {("Green", "loaded"): 1, ("Green", "repeated_key"): 3, ("Green", "missing_key"): 1,
                         ("Green", "pickup_zone"): 1, ("Green", "dropoff_zone"): 1,
                         ("Yellow", "loaded"): 1, ("Yellow", "repeated_key"): 1, ("Yellow", "missing_key"): 1,
                         ("FHV", "loaded"): 2, ("FHV", "missing_key"): 1}
        quarantine = spark.table(f"{database}.{GREEN}_quarantine")
        assert quarantine.columns == [*read_table(spark, folder, GREEN).columns, "outcome"]
        assert quarantine.count() == 6
    # The row that staging keeps is the least, so the cheaper fare was loaded.
    assert quarantine.where("outcome = 'repeated_key'").agg(F.min("fare_amount")).first()[0] == 10.0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_load_audit_adds_up(spark, tables, request):
    folder = request.getfixturevalue(tables)
    database = catalog.use_database(spark, f"audit_{tables}")
    audit = load_audit.trip_load_audit(spark, folder, database)
    total = lambda where: {r[0]: r[1] for r in audit.where(where).groupBy("service_type")
                           .agg(F.sum("trips")).collect()}
    sources = {"Green": GREEN, "Yellow": YELLOW, "FHV": FHV}
    assert total("true") == {s: read_table(spark, folder, t).count() for s, t in sources.items()}
    loaded = {r[0]: r[1] for r in jobs.fact_trips(spark, folder).groupBy("service_type").count().collect()}
    assert total("outcome = 'loaded'") == {**loaded, "FHV": jobs.fact_trips_fhv(spark, folder).count()}
    assert total("outcome <> 'loaded'") == {
        s: spark.table(f"{database}.{t}_quarantine").count() for s, t in sources.items()}
    for table in sources.values():
        rejected = spark.table(f"{database}.{table}_quarantine").drop("outcome")
        assert rejected.exceptAll(read_table(spark, folder, table)).isEmpty()


def test_load_audit_shuffles_no_column_that_follows_from_the_key(spark, capsys):
    folder = trip_folder(spark, green=[{}], yellow=[{}])
    green = read_table(spark, folder, GREEN).withColumn("_place", F.lit(0).cast("long"))
    typed = staging.typed_taxi_trips(staging.green_source_names(green), carry=["_place"])
    load_audit.staged_outcomes(typed, staging.TAXI_KEY, STAGED_TRIP_COLUMNS, read_table(spark, folder, ZONES),
                               "pickup_locationid", "dropoff_locationid").explain("formatted")
    plan = capsys.readouterr().out
    assert "fare_amount" in plan and "tripid" not in plan and "payment_type_description" not in plan


def test_report_is_stored_before_an_error_ends_the_run(spark):
    database = catalog.use_database(spark, "report_check")
    folder = trip_folder(spark, green=[{"DOLocationID": 999}], yellow=[{}])
    green, yellow = jobs.stg_green_tripdata(spark, folder), jobs.stg_yellow_tripdata(spark, folder)
    zones = read_table(spark, folder, ZONES)
    from farelake.plans.marts import dm_monthly_zone_revenue
    mart = dm_monthly_zone_revenue(core.fact_trips(green, yellow, core.dim_zones(zones)))
    with pytest.raises(DataTestFailure):
        quality_checks.run_declared_tests(green, yellow, zones, mart, database)
    stored = spark.table(f"{database}.{quality_checks.TEST_RESULTS}")
    assert stored.count() == len(quality_checks.DECLARED_TESTS)
    assert [r.column_name for r in stored.where("status = 'error'").collect()] == ["dropoff_locationid"]
    report = jobs.quality_report(spark, folder)
    assert report.where("status = 'error'").count() == 1
    sound = jobs.quality_report(spark, trip_folder(spark, green=[{}], yellow=[{}]))
    assert {r.status for r in sound.collect()} == {"pass"}


def test_jobs_pass_on_errors_that_are_no_failed_test(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.warehouse_build(spark, "/no/such/folder")
