"""Jobs without a reference statement, checked against direct computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelake.operators.quality import DataTestFailure
from farelake.plans import cleaning, jobs, warehouse
from farelake.sources.files import GREEN, YELLOW_EPOCH, read_table, table_path
from farelake.tables import catalog


def test_preview_limit_returns_input_rows(spark, sf001):
    preview = jobs.preview_limit(spark, sf001)
    repaired = jobs.repair_epoch_trips(spark, sf001)
    assert preview.count() == 5
    assert preview.exceptAll(repaired).count() == 0


def test_column_catalog_lists_table_columns(spark, sf001):
    out = [(r.column_name, r.data_type, r.ordinal_position)
           for r in jobs.column_catalog(spark, sf001).orderBy("ordinal_position").collect()]
    green = read_table(spark, sf001, GREEN)
    assert out == [(f.name, f.dataType.simpleString(), i + 1)
                   for i, f in enumerate(green.schema.fields)]


def test_scan_footprint_invariants(spark, sf001):
    rows = jobs.layout_scan_savings(spark, sf001).collect()
    assert {(r.question, r.layout) for r in rows} >= {
        ("vendors_in_range", "plain"), ("vendors_in_range", "partitioned"),
        ("vendor_trips_in_range", "clustered"), ("pickup_locations_in_range", "clustered")}
    for r in rows:
        assert 0 <= r.files_with_matches <= r.files_scanned
        assert 0 <= r.bytes_with_matches <= r.bytes_scanned
    db = catalog.source_database(spark, table_path(sf001, YELLOW_EPOCH))
    plain = spark.table(f"{db}.yellow_tripdata_plain")
    total = plain.select("_metadata.file_path", "_metadata.file_size").distinct() \
                 .agg(F.sum("file_size")).first()[0]
    by = {(r.question, r.layout): r for r in rows}
    assert by[("vendors_in_range", "plain")].bytes_scanned == total


def test_warehouse_build_stores_everything_then_stops_on_error(spark, sf001):
    db = catalog.use_database(spark, "build_check")
    with pytest.raises(DataTestFailure):
        warehouse.warehouse_build(spark, sf001, db)
    for t in ("taxi_zone_lookup", "dim_zones", "fact_trips", "fact_trips_fhv",
              "dm_monthly_zone_revenue", "data_test_results"):
        assert spark.catalog.tableExists(f"{db}.{t}"), t
    for v in ("stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata"):
        assert spark.newSession().catalog.getTable(f"{db}.{v}").tableType == "VIEW"
    mart = spark.table(f"{db}.dm_monthly_zone_revenue")
    assert mart.exceptAll(jobs.dm_monthly_zone_revenue(spark, sf001)).count() == 0
    rows_before = mart.count()
    results = spark.table(f"{db}.data_test_results").collect()
    assert len(results) == 11
    assert any(r.status == "error" for r in results)
    # A lenient build returns the mart and replaces every table.
    again = warehouse.warehouse_build(spark, sf001, db, fail_on_error=False)
    assert again.count() == rows_before


def test_reloading_a_month_is_idempotent(spark, sf001):
    from farelake.plans import incremental
    db = catalog.use_database(spark, "incremental_check")
    fact = jobs.fact_trips(spark, sf001)
    months = [r.m for r in fact.select(F.date_format("pickup_datetime", "yyyy-MM").alias("m"))
              .distinct().collect()]
    for m in sorted(months, reverse=True):
        incremental.load_fact_months(spark, fact, "f", db, [m])
    incremental.load_fact_months(spark, fact, "f", db, months[:3])
    stored = incremental.stored_fact(spark, "f", db)
    assert stored.count() == fact.count()
    assert stored.exceptAll(fact).count() == 0


def test_clean_rows_satisfy_the_assertions(spark, sf001):
    cleaned = cleaning.clean_green_trips(read_table(spark, sf001, GREEN))
    assert cleaned.filter((F.col("passenger_count") == 0) | (F.col("trip_distance") == 0)
                          | F.col("vendor_id").isNull()).count() == 0


def test_rename_both_directions_restores_the_table(spark, sf001):
    from farelake.schemas import FILE_TO_SOURCE_NAMES, SOURCE_TO_FILE_NAMES
    from farelake.sources.files import YELLOW
    db = catalog.use_database(spark, "rename_check")
    source = read_table(spark, sf001, YELLOW)
    catalog.ctas_replace(source, "y", db)
    there = catalog.rename_table_columns(spark, "y", "y_file_names", SOURCE_TO_FILE_NAMES, db)
    assert "VendorID" in there.columns and "vendor_id" not in there.columns
    back = catalog.rename_table_columns(spark, "y_file_names", "y_back", FILE_TO_SOURCE_NAMES, db)
    assert back.columns == source.columns
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_create_fails_if_table_exists_and_append_is_positional(spark, sf001):
    db = catalog.use_database(spark, "ctas_check")
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    catalog.ctas(df, "t", db)
    with pytest.raises(Exception):
        catalog.ctas(df, "t", db)
    catalog.insert_append(spark.createDataFrame([(2, "b")], "p long, q string"), "t", db)
    assert sorted(tuple(r) for r in spark.table(f"{db}.t").collect()) == [(1, "a"), (2, "b")]
