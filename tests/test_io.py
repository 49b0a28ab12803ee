"""Round trips through CSV, the Parquet lake, warehouse tables and streams,
using small files written by each test into its own temporary folder."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from farelake.plans import cleaning, core, incremental, jobs
from farelake.sinks import lake
from farelake.sources.files import GREEN, YELLOW, YELLOW_EPOCH, read_table, table_path
from farelake.streaming import mart as stream_mart
from farelake.tables import catalog
from farelake.tables.layouts import agreed
from tests import rows
from tests.rows import T0


def plan_text(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def fresh() -> str:
    return tempfile.mkdtemp(prefix="farelake-io-")


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_land_parquet_widens_long_to_double(spark):
    folder = fresh()
    spark.createDataFrame([(1,)], "VendorID long").write.parquet(f"{folder}/in/yellow_tripdata_2022-01.parquet")
    spark.createDataFrame([(2.0,), (None,)], "VendorID double").write.parquet(
        f"{folder}/in/yellow_tripdata_2022-02.parquet")
    target = lake.land_parquet_months(
        spark, [f"{folder}/in/yellow_tripdata_2022-0{m}.parquet" for m in (1, 2)], f"{folder}/lake", "yellow")
    out = spark.read.parquet(target)
    assert out.schema["VendorID"].dataType == T.DoubleType()
    assert sorted((r.VendorID, r.file_month) for r in out.collect() if r.VendorID is not None) == [
        (1.0, "2022-01"), (2.0, "2022-02")]


def test_partitioned_write_twice_has_no_duplicates(spark, sf001):
    cleaned = cleaning.clean_green_trips(read_table(spark, sf001, GREEN))
    root = os.path.join(fresh(), "green_taxi_data")
    lake.write_partitioned(cleaned, root, ["lpep_pickup_date"])
    lake.write_partitioned(cleaned.filter(F.month("lpep_pickup_datetime") == 1), root,
                           ["lpep_pickup_date"])
    back = lake.read_partitioned(spark, root, cleaned.schema)
    assert back.count() == cleaned.count()
    assert back.exceptAll(cleaned).count() == 0


# As other tools write CSV: doubled quotes, commas inside quotes, plain backslashes.
HAND_WRITTEN = r'''dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number
B00001,2022-03-01 10:00:00,2022-03-01 10:10:00,1,2,,"The ""Old"" Port, East"
B00002,2022-03-01 11:00:00,2022-03-01 11:10:00,3.0,4,1.0,"C:\base\"
"B00003",2022-03-01 12:00:00,2022-03-01 12:10:00,5,6,,"""quoted"""
'''
TEXTS = ['The "Old" Port, East', "C:\\base\\", '"quoted"']


def test_range_questions_agree_and_prune(spark, sf01):
    from farelake.plans import analytics
    repaired = jobs.repair_epoch_trips(spark, sf01)
    assert jobs.vendors_in_range(spark, sf01).count() == \
        analytics.vendors_in_range(repaired).count() > 0
    assert jobs.vendor_trips_in_range(spark, sf01).first().trips == \
        analytics.vendor_trips_in_range(repaired).first().trips > 0
    db = catalog.source_database(spark, table_path(sf01, YELLOW_EPOCH))
    part = spark.table(f"{db}.yellow_tripdata_partitioned")
    days = analytics.vendors_in_range(part, date_column="pickup_date")
    assert "PartitionFilters: [isnotnull(pickup_date" in plan_text(days)
    kinds = {r.table_name: (r.table_type, r.partition_column)
             for r in jobs.table_catalog(spark, sf01).collect()}
    assert kinds["yellow_tripdata_external"] == ("EXTERNAL", None)
    assert kinds["yellow_tripdata_partitioned"] == ("TABLE", "pickup_date")
    assert "yellow_tripdata_repaired" not in kinds


def test_layouts_with_different_answers_fail(spark):
    one, two = (spark.createDataFrame([(n,)], "trips long") for n in (1, 2))
    assert [r.trips for r in agreed([one, one]).collect()] == [1]
    with pytest.raises(Exception, match="different answers"):
        agreed([one, two]).collect()


def test_stored_layouts_follow_their_folder_and_files(spark, sf01):
    trips = read_table(spark, sf01, YELLOW_EPOCH)
    folders = [fresh(), fresh()]
    trips.write.parquet(table_path(folders[0], YELLOW_EPOCH))
    trips.limit(0).write.parquet(table_path(folders[1], YELLOW_EPOCH))
    full, empty = (jobs.vendor_trips_in_range(spark, f) for f in folders)
    expected = jobs.vendor_trips_in_range(spark, sf01).first().trips
    assert expected > 0
    assert (full.first().trips, empty.first().trips) == (expected, 0)
    trips.write.mode("overwrite").parquet(table_path(folders[1], YELLOW_EPOCH))
    assert jobs.vendor_trips_in_range(spark, folders[1]).first().trips == expected


def test_a_month_is_loaded_from_its_own_trips(spark, sf001):
    green, yellow = read_table(spark, sf001, GREEN), read_table(spark, sf001, YELLOW)
    zones = jobs.dim_zones(spark, sf001)
    march = incremental.fact_of_months(green, yellow, zones, ["2022-03"])
    scans = [line for line in plan_text(march, "formatted").splitlines() if "PushedFilters" in line
             and "GreaterThanOrEqual" in line and "2022-03-01" in line and "2022-04-01" in line]
    assert len(scans) == 2
    whole = jobs.fact_trips(spark, sf001).where("date_format(pickup_datetime, 'yyyy-MM') = '2022-03'")
    assert march.exceptAll(whole).count() == whole.exceptAll(march).count() == 0
    db = catalog.use_database(spark, "month_check")
    assert incremental.load_fact_months(spark, march, "f", db, ["2022-03"]).count() > 0
    none = incremental.fact_of_months(green.limit(0), yellow.limit(0), zones, ["2022-03"])
    assert incremental.load_fact_months(spark, none, "f", db, ["2022-03"]).count() == 0


def test_months_split_once_are_loaded_from_their_own_folders(spark):
    at = [dt.datetime(2022, 3, 31, 23, 59, 59), dt.datetime(2022, 4, 1), None]
    # Each trip comes twice; one has no pickup time and one no vendor.
    green = rows.green(spark, 2 * [rows.green_row(lpep_pickup_datetime=t) for t in at] + [
        rows.green_row(lpep_pickup_datetime=at[0], VendorID=None)])
    yellow = rows.yellow(spark, 2 * [rows.yellow_row(pickup_datetime=t) for t in at])
    zones = core.dim_zones(rows.zones(spark))
    split = (incremental.split_by_month(green.repartition(6), "lpep_pickup_datetime"),
             incremental.split_by_month(yellow.repartition(6), "pickup_datetime"))
    assert [len(trips.inputFiles()) for trips in split] == [2, 2]  # one for each month
    for month in ("2022-03", "2022-04", "2022-05"):
        got = incremental.fact_of_months(*split, zones, [month])
        assert sorted(map(str, got.collect())) == sorted(map(str, incremental.fact_of_months(
            green, yellow, zones, [month]).collect()))
        assert got.count() == (0 if month == "2022-05" else 2)
        pruned = [line for line in plan_text(got, "formatted").splitlines()
                  if "PartitionFilters" in line and month in line]
        assert len(pruned) == 2


def test_fact_incremental_equals_fact(spark, sf001, monkeypatch):
    load, given = incremental.load_month, []

    def noted(spark, green, yellow, *rest):
        given.extend([green, yellow])
        return load(spark, green, yellow, *rest)

    monkeypatch.setattr(incremental, "load_month", noted)
    stored = jobs.fact_trips_incremental(spark, sf001)
    assert given and all(incremental.MONTH_COLUMN in trips.columns for trips in given)
    fact = jobs.fact_trips(spark, sf001)
    assert stored.count() == fact.count()
    assert stored.exceptAll(fact).count() == 0


def test_mart_stream_takes_waiting_files_together_and_keeps_few_state_parts(spark, sf001):
    base = fresh()
    fact = jobs.fact_trips(spark, sf001)
    fact.repartition(6).write.parquet(f"{base}/in/a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream_mart.revenue_mart_stream(spark, f"{base}/in/*", fact.schema, f"{base}/mart",
                                        f"{base}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [n for n in os.listdir(f"{base}/ckpt/commits") if n.isdigit()] == ["0"]
    assert len([n for n in os.listdir(f"{base}/ckpt/state/0") if n.isdigit()]) == stream_mart.STATE_PARTS
    got, batch = stream_mart.current_mart(spark, f"{base}/mart"), jobs.dm_monthly_zone_revenue(spark, sf001)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0
