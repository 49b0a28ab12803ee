"""Damaged CSV records, merging of small files and corrected monthly files."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from farelake.plans import core, incremental, marts, restatement, staging
from farelake.tables import catalog, compaction
from tests import rows

HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


@pytest.fixture
def database(spark):
    return catalog.use_database(spark, f"reloads_{uuid.uuid4().hex[:8]}")


def test_compaction_merges_small_files_once(spark, database):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    trips = spark.range(2000).select("id", F.md5(F.col("id").cast("string")).alias("text"),
                                     F.lit(days[0]).alias("day"))
    catalog.ctas_replace(trips.where("id < 500"), "lake", database, partition_by=["day"])
    for first in (500, 1000, 1500):
        catalog.insert_append(trips.where(f"id >= {first} AND id < {first + 500}").coalesce(1), "lake", database)
    single = spark.createDataFrame([(1, "x", days[1]), (1, "x", days[1])], trips.schema).coalesce(1)
    catalog.insert_append(single, "lake", database)
    lake = lambda: spark.table(f"{database}.lake")
    before, untouched = lake().collect(), set(lake().where(F.col("day") == days[1]).inputFiles())

    assert compaction.compact_dates(spark, "lake", "day", database) == 1
    assert sorted(lake().collect()) == sorted(before)
    counts = {r.day: (r.trips, r.files) for r in compaction.files_per_date(lake(), "day").collect()}
    assert counts == {days[0]: (2000, 1), days[1]: (2, 1)}
    files = set(lake().inputFiles())
    assert untouched <= files
    assert compaction.compact_dates(spark, "lake", "day", database) == 0
    assert set(lake().inputFiles()) == files

    catalog.insert_append(trips.limit(10), "lake", database)
    assert lake().count() == 2012
    assert compaction.compact_dates(spark, "lake", "day", database) == 1
    assert lake().count() == 2012


@pytest.fixture
def no_merged_parts(spark):
    """Adaptive execution would put the small parts of a test table into one file."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, earlier)


def test_compaction_keeps_files_near_the_target_size(spark, database, no_merged_parts):
    trips = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                      F.lit(dt.date(2022, 1, 1)).alias("day"))
    trips.repartition(12).write.partitionBy("day").saveAsTable(f"`{database}`.`lake`")
    compaction.compact_dates(spark, "lake", "day", database, target_bytes=500_000)
    found = compaction.files_per_date(spark.table(f"{database}.lake"), "day").first()
    assert found.trips == 20000 and 1 < found.files <= -(-found.bytes // 500_000)
    assert compaction.compact_dates(spark, "lake", "day", database, target_bytes=500_000) == 0


def test_a_corrected_file_restates_fact_and_mart(spark, database, monkeypatch):
    load, given = incremental.load_fact_months, []
    monkeypatch.setattr(incremental, "load_fact_months",
                        lambda spark, fact, *rest: given.append(fact) or load(spark, fact, *rest))
    at = lambda month, minute=0: dt.datetime(2022, month, 5, 9, minute)
    trip = lambda month, minute=0, file=None, **kw: rows.yellow_row(
        pickup_datetime=at(month, minute), dropoff_datetime=at(month, minute + 9),
        data_file_month=file or month, **kw)
    green, zones = rows.green(spark, [rows.green_row()]), core.dim_zones(rows.zones(spark))
    may = [trip(5), trip(5, 1)]
    # The earlier June file holds a late May trip, and one that hides July's by its key.
    early = rows.yellow(spark, [*may, trip(6), trip(5, 2, file=6), trip(7, file=6, fare_amount=1.0, total_amount=1.0),
                                trip(7)])
    june = rows.yellow(spark, [trip(6, total_amount=9.0), trip(6, 1)])
    now = rows.yellow(spark, [*may, trip(7)]).union(june)

    restatement.build_from_files(spark, green, early, zones, database)
    report = restatement.redeliver_yellow_files(spark, june, green, zones, database)
    got = {r.revenue_month.month: (r.trips_before, r.trips_after, float(r.revenue_before), float(r.revenue_after))
           for r in report.collect()}
    late_month = got.pop(7, None)
    assert got == {5: (3, 2, 17.4, 11.6), 6: (1, 2, 5.8, 14.8)}
    assert late_month is None or late_month[:2] == (1, 1)

    fact = core.fact_trips(staging.stg_green_tripdata(green), staging.stg_yellow_tripdata(now), zones)
    stored = spark.table(f"{database}.fact_trips").drop("pickup_month")
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
    mart = lambda: spark.table(f"{database}.dm_monthly_zone_revenue").collect()
    expected = sorted(map(str, marts.dm_monthly_zone_revenue(fact).collect()))
    assert sorted(map(str, mart())) == expected
    # Each month is loaded from its own folder of the recomputed fact.
    assert all(f"/{incremental.MONTH_COLUMN}=" in file for file in given[0].inputFiles())
    # The same file again restates nothing, nor does a trip without a pickup time.
    again = june.union(rows.yellow(spark, [rows.yellow_row(pickup_datetime=None, data_file_month=6)]))
    for delivery in (june, again):
        assert restatement.redeliver_yellow_files(spark, delivery, green, zones, database).count() == 0
    assert sorted(map(str, mart())) == expected
