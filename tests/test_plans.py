"""Physical plans: broadcast lookups, map-side dedup, pruned scans, no Python."""

from __future__ import annotations

import contextlib
import io

from farelake.plans import jobs


def plan_text(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_fact_joins_broadcast_the_zones(spark, sf001):
    plan = plan_text(jobs.fact_trips(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.stg_green_tripdata(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_no_python_evaluation_in_models(spark, sf001):
    for name in ("dm_monthly_zone_revenue", "fact_trips_fhv", "quality_report",
                 "boroughs_over_revenue", "top_tip_from_zone", "approx_distinct_fhv_trips"):
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_mart_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.dm_monthly_zone_revenue(spark, sf001))
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.zero_fare_count(spark, sf001))
    assert "ReadSchema: struct<fare_amount:double>" in plan
    plan = plan_text(jobs.same_day_trip_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime)" in plan


def test_staging_does_not_deal_out_its_input(spark, sf001):
    assert "RoundRobinPartitioning" not in plan_text(jobs.stg_green_tripdata(spark, sf001))


def test_broadcast_only_within_the_row_bound(spark):
    from farelake.operators.joins import bounded_broadcast, fits_in
    small, big = spark.range(5), spark.range(50)
    assert fits_in(small, 10) and not fits_in(big, 10)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(100).withColumnRenamed("id", "k")
        joined_small = facts.join(bounded_broadcast(small, 10), facts.k == small.id)
        joined_big = facts.join(bounded_broadcast(big, 10), facts.k == big.id)
        assert "BroadcastHashJoin" in plan_text(joined_small)
        assert "BroadcastHashJoin" not in plan_text(joined_big)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
