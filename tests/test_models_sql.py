"""Each model and question against its DuckDB statement of the result."""

from __future__ import annotations

import pytest

from farelake.plans import jobs
from farelake.plans.reference_sql import available, reference_sql
from tests.sql_compare import assert_matches

CASES = [
    "stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata",
    "staging_test_run_limit", "dim_zones", "fact_trips", "fact_trips_fhv",
    "dm_monthly_zone_revenue", "dm_monthly_fhv_zone_trips", "dm_monthly_service_share",
    "fhv_base_daily_trips", "route_travel_times", "clean_green_trips", "repair_epoch_trips",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    n = assert_matches(df, reference_sql(name), sf01)
    assert n > 0


# Every job with a reference statement, on the odd tables (nulls, repeated
# rows and repeated keys).
ODD_CASES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches(df, reference_sql(name), odd)
