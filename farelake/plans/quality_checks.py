"""The warehouse's declared data tests and the checks of the cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import ACCEPTED_PAYMENT_TYPES
from farelake.operators import quality
from farelake.operators.quality import DataTest, DataTestFailure, enforce
from farelake.tables.catalog import ctas_replace

TEST_RESULTS = "data_test_results"
ZONE_SEED = "taxi_zone_lookup"
ZONE_REF = {"to": ZONE_SEED, "field": "locationid"}
ACCEPTED_PAYMENTS = {"values": ACCEPTED_PAYMENT_TYPES}


def _staging_tests(table: str, dropoff_severity: str) -> list[DataTest]:
    return [
        DataTest(table, "unique", "tripid", "warn"),
        DataTest(table, "not_null", "tripid", "warn"),
        DataTest(table, "relationships", "pickup_locationid", "warn", ZONE_REF),
        DataTest(table, "relationships", "dropoff_locationid", dropoff_severity, ZONE_REF),
        DataTest(table, "accepted_values", "payment_type", "warn", ACCEPTED_PAYMENTS),
    ]


# Tests declared on the staging models and the mart.  A green dropoff id
# outside the seed is an error; every other staging test only warns.
DECLARED_TESTS = [
    *_staging_tests("stg_green_tripdata", "error"),
    *_staging_tests("stg_yellow_tripdata", "warn"),
    DataTest("dm_monthly_zone_revenue", "not_null", "revenue_monthly_total_amount", "error"),
]


def declared_test_report(stg_green: DataFrame, stg_yellow: DataFrame, seed: DataFrame,
                         mart: DataFrame) -> DataFrame:
    """Run the declared tests: one row per test with failures and status."""
    tables = {"stg_green_tripdata": stg_green, "stg_yellow_tripdata": stg_yellow,
              ZONE_SEED: seed, "dm_monthly_zone_revenue": mart}
    return quality.quality_report(tables, DECLARED_TESTS)


def run_declared_tests(stg_green: DataFrame, stg_yellow: DataFrame, seed: DataFrame,
                       mart: DataFrame, database: str, fail_on_error: bool = True) -> DataFrame:
    """Run the declared tests and store the report as ``data_test_results``, replacing the last.

    The report is stored whole first.  Then a failing test of severity 'error' raises
    ``DataTestFailure``, unless ``fail_on_error`` is off; 'warn' failures are only logged.
    """
    report = ctas_replace(declared_test_report(stg_green, stg_yellow, seed, mart), TEST_RESULTS,
                          database)
    if fail_on_error:
        enforce(report)
    return report


def staged_location_orphans(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Staged trips whose pickup or dropoff id is not in the seed (nulls pass):
    column_name, locationid, tripid."""
    ids = stg.select("tripid", "pickup_locationid", "dropoff_locationid").unpivot(
        "tripid", ["pickup_locationid", "dropoff_locationid"], "column_name", "locationid")
    return (quality.check_relationships(ids, "locationid", seed, "locationid")
            .select("column_name", "locationid", "tripid"))


def forbidden_zero_counts(green: DataFrame) -> DataFrame:
    """Raw green trips with a zero passenger count or distance, per column."""
    wide = green.agg(
        F.count_if(F.col("passenger_count") == 0).alias("passenger_count"),
        F.count_if(F.col("trip_distance") == 0).alias("trip_distance"))
    return wide.unpivot([], ["passenger_count", "trip_distance"], "column_name", "failures")


def cleaned_assertions(cleaned: DataFrame) -> DataFrame:
    """The three assertions on cleaned green trips: check_name, failures, passed."""
    wide = cleaned.agg(
        F.count_if(F.col("passenger_count") == 0).alias("passenger_count_zero"),
        F.count_if(F.col("trip_distance") == 0).alias("trip_distance_zero"),
        F.count_if(F.col("vendor_id").isNull()).alias("vendor_id_null"))
    long = wide.unpivot([], ["passenger_count_zero", "trip_distance_zero", "vendor_id_null"],
                        "check_name", "failures")
    return long.withColumn("passed", F.col("failures") == 0)


def assert_cleaned(cleaned: DataFrame) -> DataFrame:
    """Evaluate the cleaning assertions and stop the job if one fails.

    Returns the (three-row) result as a DataFrame.
    """
    rows = cleaned_assertions(cleaned).collect()
    failed = [r for r in rows if not r.passed]
    if failed:
        raise DataTestFailure("cleaning assertions failed: " + ", ".join(
            f"{r.check_name}={r.failures}" for r in failed))
    return cleaned.sparkSession.createDataFrame(rows, cleaned_assertions(cleaned).schema)
