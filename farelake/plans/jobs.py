"""Job entry points: each reads the source tables of a lake folder and runs
one model, check or question with its default parameters.

Every function takes ``(spark, folder)``, where ``folder`` holds the source
tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs that
store tables or write files do so under the session's shared working
folder (see ``farelake.session``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import ACCEPTED_PAYMENT_TYPES
from farelake.operators import aggregates, joins, ordering, quality, rowindex
from farelake.operators.filters import in_date_range
from farelake.operators.union import union_all
from farelake.plans import (
    analytics,
    cleaning,
    core,
    etl,
    fleet,
    incremental,
    load_audit,
    marts,
    quality_checks,
    staging,
    traffic,
    warehouse,
)
from farelake.plans.staging_views import publish_staging_views, staged_months
from farelake.schemas import SOURCE_TO_FILE_NAMES
from farelake.session import cut_lineage, run_folder
from farelake.sinks import lake
from farelake.sinks import warehouse as warehouse_sink
from farelake.sources.files import (
    FHV,
    GREEN,
    YELLOW,
    YELLOW_EPOCH,
    ZONES,
    read_table,
    table_path,
)
from farelake.tables import catalog
from farelake.tables import layouts as layouts_mod

log = logging.getLogger(__name__)


# ---- staging and core models ------------------------------------------------

def stg_green_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips."""
    return staging.stg_green_tripdata(read_table(spark, folder, GREEN))


def stg_yellow_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow trips."""
    return staging.stg_yellow_tripdata(read_table(spark, folder, YELLOW))


def stg_fhv_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Staged for-hire trips."""
    return staging.stg_fhv_tripdata(read_table(spark, folder, FHV))


def staging_test_run_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips in test-run mode: the first 100 by trip id."""
    return staging.stg_green_tripdata(read_table(spark, folder, GREEN), is_test_run=True)


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension."""
    return core.dim_zones(read_table(spark, folder, ZONES))


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The green and yellow trip fact."""
    return core.fact_trips(stg_green_tripdata(spark, folder),
                           stg_yellow_tripdata(spark, folder), dim_zones(spark, folder))


def fact_trips_fhv(spark: SparkSession, folder: str) -> DataFrame:
    """The for-hire trip fact."""
    return core.fact_trips_fhv(stg_fhv_tripdata(spark, folder), dim_zones(spark, folder))


def dm_monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly zone revenue mart."""
    return marts.dm_monthly_zone_revenue(fact_trips(spark, folder))


def dm_monthly_fhv_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly for-hire trips and shared-ride share per pickup zone and base."""
    return traffic.dm_monthly_fhv_zone_trips(fact_trips_fhv(spark, folder))


def dm_monthly_service_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's share of a pickup borough's trips, month by month."""
    return traffic.dm_monthly_service_share(
        traffic.all_services(fact_trips(spark, folder), fact_trips_fhv(spark, folder)))


# ---- cleaning ---------------------------------------------------------------

def clean_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned green trips."""
    return cleaning.clean_green_trips(read_table(spark, folder, GREEN))


def repair_epoch_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow epoch lake file with real timestamps."""
    return cleaning.repair_epoch_trips(read_table(spark, folder, YELLOW_EPOCH))


# ---- analytical questions -----------------------------------------------------

def same_day_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips that start and end on the default day."""
    return analytics.same_day_trip_count(read_table(spark, folder, GREEN))


def longest_trip_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup day of the longest green trip."""
    return analytics.longest_trip_day(read_table(spark, folder, GREEN))


def boroughs_over_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup boroughs above the revenue threshold on the default day."""
    return analytics.boroughs_over_revenue(read_table(spark, folder, GREEN),
                                           read_table(spark, folder, ZONES))


def top_tip_from_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Best-tipped green trip from the default zone."""
    return analytics.top_tip_from_zone(read_table(spark, folder, GREEN),
                                       read_table(spark, folder, ZONES))


def zero_fare_count(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips with a zero fare."""
    return analytics.zero_fare_count(read_table(spark, folder, GREEN))


def route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median and slow travel times between zones, per service."""
    return traffic.route_travel_times(
        traffic.all_services(fact_trips(spark, folder), fact_trips_fhv(spark, folder)))


def fhv_base_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows and distinct pickup times per dispatching base."""
    return traffic.fhv_base_daily_trips(read_table(spark, folder, FHV))


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips on the road at once on each day, per service and pickup borough."""
    return fleet.peak_trips_under_way(
        traffic.all_services(fact_trips(spark, folder), fact_trips_fhv(spark, folder)))


def provider_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 2022 of more than six hours without a pickup of a vendor or base."""
    return fleet.provider_outages(fleet.provider_pickups(
        *(read_table(spark, folder, t) for t in (GREEN, YELLOW, FHV))))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly taxi pickups per zone in the last week of 2022 and their forecast."""
    return fleet.zone_demand_forecast(fact_trips(spark, folder), dim_zones(spark, folder))


def join_two_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips with borough and zone at both ends, Unknown zones kept."""
    return joins.join_two_roles(read_table(spark, folder, GREEN),
                                read_table(spark, folder, ZONES),
                                "PULocationID", "DOLocationID")


def approx_distinct_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct green pickup ids in the default June range."""
    return analytics.approx_distinct_pickup_locations(read_table(spark, folder, GREEN))


def approx_distinct_tripids(spark: SparkSession, folder: str) -> DataFrame:
    """Fact row count and estimated distinct trip ids."""
    return analytics.approx_distinct_tripids(fact_trips(spark, folder))


def approx_distinct_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per base: rows and estimated distinct pickup times."""
    return analytics.approx_distinct_fhv_trips(read_table(spark, folder, FHV))


def count_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Raw green trips meeting each cleaning predicate."""
    return analytics.cleaning_predicate_counts(read_table(spark, folder, GREEN))


def preview_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the repaired yellow epoch trips."""
    return ordering.preview_limit(repair_epoch_trips(spark, folder), 5)


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips numbered densely from 0 in file order."""
    return rowindex.row_index(read_table(spark, folder, GREEN))


# ---- data tests ---------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips without a vendor."""
    return quality.check_not_null(read_table(spark, folder, GREEN), "VendorID")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids repeated in the trip fact."""
    return quality.check_unique(fact_trips(spark, folder), "tripid")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips whose pickup or dropoff id is not in the lookup."""
    return quality_checks.staged_location_orphans(stg_green_tripdata(spark, folder),
                                                  read_table(spark, folder, ZONES))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow payment types outside 1 to 6."""
    return quality.check_accepted_values(stg_yellow_tripdata(spark, folder), "payment_type",
                                         ACCEPTED_PAYMENT_TYPES)


def check_forbidden_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw green trips with a zero passenger count or distance."""
    return quality_checks.forbidden_zero_counts(read_table(spark, folder, GREEN))


def cleaned_green_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning assertions; the job stops if one fails."""
    return quality_checks.assert_cleaned(clean_green_trips(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared tests of staging and mart; returns the stored report, one row
    per test, also when an error test failed.

    The staged tables feed several tests, so they are materialised once in
    the shared checkpoint folder.
    """
    database = catalog.use_database(spark)
    stg_green = cut_lineage(stg_green_tripdata(spark, folder))
    stg_yellow = cut_lineage(stg_yellow_tripdata(spark, folder))
    mart = marts.dm_monthly_zone_revenue(
        core.fact_trips(stg_green, stg_yellow, dim_zones(spark, folder)))
    try:
        quality_checks.run_declared_tests(stg_green, stg_yellow, read_table(spark, folder, ZONES),
                                          mart, database)
    except quality.DataTestFailure as failure:
        log.warning("%s", failure)
    return spark.table(catalog.qualified(database, quality_checks.TEST_RESULTS))


def trip_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Source trips per service, pickup month and outcome; rejected rows go to quarantine tables."""
    return load_audit.trip_load_audit(spark, folder, catalog.use_database(spark))


# ---- stored layouts and the catalog -------------------------------------------

def _yellow_layouts(spark: SparkSession, folder: str, *only: str, rebuild: bool = False):
    source = table_path(folder, YELLOW_EPOCH)
    return warehouse.yellow_layouts(spark, source, catalog.source_database(spark, source), rebuild,
                                    only)


def yellow_warehouse_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the yellow layouts; returns the partitioned table's trip rows."""
    layouts = _yellow_layouts(spark, folder, *warehouse.ALL_LAYOUTS, rebuild=True)
    return layouts.table(spark, "partitioned").drop(layouts.date_column)


def external_table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the table over the yellow lake file and of its stored copy."""
    layouts = _yellow_layouts(spark, folder, "plain")
    external = spark.table(catalog.qualified(layouts.database, warehouse.YELLOW_EXTERNAL))
    return layouts_mod.agreed([aggregates.count_rows(t, "rows")
                               for t in (external, layouts.table(spark, "plain"))])


def vendors_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct yellow vendors in the default range, asked of the plain and the
    partitioned table (the latter reads only the asked days)."""
    layouts = _yellow_layouts(spark, folder, "plain", "partitioned")
    return layouts_mod.agreed([
        analytics.vendors_in_range(layouts.table(spark, "plain")),
        analytics.vendors_in_range(layouts.table(spark, "partitioned"),
                                   date_column=layouts.date_column)])


def vendor_trips_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor 1's yellow trips in the default range, asked of the partitioned
    and the clustered table."""
    layouts = _yellow_layouts(spark, folder, "partitioned", "clustered")
    return layouts_mod.agreed([
        analytics.vendor_trips_in_range(layouts.table(spark, kind), date_column=layouts.date_column)
        for kind in ("partitioned", "clustered")])


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per date partition of the partitioned yellow table."""
    layouts = _yellow_layouts(spark, folder, "partitioned")
    return catalog.partition_row_counts(layouts.table(spark, "partitioned"),
                                        layouts.partitioned, layouts.date_column)


def distinct_pickup_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup dates present in the partitioned yellow table."""
    layouts = _yellow_layouts(spark, folder, "partitioned")
    table = layouts.table(spark, "partitioned")
    return aggregates.distinct_values(table, table[layouts.date_column], "partition_date")


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and partitioning of the yellow tables (the dropped view is absent)."""
    layouts = _yellow_layouts(spark, folder, *warehouse.ALL_LAYOUTS)
    names = [warehouse.YELLOW_EXTERNAL, layouts.plain, layouts.partitioned,
             layouts.clustered, warehouse.YELLOW_REPAIR_VIEW]
    return catalog.table_catalog(spark, names, layouts.database)


def _green_layouts(spark: SparkSession, folder: str, *only: str):
    source = table_path(folder, GREEN)
    return warehouse.green_layouts(spark, source, catalog.source_database(spark, source), False,
                                   only)


def pickup_locations_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct green pickup ids in the default June range, asked of the plain
    table and of the one partitioned by date and clustered by pickup location."""
    layouts = _green_layouts(spark, folder, "plain", "clustered")
    return layouts_mod.agreed([
        analytics.pickup_locations_in_range(layouts.table(spark, "plain")),
        analytics.pickup_locations_in_range(layouts.table(spark, "clustered"),
                                            date_column=layouts.date_column)])


def count_distinct_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct green pickup ids of 2022, asked of the files and of their stored copy."""
    layouts = _green_layouts(spark, folder, "plain")
    external = spark.table(catalog.qualified(layouts.database, warehouse.GREEN_EXTERNAL))
    return layouts_mod.agreed([analytics.count_distinct_pickup_locations(t)
                               for t in (external, layouts.table(spark, "plain"))])


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the table over the green trip files."""
    source = table_path(folder, GREEN)
    database = catalog.source_database(spark, source)
    catalog.external_table(spark, "green_tripdata", source, database=database)
    return catalog.column_catalog(spark, "green_tripdata", database)


def rename_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow source table stored again with its seven columns under file names."""
    source = table_path(folder, YELLOW)
    database = catalog.source_database(spark, source)
    catalog.external_table(spark, "yellow_tripdata", source, database=database)
    return catalog.rename_table_columns(spark, "yellow_tripdata", "yellow_tripdata_file_names",
                                        SOURCE_TO_FILE_NAMES, database)


def warehouse_source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the yellow source table from months 1-6, append 7-12 by position,
    then store it with the seven columns renamed to file names.

    Creation fails if the table exists, so each run loads into a new
    database."""
    database = catalog.use_database(spark, f"trips_source_{uuid.uuid4().hex[:8]}")
    yellow = read_table(spark, folder, YELLOW)
    catalog.ctas(yellow.filter(F.col("data_file_month").between(1, 6)), "yellow_tripdata",
                 database)
    catalog.insert_append(yellow.filter(F.col("data_file_month").between(7, 12)),
                          "yellow_tripdata", database)
    return catalog.rename_table_columns(spark, "yellow_tripdata", "yellow_tripdata_file_names",
                                        SOURCE_TO_FILE_NAMES, database)


def fact_trips_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trip fact into a new table one pickup month at a time, each from its own
    trips: latest month first, then every fourth month again.  The stored rows equal the fact."""
    database = catalog.use_database(spark, f"trips_by_month_{uuid.uuid4().hex[:8]}")
    green, yellow = read_table(spark, folder, GREEN), read_table(spark, folder, YELLOW)
    zones = dim_zones(spark, folder)
    months = incremental.pickup_months(green, yellow)[::-1]
    green = incremental.split_by_month(green, "lpep_pickup_datetime")
    yellow = incremental.split_by_month(yellow, "pickup_datetime")
    for month in [*months, *months[::4]]:
        incremental.load_month(spark, green, yellow, zones, month, "fact_trips", database)
    return incremental.stored_fact(spark, "fact_trips", database)


def staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging models as lasting views; a second session counts their trips
    per pickup month."""
    database = catalog.use_database(spark)
    publish_staging_views(spark, folder, database)
    return staged_months(spark.newSession(), database)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build seed, staging views, dimension, facts and mart and run the declared tests;
    returns the stored mart, also when an error test failed."""
    database = catalog.use_database(spark)
    try:
        warehouse.warehouse_build(spark, folder, database)
    except quality.DataTestFailure as failure:
        log.warning("%s", failure)
    return spark.table(catalog.qualified(database, warehouse.MART))


# ---- lake and warehouse sinks -------------------------------------------------

def parquet_write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned green trips written twice to a date-partitioned lake folder;
    the second write replaces the dates it writes, so no row is doubled."""
    cleaned = cut_lineage(clean_green_trips(spark, folder))
    root = f"{run_folder(spark, 'parquet_write_partitioned')}/{etl.LAKE_FOLDER}"
    lake.write_partitioned(cleaned, root, [etl.PARTITION_COLUMN])
    lake.write_partitioned(cleaned, root, [etl.PARTITION_COLUMN])
    return lake.read_partitioned(spark, root, cleaned.schema)


def frame_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned green trips sent through a SQL select into a warehouse table."""
    database = catalog.source_database(spark, table_path(folder, GREEN))
    return warehouse_sink.frame_to_table(clean_green_trips(spark, folder),
                                         "green_trips_cleaned", database)


def layout_scan_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes the vendor and location questions read on the plain,
    partitioned and clustered layouts (see ``layouts.scan_footprint``)."""
    y = _yellow_layouts(spark, folder, *warehouse.ALL_LAYOUTS)
    g = _green_layouts(spark, folder, "plain", "clustered")
    v_start, v_end = analytics.DEFAULT_VENDOR_RANGE
    l_start, l_end = analytics.DEFAULT_LOCATION_RANGE
    vendor_days = in_date_range(F.col("tpep_pickup_datetime"), v_start, v_end)
    vendor_match = vendor_days & (F.col("VendorID") == 1)
    parts = []
    for layout in ("plain", "partitioned", "clustered"):
        table = y.table(spark, layout)
        prune = (F.lit(True) if layout == "plain"
                 else F.col(y.date_column).between(F.lit(v_start).cast("date"),
                                                   F.lit(v_end).cast("date")))
        name = getattr(y, layout)
        parts.append(layouts_mod.scan_footprint(table, "vendors_in_range", layout, name,
                                                prune, vendor_days))
        parts.append(layouts_mod.scan_footprint(table, "vendor_trips_in_range", layout, name,
                                                prune, vendor_match))
    location_days = in_date_range(F.col("lpep_pickup_datetime"), l_start, l_end)
    for layout in ("plain", "clustered"):
        table = g.table(spark, layout)
        prune = (F.lit(True) if layout == "plain"
                 else F.col(g.date_column).between(F.lit(l_start).cast("date"),
                                                   F.lit(l_end).cast("date")))
        parts.append(layouts_mod.scan_footprint(table, "pickup_locations_in_range", layout,
                                                getattr(g, layout), prune, location_days))
    return union_all(parts)
