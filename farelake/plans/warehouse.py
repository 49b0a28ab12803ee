"""Warehouse builds: the model build and the stored layouts of the lake files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import cleaning, core, marts, quality_checks
from farelake.plans.staging_views import STAGING_VIEWS, publish_staging_views
from farelake.session import cut_lineage
from farelake.sources.files import ZONES, read_table
from farelake.tables import catalog
from farelake.tables.layouts import Layouts, store_layouts

YELLOW_EXTERNAL = "yellow_tripdata_external"
YELLOW_REPAIR_VIEW = "yellow_tripdata_repaired"
YELLOW_BASE = "yellow_tripdata"
GREEN_EXTERNAL = "green_tripdata_external"
GREEN_BASE = "green_tripdata"
MART = "dm_monthly_zone_revenue"


ALL_LAYOUTS = ("plain", "partitioned", "clustered")


def _to_store(spark: SparkSession, names: Layouts, only: Sequence[str], source: str,
              rebuild: bool) -> dict[str, bool]:
    return {kind: kind in only and (rebuild or not catalog.built_from(
        spark, names.database, [getattr(names, kind)], source)) for kind in ALL_LAYOUTS}


def yellow_layouts(spark: SparkSession, epoch_path: str, database: str, rebuild: bool = True,
                   only: Sequence[str] = ALL_LAYOUTS) -> Layouts:
    """Register the yellow epoch lake file, repair it through a view, store the
    plain, date-partitioned and partitioned-clustered (by vendor) tables,
    then drop the view.  The external table reads the file in place.

    ``only`` names the layouts needed.  With ``rebuild=False`` those already
    stored from the same path in ``database`` are reused.
    """
    names = Layouts(database, f"{YELLOW_BASE}_plain", f"{YELLOW_BASE}_partitioned",
                    f"{YELLOW_BASE}_partitioned_clustered")
    store = _to_store(spark, names, only, epoch_path, rebuild)
    external = catalog.external_table(spark, YELLOW_EXTERNAL, epoch_path, database=database)
    view = catalog.create_view(cleaning.repair_epoch_trips(external), YELLOW_REPAIR_VIEW)
    store_layouts(view, YELLOW_BASE, "tpep_pickup_datetime", "VendorID", database, **store)
    catalog.drop_view(spark, YELLOW_REPAIR_VIEW)
    catalog.mark_built_from(spark, database, [getattr(names, k) for k in ALL_LAYOUTS if store[k]],
                            epoch_path)
    return names


def green_layouts(spark: SparkSession, files: str, database: str, rebuild: bool = True,
                  only: Sequence[str] = ("plain", "clustered")) -> Layouts:
    """Register green Parquet files (a path or wildcard) as an external table and
    store a plain table and one partitioned by pickup date and clustered by
    pickup location.  ``only`` and ``rebuild`` are those of :func:`yellow_layouts`."""
    names = Layouts(database, f"{GREEN_BASE}_plain", None, f"{GREEN_BASE}_partitioned_clustered")
    store = _to_store(spark, names, only, files, rebuild)
    external = catalog.external_table(spark, GREEN_EXTERNAL, files, database=database)
    store_layouts(external, GREEN_BASE, "lpep_pickup_datetime", "PULocationID", database, **store)
    catalog.mark_built_from(spark, database, [getattr(names, k) for k in ALL_LAYOUTS if store[k]],
                            files)
    return names


def warehouse_build(spark: SparkSession, folder: str, database: str,
                    fail_on_error: bool = True) -> DataFrame:
    """Build the whole warehouse in order and run its declared tests.

    Loads the zone seed as a table, publishes the three staging models as
    lasting views, stores the zone dimension, both facts and the mart as tables
    (each replacing an earlier one), then runs the declared tests and stores
    their results.  A failing test of severity 'error' raises after the
    results are stored; 'warn' failures are only logged.  Returns the mart.
    """
    seed = catalog.ctas_replace(read_table(spark, folder, ZONES), ZONES, database)
    staged = publish_staging_views(spark, folder, database)
    # Facts and tests both read the taxi trips, so their staging runs once.
    stg_green, stg_yellow = (cut_lineage(staged[v]) for v in STAGING_VIEWS[:2])
    stored = lambda model, name: catalog.materialize(spark, model, name, "table", database)
    zones = stored(core.dim_zones(seed), "dim_zones")
    fact = stored(core.fact_trips(stg_green, stg_yellow, zones), "fact_trips")
    stored(core.fact_trips_fhv(staged["stg_fhv_tripdata"], zones), "fact_trips_fhv")
    mart = stored(marts.dm_monthly_zone_revenue(fact), MART)
    quality_checks.run_declared_tests(stg_green, stg_yellow, seed, mart, database, fail_on_error)
    return mart
