"""An account of every source trip on its way to the facts.

Each source row gets exactly one outcome.  Rows are told apart by their number in file
order, so exact repeats are counted and stored one by one, and a key that many rows
share is never gathered in one task: staging's choice forwards one row per key and map
task, and the join back to the source is dealt by row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import parse_timestamp, trunc_month
from farelake.operators.dedup import dedup_by_key
from farelake.operators.joins import bounded_broadcast, known_zones
from farelake.operators.rowindex import row_index
from farelake.operators.union import union_all
from farelake.plans import staging
from farelake.schemas import STAGED_FHV_COLUMNS, STAGED_TRIP_COLUMNS
from farelake.session import cut_lineage
from farelake.sources.files import FHV, GREEN, YELLOW, ZONES, read_table
from farelake.tables.catalog import ctas_replace

PLACE = "_place"
# Staged columns that follow from the key or from a column before them.  They never decide
# which row staging keeps, so they aren't shuffled for the choice.
IMPLIED = {"tripid", "vendorid", "dispatching_base_num", "pickup_datetime", "pickup_year",
           "payment_type_description"}
QUARANTINE = "{}_quarantine"
AUDIT = "trip_load_audit"


def staged_outcomes(typed: DataFrame, key: Sequence[str], order: Sequence[str], zones: DataFrame,
                    pickup_id: str, dropoff_id: str) -> DataFrame:
    """What becomes of the rows that staging keeps: ``loaded``, or the end without a known zone."""
    kept = dedup_by_key(typed, key, [*(c for c in order if c not in IMPLIED), PLACE]).select(
        PLACE, parse_timestamp(F.col("_key_pickup")).alias("pickup_datetime"), pickup_id, dropoff_id)
    known = bounded_broadcast(known_zones(zones).select("locationid").distinct())
    for end, column in (("pickup", pickup_id), ("dropoff", dropoff_id)):
        ids = known.select(F.col("locationid").alias(f"_{end}"))
        kept = kept.join(ids, F.col(column) == F.col(f"_{end}"), "left")
    return kept.select(PLACE, "pickup_datetime", F.when(F.col("_pickup").isNull(), "pickup_zone")
                       .when(F.col("_dropoff").isNull(), "dropoff_zone")
                       .otherwise("loaded").alias("outcome"))


def rejected_rows(located: DataFrame, provider: str, staged: DataFrame) -> DataFrame:
    """The source rows that aren't loaded, with their ``outcome``."""
    staged = staged.select(PLACE, F.col("outcome").alias("_staged"))
    outcome = F.when(F.col(provider).isNull(), "missing_key").otherwise(
        F.coalesce("_staged", F.lit("repeated_key")))
    return (located.join(staged, PLACE, "left").withColumn("outcome", outcome)
            .where("outcome <> 'loaded'").drop("_staged", PLACE))


def monthly_outcomes(rows: DataFrame, service: str, pickup: str) -> DataFrame:
    """Rows per service, pickup month and outcome."""
    return (rows.groupBy(F.lit(service).alias("service_type"),
                         trunc_month(F.col(pickup)).alias("pickup_month"), "outcome")
            .agg(F.count(F.lit(1)).alias("trips")))


def trip_load_audit(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Follow every source trip of ``folder`` to the facts.

    Outcomes, the first that applies: ``missing_key`` (no vendor or dispatching base),
    ``repeated_key`` (staging keeps another row with this key and pickup time),
    ``pickup_zone`` and ``dropoff_zone`` (no known zone at that end), ``loaded``.

    Stores every row that isn't loaded, source columns unchanged, with its outcome in
    ``<source>_quarantine``, and the counts per service, pickup month and outcome in
    ``trip_load_audit``.  A rerun replaces these tables.  Returns the counts.
    """
    zones = read_table(spark, folder, ZONES)
    green, yellow, fhv = (row_index(read_table(spark, folder, t), PLACE) for t in (GREEN, YELLOW, FHV))
    taxi = (staging.TAXI_KEY, STAGED_TRIP_COLUMNS, zones, "pickup_locationid", "dropoff_locationid")
    services = [
        ("Green", GREEN, green, "VendorID", "lpep_pickup_datetime", staged_outcomes(
            staging.typed_taxi_trips(staging.green_source_names(green), carry=[PLACE]), *taxi)),
        ("Yellow", YELLOW, yellow, "vendor_id", "pickup_datetime", staged_outcomes(
            staging.typed_taxi_trips(staging.yellow_source_names(yellow), carry=[PLACE],
                                     **staging.YELLOW_CONSTANTS), *taxi)),
        ("FHV", FHV, fhv, "dispatching_base_num", "pickup_datetime", staged_outcomes(
            staging.typed_fhv_trips(fhv, carry=[PLACE]), staging.FHV_KEY, STAGED_FHV_COLUMNS, zones,
            "pulocationid", "dolocationid")),
    ]
    counts = []
    for service, table, source, provider, pickup, staged in services:
        staged = cut_lineage(staged)
        rejected = ctas_replace(rejected_rows(source, provider, staged), QUARANTINE.format(table),
                                database)
        counts += [monthly_outcomes(staged.where("outcome = 'loaded'"), service, "pickup_datetime"),
                   monthly_outcomes(rejected, service, pickup)]
    return ctas_replace(union_all(counts), AUDIT, database)
