"""The staging models as lasting views, which any session reads by name.

A stored view is SQL text, so the staging rules of ``farelake.plans.staging`` are
written here once more as SQL expressions.  The views read the trip files in place:
every query lists the files anew, so rows added to a source show at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import trunc_month
from farelake.functions.casts import INTEGER_TEXT
from farelake.functions.codes import PAYMENT_TYPE_DESCRIPTIONS, PAYMENT_TYPE_OTHER
from farelake.functions.keys import NULL_FIELD_PLACEHOLDER
from farelake.operators.union import union_all
from farelake.schemas import (
    GREEN_FILE_TO_SOURCE_NAMES,
    MONEY_COLUMNS,
    NUMERIC,
    STAGED_FHV_COLUMNS,
    STAGED_TRIP_COLUMNS,
)
from farelake.sources.files import FHV, GREEN, YELLOW, table_path
from farelake.tables.catalog import materialize, qualified

STAGING_VIEWS = ("stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata")


def file_relation(path: str) -> str:
    """The Parquet files at ``path`` as a relation of a SQL statement."""
    return "parquet.`" + path.replace("`", "``") + "`"


def _whole_number(column: str, kind: T.DataType) -> str:
    """SQL of :func:`farelake.functions.safe_cast_integer`."""
    if isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)):
        return f"TRY_CAST(round({column}, 0) AS BIGINT)"
    if isinstance(kind, T.StringType):
        return f"TRY_CAST(regexp_extract({column}, r'{INTEGER_TEXT}', 1) AS BIGINT)"
    return f"TRY_CAST({column} AS BIGINT)"


def _trip_id(provider: str, pickup: str) -> str:
    fields = (f"coalesce(CAST({c} AS STRING), '{NULL_FIELD_PLACEHOLDER}')"
              for c in (provider, f"CAST({pickup} AS TIMESTAMP_NTZ)"))
    return f"md5(concat_ws('-', {', '.join(fields)}))"


def _one_per_key(source: str, provider: str, pickup: str, staged: Mapping[str, str],
                 order: list[str]) -> str:
    """One typed row per raw provider and pickup time, the least by its columns."""
    typed = ",\n    ".join(f"{staged[c]} AS {c}" for c in order)
    least = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return (f"SELECT {', '.join(order)} FROM (\n"
            f"  SELECT *, row_number() OVER (PARTITION BY _provider, _pickup ORDER BY {least}) AS _place\n"
            f"  FROM (SELECT {provider} AS _provider, {pickup} AS _pickup,\n    {typed}\n"
            f"  FROM {source} WHERE {provider} IS NOT NULL))\nWHERE _place = 1")


def taxi_staging_sql(source: str, schema: T.StructType, names: Mapping[str, str],
                     constants: Mapping[str, str]) -> str:
    """Staged green or yellow trips of the relation ``source``.

    ``names`` maps warehouse source names to the relation's columns, where they differ;
    ``constants`` gives the SQL of staged columns that the relation lacks.
    """
    at = lambda c: names.get(c, c)
    whole = lambda c: _whole_number(at(c), schema[at(c)].dataType)
    number = NUMERIC.simpleString()
    payment = f"coalesce({whole('payment_type')}, 0)"
    described = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPE_DESCRIPTIONS.items())
    staged = {
        "tripid": _trip_id(at("vendor_id"), at("pickup_datetime")),
        "vendorid": whole("vendor_id"),
        "ratecodeid": whole("rate_code"),
        "pickup_locationid": whole("pickup_location_id"),
        "dropoff_locationid": whole("dropoff_location_id"),
        "pickup_datetime": f"CAST({at('pickup_datetime')} AS TIMESTAMP_NTZ)",
        "dropoff_datetime": f"CAST({at('dropoff_datetime')} AS TIMESTAMP_NTZ)",
        "store_and_fwd_flag": "CAST(store_and_fwd_flag AS STRING)",
        "passenger_count": whole("passenger_count"),
        "payment_type": payment,
        "payment_type_description": f"CASE {payment} {described} ELSE '{PAYMENT_TYPE_OTHER}' END",
    }
    for c in ("trip_distance", *MONEY_COLUMNS):
        staged[c] = f"CAST({constants.get(c, at(c))} AS {number})"
    staged["trip_type"] = (f"CAST({constants['trip_type']} AS BIGINT)" if "trip_type" in constants
                           else whole("trip_type"))
    return _one_per_key(source, at("vendor_id"), at("pickup_datetime"), staged, STAGED_TRIP_COLUMNS)


def fhv_staging_sql(source: str, schema: T.StructType) -> str:
    """Staged for-hire trips of the relation ``source``."""
    pickup = "CAST(pickup_datetime AS TIMESTAMP_NTZ)"
    staged = {
        "tripid": _trip_id("dispatching_base_num", "pickup_datetime"),
        "dispatching_base_num": "CAST(dispatching_base_num AS STRING)",
        "pulocationid": _whole_number("PUlocationID", schema["PUlocationID"].dataType),
        "dolocationid": _whole_number("DOlocationID", schema["DOlocationID"].dataType),
        "affiliated_base_number": "CAST(Affiliated_base_number AS STRING)",
        "sr_flag": "CAST(SR_Flag AS DOUBLE)",
        "pickup_datetime": pickup,
        "dropoff_datetime": "CAST(dropOff_datetime AS TIMESTAMP_NTZ)",
        "pickup_year": f"CAST(year({pickup}) AS BIGINT)",
    }
    return _one_per_key(source, "dispatching_base_num", "pickup_datetime", staged, STAGED_FHV_COLUMNS)


def publish_staging_views(spark: SparkSession, folder: str, database: str) -> dict[str, DataFrame]:
    """Publish the three staging models over the trip tables of ``folder`` as views in
    ``database``, replacing earlier ones; returns them by name.

    The views belong to the catalog, not to the session, and store no rows.
    """
    paths = {name: table_path(folder, name) for name in (GREEN, YELLOW, FHV)}
    schemas = {name: spark.read.parquet(path).schema for name, path in paths.items()}
    green_names = {source: file for file, source in GREEN_FILE_TO_SOURCE_NAMES.items()}
    models = {
        "stg_green_tripdata": taxi_staging_sql(file_relation(paths[GREEN]), schemas[GREEN], green_names, {}),
        "stg_yellow_tripdata": taxi_staging_sql(
            file_relation(paths[YELLOW]), schemas[YELLOW], {"improvement_surcharge": "imp_surcharge"},
            {"trip_type": "1", "ehail_fee": "0"}),
        "stg_fhv_tripdata": fhv_staging_sql(file_relation(paths[FHV]), schemas[FHV]),
    }
    return {name: materialize(spark, query, name, "view", database) for name, query in models.items()}


def staged_months(spark: SparkSession, database: str) -> DataFrame:
    """Trips per staging view and pickup month: view_name, pickup_month, trips."""
    return union_all([
        spark.table(qualified(database, name))
        .groupBy(F.lit(name).alias("view_name"), trunc_month(F.col("pickup_datetime")).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        for name in STAGING_VIEWS])
