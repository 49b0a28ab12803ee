"""Writing trips to the Parquet lake."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.filters import drop_nulls
from farelake.operators.projection import conform_schema
from farelake.operators.union import union_by_name
from farelake.schemas import FHV_SCHEMA
from farelake.sources.csv import files_by_header, read_csv_inferred, read_csv_text

MONTH_COLUMN = "file_month"
_MONTH_IN_NAME = r"_tripdata_(\d{4}-\d{2})"


def month_of_source_file() -> F.Column:
    """'YYYY-MM' from the monthly file name (``..._tripdata_YYYY-MM...``) in
    the path a row was read from."""
    return F.regexp_extract(F.col("_metadata.file_path"), _MONTH_IN_NAME, 1)


def write_partitioned(df: DataFrame, root: str, partition_by: Sequence[str],
                      mode: str = "overwrite") -> None:
    """Write Parquet with one directory per partition value.

    In overwrite mode only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun leaves no duplicates and other
    partitions are untouched; the job commit is atomic per write, so a
    stopped write leaves the earlier state.  Rows are rebalanced on the
    partition columns first: adaptive execution splits a hot value over
    several files instead of one task.
    """
    (df.hint("rebalance", *partition_by).write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(root))


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with its schema declared (partition
    values keep their declared types instead of being inferred)."""
    return spark.read.schema(schema).parquet(root)


def csv_months_to_parquet(spark: SparkSession, csv_paths: Sequence[str], lake_root: str,
                          service: str, declared: T.StructType | None = None) -> str:
    """Convert monthly CSV files to Parquet under ``{lake_root}/{service}``.

    All months are one job: types are inferred over every month, each row
    gets ``file_month`` from its file name and the output has one partition
    per month; rerunning replaces the months written.  A column without any
    value has no type to infer and takes the one in ``declared``.
    """
    frames = []
    for group in files_by_header(spark, csv_paths):
        frames.append(read_csv_inferred(spark, group)
                      .withColumn(MONTH_COLUMN, month_of_source_file()))
    df = union_by_name(frames)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df = df.withColumns({f.name: F.col(f.name).cast(f.dataType)
                         for f in (declared or T.StructType()).fields if f.name in text})
    target = f"{lake_root.rstrip('/')}/{service}"
    write_partitioned(df, target, [MONTH_COLUMN])
    return target


def fhv_csv_to_parquet(spark: SparkSession, csv_paths: Sequence[str], lake_root: str,
                       service: str = "fhv") -> str:
    """Convert for-hire CSV months to Parquet under ``{lake_root}/{service}``.

    Rows missing either location are dropped; the fixed seven-column schema
    is enforced (a missing column or a fractional location id fails).
    """
    frames = []
    for group in files_by_header(spark, csv_paths):
        kept = drop_nulls(read_csv_text(spark, group), ["PUlocationID", "DOlocationID"])
        frames.append(conform_schema(kept, FHV_SCHEMA)
                      .withColumn(MONTH_COLUMN, month_of_source_file()))
    conformed = union_by_name(frames)
    target = f"{lake_root.rstrip('/')}/{service}"
    write_partitioned(conformed, target, [MONTH_COLUMN])
    return target


def _widen(types: list[T.DataType]) -> T.DataType:
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return types[0]
    if set(distinct) <= {"bigint", "int", "double", "float"}:
        return T.DoubleType()
    raise TypeError(f"incompatible column types across files: {sorted(distinct)}")


def land_parquet_months(spark: SparkSession, paths: Sequence[str], lake_root: str,
                        service: str) -> str:
    """Land monthly Parquet files under ``{lake_root}/{service}`` unchanged,
    with one column type across months.

    A column typed bigint in one month and double in another (blanks turn an
    id into a float) cannot be merged by the reader, so files are grouped by
    schema (footers only), each group is cast to the widened type and the
    groups are stacked by name in one write, partitioned by month.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    schemas: dict[str, T.StructType] = {}
    for p in paths:
        s = spark.read.parquet(p).schema
        groups[s.json()].append(p)
        schemas[s.json()] = s
    names: list[str] = []
    by_name: dict[str, list[T.DataType]] = defaultdict(list)
    for s in schemas.values():
        for f in s.fields:
            if f.name not in by_name:
                names.append(f.name)
            by_name[f.name].append(f.dataType)
    target_types = {n: _widen(by_name[n]) for n in names}
    frames = []
    for key, group in groups.items():
        df = spark.read.parquet(*group)
        frames.append(df.select(*[F.col(c).cast(target_types[c]).alias(c) for c in df.columns],
                                month_of_source_file().alias(MONTH_COLUMN)))
    target = f"{lake_root.rstrip('/')}/{service}"
    write_partitioned(union_by_name(frames), target, [MONTH_COLUMN])
    return target
