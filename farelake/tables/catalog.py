"""Warehouse tables: databases, external tables, views, stored results and
their metadata, through Spark's catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.session import run_folder

DEFAULT_DATABASE = "trips_dw"


def use_database(spark: SparkSession, name: str = DEFAULT_DATABASE,
                 location: str | None = None) -> str:
    """Create ``name`` if missing, under ``location`` or a fresh shared folder.

    A database that already exists is used as it is.
    """
    if not spark.catalog.databaseExists(name):
        loc = location or run_folder(spark, f"{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{loc}'")
    return name


def files_version(spark: SparkSession, source: str) -> str:
    """A short name for the files at ``source`` (a path or wildcard) as they are now.

    It changes when a file is added, removed or replaced.  Only file names,
    sizes and modification times are read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    found = files.agg(F.hex(F.bit_xor("file")).alias("files"), F.count("file").alias("n")).first()
    return f"{found.files}_{found.n}".lower()


def source_database(spark: SparkSession, source: str) -> str:
    """The database for tables derived from the files at ``source`` as they are now."""
    return use_database(spark, f"{DEFAULT_DATABASE}_{files_version(spark, source)}")


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   database: str | None = None) -> DataFrame:
    """Create or replace a table over files without copying them.

    ``path`` may hold a wildcard such as ``.../green_tripdata_2022-*.parquet``.
    Dropping an external table never deletes the files.
    """
    full = qualified(database, name)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full.replace("`", ""), path=path, source=fmt)
    return spark.table(full)


SOURCE_PROPERTY = "farelake.source"


def mark_built_from(spark: SparkSession, database: str, tables: Sequence[str],
                    source: str) -> None:
    """Record in each table's properties the files it was built from."""
    for t in tables:
        spark.sql(f"ALTER TABLE {qualified(database, t)} "
                  f"SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{source}')")


def built_from(spark: SparkSession, database: str, tables: Sequence[str], source: str) -> bool:
    """Whether every table exists and records ``source`` as what it was built from."""
    for t in tables:
        if not spark.catalog.tableExists(f"{database}.{t}"):
            return False
        props = {r.key: r.value for r in
                 spark.sql(f"SHOW TBLPROPERTIES {qualified(database, t)}").collect()}
        if props.get(SOURCE_PROPERTY) != source:
            return False
    return True


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Remove a view; tables built from it remain."""
    return spark.catalog.dropTempView(name)


def ctas(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store a result as a new table; fails if the table exists."""
    full = qualified(database, name)
    df.write.mode("errorifexists").saveAsTable(full)
    return df.sparkSession.table(full)


def ctas_replace(df: DataFrame, name: str, database: str | None = None,
                 partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Store a result, replacing any table of that name.

    With ``partition_by`` there is one directory per value; rows are first
    rebalanced on it (adaptive execution splits a hot value over several
    files and merges small ones).  With ``cluster_by`` they are dealt by
    ranges of both instead and sorted, so each file holds a narrow range of
    keys and its min/max statistics let readers skip it.
    """
    full = qualified(database, name)
    out = df
    if cluster_by:
        order = [*partition_by, *cluster_by]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(full)
    return df.sparkSession.table(full)


def ctas_partitioned(df: DataFrame, name: str, ts_column: str, date_column: str,
                     database: str | None = None) -> DataFrame:
    """Store a table partitioned by the calendar date of ``ts_column``."""
    return ctas_replace(df.withColumn(date_column, F.to_date(ts_column)), name, database,
                        partition_by=[date_column])


def ctas_clustered(df: DataFrame, name: str, ts_column: str, date_column: str,
                   cluster_column: str, database: str | None = None) -> DataFrame:
    """As ``ctas_partitioned``, with rows ordered by ``cluster_column`` in each day.

    Rows of one key are further ordered by time, so a key with most of a day's
    rows is dealt over several tasks.
    """
    return ctas_replace(df.withColumn(date_column, F.to_date(ts_column)), name, database,
                        partition_by=[date_column], cluster_by=[cluster_column, ts_column])


def insert_append(df: DataFrame, name: str, database: str | None = None) -> None:
    """Append rows, matching columns by position."""
    df.write.insertInto(qualified(database, name), overwrite=False)


def rename_table_columns(spark: SparkSession, source: str, target: str,
                         mapping: Mapping[str, str], database: str | None = None) -> DataFrame:
    """Store ``source`` under a new name with columns renamed; order, types
    and values are unchanged.  (A stored table cannot be rewritten while it is
    being read, so the renamed table gets a new name.)"""
    df = spark.table(qualified(database, source))
    renamed = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    return ctas_replace(renamed, target, database)


def publish_view(spark: SparkSession, query: str, name: str, database: str) -> DataFrame:
    """Store a query in the catalog as a view, replacing an earlier view of that name.

    Every session on the catalog reads it, and it outlives the session that made it.
    ``query`` may read stored tables and files, but no session view.
    """
    full = qualified(database, name)
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {query}")
    return spark.table(full)


def materialize(spark: SparkSession, model: DataFrame | str, name: str, kind: str,
                database: str) -> DataFrame:
    """Publish a model in ``database`` as a ``view`` or a ``table``, replacing an earlier one.

    ``model`` is a DataFrame or SQL text; a view stores its query, so it needs the text.
    """
    if kind == "view":
        if not isinstance(model, str):
            raise TypeError(f"view {name} needs its query as SQL text")
        return publish_view(spark, model, name, database)
    if kind == "table":
        return ctas_replace(spark.sql(model) if isinstance(model, str) else model, name, database)
    raise ValueError(f"unknown materialization {kind}")


COLUMN_CATALOG_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("ordinal_position", T.LongType()),
])


def column_catalog(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A stored table's columns: name, lower-case type name, position from 1."""
    cols = spark.catalog.listColumns(f"{database}.{name}" if database else name)
    rows = [(c.name, c.dataType.lower(), i + 1) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, COLUMN_CATALOG_SCHEMA)


TABLE_CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("partition_column", T.StringType()),
])

_KINDS = {"MANAGED": "TABLE", "EXTERNAL": "EXTERNAL", "VIEW": "VIEW", "TEMPORARY": "VIEW"}


def table_catalog(spark: SparkSession, names: Sequence[str],
                  database: str | None = None) -> DataFrame:
    """Kind and partition column of each named table that exists."""
    rows = []
    for n in names:
        full = f"{database}.{n}" if database else n
        if spark.catalog.tableExists(full):
            t = spark.catalog.getTable(full)
        elif spark.catalog.tableExists(n):
            t, full = spark.catalog.getTable(n), n
        else:
            continue
        parts = []
        if t.tableType not in ("VIEW", "TEMPORARY"):
            parts = [c.name for c in spark.catalog.listColumns(full) if c.isPartition]
        rows.append((n, _KINDS.get(t.tableType, t.tableType), ",".join(parts) or None))
    return spark.createDataFrame(rows, TABLE_CATALOG_SCHEMA)


def partition_row_counts(table: DataFrame, table_name: str, date_column: str) -> DataFrame:
    """Rows per date partition, largest first: table_name, partition_id, total_rows.

    Only the partition column is read, so the scan touches file footers and
    directory names, not row data.
    """
    counts = table.groupBy(date_column).agg(F.count(F.lit(1)).alias("total_rows"))
    return (counts.select(
                F.lit(table_name).alias("table_name"),
                F.coalesce(F.date_format(date_column, "yyyyMMdd"), F.lit("__NULL__"))
                 .alias("partition_id"),
                "total_rows")
            .orderBy(F.col("total_rows").desc(), F.col("partition_id").asc()))
