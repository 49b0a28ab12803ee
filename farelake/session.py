"""Session settings and the shared working folder.

Jobs that write files or tables put them under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster), each run in
a fresh sub-folder.  Nothing there is ever deleted by the library.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution (partition
# coalescing, skew-join splitting), zone-less timestamps, no web UI, and a
# RocksDB state store so streaming dedup and the live mart keep large state
# off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "farelake", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    Falls back to the SparkContext's checkpoint directory; raises if neither
    is set, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/farelake/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, **values: object) -> Iterator[None]:
    """Session settings that hold within a block; ``__`` in a name stands for a dot.

    A stream keeps the settings it was started with.
    """
    values = {name.replace("__", "."): str(value) for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def cut_lineage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Used where one expensive intermediate result feeds several outputs: it is
    computed once, later reads take only the columns they need, and a lost
    executor does not recompute the whole plan.  With ``partition_by`` (its last
    columns) later reads also take only the values they ask for.
    """
    path = run_folder(df.sparkSession, "intermediate")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
