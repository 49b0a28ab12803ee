"""The monthly zone revenue mart kept current from a stream of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelake.plans.marts import MART_COLUMNS, mart_finish, mart_keys, mart_partials
from farelake.session import settings
from farelake.streaming.ingest import FILES_PER_BATCH

# Parts of the mart's state.  Every micro-batch reads and saves each part, and trips reach
# them summed up by zone, month and service, so a few are enough for any number of trips.
STATE_PARTS = 8


def revenue_mart_stream(spark: SparkSession, fact_folder: str, fact_schema: T.StructType,
                        mart_folder: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                        available_now: bool = True) -> StreamingQuery:
    """Aggregate streaming fact rows into the mart and rewrite it each batch.

    Sums and counts per (zone, month, service) are kept in checkpointed
    state without a watermark, so late rows for earlier months still update
    their month.  Each micro-batch writes the complete, finished mart under
    ``{mart_folder}/marts/batch_id={n}`` and then notes ``n`` under
    ``completed``; a replayed batch rewrites only its own folders, so a restart resumes
    from the checkpoint and gives the same result.  The mart has one row per key, so its size follows the zones and
    months, not the trips.  ``current_mart`` reads the latest snapshot.
    """
    stream = (spark.readStream.schema(fact_schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(fact_folder))
    partials = stream.groupBy(*mart_keys(stream)).agg(*mart_partials())

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = f"batch_id={batch_id}"
        mart_finish(batch).write.mode("overwrite").parquet(f"{mart_folder}/marts/{name}")
        (batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1)
         .write.mode("overwrite").parquet(f"{mart_folder}/completed/{name}"))

    writer = (partials.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    parts = min(STATE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with settings(spark, spark__sql__shuffle__partitions=parts):
        return writer.start()


def current_mart(spark: SparkSession, mart_folder: str) -> DataFrame:
    """The mart as of the latest completed micro-batch; no other one is read."""
    latest = spark.read.parquet(f"{mart_folder}/completed").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{mart_folder}/marts/batch_id={latest}").select(*MART_COLUMNS)
