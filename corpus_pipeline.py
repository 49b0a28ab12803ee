"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``: the documents its predecessor kept and the
folder of the other tables (``labels``, ``benchmark``).  All but the last return documents
with their columns.  :func:`run` writes every stage's result to the shared working folder
and reads it back, so a lost executor never costs more than the stage in hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import drop_contaminated
from farelake.llm.line_dedup import drop_repeated_lines
from farelake.llm.near_duplicates import drop_near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.storage import read_table, run_folder, stored
from farelake.llm.toxicity import drop_toxic, toxicity_model


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't find toxic."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, folder, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left with none go."""
    left = drop_repeated_lines(docs)
    return (left.where("n_dropped = 0 OR n_dropped < n_lines").select(*[f"`{c}`" for c in docs.columns])
            .withColumn("n_chars", F.char_length("text").cast("long")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents' pieces, placed in sequences of 1024."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), work, f"{i}-{name.replace(' ', '-')}")
    return docs
