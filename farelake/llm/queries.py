"""Each operator over the corpus tables of a folder, as one query."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import benchmark_matches
from farelake.llm.hard_negatives import hard_negatives
from farelake.llm.language import identify_language, language_model
from farelake.llm.line_dedup import drop_repeated_lines
from farelake.llm.main_text import extract_main_text, main_text_model
from farelake.llm.near_duplicates import near_duplicate_groups
from farelake.llm.packing import pack_documents
from farelake.llm.quality import quality_model, score_quality
from farelake.llm.samples import in_fold
from farelake.llm.spelling import spelling_variants, word_counts
from farelake.llm.storage import read_table
from farelake.llm.toxicity import score_toxicity, toxicity_model
from farelake.llm.vantage_trees import near_neighbours
from farelake.llm.vector_search import nearest
from farelake.llm.vector_shares import quantised, sound_vectors

REPEATED_LINES_SQL = Path(__file__).with_name("repeated_lines.sql").read_text()


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document has, loses to earlier documents, and a digest of the rest."""
    out = drop_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return benchmark_matches(read_table(spark, folder, "documents"),
                             read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language_model(docs.where(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 4, 2)
    model = quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all vectors."""
    vectors = quantised(sound_vectors(read_table(spark, folder, "embeddings")), 1024)
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def neighbouring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty best inner products for every twentieth vector, against all vectors."""
    vectors = sound_vectors(read_table(spark, folder, "embeddings"))
    return near_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth vector.

    Every seventh vector moves to the next of ten labels first, so that some look-alikes
    carry another label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = quantised(sound_vectors(read_table(spark, folder, "embeddings"), "label"), 256)
    vectors = vectors.withColumn("label", label)
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents.

    One letter run in 199 loses a letter first, at a place that the document and the run
    decide, so that every corpus holds misspellings.
    """
    h = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")).cast("binary"))
    at = (h % F.char_length("run")).cast("int")
    shorter = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    run = F.when(h % 199 == 0, shorter).otherwise(F.col("run"))
    return spelling_variants(word_counts(read_table(spark, folder, "documents"), run))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, main_text_model(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
