"""The corpus operators applied to a folder of tables: each query takes (spark, folder).

Every table is ``<folder>/<name>.parquet``.  Learned models keep part of the documents out of
their training by a checksum of the id, so their accuracy can be measured on that part.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm import (
    bpe, credentials, decontaminate, exact, langid, lines, pages, phrases, repeats, simhash, spelling, toxicity,
)
from reelmetrics.session import work_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: its id's checksum falls into ``part`` of ``parts``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    documents, held = read(spark, folder, "documents"), held_out(3, 1)
    model = langid.learn_languages(documents.where(~held))
    return langid.identify_languages(documents, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.report_line_dedup(read(spark, folder, "documents"), work_path(spark, "line-index"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.report_near_duplicates(read(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.report_round_trip(read(spark, folder, "documents"), tokenizer_file())


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exact.report_copies(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.report_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.report_pages(read(spark, folder, "pages"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    return credentials.report_secrets(read(spark, folder, "documents"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents that aren't held out."""
    return toxicity.learn_toxicity(documents, labels.where(~held_out(4, 2)))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    documents = read(spark, folder, "documents")
    model = toxicity_model(documents, read(spark, folder, "labels"))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeats.report_repeats(read(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.find_collocations(read(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.report_variants(read(spark, folder, "documents"))
