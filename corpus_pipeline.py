"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes (spark, documents, folder) and returns the documents it keeps, with all their
columns; the last returns their tokens.  ``run`` writes what every stage returns to shared
storage and reads it again.  With a folder for these tables, a run that stopped goes on after the
last stage that was whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.llm import bpe, decontaminate, exact, simhash, toxicity
from reelmetrics.llm.queries import read, tokenizer_file, toxicity_model
from reelmetrics.session import is_written, work_path


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labels rejects."""
    return toxicity.drop_toxic(documents, toxicity_model(documents, read(spark, folder, "labels")))


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with identical texts."""
    return exact.drop_copies(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(documents, words=3, bits=3)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote ten or more words of a benchmark text."""
    return decontaminate.drop_contaminated(documents, read(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode the ids to show what a model will see."""
    return bpe.encode_and_decode(documents, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents``.

    What each stage keeps is written to ``work``, a folder on shared storage for this one input; stages
    written there already are not run again.  Without it, every run starts anew in a folder of its own.
    """
    work = work or work_path(spark, "corpus")
    documents = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = f"{work}/{name}"
        if not is_written(spark, path):
            stage(spark, documents, folder).write.mode("overwrite").parquet(path)
        documents = spark.read.parquet(path)
    return STAGES[-1][1](spark, documents, folder)
