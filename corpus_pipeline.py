"""From raw documents to packed training sequences.

Five stages, each over what its predecessor kept: documents in an identified language, one
document of each group of near copies, none that hold benchmark questions, credentials
masked, and all of it packed into sequences. Between stages the documents are stored as
Parquet below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontamination, language, packing, secret_scan, simhash
from stationflow.session import work_dir
from stationflow.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is predicted with enough confidence."""
    return language.keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without questions of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secret_scan.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document, and the folder ``sequences`` that holds the training sequences.

    A null or empty text is a document of one separator.
    """
    folder = work_dir(spark, "training_sequences")
    return packing.sequence_pieces(packing.write_sequences(docs, folder)).withColumn("sequences", F.lit(f"{folder}/{packing.PACKED}"))


STAGES = [
    ("identify languages", identified),
    ("remove near duplicates", deduplicated),
    ("remove benchmark questions", decontaminated),
    ("mask secrets", masked),
    ("pack sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
