"""From raw documents to packed training sequences, one written stage at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframes.llm.jaccard_join import keep_one_per_group
from marketframes.llm.language_id import keep_known_languages
from marketframes.llm.packing import packed_documents
from marketframes.llm.quality_rules import keep_good
from marketframes.llm.surrogates import replace_personal_data
from marketframes.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the wanted languages."""
    return keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted rules judge good."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return keep_one_per_group(docs, width=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data; character counts, if there are any, are renewed."""
    private = replace_personal_data(docs)
    if "n_chars" not in docs.columns:
        return private
    return private.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed sequences: the token ids of each piece of each document, and where they lie."""
    return packed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again.

    The results stay in a new folder ``corpus-...`` below the session's checkpoint
    folder, one for each stage, so that a run can be looked into.
    """
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
