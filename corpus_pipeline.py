"""Preparation of a corpus for training: from raw documents to packed sequences.

Each stage works on all that its predecessor kept. Run it with

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.common import WORD, shared_folder
from stationflow.llm.jobs import tokenizer_file
from stationflow.llm.language import UNKNOWN, identify_languages, learn_languages
from stationflow.llm.line_dedup import drop_common_lines
from stationflow.llm.mixing import take_mix
from stationflow.llm.ngram_join import keep_one_of_each
from stationflow.llm.packing import pack_documents


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language get it as their ``lang``; those without any
    letters go. The languages are learned from the labels in ``docs``; where it has
    none, nothing is known of any language, and all documents stay as they are."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that ten or more documents share stay only in the first of them, so of
    a text with many copies one stays whole."""
    return drop_common_lines(docs, keep_first=True).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with at least 80 % of their five-word sequences in common, one
    stays. Documents without words go; most are copies that have lost all their lines."""
    return keep_one_of_each(docs.where(F.col("text").rlike(WORD)), n=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are mixed to their target weights; a document can come up to three
    times."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents become sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("common lines", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. What each stage keeps is written to the
    shared folder and read again by the next, so a lost executor costs no more
    than its own tasks."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
