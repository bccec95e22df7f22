"""The whole corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    letters = {"en": "abcde", "fr": "vwxyz"}
    out = []
    for i in range(60):
        lang = ["en", "fr"][i % 2]
        text = " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(80))
        out.append((i, f"{text}\nshared line", lang, f"s{i % 3}"))
    out += [(100 + i, out[0][1], "en", "s0") for i in range(15)]
    out += [(200, "123 456", "en", "s0"), (201, None, "fr", None)]
    return [(*r, len(r[1] or "")) for r in out]


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_one_of_every_text(spark, scratch, rows, labelled):
    docs = spark.createDataFrame(rows, COLUMNS)
    if not labelled:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    stayed = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        stayed = stage(spark, stayed, scratch)
    ids = {r.doc_id for r in stayed.select("doc_id").collect()}
    assert set(range(1, 60)) <= ids
    assert len(ids & {0, *range(100, 115)}) == 1
    assert (200 in ids) == (not labelled)
    packed = corpus_pipeline.run(spark, scratch)
    mixed = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert mixed <= ids and len(mixed) > len(ids) / 2  # the mix leaves out parts of large sources
    assert packed.where("offset + length > 2048").isEmpty()


def test_language_stage_predicts_each_text_once(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
