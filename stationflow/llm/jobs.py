"""Runnable jobs over a folder of ``documents``, ``pages`` and ``embeddings``.

Each applies one operator to a whole table and returns a digest of its results:
counts, spans, checksums and classes instead of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.divergence import audit_sources
from stationflow.llm.html_text import extract_text
from stationflow.llm.language import identify_languages, learn_languages
from stationflow.llm.lexical_search import search_documents
from stationflow.llm.line_dedup import drop_common_lines
from stationflow.llm.mixing import mix_sources
from stationflow.llm.ngram_join import near_duplicates
from stationflow.llm.packing import pack_documents
from stationflow.llm.pieces import encode_pieces
from stationflow.llm.secret_scan import learn_secret_formats, scan_secrets
from stationflow.llm.vector_links import similar_vectors
from stationflow.llm.vector_search import top_matches
from stationflow.llm.url_rules import judge_urls, rules_table

#: Host, path and verdict of the site rules.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences
    of 2048 tokens, with a CRC-32 of its token ids."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file(), window=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the site rules allow."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials per document: counts and positions."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, learn_secret_formats(docs))

    def joined(spans: Column) -> Column:
        part = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, part), ",")

    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        _sha256(joined(F.filter("secrets", lambda s: s["kind"] != "format"))).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the last
    quarter by CRC-32 of the id is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, sf_dir, "documents")
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses if those that ten or more documents
    share are dropped, with a SHA-256 of what stays."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, common_from=10).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256")
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose word triples are at least 90 % the same."""
    return near_duplicates(_table(spark, sf_dir, "documents"), n=3, percent=90)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector, with each component rounded
    down to 1024ths, so that scores are exact."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 1024).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, sf_dir, "embeddings").where(~odd).select("vec_id", whole.alias("embedding"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of at least 0.95."""
    return similar_vectors(_table(spark, sf_dir, "embeddings"), cosine=0.95)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return search_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=20)


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the words of each language's sources differ."""
    return audit_sources(_table(spark, sf_dir, "documents"), least_documents=30, k=50)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of subword pieces of each document, with a SHA-256 of their ids and of
    the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_pieces(_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(ids).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )
