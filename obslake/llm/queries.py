"""Corpus jobs of ``(spark, tables_dir)`` with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.byte_pairs import byte_tokenizer, digest_bytes
from obslake.llm.jaccard_join import jaccard_components
from obslake.llm.language_id import label_languages, learn_languages
from obslake.llm.mixing import mix_sources
from obslake.llm.pieces import encode_pieces
from obslake.llm.prefix_hash import compare_neighbours
from obslake.llm.quality import learn_quality, score_quality
from obslake.llm.url_rules import judge_urls, url_path
from obslake.llm.vector_codes import encode_vectors
from obslake.llm.vector_search import nearest_vectors
from obslake.session import ensure_utc, read_table


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.85 or more on runs of four words."""
    return jaccard_components(read_table(ensure_utc(spark), tables_dir, "documents"), words=4, top=85, bottom=100)


# Host and path rules that go before the mined ones.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL by given rules, else by rules mined from document labels.

    The last number in a page's path is the id of the document taken from it, whose labels
    (poor or toxic) mark the URL as bad.
    """
    pages = read_table(ensure_utc(spark), tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    named = pages.select("url", F.when(doc_id != "", doc_id).cast("long").alias("doc_id"))
    labelled = named.join(labels, "doc_id").select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages, labelled, URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    return nearest_vectors(read_table(ensure_utc(spark), tables_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0, k=5)


def _held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, kept from training to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(ensure_utc(spark), tables_dir, "documents").select("doc_id", "text", "lang")
    known = learn_languages(docs.where(~_held_out()))
    found = label_languages(docs, known)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return compare_neighbours(read_table(ensure_utc(spark), tables_dir, "documents"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document, and how many characters they decode to."""
    docs = read_table(ensure_utc(spark), tables_dir, "documents")
    return encode_pieces(docs, piece_model(), decode=True).select("doc_id", "chunk", F.length("text").alias("n_chars"), "ids")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text that they decode to."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return digest_bytes(read_table(ensure_utc(spark), tables_dir, "documents"), byte_tokenizer(ranks))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codes of one byte, with what is lost by that."""
    return encode_vectors(read_table(ensure_utc(spark), tables_dir, "embeddings"), parts=16, entries=64, rounds=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all sources at one and a half times their words, weighted 3, 1 and 2 in turn."""
    mixed = mix_sources(read_table(ensure_utc(spark), tables_dir, "documents"), weights=[3, 1, 2], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read_table(ensure_utc(spark), tables_dir, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, tables_dir, "labels")))
