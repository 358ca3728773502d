"""One job per corpus operator: reads a corpus folder and returns the whole result.

A corpus folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm import (
    exact_dedup, fingerprints, language_id, language_model, mixing, packing, secrets, sentence_pieces, simhash, toxicity,
    url_filters, whitening,
)
from hirescope.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer of ``folder`` (by default the one TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of ``folder`` (by default the one TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each distinct text."""
    return exact_dedup.duplicate_report(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most two bits apart."""
    return simhash.near_duplicate_report(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    return toxicity.toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents, sources at their target weights."""
    return mixing.training_order(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.packing_report(read_table(spark, root, "documents"), tokenizer_file())


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how far an edit moves them."""
    return fingerprints.edited_report(read_table(spark, root, "documents"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return secrets.secret_report(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filters.verdict_report(read_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language_id.document_languages(read_table(spark, root, "documents"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page."""
    return language_id.page_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all texts; a seventh of them is held out of training."""
    return language_model.score_texts(read_table(spark, root, "documents"), "crc32(CAST(doc_id AS string)) % 7 = 2")


def sentence_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded in sentence pieces and decoded again, as digests."""
    return sentence_pieces.piece_report(read_table(spark, root, "documents"), piece_model())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in their first principal components, scaled to unit variance."""
    return whitening.whitening_report(read_table(spark, root, "embeddings"))
