"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) and
returns a DataFrame; it works on all that the step before it kept.  ``folder``
holds the corpus tables, of which the toxicity step reads ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import workspace
from hirescope.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from hirescope.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, those of small sources repeated."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packing_report(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = workspace.stored(stage(spark, docs, folder), name)
    return docs
