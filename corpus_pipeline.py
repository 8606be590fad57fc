"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs at most the running stage.

Stages need the columns ``doc_id`` and ``text``, and ``lang`` to learn languages.
All but the last return all columns of their documents, whatever their names. A
null text is empty. Empty texts and those without a letter are of no language,
so the second stage drops them. Of equal rows one stays. An empty table stays
empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact, language, near, quality
from ledgerline.llm.queries import pack_documents
from ledgerline.llm.tables import keep, labelled_sample, read, whole_rows

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches ``LEAST_QUALITY``; learns from the table ``labels``."""
    model = quality.fit(labelled_sample(docs, read(spark, folder, "labels"), "quality", quality.SAMPLE_DOCS))
    return quality.score_quality(whole_rows(docs), model, ["row"]).where(f"score >= {LEAST_QUALITY}").select("row.*")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; learns from their column ``lang``."""
    found = language.identify(whole_rows(docs), language.fit_dictionaries(docs), keep=["row"])
    return found.where("not rejected").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.without_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near.without_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
