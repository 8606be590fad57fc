"""Corpus queries: each applies one operator to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact, language, lexical, lines, near, neighbours, packing, phrases, pieces, quality, rules
from ledgerline.llm.tables import keep, labelled_sample, read


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, one row per piece."""
    pieces = packing.token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"))
    facts = keep(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return packing.pack(facts, facts.count())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read(spark, folder, "documents"))


def fold(column: str, folds: int) -> Column:
    """The fold of a document, from its id's text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned on four of five folds."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    dictionaries = language.fit_dictionaries(docs.where(~held_out))
    found = language.identify(docs, dictionaries, language.NARROW)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact.exact_duplicates(read(spark, folder, "documents")).drop("chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned on four of five folds of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    learned = labels.where(fold("doc_id", 5) != 0)
    model = quality.fit(labelled_sample(docs, learned, "quality", quality.SAMPLE_DOCS))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select("doc_id", held_out, "score", predicted, "good_share")


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents")
    forest = rules.fit(labelled_sample(docs, read(spark, folder, "labels"), "quality", rules.SAMPLE_DOCS))
    return rules.check_rules(docs, forest)


def cohesive_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.cohesive_phrases(read(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return lexical.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near.near_duplicates(read(spark, folder, "documents")).drop("node")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return lines.without_shared_lines(read(spark, folder, "documents"), "source")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best piece segmentations of every document, and whether the best decodes to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    said = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read(spark, folder, "documents").select("doc_id", "text", said.alias("text_crc32"))
    decoded = pieces.decode(pieces.segment(docs, model, 3, ["doc_id", "text_crc32"]), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        "score",
        "others",
        (F.crc32(F.col("text").cast("binary")) == F.col("text_crc32")).alias("round_trip"),
    )
