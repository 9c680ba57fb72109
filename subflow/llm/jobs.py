"""One job per operator, each from a folder of tables to its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm import (bpe, decontamination, html_text, language_model, lexical_search, licenses, linear, packing, quality_classifier,
                         quality_rules, toxicity, url_filter)
from subflow.llm.near_duplicates import near_duplicates
from subflow.llm.word_tokens import encode_words
from subflow.session import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file as text, from a folder that defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = ~quality_rules.passes("base")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes()).alias("kept"), "failures")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that a fifth of the documents is kept out of."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    apart = linear.held_out("doc_id", 5, 0)
    model = quality_classifier.train_quality_model(documents, labels.where(~apart))
    scored = quality_classifier.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", apart.alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.KEEP_FROM).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by near-equal text; one document of each group is kept."""
    found = near_duplicates(_table(spark, folder, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and checksums of the ids and of the text."""
    tokenizer = tokenizer_file()
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.digest(bpe.decode(encoded, tokenizer)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether there are any."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return decontamination.summarise(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


#: Sites and folders that the url filter allows or blocks.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the listed site or folder that decides it."""
    entries = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), entries).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each kind of abuse in every document, and whether it counts as toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity_model(documents, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    kinds = [F.col(c).alias(f"{c}_score") for c in toxicity.CATEGORIES]
    return scored.select("doc_id", *kinds, (F.col("toxic") >= toxicity.TOXIC_FROM).alias("toxic"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_notices(_table(spark, folder, "documents").select("doc_id", "text"), licenses.notices(spark)).drop("text")


def document_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that a seventh of the documents is kept out of."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    apart = linear.held_out("doc_id", 7, 2)
    model = language_model.train(documents.where(~apart))
    return language_model.score(documents, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of at most 2048 tokens: its pieces, each with a checksum of its token ids."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_words(documents, tokenizer_file(name="word_bpe_49k.json"), end_id=1)
    return packing.pack(encoded, window=2048).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)
