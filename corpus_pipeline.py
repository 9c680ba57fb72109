"""From raw documents to token ids: a corpus pipeline in stages.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame. Its result is written
to the shared folder and read back as the next stage's documents, so a lost executor repeats part of
one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm import bpe, decontamination, quality_classifier, quality_rules
from subflow.llm.jobs import tokenizer_file
from subflow.llm.near_duplicates import near_duplicates
from subflow.session import run_folder, table_path, write_and_reload


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    tables = [spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels")]
    model = quality_classifier.train_quality_model(*tables)
    # Longer than any column's name, so none is replaced.
    score = "score".ljust(max(map(len, docs.columns)) + 1, "_")
    return quality_classifier.score_quality(docs, model, score).where(F.col(score) >= quality_classifier.KEEP_FROM).drop(score)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the latest policy."""
    # The whole row travels as one column, so that none of its own is taken for a measurement.
    rows = quality_rules.ledger(docs.select("text", F.struct("*").alias("document")))
    return rows.where(quality_rules.passes()).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = near_duplicates(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents; one that is nothing else goes."""
    cleaned = decontamination.remove_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return cleaned.where(F.trim("text", F.lit(" \t\r\n")) != "").withColumn("n_chars", F.length("text").cast("long"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_text),
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe_encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
