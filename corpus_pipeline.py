"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on all its predecessor kept. Its result is
written as Parquet and read again as the next one's ``docs``. All stages but the last return the columns of
the documents table; the last returns packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import jobs, near_duplicates, packing, quality_rules, repeated_passages, secret_scan
from loadwright.llm.columns import read_documents
from loadwright.session import fresh_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand elsewhere too out of the texts."""
    return repeated_passages.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials that look live."""
    clean = secret_scan.redact_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts and lays them into sequences."""
    pieces = packing.cut_documents(docs.select("doc_id", "text"), jobs.vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces.select("row.doc_id", "start", "length", "ids", "doc_tokens"), F.col("length"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_near_duplicate),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a warehouse folder."""
    docs, base = read_documents(spark, sf_dir), fresh_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{n}")
        docs = spark.read.parquet(f"{base}/{n}")
    return docs
