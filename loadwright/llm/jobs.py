"""Corpus jobs of ``(spark, root)``: each applies one operator to a whole table of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import (
    byte_pair,
    exact_duplicates,
    hamming_search,
    language_model,
    lexical_search,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_counts,
    toxicity,
    whitening,
)
from loadwright.llm.columns import read_documents


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    measured = quality_rules.measure(read_documents(spark, root).select("doc_id", "text"))
    base_failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    failed = quality_rules.failed_rules()
    return measured.select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credential-like spans of every document, with how many of them look live."""
    docs = read_documents(spark, root).select("doc_id", "text", "source", "lang")
    found = secret_scan.scan_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    base = F.filter("secrets", lambda s: s["kind"] != "opaque")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"), secret_scan.spans_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def vocabulary(name: str) -> str:
    """The path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    done = byte_pair.round_trip(read_documents(spark, root).select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))
    return done.select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    docs = read_documents(spark, root).select("doc_id", "text")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_counts.token_count(docs, vocabulary("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_documents(spark, root).select("doc_id", "text")
    pieces = packing.cut_documents(docs, vocabulary("word_bpe_49k.json"))
    told = pieces.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(told, F.col("length"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to, named by the class's least document id."""
    docs = read_documents(spark, root).select("doc_id", "text")
    classes = near_duplicates.near_duplicate_classes(docs)
    known = docs.select("doc_id", near_duplicates.text_key(F.col("text")).alias("key")).join(classes, "key")
    names = known.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return known.join(names, "root").select("doc_id", "class_id", "class_size")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs elsewhere too, and a digest of what is left without it."""
    done = repeated_passages.without_repeats(read_documents(spark, root).select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("row.text", F.lit(""))).cast("long")
    return done.select(
        "row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, root: str, most_labelled: int = toxicity.MOST_LABELLED) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents outside the held-out third."""
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    held_out = lambda: F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    model = toxicity.fit(docs.join(F.broadcast(sample), "doc_id"))
    score = toxicity.toxicity(F.col("text"), model)
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors, by the bits of their sign codes, for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), k)


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is, learnt from the nine tenths that are not held out."""
    docs = read_documents(spark, root).select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    scored = language_model.score_texts(docs.withColumn("held_out", held_out), ~held_out, vocabulary("byte_bpe_50k.json"))
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's place along the four leading components of all different vectors."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return whitening.whiten(vectors).select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those equal to it but for white space."""
    found = exact_duplicates.exact_duplicates(read_documents(spark, root).select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return lexical_search.search(read_documents(spark, root), items)
