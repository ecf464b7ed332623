"""One function per operator over the stored tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds Parquet tables: ``documents`` (doc_id, text, source, ...),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (
    byte_pairs, extraction, language_model, mixing, order_minhash, packing, quality, repetition, simhash, token_store,
    toxicity)
from wardflow.llm.texts import bound_batches
from wardflow.plans.storage import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids with random access, and describe each document from the files."""
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(_documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text that they decode to."""
    bound_batches(spark)
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return byte_pairs.decode(byte_pairs.encode(_documents(spark, data_dir), tokenizer), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 4096 tokens."""
    pieces = packing.pack(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document taken for a mix of sources weighing 3, 1, 2 in turn."""
    return mixing.mix(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    return simhash.near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats, and whether the rules keep it."""
    return repetition.judge(_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "repetition.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_chars", "dup_chars_3", "dup_chars_5", "dup_chars_10")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document serves for measuring only: crc32 of its id as text, by remainder."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learnt from two thirds of the labels."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out(3, 1))
    return quality.score(docs, quality.fit(docs, labels)).select(
        "doc_id", _held_out(3, 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page."""
    return extraction.extract(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document, set against an edited text and the next document."""
    return order_minhash.compare(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from four fifths of the labels."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out(5, 0))
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of four fifths of the documents."""
    bound_batches(spark)
    training = "crc32(cast(coalesce(cast(doc_id as string), '') as binary)) % 5 != 1"
    return language_model.score(_documents(spark, data_dir), training).select(
        "doc_id", _held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
