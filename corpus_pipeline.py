"""From raw documents to training sequences: rules, classifier, near copies, mix, packing.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes each stage's result as Parquet and gives it to the next stage, so work
that is done survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import mixing, packing, quality, repetition, simhash
from wardflow.llm.jobs import tokenizer_file
from wardflow.llm.texts import bound_batches, free_name, stored


def repetition_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of a few words and those that mostly repeat themselves.

    Null and empty texts go; repeated rows are judged alike.
    """
    bound_batches(spark)
    verdict = free_name(docs, "repetition")
    return repetition.judge(docs, column=verdict).where(f"{verdict}.kept").select(*docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model learnt from the quality labels finds bad.

    Null texts score as empty ones; equal rows are judged alike.  Without labels
    nothing speaks against a document, and all stay.
    """
    bound_batches(spark)
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = free_name(docs, "quality_score")
    return quality.score(docs, model, score).where(f"{score} >= 0.5").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest identifier.

    Repeated rows are copies; so are all texts without a word.
    """
    bound_batches(spark)
    return simhash.without_near_duplicates(docs, shingle=3, distance=3)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source up to its target; some are taken twice.

    A null source is a source.  Documents without words are left out.
    """
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 4096.

    Repeated rows are packed as often as they occur; a null text is its end token.
    """
    bound_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", repetition_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
