"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage takes what the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.llm import byte_bpe, decontamination, exact_dedup, ngram_join, toxicity
from tillpoint.llm.corpus_queries import table, vocabulary
from tillpoint.session import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    return toxicity.drop_toxic(toxicity.fit(docs, table(spark, folder, "labels")), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts with similar word 5-grams."""
    return ngram_join.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and the text decoded from them, per document."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.withColumn("text", decoded["text"].cast("string"))


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("drop contaminated", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order; what a stage keeps is written before the next one reads it."""
    docs = table(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "corpus-stage")
    return STAGES[-1][1](spark, docs, folder)
