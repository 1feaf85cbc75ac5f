"""The operators applied to the whole ``documents`` table of a folder, one function each.

Every function takes (spark, folder) and returns one row per document. Long columns such as token
ids come back as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    ngram_join,
    piece_counts,
    ranked_search,
    secret_scan,
    sharding,
    source_divergence,
    token_files,
    toxicity,
)
from tillpoint.session import fresh_dir

END_ID = 1


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 that splits documents by id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probabilities of all texts, by a model that has not seen one document in seven."""
    docs = table(spark, folder)
    held_out = fold(7) == 2
    model = lm_scoring.fit(docs.where(~held_out))
    return lm_scoring.score(model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document."""
    return ngram_join.group_similar(table(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all texts, by a model that has not seen one document in five."""
    docs, labels, held_out = table(spark, folder), table(spark, folder, "labels"), fold(5) == 0
    return toxicity.score(toxicity.fit(docs, labels.where(~held_out)), docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all texts, with digests of their ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(table(spark, folder), ranks)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in freshly written token files, with a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(table(spark, folder), vocabulary("word_bpe_49k.json"), END_ID, path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shards_of_equal_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """16 shards whose sizes in bytes are nearly equal."""
    return sharding.shard_by_bytes(table(spark, folder), 16).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_dedup.mark_copies(table(spark, folder))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_passages(table(spark, folder), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and word-piece counts of all texts."""
    pieces = piece_counts.read_pieces(vocabulary("piece_bpe_32k.model"))
    return piece_counts.count_pieces(table(spark, folder), pieces)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all texts, by a model that has not seen one document in four."""
    docs = table(spark, folder)
    held_out = fold(4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(model, docs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, folder), table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, how many of each kind, and a digest of those found by patterns."""
    found = secret_scan.find_secrets(table(spark, folder))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source is from that of the other sources of its language."""
    return source_divergence.compare_sources(table(spark, folder))
