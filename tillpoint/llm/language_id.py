"""Tell the language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import slices, texts

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: The model learns from about so many texts of each language, chosen by a hash of doc_id.
TEXTS_PER_LANGUAGE = 5_000
TASKS = 16
UNKNOWN = "und"


def ngram_buckets(found: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of the n-gram at each character, one array per order, and where texts start.

    Two marks after each text keep n-grams from spanning two texts.
    """
    codes = [np.frombuffer((t.lower() + "\0\0").encode("utf-32-le", "replace"), np.uint32) for t in found]
    starts = np.cumsum([0] + [len(c) for c in codes[:-1]])
    codes = np.concatenate([*codes, np.zeros(max(ORDERS), np.uint32)])
    size, key, buckets = len(codes) - max(ORDERS), np.zeros(1, np.uint32), []
    for i in range(max(ORDERS)):
        key = (key + codes[i:i + size] + np.uint32(1)) * np.uint32(0x9E3779B1)
        key = key ^ (key >> np.uint32(15))
        if i + 1 in ORDERS:
            buckets.append(key & np.uint32(BUCKETS - 1))
    return buckets, starts


def count_by_language(batches):
    counts: dict[str, np.ndarray] = {}
    for part in slices(batches):
        found = [t.decode(errors="replace") for t in part["text"].to_pylist()]
        buckets, starts = ngram_buckets(found)
        for lang, i, j in zip(part["lang"].to_pylist(), starts, [*starts[1:], len(buckets[0])], strict=True):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for b in buckets:
                total += np.bincount(b[i:j], minlength=BUCKETS)
    if counts:
        yield pa.RecordBatch.from_pydict({"lang": list(counts), "counts": [c.tobytes() for c in counts.values()]})


@dataclass
class Model:
    languages: list[str]
    log_chances: np.ndarray  # a row per bucket, a column per language


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from the texts of ``labelled`` whose lang is set.

    Of a language with more than ``texts_per_language`` texts, about so many are read. NULL texts
    count as empty. Without any usable row the model knows no language.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang is not null")
    share = known.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("share"))
    # One row per language: small whatever the number of texts.
    chosen = known.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    rows = (texts(chosen, "lang").repartition(TASKS)
            .mapInArrow(count_by_language, "lang string, counts binary").collect())
    languages = sorted({r["lang"] for r in rows})
    counts = np.ones((BUCKETS, len(languages)))
    for row in rows:
        counts[:, languages.index(row["lang"])] += np.frombuffer(row["counts"], np.int64)
    return Model(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def predict(model: Model, docs: DataFrame) -> DataFrame:
    """The likeliest language of every whole text: doc_id, lang_pred and score.

    score is the probability of that language among those the model knows. NULL texts and texts
    without a letter get ``und`` with score 0, and so does every text if the model is empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        languages, chances = sent.value.languages, sent.value.log_chances
        for part in slices(batches):
            found = [t.decode(errors="replace") for t in part["text"].to_pylist()]
            known = np.array([bool(languages) and any(map(str.isalpha, t)) for t in found])
            names, score = np.full(len(found), UNKNOWN, object), np.zeros(len(found))
            if known.any():
                buckets, starts = ngram_buckets(found)
                logs = sum(np.add.reduceat(chances[b], starts, axis=0, dtype=np.float64) for b in buckets)
                odds = np.exp(logs - logs.max(1, keepdims=True))
                names[known] = np.array(languages, object)[logs.argmax(1)[known]]
                score[known] = (1 / odds.sum(1))[known]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": score})
    return texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
