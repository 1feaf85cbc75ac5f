"""Find the documents that match each of a set of queries best.

One pass over the texts writes, per document, which query terms it holds and how often. For each query,
documents are then grouped by the mask of the terms they hold. A mask gives the highest score that its
documents can have, so masks are taken in descending order until no other one can reach the best few.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillpoint.llm.words import letter_words, slices, texts
from tillpoint.session import saved

TOP = 10
#: Bytes of query text whose terms are broadcast at a time.
BLOCK_BYTES = 8 << 20
#: Groups of documents that are scored together.
STEP = 64


def find_terms(numbers):
    """Per text: its number of terms, and the numbers and counts of the query terms among them."""
    def run(batches):
        known = numbers.value
        for part in slices(batches):
            lengths, edges, terms, counts = [], [0], [], []
            for text in part["text"].to_pylist():
                words = letter_words(text)
                ids = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                term, count = np.unique(ids[ids >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(term)
                counts.append(count)
                edges.append(edges[-1] + len(term))
            as_lists = lambda arrays, kind: pa.ListArray.from_arrays(
                pa.array(edges, pa.int32()), pa.array(np.concatenate(arrays).astype(kind)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n": pa.array(lengths, pa.int64()),
                "terms": as_lists(terms, np.int32), "counts": as_lists(counts, np.int64)})
    return run


class Query:
    """A query's distinct terms, each with its weight times its number of occurrences."""

    def __init__(self, terms: Counter, weights: dict[int, int]):
        self.terms = np.array(sorted(terms), np.int64)
        self.weights = np.array([weights.get(t, 0) * terms[t] for t in self.terms.tolist()], np.int64)
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, docs: Postings, top: int) -> None:
        """Keep the best documents among those found so far and those of ``docs``."""
        masks = docs.masks(self.terms)
        groups, group_of = np.unique(masks, return_inverse=True)
        held = np.unpackbits(groups.view(np.uint8).reshape(len(groups), -1), axis=1, bitorder="little")[:, :len(self.terms)]
        limits = held @ (self.weights * docs.highest[self.terms])
        by_group = np.argsort(group_of.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(group_of.ravel(), minlength=len(groups)))
        order = np.argsort(-limits, kind="stable")
        for i in range(0, len(order), STEP):
            some = order[i:i + STEP]
            some = some[limits[some] >= (self.scores[-1] if len(self.scores) == top else 1)]
            if not len(some):
                break
            rows = np.concatenate([by_group[ends[g - 1] if g else 0:ends[g]] for g in some])
            scores = docs.parts(rows, self.terms) @ self.weights
            self.scores, self.ids = (np.concatenate(x) for x in ((self.scores, scores), (self.ids, docs.ids[rows])))
            best = np.lexsort((self.ids, -self.scores))[:top]
            best = best[self.scores[best] > 0]
            self.scores, self.ids = self.scores[best], self.ids[best]


class Postings:
    """Query terms of some documents, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int, vocabulary: int):
        self.ids = batch["doc_id"].to_numpy()
        row = np.repeat(np.arange(len(batch)), np.diff(batch["terms"].offsets.to_numpy()))
        term = batch["terms"].flatten().to_numpy().astype(np.int64)
        count = batch["counts"].flatten().to_numpy()
        # In Python numbers, as these products may pass 64 bits in a very large corpus.
        length = np.array([25 + 75 * n * n_docs // n_terms for n in batch["n"].to_pylist()], np.int64)
        self.part = 1_000_000_000 * count // (1000 * count + 8 * length[row])
        self.vocabulary, self.keys = vocabulary, row * vocabulary + term
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, term, self.part)
        order = np.argsort(term, kind="stable")
        self.rows, self.edges = row[order], np.searchsorted(term[order], np.arange(vocabulary + 1))

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """Per document a bitmap of the ``terms`` it holds; over 64 terms take several words each."""
        masks = np.zeros((len(self.ids), max(1, -(-len(terms) // 64))), np.uint64)
        for i, term in enumerate(terms):
            masks[self.rows[self.edges[term]:self.edges[term + 1]], i // 64] |= np.uint64(1 << i % 64)
        return masks[:, 0] if masks.shape[1] == 1 else masks.view(f"S{8 * masks.shape[1]}").ravel()

    def parts(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """What each term adds to the score of each document, before its weight."""
        keys = rows[:, None] * self.vocabulary + terms
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.part[at], 0)


def search_batches(sent, n_docs: int, n_terms: int, vocabulary: int, top: int):
    def run(batches):
        wanted, weights = sent.value
        queries = [Query(terms, weights) for terms in wanted]
        for batch in batches:
            docs = Postings(batch, n_docs, n_terms, vocabulary) if len(batch) else None
            for query in queries if docs else []:
                query.add(docs, top)
        for i, query in enumerate(queries):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(query.ids), i), "doc_id": query.ids, "score": query.scores})
    return run


def search_block(docs: DataFrame, found_texts: list[bytes], top: int) -> DataFrame:
    """The best documents (query, doc_id, score) for some queries, from each task."""
    context = docs.sparkSession.sparkContext
    numbers: dict[bytes, int] = {}
    wanted = [Counter(numbers.setdefault(w, len(numbers)) for w in letter_words(text)) for text in found_texts]
    found = saved(texts(docs).mapInArrow(find_terms(context.broadcast(numbers)),
                                         "doc_id long, n long, terms array<int>, counts array<long>"), "query-terms")
    total = found.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).collect()
    weights = {r["term"]: math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * r["docs"] + 1))) for r in holding}
    return found.where(F.size("terms") > 0).mapInArrow(
        search_batches(context.broadcast((wanted, weights)), total["docs"], total["terms"], len(numbers), top),
        "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased. A term
    counts more the fewer documents hold it, and less in long documents; a term that a query repeats counts
    each time. Only documents with a score above 0 are returned, equal scores by doc_id.

    NULL and empty texts match nothing. Equal rows of ``queries`` count once; rows with one item_id but
    different texts are ranked each by itself. Repeated rows of ``docs`` count as documents of their own.
    Query texts above ``block_bytes`` are taken in blocks, each with a pass over the texts.
    """
    items = queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    blocks, ranked = 1 + size // block_bytes, []
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(mine)],
            StructType([StructField("query", LongType()), StructField("item_id", items.schema["item_id"].dataType)]))
        best = search_block(docs, [bytes(r["text"]) for r in mine], top)
        ranked.append(best.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "query")
                      .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
