"""Score texts with a bigram language model kept in a log-frequency Bloom filter.

Every pair of neighbouring words is stored once for each power of two that its count reaches.
Probing a pair for level 1, 2, 3, ... until one is missing gives its count rounded down to a
power of two. Single words are stored the same way. Only bits are kept, no words or counts.

The probability of a word after another mixes the two counts (Dirichlet smoothing)::

    p(w | v) = (c(v w) + PRIOR * p(w)) / (c(v) + PRIOR),   p(w) = (c(w) + 1) / (M + V + 1)

M is the sum of the rounded word counts and V the number of different words. Counts are rounded
down, so that the probabilities after a word sum to 1 at most, but for the
filter's false positives.

All that a position needs is found by its first word ``v``. Filter parts can therefore be
grouped into blocks by ``v``, and each position is scored by one block. A block takes the
n-grams of a bounded amount of text and is broadcast; a larger corpus has more blocks, each with a
pass over the texts.
Raise ``block_text`` on larger executors to keep the passes few.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import hashed_words, scramble, slices, texts
from tillpoint.session import saved

END = np.uint64(0x656E64)  # ends every text, in place of a word's hash
BITS_PER_ENTRY = 8
PROBES = 3
PRIOR = 300.0
PART_BYTES = 16 << 20  # text whose n-grams one task merges
#: Text whose n-grams one block holds, in about a tenth to a fifth of that memory.
BLOCK_TEXT = 1 << 30
COUNTED_AT_ONCE = 1_500_000
STEP = 0x9E3779B97F4A7C15
FOUND = "order int, part int, keys binary, counts binary"
PARTS = "order int, part int, n long, total long, rounded long, keys binary, counts binary, bits binary"


def part_of(keys: np.ndarray, blocks: int, parts: int) -> np.ndarray:
    """The low 16 bits of a key name its block; within one, parts follow the order of keys."""
    block = (keys & np.uint64(0xFFFF)) % np.uint64(blocks)
    return (block * np.uint64(parts) + ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32))).astype(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs; the low 16 bits are those of the first word."""
    mixed = scramble(first + scramble(second) * np.uint64(3))
    return (mixed << np.uint64(16)) | (first & np.uint64(0xFFFF))


def tokens_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end token after each text, and where texts start."""
    hashes, starts = hashed_words(part)
    return np.insert(hashes, starts[1:], END), starts[:-1] + np.arange(len(part))


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text starts after the end token of the one before it."""
    return np.concatenate([[END], tokens[:-1]])


def count_ngrams(blocks: int, parts: int):
    def found(order: int, keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        at = part_of(keys, blocks, parts)
        by_part = np.argsort(at, kind="stable")
        keys, counts, at = keys[by_part], counts[by_part].astype(np.uint32), at[by_part]
        cuts = np.flatnonzero(np.diff(at, prepend=-1))
        ends = [*cuts[1:], len(at)]
        return pa.RecordBatch.from_pydict({
            "order": pa.array([order] * len(cuts), pa.int32()), "part": pa.array(at[cuts], pa.int32()),
            "keys": [keys[i:j].tobytes() for i, j in zip(cuts, ends, strict=True)],
            "counts": [counts[i:j].tobytes() for i, j in zip(cuts, ends, strict=True)]})

    def run(batches):
        held, n = [], 0
        for part in slices(batches):
            held.append(tokens_of(part)[0])
            n += len(held[-1])
            if n >= COUNTED_AT_ONCE:
                tokens, held, n = np.concatenate(held), [], 0
                yield found(1, tokens)
                yield found(2, pair_keys(before(tokens), tokens))
        if held:
            tokens = np.concatenate(held)
            yield found(1, tokens)
            yield found(2, pair_keys(before(tokens), tokens))
    return run


def places(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    """Bit positions of each key at a count level, one row per probe."""
    x, out = keys + np.uint64(STEP * level % 2**64), []
    for _ in range(PROBES):
        x = scramble(x + np.uint64(STEP))
        out.append(((x >> np.uint64(32)) * sizes) >> np.uint64(32))
    return np.stack(out)


def merge(group: pa.Table) -> pa.Table:
    """Sum the counts of one part and set its filter bits. Exact counts stay for single words."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in group["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in group["counts"].to_pylist()])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[starts], np.add.reduceat(counts, starts)
    levels = np.frexp(counts)[1]
    size = (int(levels.sum()) * BITS_PER_ENTRY + 63) // 64 * 64
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max()) + 1):
        bits[places(keys[levels >= level], level, np.uint64(size))] = True
    single = group["order"][0].as_py() == 1
    return pa.table({
        "order": group["order"][:1], "part": group["part"][:1],
        "n": pa.array([len(keys)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64()),
        "rounded": pa.array([int((1 << (levels - 1).astype(np.int64)).sum())], pa.int64()),
        "keys": pa.array([keys.tobytes() if single else b""], pa.binary()),
        "counts": pa.array([counts.tobytes() if single else b""], pa.binary()),
        "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def gather(stored: DataFrame, column: str, kind, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of one column in the order of parts, and how many values each part has.

    Rows arrive one partition at a time and go straight to their place, so that the driver holds
    the values once.
    """
    width, sizes = np.dtype(kind).itemsize, np.zeros(parts, np.int64)
    for row in stored.select("part", F.length(column).alias("size")).collect():
        sizes[row["part"]] = row["size"] // width
    ends, values = np.cumsum(sizes), np.empty(sizes.sum(), kind)
    for row in stored.select("part", column).toLocalIterator():
        values[ends[row["part"]] - sizes[row["part"]]:ends[row["part"]]] = np.frombuffer(row[column], kind)
    return sizes, values


class Filter:
    """The log-frequency Bloom filter of one n-gram order, made of parts."""

    def __init__(self, stored: DataFrame, blocks: int, parts: int):
        self.blocks, self.parts = blocks, parts
        self.sizes, self.bits = gather(stored, "bits", np.uint8, blocks * parts)
        self.sizes = self.sizes.astype(np.uint64) * np.uint64(8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts rounded down to a power of two, 0 where a key is missing."""
        found = np.zeros(len(keys), np.int64)
        part = part_of(keys, self.blocks, self.parts)
        alive = np.flatnonzero(self.sizes[part])
        level = 1
        while len(alive):
            at = part[alive]
            bit = places(keys[alive], level, self.sizes[at]) + self.starts[at]
            hit = ((self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).all(0)
            alive = alive[hit]
            found[alive] = 1 << (level - 1)
            level += 1
        return found


@dataclass
class Model:
    """Filter parts as a table, with the numbers that describe them."""

    stored: DataFrame
    blocks: int
    parts: int
    n_tokens: int
    n_words: int
    n_rounded: int


def fit(train: DataFrame, block_text: int = BLOCK_TEXT) -> Model:
    """Count the words and word pairs of all texts of ``train`` into filter parts.

    NULL and empty texts consist of an end token. Repeated rows count as often as they occur.
    An empty table gives a model in which every text has the probability 1.
    """
    size = train.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    blocks = min(1 << 16, 1 + size // block_text)
    parts = 1 + size // blocks // PART_BYTES
    found = texts(train).mapInArrow(count_ngrams(blocks, parts), FOUND)
    stored = saved(found.groupBy("order", "part").applyInArrow(merge, PARTS), "lm-filter")
    totals = stored.where("order = 1").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("rounded"), F.lit(0)).alias("rounded")).first()
    return Model(stored, blocks, parts, totals.total, totals.n, totals.rounded)


def score_block(model: Model, block: int, broadcast):
    blocks = model.blocks
    norm = model.n_tokens + model.n_words + 1
    rounded_norm = model.n_rounded + model.n_words + 1

    def run(batches):
        keys, counts, words, pairs = broadcast.value
        for part in slices(batches):
            tokens, starts = tokens_of(part)
            # Values of each distinct word, then of all tokens.
            found, at = np.unique(tokens, return_inverse=True)
            place = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
            known = np.where(keys[place] == found, counts[place], 0) if len(keys) else np.zeros(len(found), int)
            known, alone = known.astype(np.int64)[at], ((words.counts(found) + 1) / rounded_norm)[at]
            mine = (tokens & np.uint64(0xFFFF)) % np.uint64(blocks) == block
            # The first text follows an end token, as all others do.
            end = np.searchsorted(keys, END)
            first = counts[end] if end < len(keys) and keys[end] == END else 0
            prior = np.concatenate([[first], known[:-1]])
            prior_mine = np.concatenate([[END % np.uint64(1 << 16) % np.uint64(blocks) == block], mine[:-1]])
            both = np.zeros(len(tokens))
            both[prior_mine] = pairs.counts(pair_keys(before(tokens), tokens)[prior_mine])
            chance = np.log10((np.minimum(both, prior) + PRIOR * alone) / (prior + PRIOR))
            base = np.log10((known + 1) / norm)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "text_hash": part["text_hash"],
                "n_tokens": np.diff(starts, append=len(tokens)),
                "n_known": np.add.reduceat((known > 0) * mine, starts, dtype=np.int64),
                "base_score": np.add.reduceat(base * mine, starts),
                "score": np.add.reduceat(chance * prior_mine, starts)})
    return run


def score(model: Model, docs: DataFrame) -> DataFrame:
    """log10 probability of every whole text, one row per row of ``docs``.

    Columns: doc_id, n_tokens (with the end token), n_known (tokens seen in training),
    base_score (add-one probability of single words, from exact counts) and score (the
    model's). NULL and empty texts consist of the end token.
    """
    spark = docs.sparkSession
    blocks, parts = model.blocks, model.parts
    words = Filter(model.stored.where("order = 1").select("part", "bits"), blocks, parts)
    scored = []
    for block in range(blocks):
        mine = model.stored.where(F.col("part").between(block * parts, (block + 1) * parts - 1))
        keys = gather(mine.where("order = 1"), "keys", np.uint64, blocks * parts)[1]
        counts = gather(mine.where("order = 1"), "counts", np.int64, blocks * parts)[1]
        counts = counts.astype(np.min_scalar_type(model.n_tokens))
        pairs = Filter(mine.where("order = 2"), blocks, parts)
        sent = spark.sparkContext.broadcast((keys, counts, words, pairs))
        del keys, counts, pairs
        scored.append(texts(docs.withColumn("text_hash", F.xxhash64("text")), "text_hash").mapInArrow(
            score_block(model, block, sent),
            "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double"))
    if len(scored) == 1:
        return scored[0].drop("text_hash")
    # Each block gives one row per text. Rows that repeat both id and text are told apart by count.
    return (reduce(DataFrame.unionByName, scored).groupBy("doc_id", "text_hash", "n_tokens")
            .agg((F.count("*") / len(scored)).cast("int").alias("copies"),
                 F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"),
                 F.sum("score").alias("score"))
            .select("doc_id", "n_tokens", (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
                    (F.col("base_score") / F.col("copies")).alias("base_score"),
                    (F.col("score") / F.col("copies")).alias("score"),
                    F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))
