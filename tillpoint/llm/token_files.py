"""Token ids of texts in compact binary blocks, with document boundaries in Elias-Fano form.

A block row holds the ids of consecutive documents as one array of 16- or 32-bit integers. Where
each document starts is kept in about ``2 + log2(mean length)`` bits: the low bits of all offsets
side by side, the high bits as gaps between set bits, and the place of every 64th set bit for
direct access. Blocks are stored as Parquet rows, so that any store Spark can write to holds them
and a lost task leaves no partial file.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillpoint.llm.words import broadcast_file, placed_words, slices, texts

BLOCK_IDS = 4_000_000
SAMPLE = 64
KNOWN_WORDS = 800_000  # of which a Python process keeps the ids
BLOCKS = ("part int, block int, before long, n_ids long, width int, doc_ids array<long>, ids binary, "
          "low_bits int, low binary, high binary, marks binary")
BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
    ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()),
    ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("marks", pa.binary())])


@dataclass
class Offsets:
    """A non-decreasing sequence of numbers in Elias-Fano form."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def pack(cls, values: np.ndarray) -> Offsets:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        high[ones] = True
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(bool).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The number at place ``i``, read from a few bytes."""
        at = int(np.frombuffer(self.marks, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        bits = self.high[byte] >> at % 8 << at % 8
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        low = int.from_bytes(self.low[first // 8:(last + 7) // 8], "little") >> first % 8
        return (one - i) << self.low_bits | low & ((1 << self.low_bits) - 1)

    def unpack(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_bits,
                            bitorder="little").reshape(self.n, self.low_bits)
        return ((high - np.arange(self.n)) << self.low_bits) + low @ (1 << np.arange(self.low_bits))


@lru_cache(maxsize=2)
def tokenizer(content: bytes) -> tokenizers.Tokenizer:
    """The tokenizer of a file's content; special tokens in a text are ordinary text."""
    found = tokenizers.Tokenizer.from_buffer(content)
    found.encode_special_tokens = True
    return found


class KnownWords:
    """The ids of encoded words, one word after another; word 0 is the end of a document."""

    def __init__(self, end_id: int, kind: str):
        self.numbers: dict[int, int] = {}  # by word hash
        self.starts, self.sizes, self.ids = np.array([0]), np.array([1]), np.array([end_id], kind)

    def add(self, hashes: list[int], ids: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.numbers.update(zip(hashes, range(len(self.starts), len(self.starts) + len(ids)), strict=True))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), self.ids.dtype, sizes.sum()))

    def spell(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of word numbers, and how many each word has."""
        n = self.sizes[words]
        place = np.repeat(self.starts[words] - (np.cumsum(n) - n), n)
        place += np.arange(len(place))
        return self.ids[place], n


@lru_cache(maxsize=1)
def known_words(content: Broadcast, end_id: int, kind: str) -> list[KnownWords]:
    """The known words, shared by the tasks of one write that run in the same Python process."""
    return [KnownWords(end_id, kind)]


def pack(content: Broadcast, end_id: int):
    """Turn sorted texts into blocks, one file part per task."""
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = tokenizer(content.value)
        kind = "<u2" if max(encoder.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        # Letters and signs that the tokenizer never joins are encoded apart, as far fewer words then differ.
        cut_signs = len(encoder.pre_tokenizer.pre_tokenize_str("a.")) == 2 if encoder.pre_tokenizer else False
        shared = known_words(content, end_id, kind)
        word_ids = lambda text: encoder.encode(text, add_special_tokens=False).ids
        # Whether case and white space leave no trace in the ids, so that words can be encoded one by one.
        by_words = word_ids("Ab  c\n") == word_ids("ab") + word_ids("c")

        def encode_whole(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """As ``encode``, for tokenizers that look at more than single words."""
            found = encoder.encode_batch_fast([x.decode(errors="replace") for x in part["text"].to_pylist()], add_special_tokens=False)
            return np.array([i for x in found for i in (*x.ids, end_id)], kind), np.array([len(x.ids) + 1 for x in found])

        def encode(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """The ids of all texts of a slice, and how many each text has."""
            hashes, starts, words_at = placed_words(part, cut_signs)
            at, found = pd.factorize(hashes)  # by hashing, which is faster than sorting
            first = np.empty(len(found), np.int64)
            first[at[::-1]] = np.arange(len(at))[::-1]
            if len(shared[0].numbers) > KNOWN_WORDS:
                shared[0] = KnownWords(end_id, kind)
            known, keys = shared[0], found.tolist()
            new = [i for i, h in enumerate(keys) if h not in known.numbers]
            # Words between white space are encoded alike in any text.
            known.add([keys[i] for i in new], [x.ids for x in encoder.encode_batch_fast(
                [w.decode(errors="replace") for w in words_at(first[new])], add_special_tokens=False)])
            numbers = np.fromiter(map(known.numbers.__getitem__, keys), np.int64, len(keys))
            ids, n = known.spell(np.insert(numbers[at], starts[1:], 0))
            return ids, np.add.reduceat(n, starts[:-1] + np.arange(len(part)))

        def block() -> pa.RecordBatch:
            offsets = Offsets.pack(np.cumsum([0, *sizes]))
            row = {"part": TaskContext.get().partitionId(), "block": number, "before": before,
                   "n_ids": sum(sizes), "width": np.dtype(kind).itemsize, "doc_ids": doc_ids, "ids": b"".join(ids),
                   "low_bits": offsets.low_bits, "low": offsets.low, "high": offsets.high,
                   "marks": offsets.marks}
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        number, before, doc_ids, sizes, ids = 0, 0, [], [], []
        for part in slices(batches):
            found, n = encode(part) if by_words else encode_whole(part)
            ids.append(found.tobytes())
            sizes += n.tolist()
            doc_ids += part["doc_id"].to_pylist()
            if sum(sizes) >= BLOCK_IDS:
                yield block()
                number, before, doc_ids, sizes, ids = number + 1, before + sum(sizes), [], [], []
        if doc_ids:
            yield block()
    return run


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode all texts and write them to the new folder ``path``, in ascending doc_id order.

    ``end_id`` ends each document. NULL and empty texts consist of it alone. A NULL doc_id comes
    first; rows that repeat a doc_id follow each other.
    """
    content = broadcast_file(docs, tokenizer_file)
    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack(content, end_id), BLOCKS).write.parquet(path))


def unpack(batches):
    for batch in batches:
        for row in batch.to_pylist():
            n = len(row["doc_ids"])
            starts = Offsets(n + 1, row["low_bits"], row["low"], row["high"], row["marks"]).unpack()
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            for i in range(0, n, 1000):
                cut = starts[i:i + 1001]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"][i:i + 1000], pa.int64()),
                    "start": cut[:-1] + row["before"] + row["earlier"], "n_tokens": np.diff(cut),
                    "ids": [ids[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of blocks: doc_id, start, n_tokens and ids.

    start counts the ids of all documents before; ids are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per file part, as many as the write had tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("earlier")))
    return blocks.join(F.broadcast(parts), "part").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")
