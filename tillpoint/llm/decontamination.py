"""Find benchmark passages in training texts.

The benchmark's word windows are broadcast as a sorted array of hashes. Each text is scanned for
these, and every hit is compared word by word before it counts. A benchmark above
``block_bytes`` is taken in blocks of items, each with a pass over the texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import keep_rows, letter_words, scramble, slices, texts

WINDOW = 10
BLOCK_BYTES = 16 << 20


class Windows:
    """The distinct windows of some items, as rows of word numbers for each window length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple, list[str]]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in letter_words(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                found.setdefault(size, {}).setdefault(tuple(ids[i:i + size]), []).append(item)
        self.by_size = {}
        for size, windows in found.items():
            rows = np.array(list(windows), np.int64).reshape(-1, size)
            keys = self.keys(rows.ravel(), size)[::size]
            order = np.argsort(keys, kind="stable")
            owners = [sorted(set(x)) for x in windows.values()]
            self.by_size[size] = keys[order], rows[order], [owners[i] for i in order]

    @staticmethod
    def keys(ids: np.ndarray, size: int) -> np.ndarray:
        """A hash for each window of ``size`` neighbours."""
        n = len(ids) - size + 1
        key = np.zeros(n, np.uint64)
        for i in range(size):
            key = scramble(key + ids[i:i + n].astype(np.uint64))
        return key

    def scan(self, text: bytes) -> tuple[int, list[int], list[int], list[str]]:
        """The number of words, the first and last word of each hit window, and the items hit."""
        words = letter_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        starts, ends, items = [], [], set()
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for size, (keys, rows, owners) in self.by_size.items():
            # Only windows made of benchmark words alone can be hits.
            at = np.flatnonzero(known[size:] - known[:-size] == size) if len(ids) >= size else []
            if not len(at):
                continue
            seen = ids[at[:, None] + np.arange(size)]
            key = self.keys(seen.ravel(), size)[::size]
            first = np.searchsorted(keys, key)
            # Different windows with one hash lie side by side.
            while len(at):
                inside = first < len(keys)
                at, seen, key, first = at[inside], seen[inside], key[inside], first[inside]
                same = keys[first] == key
                at, seen, key, first = at[same], seen[same], key[same], first[same]
                for i in np.flatnonzero((rows[first] == seen).all(1)):
                    starts.append(int(at[i]))
                    ends.append(int(at[i]) + size - 1)
                    items.update(owners[first[i]])
                first = first + 1
        return len(words), starts, ends, sorted(items)


def merge_spans(starts: list[int], ends: list[int]) -> list[dict]:
    """Spans that overlap or touch, as one."""
    spans: list[dict] = []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if spans and start <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(end, spans[-1]["last"])
        else:
            spans.append({"first": start, "last": end})
    return spans


def scan_block(windows):
    def run(batches):
        for part in slices(batches):
            rows = [windows.value.scan(text) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "row": part["row"], "doc_id": part["doc_id"],
                "n_words": pa.array([r[0] for r in rows], pa.int64()),
                "spans": pa.array([merge_spans(r[1], r[2]) for r in rows],
                                  pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                "items": pa.array([r[3] for r in rows], pa.list_(pa.string()))})
    return run


def broadcast_windows(benchmark: DataFrame, window: int, block_bytes: int) -> list:
    """The windows of all items, in broadcasts of about ``block_bytes`` of text each."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("NULL")).alias("item"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n
    blocks, sent = 1 + size // block_bytes, []
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent.append(benchmark.sparkSession.sparkContext.broadcast(
            Windows([(r["item"], bytes(r["text"])) for r in mine], window)))
    return sent


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark items (item_id, text) occur in texts, one row per row of ``docs``.

    Columns: doc_id, n_words, spans (first and last word of each stretch that windows cover) and
    items (the item_ids found, as sorted strings). An item shorter than ``window`` counts as one
    window, one without words never occurs. NULL texts have no words. An item with a NULL
    item_id is searched for under the id ``NULL``.
    """
    rows = texts(docs.withColumn("row", F.xxhash64("doc_id", "text")), "row")
    scanned = [rows.mapInArrow(scan_block(sent), (
        "row long, doc_id long, n_words long, spans array<struct<first: long, last: long>>, "
        "items array<string>")) for sent in broadcast_windows(benchmark, window, block_bytes)]
    if len(scanned) == 1:
        return scanned[0].drop("row")
    merge = F.udf(lambda spans: merge_spans([s.first for s in spans], [s.last for s in spans]),
                  "array<struct<first: long, last: long>>")
    # Each block gives one row for each text; repeated rows are put back by their number.
    return (reduce(DataFrame.unionByName, scanned).groupBy("row", "doc_id", "n_words")
            .agg((F.count("*") / len(scanned)).cast("int").alias("copies"),
                 F.flatten(F.collect_set("spans")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "n_words", merge("spans").alias("spans"), "items",
                    F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all columns."""
    for sent in broadcast_windows(benchmark, window, block_bytes):
        docs = keep_rows(docs, lambda sent=sent: lambda found: [not sent.value.scan(x)[1] for x in found])
    return docs
