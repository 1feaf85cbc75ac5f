"""Byte-level BPE token ids of whole texts, encoded and decoded by halves.

A text is cut in half until its pieces are short, and each piece is encoded alone. Neighbours are
joined by encoding again only a window around the cut. The window grows on both sides to the next
*sure edge*: a space or line break after a visible character. The split pattern never matches
across such an edge and looks at nothing before it, so tokens outside the window are those of the
whole text. Decoding concatenates the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tillpoint.llm.words import broadcast_file, slices, texts

#: How text is split before merging; no merge crosses a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SURE_EDGE = re.compile(r"(?<=[!-~\w])[ \n]")
LEAF_CHARS = 1024
REACH = 64


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    """The codec of a rank file's content, built once per process."""
    return Codec(rank_lines)


class Codec:
    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = {rank: len(token) for token, rank in ranks.items()}

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        if len(text) <= max(leaf, 1):
            return self.plain.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left, leaf), right, self.encode(right, leaf))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right`` from the ids of both."""
        start, end = last_edge(left), first_edge(right)
        window = self.plain.encode_ordinary(left[start:] + right[:end])
        keep = len(left_ids) - self.count(reversed(left_ids), left[start:])
        return left_ids[:keep] + window + right_ids[self.count(right_ids, right[:end]):]

    def count(self, ids, text: str) -> int:
        """How many of the first ``ids`` make up ``text``."""
        left, n = len(text.encode()), 0
        for token in ids:
            if left <= 0:
                break
            left -= self.sizes[token]
            n += 1
        return n

    def decode(self, ids: list[int], leaf: int = LEAF_CHARS) -> bytes:
        if len(ids) <= max(leaf, 1):
            return self.plain.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf) + self.decode(ids[middle:], leaf)


def last_edge(text: str) -> int:
    """Where the last sure edge of ``text`` lies, 0 if it has none."""
    reach = REACH
    while reach < 2 * len(text):
        start = max(0, len(text) - reach)
        if found := [m.start() for m in SURE_EDGE.finditer(text, start)]:
            return found[-1]
        reach *= 4
    return 0


def first_edge(text: str) -> int:
    """Where the first sure edge of ``text`` lies, its end if it has none."""
    found = SURE_EDGE.search(text)
    return found.start() if found else len(text)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and token_ids of every row. NULL and empty texts have no ids."""
    ranks = broadcast_file(docs, rank_file)

    def run(batches):
        own = codec(ranks.value)
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "token_ids": pa.array(
                [own.encode(text.decode(errors="replace")) for text in part["text"].to_pylist()], pa.list_(pa.int32()))})
    return texts(docs).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, token_ids and the text (as bytes) that they stand for. NULL ids decode to no bytes."""
    ranks = broadcast_file(encoded, rank_file)

    def run(batches):
        own = codec(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "token_ids": part["token_ids"],
                    "text": pa.array([own.decode(ids or []) for ids in part["token_ids"].to_pylist()],
                                     pa.binary())})
    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id long, token_ids array<int>, text binary")
