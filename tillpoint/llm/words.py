"""Texts in Arrow batches, their words, and values worked out once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SLICE_BYTES = 2 << 20
PIECE_BYTES = 1 << 19
#: What each byte becomes before words are split: letters and digits in lower case, all bytes of
#: characters outside ASCII as they are, and a space for the rest.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, the text as UTF-8 bytes (NULL counts as empty), and the columns in ``more``."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *more)


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES,
           column: int | str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text, or one longer text.

    It bounds what the Python objects of one step take, whatever the batch size is.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and all other characters kept."""
    return text.lower().split()


def hashed_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``lower_words`` of all texts in a slice, and each text's first word and the end."""
    return placed_words(part)[:2]


def placed_words(part: pa.RecordBatch, cut_signs: bool = False
                 ) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], list[bytes]]]:
    """As ``hashed_words``, with a function that gives the words at some places.

    With ``cut_signs``, a new word also begins where an ASCII sign such as a comma follows an ASCII letter.

    Works on the bytes of all texts at once, which is some ten times as fast as word objects.
    A word's hash sums a number for each byte times a power for its place in the word.
    """
    column = part["text"].cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if edges[0] == edges[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64), lambda places: []
    data = np.frombuffer(column.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    visible = VISIBLE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    if cut_signs:
        begins[1:] |= LETTERS[data[:-1]] & SIGNS[data[1:]]
    edge = edges[edges < len(data)]
    begins[edge] = visible[edge]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in pieces, as each byte takes several numbers
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE_BYTES)))
        end = starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - starts[first]
        sizes = np.diff(own, append=end - starts[first])
        place = np.arange(end - starts[first]) - np.repeat(own, sizes)
        if sizes.max() > len(POWERS):
            place %= len(POWERS)
        numbers = BYTE_NUMBERS.take(data[starts[first]:end])
        numbers *= POWERS.take(place)
        hashes[first:last] = np.add.reduceat(numbers, own)
        first = last

    def words_at(places: np.ndarray) -> list[bytes]:
        lower = data.tobytes().lower()
        ends = np.append(starts[1:], len(data))
        return [lower[a:b].rstrip() for a, b in zip(starts[places].tolist(), ends[places].tolist(), strict=True)]
    return scramble(hashes), np.searchsorted(starts, edges), words_at


def letter_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, with A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_numbers() -> np.ndarray:
    """For each byte a 64-bit number, equal for A-Z and a-z, and 0 for white space."""
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    return scramble(scramble(lower + np.uint64(1)) + np.uint64(1)) * VISIBLE


VISIBLE = np.array([not bytes([b]).isspace() for b in range(256)])
BYTE_NUMBERS = byte_numbers()
LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
SIGNS = np.array([chr(b) in string.punctuation for b in range(256)])
#: An odd number to the power of 0, 1, 2, ... modulo 2**64.
POWERS = np.multiply.accumulate(np.append(np.uint64(1), np.full(16_383, 0xD6E8FEB86659FD93, np.uint64)))


class WordTable(dict):
    """Columns of values per distinct word, so that costly steps run once for each word of a task.

    ``compute`` takes new words and returns one array per column. The table starts afresh
    once it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, ...]],
                 limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.new: list[bytes] = []
        self.columns: list[np.ndarray] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def rows(self, words: list[bytes]) -> list[np.ndarray]:
        """Each column's values for ``words``, in their order."""
        if len(self) > self.limit:
            self.clear()
            self.columns = []
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new or not self.columns:
            fresh = self.compute(self.new)
            self.columns = ([np.concatenate(pair) for pair in zip(self.columns, fresh, strict=True)]
                            if self.columns else list(fresh))
            self.new = []
        return [column[ids] for column in self.columns]


def keep_rows(docs: DataFrame, make_test: Callable[[], Callable[[list[bytes]], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose texts pass a test, with all columns and without a shuffle.

    ``make_test`` runs once per task; the test takes UTF-8 texts, empty ones for NULL.
    """
    place = docs.columns.index("text")

    def run(batches):
        test = make_test()
        for part in slices(batches, column=place):
            found = pc.fill_null(part.column(place), "").cast(pa.large_binary()).to_pylist()
            yield part.filter(pa.array(test(found), pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def broadcast_file(df: DataFrame, path: str):
    """The bytes of a vocabulary file on the driver, for all tasks."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
