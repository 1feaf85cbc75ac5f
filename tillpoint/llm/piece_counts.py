"""Count word pieces by greedy longest match, without building them.

The vocabulary is a trie with a failure link at each node, as in a linear longest-match tokenizer:
where no longer piece fits, the link leads to the node that spells what is left over once the
pieces matched so far are taken off, and the number of those pieces is stored with it. Each
character is thus read once, and a word costs additions only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillpoint.llm.words import WordTable, slices, texts

WORD_START = "▁"


class PieceCounter:
    """Greedy longest-match lengths of words over a set of pieces."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = [False]
        for piece in filter(None, pieces):
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][char]
            ends[node] = True
        #: Where to go on when no child fits (-1: nowhere), and how many pieces that takes off.
        self.link, self.taken = [-1] * len(ends), [0] * len(ends)
        level = [0]
        while level:
            for parent in level:
                for char, node in self.next[parent].items():
                    if ends[node]:
                        self.link[node], self.taken[node] = 0, 1
                    else:
                        at, taken = self.link[parent], self.taken[parent]
                        while at >= 0 and char not in self.next[at]:
                            at, taken = self.link[at], taken + self.taken[at]
                        if at >= 0:
                            self.link[node], self.taken[node] = self.next[at][char], taken
            level = [node for parent in level for node in self.next[parent].values()]

    def count(self, word: str) -> int:
        """The number of pieces of ``word``, 0 if greedy matching gets stuck."""
        node, n = 0, 0
        for char in word:
            while char not in self.next[node]:
                if self.link[node] < 0:
                    return 0
                node, n = self.link[node], n + self.taken[node]
            node = self.next[node][char]
        while node:
            if self.link[node] < 0:
                return 0
            node, n = self.link[node], n + self.taken[node]
        return n


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a vocabulary file that stand for text, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_pieces(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """Word and piece counts of every whole text, one row per row of ``docs``.

    Columns: doc_id, n_words, n_tokens and n_unknown. Words lie between ASCII white space and
    start with the mark that ``pieces`` use for it. A word that the pieces cannot spell from
    left to right by longest match counts as one unknown token. NULL and empty texts have none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def run(batches):
        count = sent.value.count
        table = WordTable(lambda words: (np.array(
            [count(WORD_START + w.decode(errors="replace")) for w in words], np.int64),))
        for part in slices(batches):
            words, starts = [], [0]
            for text in part["text"].to_pylist():
                words += text.split()
                starts.append(len(words))
            pieces, = table.rows(words)
            known, stuck = (np.concatenate([[0], np.cumsum(x)]) for x in (pieces, pieces == 0))
            unknown = np.diff(stuck[starts])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_words": np.diff(starts),
                "n_tokens": np.diff(known[starts]) + unknown, "n_unknown": unknown})
    return texts(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long, n_unknown long")
