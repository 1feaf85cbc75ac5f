"""Find secrets such as passwords, access keys and other random strings in texts.

Three patterns find the usual forms. Other long strings go through a battery of randomness tests. Those
that pass are kept only where ordinary text of the same length would hardly look as random, with the
share of false finds held below a limit over the whole table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import slices, texts
from tillpoint.session import saved

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Unbroken strings long enough for an access key, a hex string or a test.
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = ["assign", "access", "hex", "random"]
MIN_ASSIGNED = 6

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets of common encodings, smallest first, in the order of their digits.
ENCODINGS = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in [
    ("hex", DIGITS + "abcdef"), ("upper-case hex", DIGITS + "ABCDEF"), ("base32", UPPER + "234567"),
    ("base36", DIGITS + LOWER), ("upper-case base36", DIGITS + UPPER), ("base62", DIGITS + UPPER + LOWER),
    ("base64", UPPER + LOWER + DIGITS + "+/"), ("base64url", UPPER + LOWER + DIGITS + "-_")]}

#: Sums of the squares and of the cubes of letter frequencies in ordinary text of European languages.
SAME_TWO, SAME_THREE = 0.065, 0.0055
#: How often neighbours in ordinary names and words differ in kind (upper, lower, digit, sign), at most.
KIND_CHANGES = 0.15
#: A string is not random if a test gives a value that one random string in about a thousand reaches.
REJECT = 3.3
FALSE_SHARE = 0.01
#: Steps in which the evidence is counted, per power of ten.
STEPS = 10


def char_kind(c: str) -> int:
    return 0 if c in UPPER else 1 if c in LOWER else 2 if c in DIGITS else 3


def looks_random(s: str, order: dict[str, int]) -> bool:
    """Whether evenness, runs and serial correlation of a string fit random digits of an encoding."""
    n, k = len(s), len(order)
    uneven = k / n * sum(c * c for c in Counter(s).values()) - n
    if (uneven - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n) > REJECT:
        return False

    # Runs of one kind of character: their number in a random string and its variance.
    shares = [c / k for c in Counter(map(char_kind, order)).values()]
    change = 1 - sum(p * p for p in shares)
    both = sum(p * (1 - p) ** 2 for p in shares)
    variance = (n - 1) * change * (1 - change) + 2 * (n - 2) * (both - change ** 2)
    if abs(kind_changes(s) - (n - 1) * change) > REJECT * math.sqrt(variance):
        return False

    values = [order[c] for c in s]
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / spread if spread else 1.0
    return abs(serial + 1 / n) * math.sqrt(n) <= REJECT


def kind_changes(s: str) -> int:
    return sum(1 for _ in groupby(map(char_kind, s))) - 1


def text_chance(s: str) -> float:
    """-log10 of the chance that ordinary text of this length looks as random as ``s``.

    It combines two counts: equal characters, which text has more of, and changes between kinds of
    characters, which text has fewer of.
    """
    n = len(s)
    same = sum(c * (c - 1) / 2 for c in Counter(s).values())
    pairs = n * (n - 1) / 2
    variance = pairs * (SAME_TWO - SAME_TWO ** 2) + 2 * pairs * (n - 2) * (SAME_THREE - SAME_TWO ** 2)
    few_same = -math.log(max(0.5 * math.erfc((pairs * SAME_TWO - same) / math.sqrt(2 * variance)), 1e-300))
    rate = kind_changes(s) / (n - 1)
    many_changes = 0.0
    if rate > KIND_CHANGES:  # the Chernoff bound of a binomial tail
        rest = (1 - rate) * math.log((1 - rate) / (1 - KIND_CHANGES)) if rate < 1 else 0.0
        many_changes = (n - 1) * (rate * math.log(rate / KIND_CHANGES) + rest)
    x = few_same + many_changes  # Fisher's method for two tests
    return (x - math.log1p(x)) / math.log(10)


def evidence(s: str) -> int:
    """How strongly a string speaks for a random key, in ``STEPS`` per power of ten; 0 if it isn't random."""
    chars = set(s)
    order = next((o for o in ENCODINGS.values() if chars <= o.keys()), None)
    if chars <= set(DIGITS) or order is None or not looks_random(s, order):
        return 0
    return int(STEPS * text_chance(s))


def scan(text: str) -> list[tuple[int, int, int, int]]:
    """(start, number of the kind, end, evidence) of each find; strings without evidence included."""
    found = [(m.start(), 0, m.end(), 0) for m in ASSIGNED.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    strings = [m.span() for m in STRING.finditer(text)]
    for start, end in strings:
        found += [(m.start(), 1, m.end(), 0) for m in ACCESS_KEY.finditer(text, start, end)]
        found += [(m.start(), 2, m.end(), 0) for m in HEX.finditer(text, start, end)]
    taken, i = sorted((start, end) for start, _, end, _ in found), 0
    for start, end in strings:
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            found.append((start, 3, end, evidence(text[start:end])))
    return sorted(found)


def scan_batches(batches):
    for part in slices(batches):
        rows = [scan(text.decode(errors="replace")) for text in part["text"].to_pylist()]
        spans = [[{"start": a, "kind": KINDS[k], "end": b, "evidence": e} for a, k, b, e in row] for row in rows]
        yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "spans": pa.array(spans, pa.list_(pa.struct(
            [("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("evidence", pa.int32())])))})


def length_band(span: Column) -> Column:
    """Strings whose lengths lie between the same powers of two are judged together."""
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def needed_evidence(counts: dict[int, int], share: float) -> int:
    """The least evidence at which false finds stay below ``share`` of all finds (Benjamini-Hochberg)."""
    total, found, needed = sum(counts.values()), 0, max(counts, default=0) + 1
    for level in sorted(counts, reverse=True):
        found += counts[level]
        if level and total * 10 ** (-level / STEPS) <= share * found:
            needed = level
    return needed


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Where texts hold secrets: doc_id and spans, one row per row of ``docs``.

    A span has start and end in characters (end exclusive) and a kind:

    - ``assign``: a value of at least 6 characters given to a name such as password or api_key;
    - ``access``: AKIA and at least 16 capital letters or digits;
    - ``hex``: at least 24 lower-case hex digits;
    - ``random``: another string of at least 20 characters that passes all randomness tests of its
      encoding. At most ``false_share`` of those found are expected to be ordinary text. Each band of
      lengths is judged by itself, so that many short strings don't decide on the long ones.

    Spans are sorted by start, then in this order of kinds. Those of the first three kinds may overlap
    each other. NULL and empty texts have no spans, repeated rows come back each time, and an empty
    table gives no rows.
    """
    found = saved(texts(docs).mapInArrow(
        scan_batches, "doc_id long, spans array<struct<start: long, kind: string, end: long, evidence: int>>"), "secrets")
    tested = found.select(F.explode("spans").alias("span")).where("span.kind = 'random'")
    by_band: dict[int, dict[int, int]] = {}
    for r in tested.groupBy(length_band(F.col("span")).alias("band"), "span.evidence").count().collect():
        by_band.setdefault(r["band"], {})[r["evidence"]] = r["count"]
    needed = {band: needed_evidence(counts, false_share) for band, counts in by_band.items()}

    def keep(span: Column) -> Column:
        sure = F.lit(False)
        for band, least in needed.items():
            sure = sure | ((length_band(span) == band) & (span["evidence"] >= least))
        return (span["kind"] != "random") | sure
    return found.select("doc_id", F.transform(
        F.filter("spans", keep), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    ).alias("spans"))
