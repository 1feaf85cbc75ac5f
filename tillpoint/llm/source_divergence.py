"""Compare the word use of the sources of each language.

Tasks turn texts into counts per (language, source, term) with Arrow's own functions. The counts are
merged into columnar shards, one row per language and term with the counts of all its sources. Each
shard then gives its share of the divergence between any two sources, and the terms that mark a source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.words import slices
from tillpoint.session import saved

#: What lies between two terms: all ASCII characters but letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 3
TOP_TERMS = 200
#: Rows of counts that a task gathers before it passes them on.
HELD_ROWS = 400_000
CELLS = 1 << 20
KEYS = ["lang", "source", "term"]


def count_terms(part: pa.RecordBatch) -> pa.Table:
    """How often each term occurs per language and source, and in how many of the texts."""
    split = pc.split_pattern_regex(pc.ascii_lower(part["text"]), GAPS)
    terms = pc.list_flatten(split).dictionary_encode()
    in_texts = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices}).group_by(
        ["row", "term"], use_threads=False).aggregate([([], "count_all")])
    lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
    found = pa.table({"lang": lang.indices.take(in_texts["row"]), "source": source.indices.take(in_texts["row"]),
                      "term": in_texts["term"], "n": in_texts["count_all"]}).group_by(
        KEYS, use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    counts = pa.table({"lang": lang.dictionary.take(found["lang"]), "source": source.dictionary.take(found["source"]),
                       "term": terms.dictionary.take(found["term"]), "n": found["n_sum"], "docs": found["count_all"]})
    return counts.filter(pc.not_equal(counts["term"], ""))


def merge_counts(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns([*KEYS, "n", "docs"])


def count_batches(batches):
    held: list[pa.Table] = []
    for part in slices(batches):
        held.append(count_terms(part))
        if sum(len(t) for t in held) > HELD_ROWS:
            held = [merge_counts(held)]
            if len(held[0]) > HELD_ROWS // 2:
                yield from held[0].to_batches()
                held = []
    if held:
        yield from merge_counts(held).to_batches()


def per_billion(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), three digits at a time so that no product overflows."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Audit:
    """Sums over the shards that one task reads."""

    def __init__(self, totals: dict[str, tuple[int, dict[str, int]]], top: int):
        self.totals, self.top = totals, top
        self.sums: dict[str, np.ndarray] = {}
        self.marks: list[pa.Table] = []

    def add(self, lang: str, rows: pa.RecordBatch) -> None:
        """Take in some terms of one language."""
        n_terms, totals = self.totals[lang]
        names = pa.array(list(totals), pa.string())
        by_source = np.array(list(totals.values()), np.int64)
        counts = np.zeros((len(rows), len(names)), np.int64)
        places = pc.index_in(pc.list_flatten(rows["sources"]), names).to_numpy()
        counts[pc.list_parent_indices(rows["sources"]).to_numpy(), places] = pc.list_flatten(rows["counts"]).to_numpy()
        p = per_billion(counts, by_source + n_terms)
        sums = self.sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
        for i in range(len(names)):
            sums[i] += excess(p[:, i:i + 1], p).sum(0)

        q = per_billion(counts.sum(1), int(by_source.sum()) + n_terms)
        term, source = np.nonzero((counts > 0) & (p > q[:, None]))
        self.marks.append(pa.table({
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(term)), "source": names.take(pa.array(source)),
            "item": rows["term"].take(pa.array(term)), "value": excess(p[term, source], q[term])}))
        if sum(len(t) for t in self.marks) > HELD_ROWS:
            self.marks = [self.best_marks()]

    def best_marks(self) -> pa.Table:
        """The first terms of each group; no other term of these shards can be among the first overall."""
        found = pa.concat_tables(self.marks).sort_by(
            [("lang", "ascending"), ("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        if not len(found):
            return found
        group = [found[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
        place = np.arange(len(found))
        begins = np.append(True, (np.diff(group[0]) != 0) | (np.diff(group[1]) != 0))
        return found.filter(pa.array(place - np.maximum.accumulate(np.where(begins, place, 0)) < self.top))

    def results(self):
        for lang, sums in self.sums.items():
            names = pa.array(list(self.totals[lang][1]), pa.string())
            for i, name in enumerate(names):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), len(names)), "source": pa.repeat(name, len(names)),
                    "part": pa.repeat("pair", len(names)), "item": names, "value": sums[i]})
        if self.marks:
            marks = self.best_marks()
            yield from marks.add_column(2, "part", pa.repeat("term", len(marks))).to_batches()


def audit_shards(totals, top: int):
    def run(batches):
        audit = Audit(totals.value, top)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, CELLS // len(totals.value[lang][1]))
                for start in range(0, len(rows), step):
                    audit.add(lang, rows.slice(start, step))
        yield from audit.results()
    return run


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from its other sources, and the terms that mark it.

    Terms are runs of letters and characters outside ASCII, with A-Z lower-cased. A language keeps the
    terms that occur in at least ``min_docs`` of its documents. A term's share p in a source is
    1 + floor(10**9 * (count + 1) / (all counts + kept terms)).

    Columns: lang, source, part, item, value, rank. In part ``pair``, item is another source and value
    the sum of floor((p - q)**2 / q) over all kept terms, q being the other source's share. In part
    ``term``, item is a term that the source uses more than its language does as a whole, value the
    same expression against the language's share, and only the first ``top_terms`` are returned.
    Ranks start at 1 with the highest value, equal values by item.

    NULL in text, lang or source counts as an empty string, repeated rows count each time, and a source
    without terms is still compared. An empty table gives no rows. The totals of all sources are
    broadcast: they are few, as the result has a row for each two sources of a language.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = docs.mapInArrow(count_batches, "lang string, source string, term string, n long, docs long")
    # Both groupings use the one exchange by language and term.
    shards = saved(
        counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
        .where(F.col("docs") >= min_docs)
        .select("lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")), "term-shards")

    groups = docs.select("lang", "source").distinct()
    sizes = {r["lang"]: r["n"] for r in shards.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    used = (shards.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
            .select("lang", F.col("x.sources").alias("source"), F.col("x.counts").alias("n")))
    totals: dict[str, tuple[int, dict[str, int]]] = {}
    for r in used.unionByName(groups.withColumn("n", F.lit(0).cast("long"))).groupBy("lang", "source").agg(
            F.sum("n").alias("n")).collect():
        totals.setdefault(r["lang"], (sizes.get(r["lang"], 0), {}))[1][r["source"]] = r["n"]

    found = saved(shards.mapInArrow(audit_shards(docs.sparkSession.sparkContext.broadcast(totals), top_terms),
                                    "lang string, source string, part string, item string, value long"), "divergences")
    # Zeros for all pairs, so that those of a language without kept terms are there too.
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    pairs = (others.unionByName(found.where("part = 'pair'").drop("part")).where("source <> item")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns).unionByName(terms.select(columns))
