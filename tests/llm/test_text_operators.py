"""The text operators against plain versions, on small made-up rows with odd cases."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers

from tillpoint.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    ngram_join,
    piece_counts,
    sharding,
    token_files,
    toxicity,
)

SCHEMA = "doc_id long, text string, row int, items string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the cat sat on a red mat while rain fell over old stone roofs".split())
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: NULL, empty, blank, repeated, very long and near copies."""
    rng = random.Random(7)
    texts = [None, "", " \n\t", "one", "one", "One two", "é̀ Ünï 中文字 don't 12345", "x" * 70_000,
             sentence(rng, 30_000), "tab\tand\x1cseparator  \n\n  end "]
    base = sentence(rng, 120).split()
    for i in range(12):
        near = list(base)
        near[i * 9] = f"new{i}"
        texts.append(" ".join(near))
    texts += [" ".join(base), " ".join(base), sentence(rng, 60)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_similar_groups_match_all_pairs(docs, rows, none):
    sets = {}
    for i, t in rows:
        w = words(t)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_similar(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.group_similar(none).collect() == []


def test_tiles_of_large_buckets(monkeypatch, docs):
    want = sorted(map(tuple, ngram_join.group_similar(docs).collect()))
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", 0)
    assert sorted(map(tuple, ngram_join.group_similar(docs).collect())) == want


def test_exact_copies(docs, rows, none):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.mark_copies(docs).collect()}
    texts = {i: t or "" for i, t in rows}
    assert found == {i: (max(j for j in texts if texts[j] == t), list(texts.values()).count(t))
                     for i, t in texts.items()}
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns and left.count() == len(set(texts.values()))
    assert exact_dedup.mark_copies(none).count() == 0


@pytest.mark.parametrize("hot", [1, 3])
def test_shards_have_equal_bytes(spark, none, hot):
    table = spark.range(600).selectExpr("id AS doc_id", f"if(id % {hot} = 0, 'same text', repeat('x', int(id))) AS text")
    found = sharding.shard_by_bytes(table, 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 600 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(none).count() == 0


def test_shards_hold_the_texts(spark):
    rows = [(1, "one"), (2, None), (3, "zwei ü"), (4, "one")]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows
    assert {r.doc_id: r["size"] for r in found} == {1: 4, 2: 1, 3: 8, 4: 4}


def test_benchmark_passages(spark, docs, rows, none):
    long_text = dict(rows)[23]
    items = [(1, " ".join(long_text.split()[20:33]).upper()), (2, "ONE, two!"), (3, None), (4, "..."), (None, "12345")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in rows:
        own, hit, names = split(t), set(), set()
        for item, text in items:
            w = split(text)
            size = min(10, len(w))
            windows = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if w else set()
            for j in range(len(own) - size + 1):
                if tuple(own[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    names.add("NULL" if item is None else str(item))
        want[i] = (len(own), len(hit), sorted(names))
    for block in (1 << 24, 40):
        found = decontamination.find_passages(docs, benchmark, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, sum(s["last"] - s["first"] + 1 for s in r.spans), r["items"])
                for r in found} == want
        clean = decontamination.drop_contaminated(docs, benchmark, block_bytes=block)
        assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]}
    assert decontamination.find_passages(none, benchmark).count() == 0


def test_byte_bpe_equals_the_plain_encoder(docs, rows):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = byte_bpe.codec(open(path, "rb").read())
    assert isinstance(plain.plain, tiktoken.Encoding)
    for _, text in rows:
        ids = plain.plain.encode_ordinary(text or "")
        for leaf in (1 << 14, 700) if len(text or "") > 5000 else (1 << 14, 3):
            assert plain.encode(text or "", leaf) == ids
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.text.decode() for r in decoded} == {i: t or "" for i, t in rows}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files(spark, docs, rows, none, tmp_path, name):
    path = vocabulary(name)
    token_files.write_tokens(docs, path, 1, str(tmp_path / "ids"))
    plain, start = tokenizers.Tokenizer.from_file(path), 0
    for r in token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*plain.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_tokens(none, path, 1, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_offsets_select():
    for values in ([0], [0, 0, 0], np.cumsum(np.random.default_rng(1).integers(0, 900, 500))):
        packed = token_files.Offsets.pack(np.array(values))
        assert packed.unpack().tolist() == [packed.select(i) for i in range(len(values))] == list(values)


def test_piece_counts(docs, rows):
    pieces = piece_counts.read_pieces(vocabulary("piece_bpe_32k.model"))
    known = set(pieces)

    def greedy(word: str) -> int | None:
        n = 0
        while word:
            size = next((k for k in range(min(len(word), 20), 0, -1) if word[:k] in known), None)
            if size is None:
                return None
            word, n = word[size:], n + 1
        return n

    for r in piece_counts.count_pieces(docs, pieces).collect():
        counts = [greedy("▁" + w.decode()) for w in (dict(rows)[r.doc_id] or "").encode().split()]
        assert (r.n_words, r.n_unknown) == (len(counts), counts.count(None))
        assert r.n_tokens == sum(1 if c is None else c for c in counts)


@pytest.mark.parametrize("block_text", [1 << 30, 60_000])
def test_language_model(docs, rows, none, block_text):
    model = lm_scoring.fit(docs, block_text)
    counts = Counter(w for _, t in rows for w in [*words(t), b""])
    total = sum(counts.values())
    assert (model.n_tokens, model.n_words) == (total, len(counts))
    for r in lm_scoring.score(model, docs).collect():
        own = [*words(dict(rows)[r.doc_id]), b""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), len(own)) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    empty = lm_scoring.score(lm_scoring.fit(none), docs).collect()
    assert len(empty) == len(rows) and all(r.score == 0 and r.n_known == 0 for r in empty)


def test_language_id(spark, docs, none):
    """Made-up sentences of two languages."""
    rng = random.Random(3)
    pools = {"en": "the and with from house there which would".split(), "de": "der und mit von haus dort welche würde".split()}
    made = [(i, " ".join(rng.choices(pools[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 30)]
    labelled = spark.createDataFrame([*made[:40], (99, "x", None)], "doc_id long, text string, lang string")
    model = language_id.fit(labelled.selectExpr("*", "1 AS share", "'x' AS counts"))
    held_out = spark.createDataFrame([*made[40:], (100, "12 !", "en"), (101, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(model, held_out).collect()}
    assert found == {i: lang for i, _, lang in made[40:]} | {100: "und", 101: "und"}
    unknown = language_id.fit(none.selectExpr("doc_id", "text", "string(null) AS lang"))
    assert {r.lang_pred for r in language_id.predict(unknown, docs).collect()} == {"und"}


def test_toxicity(spark, none):
    """Made-up texts in which invented insults mark the toxic ones."""
    rng = random.Random(5)
    made = [(i, sentence(rng, 40) + (f" you {rng.choice(['grubling', 'snarfoid'])}{rng.choice(['', 's'])}" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([*made, (1000, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(model, docs).collect()}
    assert found == {i: bool(t) for i, _, t in made} | {1000: False}
    left = toxicity.drop_toxic(model, docs)
    assert left.columns == docs.columns and left.where("toxic = 1").count() == 0 and left.count() == 301
    assert {r.score < 0.5 for r in toxicity.score(toxicity.fit(none, docs.limit(0)), docs).collect()} == {True}
