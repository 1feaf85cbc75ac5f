"""The operators as applied to a folder of tables, and the pipeline of five of them, on odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import tiktoken

import corpus_pipeline
from tillpoint.llm import byte_bpe, corpus_queries


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in corpus_queries.table(spark, odd).collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_decoded_texts(spark, odd, texts):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    plain: tiktoken.Encoding = byte_bpe.codec(ranks).plain
    for r in corpus_queries.byte_bpe_round_trip(spark, odd).collect():
        ids = plain.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), digest(",".join(map(str, ids))), digest(texts[r.doc_id]))


def test_secret_digests(spark, odd, texts):
    patterns = [("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24)]
    for r in corpus_queries.secrets(spark, odd).collect():
        found = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, least) in enumerate(patterns)
                       for m in re.finditer(pattern, texts[r.doc_id]) if len(m[1]) >= least)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(i == k for _, i, _ in found) for k in range(3))
        assert r.base_sha256 == digest(",".join(x for *_, x in found))


def test_languages_of_held_out_texts(spark, odd, texts):
    lang = {r.doc_id: r.lang for r in corpus_queries.table(spark, odd).collect()}
    found = corpus_queries.predicted_languages(spark, odd).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    judged = [r.lang_pred == lang[r.doc_id] for r in found if r.held_out and lang[r.doc_id] and len(texts[r.doc_id]) > 50]
    assert sum(judged) > 0.95 * len(judged)


def test_pipeline_stages(spark, odd, texts):
    """Each stage keeps whole rows of what it gets, and the last one gives the texts back."""
    docs = corpus_queries.table(spark, odd)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.saved(stage(spark, docs, odd), "stage-test")
        assert left.columns == columns and left.exceptAll(docs).isEmpty(), name
        assert 0.5 * docs.count() < left.count() < docs.count(), name
        docs = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect()
    assert {r.doc_id for r in encoded} == {r.doc_id for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] and (len(r.token_ids) > 0) == (r.text != "") for r in encoded)
