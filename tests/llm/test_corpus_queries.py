"""The queries over whole tables against plain Python, column by column."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from flockgraph.llm import corpus_queries
from flockgraph.llm.tree_bpe import SPLIT_PATTERN, RankedBpe

_KINDS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 1, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}


def _sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_shards(spark, odd_dir, texts):
    rows = corpus_queries.document_shards(spark, odd_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode()), "rows", None) for i, t in texts.items()}
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_secrets(spark, odd_dir, texts):
    for row in corpus_queries.document_secrets(spark, odd_dir).collect():
        found = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}")
                       for k, (kind, (pattern, group, least)) in enumerate(_KINDS.items())
                       for m in pattern.finditer(texts[row.doc_id]) if len(m[group]) >= least)
        spans = ",".join(f[2] for f in found)
        assert (row.spans, row.base_sha256) == (spans, _sha(spans))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[1] == k for f in found) for k in range(3))


def test_tokens_by_both_vocabularies(spark, odd_dir, texts):
    library = Tokenizer.from_file(corpus_queries.tokenizer_file())
    for row in corpus_queries.document_tokens(spark, odd_dir).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False)))
    with open(corpus_queries.rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in corpus_queries.document_ranked_tokens(spark, odd_dir).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert tuple(row)[1:] == (len(ids), _sha(np.array(ids, dtype="<u4").tobytes()), _sha(texts[row.doc_id]))


def test_ranked_tokens_of_odd_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = RankedBpe(path)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(1)
    texts = ["", "a", " ", "\n \n", "don't 'll", "<|endoftext|>", "é中\U0001f600  x", "a" * 9000, " " * 9000,
             "".join(rng.choice(list("abcde '"), 20_000)), "It is so, word by word. " * 60_000]  # the last spans two blocks
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_quality_scores_hold_labels_out(spark, odd_dir, texts):
    rows = corpus_queries.document_quality_scores(spark, odd_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_whitened_embeddings_and_hard_negatives(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    valid = {r.vec_id: (r.label, np.array(r.embedding, dtype=float)) for r in rows
             if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    grid = {i: np.floor(64 * v).astype(int) + 1_000_000 for i, (_, v) in valid.items()}
    fit = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = corpus_queries.whitened_embeddings(spark, odd_dir).collect()
    assert len(found) == 16 * len(valid) and {r.vec_id for r in found} == set(valid)
    for r in found[::37]:
        x = grid[r.vec_id]
        want = (x - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert (r.n, r.deviation) == (n, sum(int(d) ** 2 for d in n * x - sums))
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6) and r.identity_error < 1e-6
        assert r.explained == pytest.approx(values[-r.component] / values.sum())

    scaled = {i: ((label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * v).astype(int))
              for i, (label, v) in valid.items() if label is not None}
    want = set()
    for a in (i for i in scaled if i % 100 == 0):
        ranked = sorted((-int(v @ scaled[a][1]), i, label == scaled[a][0]) for i, (label, v) in scaled.items() if i != a)
        for s, p, _ in [x for x in ranked if x[2]][:5]:
            fits = [x for x in ranked if not x[2] and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            want |= {(a, p, k, x[1], -s, -x[0]) for k, x in enumerate(fits, 1)}
    negatives = corpus_queries.embedding_hard_negatives(spark, odd_dir).collect()
    assert len(negatives) == len(want) and set(map(tuple, negatives)) == want
