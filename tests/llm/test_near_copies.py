"""Near-duplicate operators against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from flockgraph.llm.components import connected_components
from flockgraph.llm.embedding_links import embedding_components
from flockgraph.llm.simhash_dedup import drop_near_copies, simhash_components

DOCS = "doc_id bigint, text string, fp string"


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _documents():
    rng = random.Random(5)
    words = [f"Wort{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.choice([4, 60, 400]))) for _ in range(12)]
    near = [re.sub(r"Wort\d+$", "Ende", t) for t in base for _ in range(2)]
    odd = [None, "", " \n\t", "one", "ONE", "one two", "\u00a0x", "\u00c4 \u00e4 a", "x " * 30_000]
    return [(i, t, "clash") for i, t in enumerate([*base, *near, *base[:3], *odd], 100)]


def test_simhash_groups_match_all_pairs(spark):
    rows = _documents()
    own = {i: _fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in own for b in own if (own[a] ^ own[b]).bit_count() <= 2]
    want = _groups(own, links)
    docs = spark.createDataFrame([*rows, rows[0]], DOCS)
    found = simhash_components(docs).collect()
    assert len(found) == len(rows) + 1
    assert {(r[0], r[1], r[2]) for r in found} == {(i, f"{own[i]:016x}", want[i]) for i in own}
    kept = drop_near_copies(docs.union(spark.createDataFrame([(None, "one", "x")], DOCS)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert kept.where("doc_id is null").count() == 1
    assert simhash_components(spark.createDataFrame([], DOCS)).count() == 0


def test_simhash_at_an_odd_distance(spark):
    rows = _documents()
    own = {i: _fingerprint(t) for i, t, _ in rows}
    want = _groups(own, [(a, b) for a in own for b in own if (own[a] ^ own[b]).bit_count() <= 3])
    found = simhash_components(spark.createDataFrame(rows, DOCS), max_bits=3).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    vectors = [(centres[i % 9] + rng.normal(size=8) * rng.choice([0.05, 0.3, 2])).astype(np.float32)
               for i in range(300)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[4][1], 1) for i in range(40)]  # equal vectors
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, [None] + [1.0] * 7, 0),
             (2004, [float("inf")] + [1.0] * 7, 0), (2005, [], 0), (None, rows[5][1], 0)]
    valid = [r for r in rows if r[0] is None or r[0] < 2000]
    units = np.array([r[1] for r in valid], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    group = _groups(range(len(valid)), [*zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True)])
    want = {(r[0], int(near[i].sum()) - 1, valid[group[i]][0]) for i, r in enumerate(valid)}
    want |= {(i, 0, i) for i in range(2000, 2006)}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, kept int")
    for cell_rows in (16_384, 60):  # the second cuts cells into tiles
        found = embedding_components(table, cell_rows=cell_rows).collect()
        assert len(found) == len(rows)
        assert {(r.vec_id, r.n_links, r.component_id) for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embedding_components(table.limit(0)).count() == 0
