"""Whitening against a dense eigensolver, and hard negatives against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flockgraph.llm.hard_negatives import mine_hard_negatives
from flockgraph.llm.whitening import fit_whitening, leading_components

VECTORS = "vec_id bigint, label int, vector array<bigint>, score string"


def _principal(lines):
    lines = np.unique(lines, axis=0)
    centred = lines - lines.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(lines))
    return lines, values[::-1], axes[:, ::-1]


def test_whitening_matches_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    scales = np.r_[90, 60, 59, np.linspace(50, 20, 21)]
    lines = np.floor(rng.normal(size=(700, 24)) * scales).astype(int) + 1_000_000
    lines = np.vstack([lines, np.repeat(lines[:1], 400, axis=0)])  # one vector many times
    vectors = spark.createDataFrame([(line.tolist(),) for line in lines], "vector array<bigint>")
    model = fit_whitening(vectors, components=5)
    distinct, values, axes = _principal(lines)
    assert (model.count, model.sums.tolist()) == (len(distinct), distinct.sum(axis=0).tolist())
    assert np.allclose(model.variances, values[:5], rtol=1e-10)
    assert np.isclose(model.total, values.sum()) and model.identity_error < 1e-9
    assert np.allclose(np.abs((model.axes * axes[:, :5]).sum(axis=0)), 1, atol=1e-12)
    found = vectors.select("vector", model.whiten(F.col("vector")), model.deviation(F.col("vector"))).collect()
    want = (lines - distinct.mean(axis=0)) @ model.axes / np.sqrt(model.variances)
    assert np.allclose([r[1] for r in found], want, atol=1e-8)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert [int(r[2]) for r in found[:50]] == [sum(int(n * x - s) ** 2 for x, s in zip(v, sums)) for v in lines[:50]]


@pytest.mark.parametrize("spectrum", [
    10.0 ** -np.arange(40), np.r_[np.full(20, 5.0), np.ones(60)], np.linspace(1, 2, 80), np.ones(50)])
def test_components_of_steep_flat_and_repeated_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    values, axes = leading_components(lambda block: matrix @ block, len(spectrum), 12)
    assert np.allclose(values, np.sort(spectrum)[::-1][:len(values)], atol=1e-12 * spectrum.max())
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert len(values) == min(12, (spectrum > 1e-9 * spectrum.max()).sum())


def test_whitening_of_few_equal_short_and_no_vectors(spark):
    def fit(rows):
        return fit_whitening(spark.createDataFrame(rows, "vector array<bigint>"))
    assert fit([]) is None
    assert fit([([],)]).axes.shape == (0, 0)
    same = fit([([3, 4],)] * 3)
    assert (same.count, same.axes.shape, same.total) == (1, (2, 0), 0.0)
    two = fit([([1, 5],), ([3],)])  # the second counts as (3, 0)
    assert two.sums.tolist() == [4, 5] and len(two.variances) == 1 and np.isclose(two.total, 7.25)
    frame = spark.createDataFrame([([1, 5],), ([3],)], "vector array<bigint>")
    assert sorted(round(r[0][0], 9) for r in frame.select(two.whiten(F.col("vector"))).collect()) == [-1, 1]


def _hard_negatives(rows, positives=5, negatives=10):
    found = set()
    for a, own, v, _ in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(v, w)), i, label) for i, label, w, _ in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == own][:positives]:
            fits = [x for x in scored if x[2] != own and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            found |= {(a, p, k, x[1], -s, -x[0]) for k, x in enumerate(fits, 1)}
    return found


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 20))
    rows = [(i, int(rng.integers(4)) if i % 3 else 1, np.floor(
        30 * (centres[i % 12] + rng.normal(size=20))).astype(int).tolist(), "x") for i in range(400)]
    rows += [(500 + i, i % 3, rows[7][2], "same") for i in range(60)]  # one vector under many ids
    rows += [(900, 77, rows[3][2], "alone"), (910, 2, [0] * 20, "zero"), (920, 2, [-x for x in rows[0][2]], "far")]
    odd = [(930, None, rows[0][2], ""), (940, 1, None, ""), (950, 1, [None, *rows[0][2][1:]], ""),
           (None, 1, rows[0][2], ""), rows[5]]
    table = spark.createDataFrame(rows + odd, VECTORS)
    want = _hard_negatives(rows)
    for tile in ((4096, 8192), (20, 70)):
        found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, tile=tile).collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want


def test_hard_negatives_of_short_and_no_vectors(spark):
    rows = [(0, 1, [2], ""), (1, 1, [4, 1], ""), (2, 2, [3, 5], ""), (3, 2, [], ""), (4, 2, [1 << 30], "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = mine_hard_negatives(table, F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 8, 6)]
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
