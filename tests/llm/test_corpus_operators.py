"""Operators on whole corpora: sharding, source mixing, URL filtering and the pipeline."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flockgraph.llm.corpus_queries import URL_RULES, mixed_documents
from flockgraph.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_to_shards, target_sizes
from flockgraph.llm.source_mixing import mix_sources, poisson_table, source_rates
from flockgraph.llm.url_filter import char_grams, fit_url_model, judge_urls

SCHEMA = "doc_id bigint, text string, source string, shard string, copy string"


def _documents(spark, rows):
    return spark.createDataFrame([(i, f"text {i}", s, "x", "x") for i, s in rows], SCHEMA)


def test_communication_matrix_keeps_both_margins():
    sizes = target_sizes(103, shards=4, block_rows=10)
    assert sizes.sum() == 103 and np.ptp(sizes.sum(axis=1)) == 1 and sizes.max() <= 10
    matrix = communication_matrix([50, 0, 53], sizes.ravel(), seed=1)
    assert matrix.sum(axis=1).tolist() == [50, 0, 53] and (matrix.sum(axis=0) == sizes.ravel()).all()


def test_communication_matrix_of_billions_of_rows():
    sources, targets = [2_000_000_000, 5, 0, 1_500_000_000, 999_999_995], np.full(9, 500_000_000)
    matrix = communication_matrix(sources, targets, seed=1)
    assert matrix.sum(axis=1).tolist() == sources and (matrix.sum(axis=0) == targets).all()
    expected = np.outer(sources, targets) / sum(sources)
    assert (matrix >= 0).all() and (abs(matrix - expected) <= 6 * np.sqrt(expected) + 5).all()


@pytest.mark.parametrize("good, bad, drawn", [(7, 5, 6), (3, 90, 50), (90, 3, 91), (0, 4, 2), (4, 0, 2), (5, 5, 0)])
def test_hypergeometric_draws_follow_the_distribution(good, bad, drawn):
    random, draws = np.random.default_rng(3), 20_000
    found = Counter(draw_hypergeometric(random, good, bad, drawn) for _ in range(draws))
    want = {k: math.comb(good, k) * math.comb(bad, drawn - k) / math.comb(good + bad, drawn)
            for k in range(max(0, drawn - bad), min(good, drawn) + 1)}
    assert found.keys() <= want.keys()
    assert all(abs(found[k] - draws * p) <= 5 * math.sqrt(draws * p * (1 - p)) + 1 for k, p in want.items())


@pytest.mark.parametrize("block_rows", [50_000, 7])
def test_shards_hold_all_rows_in_gapless_slots(spark, block_rows):
    docs = _documents(spark, [(i % 90, "s") for i in range(101)]).repartition(5)  # with repeated rows
    docs = docs.union(spark.createDataFrame([(None,) * 5] * 2, SCHEMA))
    found = shuffle_to_shards(docs, shards=4, block_rows=block_rows).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.collect())
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26]
    assert shuffle_to_shards(docs.limit(0)).count() == 0


def test_every_row_is_as_likely_in_each_shard(spark):
    docs = _documents(spark, [(i, "s") for i in range(40)]).repartition(3).cache()
    at = Counter()
    for seed in range(25):
        at.update((r.shard, r.doc_id < 20) for r in shuffle_to_shards(docs, shards=2, seed=seed).collect())
    assert abs(at[0, True] - 250) < 60  # four standard deviations


def test_poisson_inversion_and_target_weights(spark):
    table = spark.range(1).select(poisson_table(F.lit(2.5)).alias("t"), poisson_table(F.lit(0.0)).alias("z"),
                                  poisson_table(F.lit(1000.0)).alias("big")).first()
    want = np.cumsum([math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(len(table.t))])
    assert np.allclose(table.t, want) and table.z == [1.0]
    assert abs(table.big[1000] - 0.5) < 0.02 and abs(table.big[-1] - 1) < 1e-9
    docs = _documents(spark, [(i, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(8000)])
    rates = source_rates(docs, {"big": 1, "small": 2, "": 1})
    found = mix_sources(docs, rates)
    assert found.columns == ["doc_id", "text", "source", "shard", "copy"]
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    for source, wanted in (("big", 2000), ("small", 4000), (None, 2000)):
        assert abs(counts[source] - wanted) < 8 * math.sqrt(wanted)
    again = mix_sources(docs.repartition(7), rates)  # draws depend on the documents only
    assert Counter(found.select("doc_id", "copy").collect()) == Counter(again.select("doc_id", "copy").collect())
    assert mix_sources(docs.limit(0), source_rates(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        source_rates(docs, {"big": -1.0})


def test_mixing_keeps_the_size_of_the_corpus(spark, small_dir):
    total = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert abs(mixed_documents(spark, small_dir).count() - total) < 5 * math.sqrt(total)


def test_url_rules_and_model(spark):
    cases = {
        "http://WWW.Example.com/en/x?q=/a#b": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/1": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "https://blog.example.com/de/1": ("blog.example.com", "/de/1", "com/", "allow"),
        "ftp://notcom/": ("notcom", "/", None, None), "x://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "//a.net/es/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://x.com": ("x.com", "", None, None), "a://b://c/d": ("b:", "//c/d", None, None),
        "http://x.org/\n?a": ("x.org", "/\n", None, None)}
    learn = [(f"http://site{i}.{d}/{lang}/{i}",) for i in range(60) for d in ("com", "net") for lang in ("es", "fr")]
    pages = spark.createDataFrame([(u,) for u in cases] + learn + [("http://new.net/es2/1",)] * 2,
                                  "url string").withColumn("host", F.lit("clash"))
    rows = judge_urls(pages, URL_RULES).collect()
    assert len(rows) == pages.count() and {r.verdict for r in rows} == {"allow", "block"}
    for row in rows:
        if row.url in cases:
            host, path, rule, verdict = cases[row.url]
            assert (row.host, row.path, row.rule) == (host, path, rule)
            assert verdict in (None, row.verdict)
    assert {r.verdict for r in rows if r.url == "http://new.net/es2/1"} == {"block"}
    assert {r.verdict for r in judge_urls(pages.where("url is null"), URL_RULES).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_url_model_learns_from_given_labels(spark):
    labelled = spark.createDataFrame(
        [(f"http://{'casino' if i % 2 else 'museum'}{i}.org/{i}", "block" if i % 2 else "allow") for i in range(80)],
        "url string, verdict string")
    pages = spark.createDataFrame([("http://casino-x.org/a",), ("http://museum-x.org/a",), ("http://x.com/casino",)],
                                  "url string")
    assert [r.verdict for r in judge_urls(pages, URL_RULES, labelled).collect()] == ["block", "allow", "allow"]


def test_grams_of_every_character(spark):
    texts = ["", "a", "abcde", "x\n\U0001f600\U0001f600y", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", char_grams(F.col("t"), (1, 3))).collect()
    for text, grams in rows:
        text = text or ""
        assert grams == [text[k:k + n] for n in (1, 3) for k in range(len(text) - n + 1)]


def test_url_model_learns_from_rare_labels(spark):
    rows = [("good.com", f"/{i}", 0.0) for i in range(3000)] + [("bad.net", "/x", 1.0)]
    assert fit_url_model(spark.createDataFrame(rows, "host string, path string, blocked double"), most=100)


def test_pipeline_on_odd_and_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_dir).columns == docs.columns, name
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    assert corpus_pipeline.encode(spark, docs.limit(0), odd_dir).count() == 0
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert tokens.count() > 300 and tokens.where("size(ids) = 0").count() == 0


def test_pipeline_tells_whether_tokens_decode_to_the_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "caf\u00e9  \n x"), (2, ""), (3, None)], "doc_id bigint, text string")
    assert {r.doc_id: r.decodes for r in corpus_pipeline.encode(spark, docs, "").collect()} == {
        1: True, 2: True, 3: True}
    monkeypatch.setattr(corpus_pipeline, "bpe_decode", lambda ids, path: F.lit(""))
    assert {r.doc_id: r.decodes for r in corpus_pipeline.encode(spark, docs, "").collect()} == {
        1: False, 2: True, 3: True}
