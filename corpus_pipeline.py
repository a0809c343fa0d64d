"""Prepares a corpus for training: one pass of filters over ``documents``, then tokens.

``STAGES`` names the stages in order.  Each is a function of the session, the
documents that the stage before kept, and the tables folder; ``run`` writes each
result to shared storage and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.config import new_work_dir
from flockgraph.llm.chunk_bpe import bpe_decode, bpe_encode
from flockgraph.llm.corpus_queries import tokenizer_file
from flockgraph.llm.quality_rules import keep_good
from flockgraph.llm.secret_scan import SecretLedger, find_secrets, redact
from flockgraph.llm.simhash_dedup import drop_near_copies
from flockgraph.llm.source_mixing import mix_sources, source_rates
from flockgraph.operators.iterate import materialize_at, release
from flockgraph.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the weakly supervised quality rules reject; short ones are not bad as such."""
    return keep_good(docs, least_words=1)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts; all documents stay, others unchanged."""
    found = find_secrets(docs, SecretLedger(spark, new_work_dir(spark, "secrets")))
    clean = found.withColumn("text", redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") == 0, F.col("n_chars")).otherwise(
        F.char_length("text"))).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that large sources weigh less, and shuffles the corpus."""
    return mix_sources(docs, source_rates(docs, temperature=0.5)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text (null counts as empty)."""
    tokens = bpe_encode(docs.select("doc_id", "text"), tokenizer_file())
    text = F.coalesce(F.col("text"), F.lit(""))
    return tokens.select("doc_id", "ids", (bpe_decode(F.col("ids"), tokenizer_file()) == text).alias("decodes"))


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicate removal", drop_copies),
    ("secret redaction", redact_secrets),
    ("source mixing", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; returns the last one's rows.

    A stage's files go as soon as the next stage has written its own.
    """
    docs, done = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        docs, path = materialize_at(stage(spark, docs, tables_dir), name.replace(" ", "_"))
        if done:
            release(spark, done)
        done = path
    return docs
