"""The corpus operators with production settings over the tables of a folder.

Each function takes the session and the folder and returns one row per document,
page or vector.  Results that would repeat whole texts are given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.config import new_work_dir
from flockgraph.llm.chunk_bpe import bpe_decode, bpe_encode
from flockgraph.llm.compression_quality import fit_compression
from flockgraph.llm.embedding_links import embedding_components
from flockgraph.llm.hard_negatives import mine_hard_negatives
from flockgraph.llm.html_wrappers import extract_main_text
from flockgraph.llm.quality_rules import judge_counts, text_counts
from flockgraph.llm.secret_scan import RULES, SecretLedger, find_secrets
from flockgraph.llm.sharding import shuffle_to_shards
from flockgraph.llm.simhash_dedup import simhash_components
from flockgraph.llm.source_mixing import mix_sources, source_rates
from flockgraph.llm.tree_bpe import decode_ranked, encode_ranked
from flockgraph.llm.url_filter import UrlRule, judge_urls
from flockgraph.llm.whitening import fit_whitening
from flockgraph.operators.iterate import materialize
from flockgraph.sources.tables import read_table

#: Sites that are wanted or not, by host (with all subdomains) and start of path.
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rank_file() -> str:
    """The same vocabulary as ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def whole_numbers(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Valid rows of ``embeddings`` with ``vector``: each component times ``scale``, rounded down, plus ``offset``.

    Rows whose embedding is null, or holds a null or non-finite component, are left out.
    """
    valid = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(valid).withColumn("vector", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale) + offset)).drop("embedding")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of a uniformly random order, with text digests."""
    sharded = shuffle_to_shards(read_table(spark, tables_dir, "documents"), shards=8)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets each document holds and where, from a new ledger."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, SecretLedger(spark, new_work_dir(spark, "secrets")), path="doc_id")
    secrets = F.col("secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spans = F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[number(rule.kind) for rule in RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated or dropped so that large sources weigh less, in random order.

    A source's share goes with the square root of its size; the number of
    documents stays the same on average.
    """
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, source_rates(docs, temperature=0.5))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash of three-word shingles differs by two bits or less."""
    return simhash_components(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_components(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from two thirds of the labelled ones.

    Documents whose ``doc_id`` has a CRC-32 of 1 modulo 3 are held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = fit_compression(docs, labels)
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of each document, with digests of the ids and of their decoding."""
    path = tokenizer or tokenizer_file()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = F.col("ids")
    return bpe_encode(docs, path).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe_decode(ids, path), 256).alias("decoded_sha256"))


def document_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over each document's text, and whether weakly supervised rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    counted = materialize(docs.select("doc_id", text_counts(F.col("text")).alias("counts")), "text_counts")
    return judge_counts(counted).select("doc_id", *[f"counts.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the 16 leading principal components, one component a row.

    Embeddings are put on a grid of 1/64 first, so that counts, sums and deviations are exact.
    """
    vectors = whole_numbers(read_table(spark, tables_dir, "embeddings"), scale=64, offset=1_000_000)
    model = fit_whitening(vectors.select("vector"), components=16)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    explained = F.lit((model.variances / model.total).tolist() if model.total else []).cast("array<double>")
    return vectors.select("vec_id", model.deviation(F.col("vector")).try_cast("bigint").alias("deviation"),
                          F.posexplode(model.whiten(F.col("vector"))).alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_ranked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document by the rank file, with digests of the ids and of the decoded bytes."""
    path = rank_file()
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", encode_ranked(F.col("text"), path).alias("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ranked(F.col("ids"), path), 256).alias("decoded_sha256"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, by labels of which every seventh is made wrong.

    The wrong labels stand for the noise of real ones.
    """
    vectors = whole_numbers(read_table(spark, tables_dir, "embeddings"), scale=256)
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", noisy), is_anchor=F.col("vec_id") % 100 == 0)
