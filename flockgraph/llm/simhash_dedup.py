"""Near-duplicate documents by SimHash fingerprints within a few bits.

Two fingerprints that differ in at most ``max_bits`` bits have a common
neighbour half-way between them.  Every distinct fingerprint therefore emits
all variants within half the distance, variants are shuffled together, and
fingerprints that meet on a variant are linked.  Equal fingerprints are
collapsed first, so a variant gathers at most as many rows as it has
neighbours (65 for two bits), however many copies a text has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockgraph.llm.components import connected_components
from flockgraph.operators.iterate import materialize

#: Shingles hashed before their bits are counted, which bounds memory on long texts.
_CHUNK = 1 << 16


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: len(words) - size + 1]
    stops = (ends[size - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(line[a:b], seed) for a, b in
                           zip(starts[at:at + _CHUNK], stops[at:at + _CHUNK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    major = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(major.view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text, as a bigint that holds the bits.

    ASCII letters are lower-cased and words split at ASCII white space; a bit
    is set if more than half of the shingles' XXH64 hashes have it set.  A text
    shorter than a shingle is one shingle; without words (or null) it is 0.
    """
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or b"", shingle_words, seed) for t in texts],
                        pa.int64())
    return fingerprints(text.cast("binary"))


def _masks(radius: int) -> list[int]:
    """All 64-bit patterns with at most ``radius`` bits set, as signed integers."""
    found = [sum(1 << b for b in bits)
             for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``max_bits``.

    ``fingerprints`` has one bigint column without repeats.  On each variant,
    the smallest fingerprint within ``max_bits // 2`` is linked to every other
    one that reaches the variant: the same components as all pairs give, from a
    number of rows in proportion to the fingerprints.
    """
    fp = fingerprints.columns[0]
    near = max_bits // 2
    meet = Window.partitionBy("variant")
    return (fingerprints
            .select(fp, F.explode(F.array(*map(F.lit, _masks(max_bits - near)))).alias("mask"))
            # the mask is mostly zeros and packs better than a second fingerprint
            .select(F.col(fp).bitwiseXOR(F.col("mask")).alias("variant"), "mask")
            .withColumn("own", F.col("variant").bitwiseXOR(F.col("mask")))
            .withColumn("hub", F.min(F.when(F.bit_count("mask") <= near, F.col("own"))).over(meet))
            .where((F.col("own") != F.col("hub"))
                   & (F.bit_count(F.col("own").bitwiseXOR(F.col("hub"))) <= max_bits))
            .select("own", "hub").distinct())


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``, a row for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Texts that are null
    or have no words share fingerprint 0 and link like any other.  Repeated rows
    stay repeated; a null ``doc_id`` stays null and belongs to the component of
    its text.  Other columns are ignored; no rows give no rows.
    """
    marked = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")),
                         "simhash")
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    rooted = classes.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    smallest = rooted.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, F.col("root") == F.col("of")).select(
        F.col("fp").alias("class"), "component_id")
    return marked.join(named, F.col("fp") == F.col("class"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, with all columns of ``docs``.

    The one with the smallest ``doc_id`` stays, once if rows repeat its id.  Rows
    with a null ``doc_id`` all stay, as nothing tells them apart.
    """
    parts = simhash_components(docs, shingle_words, max_bits)
    kept = parts.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    once = docs.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where("doc_id is null"))
