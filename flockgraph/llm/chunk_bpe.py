"""Byte-level BPE encoding that reuses chunks shared by many documents.

A rolling hash over the bytes cuts every text where its content says so, so a
passage that several documents share yields the same chunks in each of them.
Spark counts the chunks of the whole corpus; those found more than once, most
repeated bytes first, are encoded once and sent to all tasks, within a fixed
size.  A text then takes the known chunks' tokens and encodes the rest.

A chunk may cut a word, so its tokens are only taken between its first and last
*seam*: a place where a visible ASCII character is followed by a space or line
feed.  No token of a byte-level BPE with this split pattern crosses a seam,
whatever surrounds it, so the stretch between the seams around a join is encoded
anew and the result equals that of the whole text in one piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_SEAM = re.compile(rb"(?<=[\x21-\x7E])[ \n]")
#: A fixed random number per byte value, for the rolling hash.
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_WINDOW = 32


def chunk_ends(text: bytes, mean_bytes: int) -> list[int]:
    """Where content-defined chunks end; the last end is the length of the text.

    Whether a place is fit for a cut depends on the 32 bytes before it only; one
    in ``mean_bytes`` is.  All chunks but the last have a quarter of that at least.
    """
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    span = 1
    while span < _WINDOW:  # doubles the bytes that each position's hash covers
        rolled[span:] += rolled[:-span] << np.uint32(span)
        span *= 2
    ends, last = [], 0
    for cut in (np.flatnonzero(rolled < (1 << 32) // mean_bytes) + 1).tolist():
        if cut - last >= mean_bytes // 4:
            ends.append(last := cut)
    return ends if last == len(text) else [*ends, len(text)]


def _core(chunk: bytes) -> tuple[int, int]:
    """The first and last seam of a chunk; equal if it has no two."""
    found = _SEAM.search(chunk)
    if found is None:
        return 0, 0
    first, last = found.start(), len(chunk)
    while last > first:
        last = max(chunk.rfind(b" ", first, last), chunk.rfind(b"\n", first, last))
        if _SEAM.match(chunk, last):
            break
    return first, last


class ByteBpe:
    """A byte-level BPE tokenizer read from the JSON file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # the vocabulary writes each byte as one printable character
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        moved = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): n
                 for token, n in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of UTF-8 text; special tokens written in it count as such."""
        return self._encoding.encode_to_numpy(text.decode(), allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode(errors="replace")


def encode_with_chunks(text: bytes, tokenizer: ByteBpe, known: dict[int, np.ndarray],
                       mean_bytes: int) -> np.ndarray:
    """The ids of a whole text, taking those of known chunks from ``known``."""
    parts, done, start = [], 0, 0
    for end in chunk_ends(text, mean_bytes) if known else ():
        chunk = text[start:end]
        ids = known.get(xxhash.xxh3_64_intdigest(chunk))
        if ids is not None and len(ids):
            first, last = _core(chunk)
            parts += [tokenizer.encode(text[done:start + first]), ids]
            done = start + last
        start = end
    return np.concatenate([*parts, tokenizer.encode(text[done:])])


@cache
def _tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
        yield doc_id.as_py() or 0, text.as_py() or b""


def _chunks(text: bytes, mean_bytes: int) -> Iterator[tuple[int, bytes]]:
    start = 0
    for end in chunk_ends(text, mean_bytes):
        yield xxhash.xxh3_64_intdigest(text[start:end]), text[start:end]
        start = end


def shared_chunks(docs: DataFrame, path: str, mean_bytes: int = 1024,
                  most: int = 8192) -> dict[int, np.ndarray]:
    """Tokens of the chunks that occur more than once, by the chunk's hash.

    The ``most`` chunks that save the most bytes are encoded, each by the task
    that reads the smallest ``doc_id`` with it.  Chunks of over four times
    ``mean_bytes`` are left out, which bounds the table to ``16 * mean_bytes *
    most`` bytes, and in practice to a tenth of that.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, list[int]] = {}
            for doc_id, text in _documents(batch):
                for key, chunk in _chunks(text, mean_bytes):
                    entry = seen.setdefault(key, [0, len(chunk), doc_id])
                    entry[0] += 1
                    entry[2] = min(entry[2], doc_id)
            keys = np.array(list(seen), dtype=np.uint64).view(np.int64)
            columns = np.array(list(seen.values()), dtype=np.int64).reshape(-1, 3).T
            yield pa.record_batch([pa.array(keys), *map(pa.array, columns)],
                                  names=["chunk", "times", "size", "owner"])

    chosen = (texts.mapInArrow(count, "chunk bigint, times bigint, size bigint, owner bigint")
              .groupBy("chunk")
              .agg(F.sum("times").alias("times"), F.max("size").alias("size"),
                   F.min("owner").alias("owner"))
              .where((F.col("times") > 1) & (F.col("size") <= 4 * mean_bytes))
              .orderBy(F.desc(F.expr("(times - 1) * size")), "chunk").limit(most).collect())
    owned: dict[int, set[int]] = {}
    for row in chosen:
        owned.setdefault(row["owner"], set()).add(row["chunk"] % (1 << 64))
    if not owned:
        return {}
    wanted = docs.sparkSession.sparkContext.broadcast(owned)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for doc_id, text in _documents(batch):
                keys = wanted.value.get(doc_id, ())
                for key, chunk in _chunks(text, mean_bytes) if keys else ():
                    if key in keys and key not in found:
                        first, last = _core(chunk)
                        found[key] = _tokenizer(path).encode(chunk[first:last]).tobytes()
            keys = np.array(list(found), dtype=np.uint64).view(np.int64)
            yield pa.record_batch({"chunk": pa.array(keys),
                                   "ids": pa.array(list(found.values()), pa.binary())})

    encoded = texts.mapInArrow(encode, "chunk bigint, ids binary").dropDuplicates(["chunk"])
    return {row["chunk"] % (1 << 64): np.frombuffer(row["ids"], np.uint32)
            for row in encoded.toLocalIterator()}


def bpe_encode(docs: DataFrame, path: str, mean_bytes: int = 1024, ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` in an ``array<int>`` column ``ids``.

    ``path`` names a byte-level BPE file of the tokenizers library, which every
    executor must be able to open.  A null or empty text has no tokens.  An
    existing column of the new name is replaced; all others stay.
    """
    known = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, path, mean_bytes))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [encode_with_chunks(t.as_py() or b"", _tokenizer(path), known.value, mean_bytes)
                 for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, np.uint32), *found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return docs.withColumn(ids, encode(F.col("text").cast("binary")))


def bpe_decode(ids: Column, path: str) -> Column:
    """The text that an ``array<int>`` column of token ids stands for; null counts as empty."""
    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array([_tokenizer(path).decode(a.values.to_numpy() if a.is_valid else np.empty(0))
                         for a in arrays], pa.string())
    return decode(ids)
