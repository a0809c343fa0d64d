"""Byte-level BPE by a segment tree over byte positions.

A text is cut into words by the vocabulary's split pattern, and each word is
merged on its own.  The leaf of a byte position holds the rank of the pair of
tokens that begins there, every inner node the leftmost lowest rank below it.
The root names the next merge, which changes three leaves: long words, such as a
megabyte without a blank, take n log n steps.  Words repeat, so each task keeps
the tokens of those that it has met lately.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabularies of this family split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A place between two words, whatever surrounds it.
_SEAM = re.compile(r"(?<=[!-~])(?= [!-~])")
#: Characters split at once, which bounds memory on long texts.
_BLOCK = 1 << 20
#: Words remembered by a task, and how long they may be.
_KNOWN_WORDS, _KNOWN_LENGTH = 1 << 19, 64
#: The key of a place where no pair can merge.
_NONE = 1 << 62


def _tree(keys: list[int]) -> list[int]:
    """A segment tree as a list: the leaves in its second half, the root at 1, each node the least below it."""
    nodes = keys + keys
    for k in range(len(keys) - 1, 0, -1):
        left, right = nodes[2 * k], nodes[2 * k + 1]
        nodes[k] = left if left < right else right
    return nodes


def _put(nodes: list[int], k: int, key: int) -> None:
    """Changes leaf ``k``, and the nodes above it as far as that alters them."""
    nodes[k] = key
    while k > 1:
        beside = nodes[k ^ 1]
        if beside < key:
            key = beside
        k >>= 1
        if nodes[k] == key:
            break
        nodes[k] = key


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one word: neighbours merge, lowest rank and then leftmost first."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    size, rank_of = len(word), ranks.get
    after = [*range(1, size + 1), size]  # where the next token begins, for positions where one begins
    before = list(range(-1, size))
    # rank << 32 | position: the least key is the leftmost of the lowest ranks
    nodes = _tree([_NONE if (rank := rank_of(word[at:at + 2])) is None or at == size - 1 else rank << 32 | at
                   for at in range(size)])
    while (lowest := nodes[1]) < _NONE:
        at = lowest & 0xFFFFFFFF
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        _put(nodes, size + gone, _NONE)
        rank = rank_of(word[at:after[end]]) if end < size else None
        _put(nodes, size + at, _NONE if rank is None else rank << 32 | at)
        if at:
            at = before[at]
            rank = rank_of(word[at:end])
            _put(nodes, size + at, _NONE if rank is None else rank << 32 | at)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


def _blocks(text: str) -> Iterator[str]:
    """The text in parts of about ``_BLOCK`` characters, cut between words."""
    start = 0
    while len(text) - start > _BLOCK and (seam := _SEAM.search(text, start + _BLOCK)):
        yield text[start:seam.start()]
        start = seam.start()
    yield text[start:] if start else text


class _Words(dict):
    """Packed tokens by word; a word is merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_word(word.encode(), self.ranks), dtype="<u4").tobytes()
        if len(word) <= _KNOWN_LENGTH:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class RankedBpe:
    """A vocabulary in the rank format of tiktoken: a token in base64 and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._words, self._split = _Words(ranks), regex.compile(SPLIT_PATTERN)

    def encode(self, text: str) -> bytes:
        return b"".join(b"".join(map(self._words.__getitem__, self._split.findall(block)))
                        for block in _blocks(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _vocabulary(path: str) -> RankedBpe:
    return RankedBpe(path)


def encode_ranked(text: Column, path: str) -> Column:
    """The tokens of whole texts as binary, four bytes a token (unsigned, little-endian).

    ``path`` names a rank file that every executor can open.  Special tokens
    written in a text are ordinary text.  A null or empty text has no tokens;
    equal texts have equal tokens.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([_vocabulary(path).encode(t.as_py() or "") for t in texts], pa.binary())
    return encode.asNondeterministic()(text)  # so that Spark never computes it twice for one row


def decode_ranked(ids: Column, path: str) -> Column:
    """The bytes that packed tokens stand for; null counts as none."""
    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([_vocabulary(path).decode(p.as_py() or b"") for p in packed], pa.binary())
    return decode(ids)
