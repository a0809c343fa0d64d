"""Quality scores from how well a text compresses with good and with bad examples.

Two zstandard dictionaries are built from labelled texts, one from good and one
from bad ones.  A text like the good examples becomes smaller with the first
dictionary than with the second; the difference in size, relative to the sum,
is turned into a probability by logistic calibration on other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Bytes compressed at once.  Whole texts are compressed, in blocks this short, so
#: that matches come from the dictionary rather than from the text itself.
BLOCK_BYTES = 1024


def _blocks(text: bytes) -> list[bytes]:
    return [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)] or [b""]


def _contrast(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    blocks = _blocks(text)
    with_good = sum(len(good.compress(b)) for b in blocks)
    with_bad = sum(len(bad.compress(b)) for b in blocks)
    return (with_bad - with_good) / (with_bad + with_good)


def _compressor(dictionary: bytes, level: int = 3) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the logistic curve over the difference they make."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def contrast(self, text: Column) -> Column:
        """How much smaller whole texts get with good examples: above 0 like good ones."""
        good, bad = self.good, self.bad

        @F.arrow_udf("double")
        def contrasts(texts: pa.Array) -> pa.Array:
            with_good, with_bad = _compressor(good), _compressor(bad)
            return pa.array([_contrast(t.as_py() or b"", with_good, with_bad) for t in texts],
                            pa.float64())
        return contrasts(text.cast("binary"))

    def score(self, text: Column) -> Column:
        """The probability that a text is good; null texts count as empty."""
        return 1 / (1 + F.exp(-(self.slope * self.contrast(text) + self.offset)))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes trained on the texts' blocks."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"\n".join(texts)[:size]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method; both labels weigh the same."""
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    features, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ beta))
        gradient = features.T @ (weight * (y - p)) - 1e-6 * beta
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def fit_compression(docs: DataFrame, labels: DataFrame, per_label: int = 1500,
                    dictionary_bytes: int = 1 << 17, longest: int = 1 << 16) -> CompressionClassifier:
    """Learns from ``docs`` (``doc_id, text``) as ``labels`` (``doc_id, quality``) marks them.

    Uses at most ``per_label`` documents of each label, 1 for good and 0 for bad,
    chosen by the hash of their id: half of them fill the dictionaries, the
    other half calibrate the score.  Learning leaves out null texts, other labels
    and texts of over ``longest`` bytes, so ``2 * per_label * longest`` bytes at most
    reach the driver.  A repeated document counts once; its rows score alike.
    Without texts of both labels every text scores 0.5.
    """
    chosen = reduce(DataFrame.union, [
        labels.where(F.col("quality") == label).select("doc_id", "quality").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (1, 0)])
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").collect())
    texts = {label: [r["text"].encode() for r in rows if r["quality"] == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return CompressionClassifier(b"", b"", 0.0, 0.0)
    good, bad = (_dictionary(texts[label][::2], dictionary_bytes) for label in (1, 0))
    x, y = [], []
    with_good, with_bad = _compressor(good), _compressor(bad)
    for label, own in texts.items():
        x += [_contrast(t, with_good, with_bad) for t in own[1::2]]
        y += [label] * len(own[1::2])
    return CompressionClassifier(good, bad, *_logistic(np.array(x), np.array(y)))
