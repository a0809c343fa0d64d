"""A uniformly shuffled corpus in shards whose sizes are equal to one row.

A random permutation of all rows can be drawn in parts (Sanders, "Random
Permutations on Distributed, External and Hierarchical Memory", 1998): first how
many rows go from each input partition to each target, which follows the
multivariate hypergeometric distribution; then which rows, by permuting each
partition on its own; and after the exchange, their order within each target.
Every order of the whole corpus is equally likely, and target sizes are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize

#: NumPy draws from fewer rows than this only.
_NUMPY_TOTAL = 1_000_000_000


def target_sizes(rows: int, shards: int, block_rows: int) -> np.ndarray:
    """Rows of each block, shard by shard: an array of ``shards`` lines.

    Shards differ by one row at most, and so do the blocks of all shards.  A
    block, which one task sorts, has ``block_rows`` rows at most.
    """
    even = lambda n, parts: np.full(parts, n // parts) + (np.arange(parts) < n % parts)
    blocks = max(1, -(-(-(-rows // shards)) // block_rows))
    return np.array([even(int(n), blocks) for n in even(rows, shards)])


def draw_hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``good`` and ``bad`` ones without replacement, are good.

    Inverts the distribution around its mode.  Probabilities follow from their
    ratios to the mode's, so they stay exact for any number of rows; what lies
    beyond the range is rarer than the smallest step of a random number.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    width = int(12 * (drawn * (good / total) * (bad / total)) ** 0.5) + 60
    low, high = max(low, mode - width), min(high, mode + width)
    k = np.arange(low, high, dtype=np.float64)
    ratio = (good - k) * (drawn - k) / ((k + 1) * (bad - drawn + k + 1))  # of k + 1 to k
    at = mode - low
    weights = np.concatenate([np.cumprod(1 / ratio[:at][::-1])[::-1], [1.0], np.cumprod(ratio[at:])])
    sums = np.cumsum(weights)
    return low + int(np.searchsorted(sums, random.random() * sums[-1], side="right"))


def _deal(random: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` go to each target with ``left`` free places."""
    total = int(left.sum())
    if total < _NUMPY_TOTAL:
        return random.multivariate_hypergeometric(left, rows, method="marginals")
    if len(left) == 1:
        return np.array([rows])
    half = len(left) // 2
    good = int(left[:half].sum())
    first = draw_hypergeometric(random, good, total - good, rows)
    return np.concatenate([_deal(random, left[:half], first), _deal(random, left[half:], rows - first)])


def communication_matrix(sources: list[int], targets: np.ndarray, seed: int) -> np.ndarray:
    """How many rows go from each source (a line) to each target, drawn at random.

    Lines add up to ``sources`` and columns to ``targets``.
    """
    random, left = np.random.default_rng([seed, 0]), targets.astype(np.int64).copy()
    matrix = np.zeros((len(sources), len(left)), dtype=np.int64)
    for line, rows in zip(matrix, sources, strict=True):
        line[:] = _deal(random, left, rows)
        left -= line
    return matrix


def shuffle_to_shards(docs: DataFrame, shards: int = 8, seed: int = 42,
                      block_rows: int = 50_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place within it (from 0, without gaps).

    Shards are blocks of a uniformly random order of all rows; their sizes differ
    by one at most, whatever the rows hold.  Nulls and repeated rows are rows like
    any other.  Columns named ``shard`` or ``slot`` are replaced.  With fewer rows
    than shards some shards are empty.

    The rows are first written to shared storage with their partition and place,
    so that a task that runs again deals the same rows to the same shards.  The
    driver holds one number for each pair of partition and block.
    """
    place = F.monotonically_increasing_id()
    staged = materialize(docs.drop("shard", "slot").withColumns({
        "_part": F.shiftright(place, 33).cast("int"),
        "_place": place.bitwiseAND(F.lit((1 << 33) - 1))}), "sharding")
    counts = {r["_part"]: r["count"] for r in staged.groupBy("_part").count().collect()}
    sizes = target_sizes(sum(counts.values()), shards, block_rows)
    parts = sorted(counts)
    matrix = communication_matrix([counts[p] for p in parts], sizes.ravel(), seed)
    lines = staged.sparkSession.sparkContext.broadcast(dict(zip(parts, matrix, strict=True)))

    @F.arrow_udf("int")
    def block(part: pa.Array, at: pa.Array) -> pa.Array:
        part, at = part.to_numpy(), at.to_numpy()
        dealt = np.empty(len(part), dtype=np.int32)
        for p in np.unique(part):
            line = lines.value[int(p)]
            order = np.repeat(np.arange(len(line), dtype=np.int32), line)
            np.random.default_rng([seed, 1, int(p)]).shuffle(order)
            dealt[part == p] = order[at[part == p]]
        return pa.array(dealt)

    before = np.cumsum(np.hstack([np.zeros((shards, 1), np.int64), sizes[:, :-1]]), axis=1).ravel()
    starts = F.array(*[F.lit(int(n)) for n in before])
    order = Window.partitionBy("_block").orderBy(
        F.xxhash64(F.lit(seed), "_part", "_place"), "_part", "_place")
    return (staged.withColumn("_block", block("_part", "_place"))
            .withColumn("slot", (F.row_number().over(order) - 1 + starts[F.col("_block")]).cast("bigint"))
            .withColumn("shard", F.floor(F.col("_block") / sizes.shape[1]).cast("int"))
            .drop("_part", "_place", "_block"))
