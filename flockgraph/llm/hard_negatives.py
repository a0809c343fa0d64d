"""Hard negatives: for an anchor and a positive, the best rows of other labels that score well below it.

Scores are inner products.  Every vector is stored with the mean and the
deviation of each of its segments.  For two segments of ``n`` components, the
product of the means plus or minus the product of the deviations, times ``n``,
bounds their inner product, and the sum over segments bounds the score.  Coarse
segments are tried first and halved where they do not rule a pair out; what is
left is scored exactly.

Anchors and rows are dealt into tiles of bounded size by hash, so a common label
or a repeated vector burdens no task, and no pair is ever a row of a table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize

#: Components in the finest segments, and how often two neighbours are joined to coarser ones.
SEGMENT, LEVELS = 2, 3
#: Anchors and rows compared at once.
_ANCHORS, _ROWS = 512, 2048


def summarise(vectors: np.ndarray, segment: int = SEGMENT) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the deviation of each segment, a vector on each line."""
    parts = vectors.reshape(len(vectors), -1, segment).astype(float)
    return parts.mean(axis=2), parts.std(axis=2)


def _coarser(means: np.ndarray, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for segments of twice the length."""
    a, b = means[:, ::2], means[:, 1::2]
    spread = (deviations[:, ::2] ** 2 + deviations[:, 1::2] ** 2) / 2 + ((a - b) / 2) ** 2
    return (a + b) / 2, np.sqrt(spread)


class _Side:
    """The vectors on one side of a tile, with their summaries from coarse to fine."""

    def __init__(self, table: pa.Table, size: int):
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        levels = [tuple(table[name].combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
                        for name in ("means", "deviations"))]
        for _ in range(LEVELS):
            levels.append(_coarser(*levels[-1]))
        self.levels = levels[::-1]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def search_tile(anchors: _Side, rows: _Side, low: np.ndarray, high: np.ndarray, same_label: bool,
                keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best rows for each band of each anchor: anchor, band, row id and score.

    ``low`` and ``high`` (a line for each anchor) are the lowest and highest scores
    of its bands.  A row must have the anchor's label or, without ``same_label``,
    another one; an anchor never finds itself.
    """
    least = low.copy()  # what a row must reach to be among the best
    best = [np.empty(0, np.int64)] * 4
    segments = SEGMENT << np.arange(LEVELS, -1, -1)
    for top in range(0, len(anchors.ids), _ANCHORS):
        mine = slice(top, top + _ANCHORS)
        for at in range(0, len(rows.ids), _ROWS):
            theirs = slice(at, at + _ROWS)
            open_pairs = (anchors.labels[mine, None] == rows.labels[theirs]) == same_label
            open_pairs &= anchors.ids[mine, None] != rows.ids[theirs]
            floor, ceiling = least[mine].min(axis=1), high[mine].max(axis=1)
            for length, (means, deviations), (their_means, their_deviations) in zip(
                    segments, anchors.levels, rows.levels, strict=True):
                if not open_pairs.any():
                    break
                middle = length * (means[mine] @ their_means[theirs].T)
                reach = length * (deviations[mine] @ their_deviations[theirs].T) * (1 + 1e-9) + 0.5
                reach += 1e-9 * np.abs(middle)
                open_pairs &= (middle + reach >= floor[:, None]) & (middle - reach <= ceiling[:, None])
            lines, columns = open_pairs.any(axis=1).nonzero()[0], open_pairs.any(axis=0).nonzero()[0]
            if not len(lines):
                continue
            scores = _scores(anchors.vectors[mine][lines], rows.vectors[theirs][columns])
            open_pairs = open_pairs[np.ix_(lines, columns)]
            for band in range(low.shape[1]):
                fits = (open_pairs & (scores >= least[mine][lines, band, None])
                        & (scores <= high[mine][lines, band, None]))
                line, column = fits.nonzero()
                if len(line):
                    found = (top + lines[line], np.full(len(line), band), rows.ids[theirs][columns[column]],
                             scores[line, column])
                    best = [np.concatenate(both) for both in zip(best, found, strict=True)]
            best = _keep_best(best, keep, low.shape[1], least)
    return tuple(best)


def _keep_best(found: list[np.ndarray], keep: int, bands: int, least: np.ndarray) -> list[np.ndarray]:
    """The best of each band, higher scores and then smaller ids first; raises ``least`` where a band is full."""
    anchor, band, row, score = found
    order = np.lexsort((row, -score, band, anchor))
    group = (anchor * bands + band)[order]
    first = np.searchsorted(group, group)
    rank = np.arange(len(group)) - first
    last = order[rank == keep - 1]
    least[anchor[last], band[last]] = score[last]
    order = order[rank < keep]
    return [column[order] for column in found]


def _search(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], size: int, same_label: bool,
            keep: int, tile: tuple[int, int]) -> DataFrame:
    """``anchor_id, band, found_id, score, place`` of the ``keep`` best rows in each of an anchor's ``bands``."""
    across, down = (max(1, math.ceil(count / most)) for count, most in zip(counts, tile, strict=True))

    def dealt(side: DataFrame, own: str, parts: int, met: str, met_parts: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(met, F.explode(F.sequence(F.lit(0), F.lit(met_parts - 1)))))

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        ends = left["bands"].combine_chunks()
        low, high = (ends.flatten().field(name).to_numpy().reshape(len(left), -1) for name in ("low", "high"))
        mine = _Side(left, size)
        anchor, band, row, score = search_tile(mine, _Side(right, size), low, high, same_label, keep)
        return pa.table({"anchor_id": mine.ids[anchor], "band": band, "found_id": row, "score": score})

    asking = anchors.toDF(*anchors.columns)  # columns of its own, although both sides read the same table
    tiles = dealt(asking, "line", across, "column", down).groupBy("line", "column").cogroup(
        dealt(rows, "column", down, "line", across).groupBy("line", "column"))
    found = tiles.applyInArrow(join, "anchor_id bigint, band bigint, found_id bigint, score bigint")
    ranked = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), tile: tuple[int, int] = (4096, 8192)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, a whole number as ``label``, and ``vector``, an ``array<bigint>`` whose
    inner products fit a bigint.  ``is_anchor`` picks the anchors by ``vec_id``.  An
    anchor's positives are its best other rows of the same label; for each, the
    negatives are the best rows of another label that score between ``band`` percent
    of the positive.  Higher scores come first, then smaller ids; ``rank`` counts
    from 1.

    Rows with a null in any of the three take no part, nor do vectors that hold
    nulls.  Rows that share an id count once, by their smallest label and vector.
    Shorter vectors count as if zeros followed.  ``tile`` bounds the anchors and the
    rows of a task; it changes the work, not the result.
    """
    valid = vectors.where(F.forall("vector", lambda x: x.isNotNull()) & F.col("label").isNotNull()
                          & F.col("vec_id").isNotNull())
    once = materialize(valid.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                       .select("vec_id", "row.*"), "labelled_vectors")
    count, anchor_count, longest = once.agg(
        F.count("*"), F.count_if(is_anchor), F.max(F.size("vector"))).first()
    unit = SEGMENT << LEVELS
    size = max(1, math.ceil((longest or 0) / unit)) * unit

    @F.arrow_udf("struct<means:array<double>,deviations:array<double>>")
    def summaries(filled: pa.Array) -> pa.Array:
        found = summarise(filled.flatten().to_numpy().reshape(-1, size))
        ends = pa.array(np.arange(len(filled) + 1, dtype=np.int32) * (size // SEGMENT))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(part.ravel()))
                                           for part in found], ["means", "deviations"])

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector")))
    rows = materialize(once.withColumn("vector", filled).withColumn("summary", summaries("vector"))
                       .select("vec_id", F.col("label").cast("bigint").alias("label"), "vector", "summary.*"),
                       "summarised_vectors")
    anchors = rows.where(is_anchor)
    counts = (anchor_count, count)

    def span(low: Column, high: Column) -> Column:
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    everything = F.array(span(F.lit(-(1 << 62)), F.lit(1 << 62)))
    best = materialize(_search(anchors.withColumn("bands", everything), rows, counts, size, True, positives, tile)
                       .select("anchor_id", F.col("place").alias("nth"), F.col("found_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), "positives")
    # the bands of an anchor stand in the order of its positives
    bands = best.groupBy("anchor_id").agg(F.array(*[
        F.max(F.when(F.col("nth") == n, F.col("positive_score"))) for n in range(1, positives + 1)]).alias("scores"))
    nothing = span(F.lit(1 << 62), F.lit(-(1 << 62)))  # for missing positives and those with a score below zero
    limits = F.transform("scores", lambda s: F.when(s >= 0, span(
        F.call_function("div", band[0] * s + 99, F.lit(100)), F.call_function("div", band[1] * s, F.lit(100))
    )).otherwise(nothing))
    asked = anchors.join(bands, F.col("vec_id") == F.col("anchor_id")).withColumn("bands", limits).drop(
        "anchor_id", "scores")
    found = _search(asked, rows, counts, size, False, negatives, tile).withColumnsRenamed(
        {"found_id": "negative_id", "score": "negative_score", "place": "rank"})
    return best.join(found.withColumn("nth", F.col("band") + 1).drop("band"), ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
        "positive_score", "negative_score")
