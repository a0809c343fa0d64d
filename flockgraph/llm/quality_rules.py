"""Quality filtering of documents by weakly supervised rules.

Counts over the words and lines of a text feed simple rules; each rule votes
for keeping, votes against, or abstains.  Instead of demanding that all rules
pass, expectation-maximisation estimates how accurate each rule is from how the
rules agree over the whole corpus, and a document is kept if the probability
that it is good, given its votes, is at least one half.  No labels are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_plain_words", "n_upper_words")

#: Rules by name: when one votes for a document, and when against; else it abstains.
RULES = {
    "length": (lambda c: c.n_words >= 50, lambda c: c.n_words < 20),
    "word_length": (lambda c: c.word_chars.between(2.5 * c.n_words, 10 * c.n_words),
                    lambda c: ~c.word_chars.between(2 * c.n_words, 14 * c.n_words)),
    "symbols": (lambda c: c.n_symbols <= 0.02 * c.n_words, lambda c: c.n_symbols > 0.1 * c.n_words),
    "plain_words": (lambda c: c.n_plain_words >= 0.8 * c.n_words,
                    lambda c: c.n_plain_words < 0.6 * c.n_words),
    "capitals": (lambda c: c.n_upper_words <= 0.2 * c.n_words,
                 lambda c: c.n_upper_words > 0.5 * c.n_words),
    "repeated_lines": (lambda c: c.n_dup_lines <= 0.1 * c.n_lines,
                       lambda c: c.n_dup_lines > 0.3 * c.n_lines),
    "repeated_words": (lambda c: c.n_repeat_words <= 0.15 * c.n_words,
                       lambda c: c.n_repeat_words > 0.4 * c.n_words),
}


def _repeat_words(words: list[str]) -> int:
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words), dtype=bool)
    at = np.flatnonzero([times[w] > 1 for w in windows])
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def _counts(text: str) -> tuple[int, ...]:
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (len(words), sum(map(len, words)), len(_SYMBOL.findall(text)),
            len(lines) - len(set(lines)), _repeat_words(words), len(lines),
            sum(w.isalpha() or w[:-1].isalpha() for w in words), sum(map(str.isupper, words)))


def text_counts(text: Column) -> Column:
    """A struct of bigint counts over a whole text; a null text counts as empty.

    ``n_words`` words split at ASCII white space, ``word_chars`` code points in
    them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words in three-word
    windows found more than once, ``n_lines`` lines with a word,
    ``n_plain_words`` words of letters with at most one other character after them,
    ``n_upper_words`` words in capitals.
    """
    @F.arrow_udf(", ".join(f"{name} bigint" for name in _COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = [_counts(t.as_py() or "") for t in texts]
        columns = zip(*rows, strict=True) if rows else [()] * len(_COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(_COUNTS))
    return counts(text)


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and how each rule votes on good and on bad ones.

    ``weights`` has a line for each rule: how much its vote against, its
    abstention and its vote for a document change the log-odds of being good.
    """

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def posterior(self, votes: Column) -> Column:
        """The probability that a document with these votes is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for k, (against, none, support) in enumerate(self.weights):
            odds += F.when(votes[k] < 0, against).when(votes[k] > 0, support).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def rule_votes(counts: Column) -> Column:
    """An array with each rule's vote: 1 for the document, -1 against it, 0 abstains."""
    fields = SimpleNamespace(**{name: counts[name] for name in _COUNTS})
    return F.array(*[F.when(bad(fields), -1).when(good(fields), 1).otherwise(0)
                     for good, bad in RULES.values()])


def fit_votes(votes: DataFrame, rounds: int = 200) -> VoteModel:
    """Estimates how reliable the rules are from one column of vote arrays.

    Expectation-maximisation for rules that err independently (Dawid and Skene,
    1979).  All documents count: Spark adds them up by vote pattern, and only
    the patterns (at most ``3 ** len(RULES)``) reach the driver.  It starts from
    documents without a vote against them as good, which tells good from bad; a
    vote for a document never lowers its odds, and one against never raises them.
    """
    patterns = votes.groupBy(F.col(votes.columns[0]).alias("votes")).count().collect()
    vote = np.array([p["votes"] for p in patterns], dtype=int).reshape(-1, len(RULES))
    times = np.array([p["count"] for p in patterns], dtype=float)
    cast = np.stack([vote == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, rule, vote
    good = np.where((vote < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        # one imagined document for each vote keeps unused votes defined
        share = [np.einsum("p,prv->rv", times * p, cast) + 1 for p in (good, 1 - good)]
        weights = np.log(share[0] / share[0].sum(axis=1, keepdims=True)
                         / (share[1] / share[1].sum(axis=1, keepdims=True)))
        weights[:, 0], weights[:, 2] = np.minimum(weights[:, 0], 0), np.maximum(weights[:, 2], 0)
        prior = (times @ good + 1) / (times.sum() + 2)
        odds = math.log(prior / (1 - prior)) + np.einsum("prv,rv->p", cast, weights)
        good = 1 / (1 + np.exp(-odds))
    return VoteModel(float(prior), tuple(map(tuple, weights.tolist())))


def judge_counts(counted: DataFrame, counts: str = "counts", least_words: int = 50) -> DataFrame:
    """``counted`` with the verdict in the struct column ``counts`` of ``text_counts``.

    Adds ``base_failed`` (fewer than ``least_words`` words, or more than half of the words
    repeated in three-word windows), ``good`` (the probability from the votes) and
    ``kept`` (not failed, and ``good`` at least 0.5) to the struct.  How reliable
    the rules are comes from all rows, so ``counted`` is read twice.
    """
    own = F.col(counts)
    votes = rule_votes(own)
    model = fit_votes(counted.select(votes.alias("votes")))
    failed = (own["n_words"] < least_words) | (100 * own["n_repeat_words"] > 50 * own["n_words"])
    good = model.posterior(votes)
    return counted.withColumn(counts, F.struct(
        *[own[name].alias(name) for name in _COUNTS], failed.alias("base_failed"),
        good.alias("good"), (~failed & (good >= 0.5)).alias("kept")))


def keep_good(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Repeated rows share their verdict.  Texts with fewer than ``least_words`` words
    go, null and empty ones among them.
    """
    counted = materialize(  # with the texts, which cost less to write than to count again
        docs.select(F.struct("*").alias("doc"), text_counts(F.col("text")).alias("counts")), "counted_documents")
    return judge_counts(counted, least_words=least_words).where("counts.kept").select("doc.*")
