"""Text quality by regularised quadratic discriminant analysis.

A document is described by a few statistics of its words and characters, transformed so that they spread evenly. Good
and bad texts each get a normal distribution over these; the score compares how likely a document is under both.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salespulse.llm.words import lower_slices, string_buffers

#: Kinds of characters that are counted; all other ASCII characters but white space count as symbols.
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "pause": b".,;:'\"-()", "call": b"!?", "line": b"\n"}
STATISTICS = ("words", "word length", "upper case", "digits", "pauses", "calls", "symbols", "lines", "repeats", "variety")

_KIND = np.full(256, len(KINDS) + 1, dtype=np.int64)  # white space and parts of other letters
_KIND[0x21:0x7F] = len(KINDS)
for _number, _members in enumerate(KINDS.values()):
    _KIND[list(_members)] = _number


class Model(NamedTuple):
    """For bad (0) and good (1) texts: the mean, the inverse of the covariance's Cholesky factor, and the part of the
    log density that doesn't depend on the text."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        bad, good = (offset - ((x - mean) @ factor.T)**2 @ np.full(x.shape[1], 0.5)
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def statistics(text: str | Column) -> Column:
    """The statistics of a text column as an array, from whole texts. Null texts count as empty ones."""
    return arrow_udf(_describe, "array<double>")(text)


def fit(labelled: DataFrame, own: float = 0.8, floor: float = 0.02) -> Model | None:
    """Learns from all rows of ``labelled(statistics, good)``; rows with a null in either are left out.

    The covariance of each class is shrunk: ``own`` is its own share, the rest comes from both classes together, and
    ``floor`` is added to every variance, so that a statistic that never varies within a class can't decide alone. None
    without rows of both classes."""
    x = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    pairs = list(itertools.combinations_with_replacement(range(len(x)), 2))
    sums = {r.good: np.array(r[1:], dtype=float) for r in
            labelled.where("statistics IS NOT NULL AND good IS NOT NULL").groupBy("good")
            .agg(F.count("*"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()}  # one row for each class
    if len(sums) < 2:
        return None
    means, covariances, sizes = [], [], np.array([sums[False][0], sums[True][0]])
    for total in (sums[False], sums[True]):
        mean = total[1:len(x) + 1] / total[0]
        square = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, total[len(x) + 1:], strict=True):
            square[i, j] = square[j, i] = value / total[0]
        means.append(mean)
        covariances.append(square - np.outer(mean, mean))
    both = np.einsum("k,kij", sizes / sizes.sum(), np.array(covariances))
    factors = [np.linalg.cholesky(own * c + (1 - own) * both + floor * np.eye(len(x))) for c in covariances]
    offsets = np.log(sizes / sizes.sum()) - [np.log(np.diag(f)).sum() for f in factors]
    return Model(np.array(means), np.array([np.linalg.inv(f) for f in factors]), offsets)


def score(described: str | Column, model: Model | None) -> Column:
    """The probability, from 0 to 1, that a text with these statistics is good; 0.5 without a model."""

    def judge(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        return pa.array(np.full(len(rows), 0.5) if model is None else model.score(x))

    return arrow_udf(judge, "double")(described)


def _describe(texts: pa.Array) -> pa.Array:
    at, data = string_buffers(texts)
    found = np.zeros((len(texts), len(STATISTICS)))
    for begin, end, words in lower_slices(texts):
        size, kinds = np.diff(at[begin: end + 1]), len(KINDS) + 2
        row = np.repeat(np.arange(end - begin), size)
        counts = np.bincount(row * kinds + _KIND[data[at[begin]: at[end]]], minlength=(end - begin) * kinds).reshape(-1, kinds)
        lower, upper, digit, pause, call, line, symbol, _ = counts.T
        n = words.count()
        owner = np.repeat(np.arange(end - begin), n)
        again = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
        order = np.lexsort((words.hash, owner))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=end - begin)
        repeats = np.bincount(owner[1:][again], minlength=end - begin)
        some = n + 1.0
        found[begin:end] = np.stack([
            np.log(some) / 4, np.log1p(size / some), np.sqrt(upper / (lower + upper + 1)), np.sqrt(digit / (size + 1)), np.sqrt(pause / some),
            np.sqrt(call / some), np.sqrt(symbol / some), np.sqrt(line / some), np.sqrt(repeats / some),
            np.log1p(distinct) / np.log(some + 1)], axis=1)
    return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
