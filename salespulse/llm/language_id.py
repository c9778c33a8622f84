"""Language identification in two steps: the language family, then the language within it.

Texts are described by the frequencies of their three-byte sequences. Linear support vector machines, one for each
pair of classes, choose the family, and then among the related languages of that family.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salespulse.llm.tables import in_small_batches
from salespulse.llm.words import SLICE_BYTES, string_buffers

UNDETERMINED = "und"
FEATURES = 4096

#: Families of languages, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "pl": "slavic", "cs": "slavic", "sk": "slavic", "ru": "slavic", "uk": "slavic", "bg": "slavic",
}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True


class Machines(NamedTuple):
    """One machine for each pair of classes: positive values speak for the first of the pair."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    biases: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the class with the most votes, the sum of margins deciding ties, and how sure its
        closest contest was, from 0 to 1."""
        n = len(self.classes)
        votes, least = np.zeros((len(x), n)), np.full((len(x), n), np.inf)
        for (a, b), value in zip(self.pairs, (x @ self.weights + self.biases).T, strict=True):
            for c, margin in ((a, value), (b, -value)):
                votes[:, c] += (margin > 0) + 1e-3 * np.tanh(margin)
                least[:, c] = np.minimum(least[:, c], margin)
        best = votes.argmax(axis=1)
        margin = np.clip(least[np.arange(len(x)), best], -30, 30)
        return best, 1 / (1 + np.exp(-3 * margin))


class Model(NamedTuple):
    families: Machines
    languages: list[Machines]


def fit(labelled: DataFrame, per_language: int = 400, families: Mapping[str, str] = FAMILIES) -> Model | None:
    """Learns from ``labelled(doc_id, text, lang)``: about ``per_language`` texts of each language, drawn by a hash of
    doc_id. Rows without a text or a language are left out. None if there is nothing to learn from."""
    labelled = in_small_batches(labelled).where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    table = drawn.select("lang", arrow_udf(_features, "binary")("text").alias("x")).toArrow()
    lang = np.array(table.column("lang").to_pylist())
    x = np.stack([np.frombuffer(v.as_buffer(), np.float32) for v in table.column("x")]) if len(lang) else np.zeros((0, FEATURES))
    family = np.array([families.get(c, c) for c in lang])
    names = sorted({families.get(c, c) for c in counts})
    return Model(_machines(x, family, names),
                 [_machines(x, lang, sorted(c for c in counts if families.get(c, c) == name)) for name in names])


def language(text: str | Column, model: Model | None) -> Column:
    """``lang_pred, score`` of a text column. A null text and one without letters are ``und`` with score 0, as is
    every text if there is no model. The score tells how clear the decision was, from 0 to 1."""

    def predict(texts: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        for begin, end, x, letters in _slices(texts):
            if model is None or not letters.any():
                continue
            family, sure = model.families.choose(x)
            for f, machines in enumerate(model.languages):
                rows = np.flatnonzero((family == f) & letters)
                if len(rows):
                    best, own = machines.choose(x[rows])
                    names[begin + rows] = np.array(machines.classes, dtype=object)[best]
                    score[begin + rows] = sure[rows] * own
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return arrow_udf(predict, "lang_pred string, score double")(text)


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([row.astype(np.float32).tobytes() for _, _, x, _ in _slices(texts) for row in x], pa.binary())


def _slices(texts: pa.Array):
    """For runs of texts: their bounds, a row of features of length 1 for each, and which ones have letters."""
    at, data = string_buffers(texts)
    begin, n = 0, len(at) - 1
    while begin < n:
        end = min(begin + 256, max(begin + 1, int(np.searchsorted(at, at[begin] + SLICE_BYTES, "right")) - 1), n)
        part, size = _LOWER[data[at[begin]: at[end]]], np.diff(at[begin: end + 1])
        row = np.repeat(np.arange(end - begin, dtype=np.uint32), size)
        has = np.bincount(row[_LETTER[part]], minlength=end - begin) > 0
        for i in np.flatnonzero(~has & (size > 0)):  # perhaps letters of another script
            has[i] = any(map(str.isalpha, data[at[begin + i]: at[begin + i + 1]].tobytes().decode()))
        counts = np.zeros((end - begin) * FEATURES)
        if len(part) > 2:
            key = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
            same = row[2:] == row[:-2]
            counts = np.bincount((row[2:] * np.uint32(FEATURES) + key)[same], minlength=len(counts))
        x = np.sqrt(counts.reshape(end - begin, FEATURES))
        yield begin, end, x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12), has
        begin = end


def _machines(x: np.ndarray, label: np.ndarray, classes: list[str]) -> Machines:
    pairs = [(a, b) for a in range(len(classes)) for b in range(a + 1, len(classes))]
    found = [_support_vectors(x[(label == classes[a]) | (label == classes[b])], label[(label == classes[a]) | (label == classes[b])] == classes[a])
             for a, b in pairs]
    weights = np.stack([w for w, _ in found], axis=1) if found else np.zeros((FEATURES, 0))
    return Machines(classes, pairs, weights, np.array([b for _, b in found]))


def _support_vectors(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, turns: int = 20) -> tuple[np.ndarray, float]:
    """A linear support vector machine, by dual coordinate descent; both classes weigh the same."""
    w, bias = np.zeros(FEATURES), 0.0
    y = np.where(positive, 1.0, -1.0)
    most = cost * len(y) / (2 * np.maximum(np.where(positive, positive.sum(), (~positive).sum()), 1))
    alpha = np.zeros(len(y))
    rng = np.random.default_rng(3)
    for _ in range(turns):
        for i in rng.permutation(len(y)):
            gradient = y[i] * (x[i] @ w + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), most[i])  # rows have length 1, and the bias counts as a 1
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                bias += (new - alpha[i]) * y[i]
                alpha[i] = new
    return w, bias
