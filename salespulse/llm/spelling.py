"""Spelling variants in the vocabulary of a corpus, grouped under the form that is written most.

A bit-sliced index holds, for every position and letter, the set of words with that letter there, as one bit for
each word. A word is compared with a whole block at once: letter by letter, a few bit operations narrow the set of
words without an error so far and the sets with one error, which read the index at the same or at the next position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.tables import saved

#: Letters of the words that one index holds, about.
BLOCK = 1 << 15
#: Words that are looked up together.
TOGETHER = 512

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NEAR = "word string, n_near long, form_n long, form string"


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of ``documents(text)``.

    Words are maximal runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with at least ``min_length`` letters and
    ``min_count`` occurrences ``n``; A-Z is read as a-z. Null and empty texts have none, repeated documents count each
    time, and other columns are ignored. For the rest see :func:`group_variants`."""
    return group_variants(count_words(documents, min_length, min_count))


def count_words(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n`` for the words of all texts."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``, which has no word twice.

    Two words are near if one inserted, deleted or replaced letter makes them equal; ``n_near`` counts them. The near word
    with the largest ``n`` (of several, the first in code-point order) is a word's ``form`` if it occurs at least twice as
    often, otherwise ``form`` and ``form_n`` are null. ``root`` is where following the forms ends. Null and empty words
    are left out."""
    words = saved(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
    best = (saved(_dealt(words).mapInArrow(_look_up, NEAR)).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    usual = -F.col("best.less") >= 2 * F.col("n")
    grouped = saved(words.join(best, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
                            F.when(usual, -F.col("best.less")).alias("form_n")))
    return (grouped.join(_roots(grouped.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(steps: DataFrame) -> DataFrame:
    """``word, root``, where following ``steps(word, root)`` ends. Each turn doubles the steps taken, and every step at
    least doubles the number of occurrences, so that there are few turns."""
    steps = saved(steps)
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def _dealt(words: DataFrame) -> DataFrame:
    """Words dealt into blocks in which each pair of near words meets once.

    Let the shorter word of a pair have ``length`` letters (both, if the edit replaces one). The edit leaves either its first
    half or its last half as it is, so the words meet under that half. Blocks take many halves; a block with very many words,
    as one half may have, is held in chunks, and the words to look up go to each chunk."""
    entries = words.withColumn("length", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    wide = (entries.groupBy("length").agg(F.ceil(F.count("*") * F.col("length") / BLOCK).alias("wide"), F.min(F.length("word")).alias("shortest"))
            .where("shortest = length AND length > 0").drop("shortest"))
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.struct(F.lit(True).alias("first"), F.substring("word", F.lit(1), half).alias("half")),
                     F.struct(F.lit(False).alias("first"), F.substring("word", F.length("word") - F.col("length") + half + 1, F.col("length") - half).alias("half")))
    entries = (entries.join(wide, "length").withColumn("by", F.explode(halves))
               .select("word", "n", "length", "by.first", F.pmod(F.xxhash64("by.half"), "wide").alias("part")))
    chunks = entries.groupBy("length", "first", "part").agg(F.ceil(F.count("*") * F.col("length") / (2 * BLOCK)).alias("chunks"))
    own = F.struct(F.lit(False).alias("asks"), F.pmod(F.xxhash64("word"), "chunks").alias("chunk"))
    asks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: F.struct(F.lit(True).alias("asks"), c.alias("chunk")))
    entries = (entries.join(chunks, ["length", "first", "part"])
               .withColumn("role", F.explode(F.when(F.length("word") == F.col("length"), F.concat(F.array(own), asks)).otherwise(F.array(own))))
               .select(F.xxhash64("length", "first", "part", "role.chunk").alias("block"), "role.asks", "length", "first", "word", "n"))
    return entries.repartition("block").sortWithinPartitions("block", "length", "first", "asks", F.desc("n"), "word")


def _look_up(batches):
    """Near words within each block. Its held words come first and make up the index; the others pass by. Both come by
    falling ``n`` and then by word, so the first near word met is the best one."""
    key, held, index = None, [], None
    for batch in batches:
        for begin in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(begin, TOGETHER)
            keys = list(zip(*(part.column(c).to_pylist() for c in ("block", "length", "first", "asks")), strict=True))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for at, end in zip(cuts[:-1], cuts[1:], strict=True):
                block, asks = keys[at][:3], keys[at][3]
                if block != key:
                    key, held, index = block, [], None
                some = part.slice(at, end - at)
                if not asks:
                    held.append(some)
                    continue
                if index is None:
                    index, held = Index(pa.Table.from_batches(held), *block[1:]) if held else False, []
                if index:
                    yield from index.near(some)


class Index:
    """Words of ``length`` letters or one more, as bitsets: bit ``i`` stands for word ``i``."""

    def __init__(self, held: pa.Table, length: int, first: bool):
        self.words, self.n = held.column("word").combine_chunks(), held.column("n").to_numpy()
        self.length, self.first = length, first
        letters = _letters(self.words, length + 1)
        self.longer = _bits(letters[:, length] != 0)
        self.places = []
        for column in letters.T:
            found, place = np.unique(column, return_inverse=True)
            has = np.zeros((len(found) + 1, len(column)), dtype=bool)  # the last row stands for all letters that no word has here
            has[place, np.arange(len(column))] = True
            self.places.append((found, _bits(has)))

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``place``."""
        found, sets = self.places[place]
        at = np.minimum(np.searchsorted(found, letters), len(found) - 1)
        return sets[np.where(found[at] == letters, at, len(found))]

    def near(self, asking: pa.RecordBatch):
        """How many near words each asking word has here, and the best of them; also for held words that are longer, as those
        don't ask for shorter ones."""
        letters = _letters(asking.column("word"), self.length)
        exact = np.full((len(letters), len(self.longer)), ~np.uint64(0))
        replaced, inserted = np.zeros_like(exact), exact
        same_half = exact
        for i in range(self.length):
            here, after = self.having(i, letters[:, i]), self.having(i + 1, letters[:, i])
            replaced = (replaced & here) | exact
            exact = exact & here
            inserted = (inserted & after) | exact
            if i + 1 == self.length // 2:
                same_half = exact
        near = (replaced & ~exact & ~self.longer) | (inserted & self.longer)
        near &= same_half if self.first else ~same_half  # a pair may meet under both halves, but counts once
        a, b = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(self.n), bitorder="little"))
        if not len(a):
            return
        words, n = asking.column("word"), asking.column("n").to_numpy()
        yield _best(a, b, words, self.words, self.n)
        longer = np.unpackbits(self.longer.view(np.uint8), count=len(self.n), bitorder="little")[b] == 1
        if longer.any():
            order = np.lexsort((a[longer], b[longer]))
            yield _best(b[longer][order], a[longer][order], self.words, words, n)


def _best(of: np.ndarray, near: np.ndarray, words: pa.Array, others: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """For pairs sorted by ``of`` and then from the best ``near`` on: a row for each word in ``of``."""
    start = np.flatnonzero(np.diff(of, prepend=-1))
    best = near[start]
    return pa.RecordBatch.from_arrays([words.take(pa.array(of[start])), pa.array(np.diff(start, append=len(of))), pa.array(n[best]),
                                       others.take(pa.array(best))], ["word", "n_near", "form_n", "form"])


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Code points, one row for each word, zeros after its end."""
    return np.array(words.to_pylist(), dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags packed along the last axis, 64 to a number."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8
    return np.concatenate([packed, np.zeros((*packed.shape[:-1], spare), np.uint8)], axis=-1).view(np.uint64)
