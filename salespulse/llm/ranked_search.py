"""Ranked lexical search: the documents that fit a text best, by the terms they share.

Each run of documents becomes a grid of terms and documents that holds how much a term counts in a document. A
K2-treap stores it: a quadtree without its empty quarters, in which each cell knows the largest value below it. For an
item, the rows of its terms descend together. The sum of their cells bounds the score of all documents in a range, so the
most promising range is opened first, and the search ends when no range can reach the best documents found so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.llm.tables import in_small_batches, saved
from salespulse.llm.words import plain_slices

#: Documents and entries of one grid, at most about.
GRID_DOCUMENTS, GRID_ENTRIES = 1 << 13, 1 << 21
#: A range of at most so many documents is opened down to single ones in one go.
RANGE = 256
#: Terms of the items that are looked for in one pass over the documents, about.
TOGETHER = 1 << 18


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``items(item_id, text)`` the ``k`` best of ``documents(doc_id, text)``.

    Terms are maximal runs of ASCII letters, digits and other characters beyond ASCII, A-Z read as a-z. A document's score
    sums, over the item's distinct terms, the term's weight (larger for rare ones) times its share in the document, which
    grows with its occurrences and falls with the document's length. Equal scores are ranked by ascending doc_id, null last.
    Documents without a common term of weight above 0 aren't ranked, so an item without terms has no rows, as with
    empty tables. Rows with the same item_id make up one item; repeated documents are ranked each. Terms are told apart by
    64-bit hashes. Other columns are ignored.

    Items are taken in blocks of about ``TOGETHER`` terms, each with one pass to count and one to search."""
    documents = in_small_batches(documents).select(F.col("doc_id").cast("long"), "text")
    items = saved(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_terms, "item_id long, term long").distinct()
                  .groupBy("item_id").agg(F.collect_list("term").alias("terms")))
    blocks = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / TOGETHER)
    found = [_search(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toArrow(), k) for b in range(blocks)]
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("score")).limit(0)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best of each task's documents."""
    terms = items.column("terms").combine_chunks()
    vocabulary = np.unique(terms.flatten().to_numpy())
    counts = {r.term: r.n for r in documents.mapInArrow(_counter(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total, occurrences = counts.pop(-1, 0), counts.pop(-2, 0)
    held = sorted(counts, key=lambda t: (-counts[t], t))  # common terms lie together, so that cells cover like values
    row = np.full(len(vocabulary), -1)
    row[held] = np.arange(len(held))
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * counts[t] + 1))) for t in held], dtype=np.int64)
    asked = []
    for i in range(len(terms)):
        rows = row[np.searchsorted(vocabulary, terms[i].values.to_numpy())]
        rows = rows[rows >= 0]
        asked.append(np.sort(rows[weight[rows] > 0]))
    finder = Finder(items.column("item_id").combine_chunks(), vocabulary, row, weight, asked, total, occurrences, k)
    return documents.mapInArrow(finder.find, "item_id long, doc_id long, score long")


def _terms(batches):
    for batch in batches:
        for begin, _, words in plain_slices(batch.column("text")):
            owner = begin + np.repeat(np.arange(len(words.first) - 1), words.count())
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(words.hash.view(np.int64))], ["item_id", "term"])


def _entries(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the number of terms of each, and the text, place in the vocabulary and occurrences of each term that
    the vocabulary has. Texts are numbered within their run."""
    for _, _, words in plain_slices(texts):
        n = words.count()
        place = np.minimum(np.searchsorted(vocabulary, words.hash.view(np.int64)), len(vocabulary) - 1)
        known = vocabulary[place] == words.hash.view(np.int64)
        both, times = np.unique(np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + place[known], return_counts=True)
        yield n, both // len(vocabulary), both % len(vocabulary), times


def _counter(vocabulary: np.ndarray):
    """For each term of the vocabulary how many documents have it; -1 stands for documents with any term, -2 for all terms."""

    def count(batches):
        having, documents, terms = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for n, _, place, _ in _entries(batch.column("text"), vocabulary):
                having += np.bincount(place, minlength=len(vocabulary))
                documents, terms = documents + int((n > 0).sum()), terms + int(n.sum())
        met = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([met, [-1, -2]])), pa.array(np.concatenate([having[met], [documents, terms]]))], ["term", "n"])

    return count


class Treap:
    """A grid of positive values as a quadtree. ``children`` has one bit for each quarter that isn't empty, ``first`` is the place of
    the first of them, and ``top`` the largest value of the cell. Cells lie level by level, the root first."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray):
        self.height = max(int(max(row.max(), column.max())).bit_length(), 1)
        key = np.zeros(len(row), dtype=np.int64)
        for bit in range(self.height):
            key |= (column >> bit & 1) << 2 * bit | (row >> bit & 1) << 2 * bit + 1
        order = np.argsort(key)
        key, top = key[order], value[order].astype(np.uint32)
        levels = [(np.zeros(len(key), np.uint8), np.zeros(len(key), np.int64), top)]
        for _ in range(self.height):
            start = np.flatnonzero(np.diff(key >> 2, prepend=-1))
            top = np.maximum.reduceat(top, start)
            levels.append((np.bitwise_or.reduceat((1 << (key & 3)).astype(np.uint8), start), start, top))
            key = key[start] >> 2
        size, parts = 0, []
        for children, first, top in reversed(levels):
            size += len(top)
            parts.append((children, (first + size).astype(np.uint32), top))
        self.children, self.first, self.top = (np.concatenate(p) for p in zip(*parts, strict=True))

    def below(self, cells: np.ndarray, quarter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which cells have the given quarter, and the places of these quarters."""
        children = self.children[cells]
        has = np.flatnonzero(children >> quarter & 1)
        return has, self.first[cells[has]] + _ONES[children[has] & ((1 << quarter[has]) - 1)]


_ONES = np.array([i.bit_count() for i in range(16)], dtype=np.uint32)


class Best:
    """The ``k`` best documents met so far."""

    def __init__(self, k: int):
        self.k, self.score, self.doc = k, np.zeros(0, np.int64), pa.array([], pa.int64())

    def least(self) -> int:
        """The score that a document needs at least."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, doc: pa.Array) -> None:
        score, doc = np.concatenate([self.score, score]), pa.concat_arrays([self.doc, doc])
        order = np.lexsort((doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False), -score))[:self.k]
        self.score, self.doc = score[order], doc.take(pa.array(order))


class Finder(NamedTuple):
    """What each task needs to search: the items with the rows of their terms, and counts over all documents."""

    ids: pa.Array
    vocabulary: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    asked: list[np.ndarray]
    documents: int
    occurrences: int
    k: int

    def find(self, batches):
        best = [Best(self.k) for _ in self.asked]
        for docs, treap in self.grids(batches):
            for rows, own in zip(self.asked, best, strict=True):
                if len(rows):
                    self.descend(treap, rows, docs, own)
        for i, own in enumerate(best):
            if len(own.score):
                yield pa.RecordBatch.from_arrays([self.ids.take(pa.array(np.full(len(own.score), i))), own.doc, pa.array(own.score)], ["item_id", "doc_id", "score"])

    def grids(self, batches) -> Iterator[tuple[pa.Array, Treap]]:
        """Runs of documents: their ids, and a grid of what each term counts in each of them."""
        ids, parts, documents, entries = [], [], 0, 0
        for batch in batches:
            done = 0
            for n, doc, place, times in _entries(batch.column("text"), self.vocabulary):
                length = 10 + 90 * n * self.documents // max(self.occurrences, 1)
                parts.append((self.row[place], documents + doc, 1_000_000_000 * times // (1000 * times + 8 * length[doc])))
                ids.append(batch.column("doc_id").slice(done, len(n)))
                done, documents, entries = done + len(n), documents + len(n), entries + len(doc)
                if documents >= GRID_DOCUMENTS or entries >= GRID_ENTRIES:
                    yield from self.grid(ids, parts)
                    ids, parts, documents, entries = [], [], 0, 0
        yield from self.grid(ids, parts)

    def grid(self, ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[pa.Array, Treap]]:
        row, column, value = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0),) * 3
        if value.any():
            some = value > 0
            yield pa.concat_arrays(ids), Treap(row[some], column[some], value[some])

    def descend(self, treap: Treap, rows: np.ndarray, docs: pa.Array, best: Best) -> None:
        """Opens ranges of documents, the most promising one first. A range is a number of documents that share the leading bits of
        their column; it carries the cell of each of the item's rows that isn't empty there."""
        heap = [(0, 0, 0, np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64))]
        while heap:
            bound, level, column, term, cell = heapq.heappop(heap)
            if level and -bound < best.least():
                return
            ranges, owner = np.array([column]), np.zeros(len(term), dtype=np.int64)
            while level < treap.height:
                level += 1
                ranges, owner, term, cell, bounds = self.open(treap, rows, level, ranges, owner, term, cell, best.least())
                if treap.height - level >= RANGE.bit_length() - 1:
                    cuts = np.searchsorted(owner, np.arange(len(ranges) + 1))
                    for i, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        heapq.heappush(heap, (-int(bounds[i]), level, int(ranges[i]), term[begin:end], cell[begin:end]))
                    break
            else:
                if len(ranges):
                    best.add(bounds, docs.take(pa.array(ranges)))

    def open(self, treap, rows, level, ranges, owner, term, cell, least):
        """Both halves of each range, without those that can't reach ``least``."""
        below = rows[term] >> (treap.height - level) & 1
        halves = [treap.below(cell, 2 * below + side) for side in (0, 1)]
        owner = np.concatenate([2 * owner[has] + side for side, (has, _) in enumerate(halves)])
        term = np.concatenate([term[has] for has, _ in halves])
        cell = np.concatenate([c for _, c in halves])
        order = np.argsort(owner, kind="stable")
        owner, term, cell = owner[order], term[order], cell[order]
        start = np.flatnonzero(np.diff(owner, prepend=-1))
        if not len(start):
            return ranges[:0], owner, term, cell, start
        bounds = np.add.reduceat(self.weight[rows[term]] * treap.top[cell], start)
        kept = bounds >= least
        half, size = owner[start][kept], np.diff(start, append=len(owner))
        inside = np.repeat(kept, size)
        return 2 * ranges[half // 2] + half % 2, np.repeat(np.arange(len(half)), size[kept]), term[inside], cell[inside], bounds[kept]
