"""Near-duplicate embeddings through an inverted multi-index.

Two independent codebooks, one for each half of the vectors, form a grid of cells. Every vector lies in
one cell and probes others, nearest first, until a wanted share of its links can be expected to be found. What
it meets there is compared by exact cosine.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespulse.llm.components import connected_components, local_stars
from salespulse.llm.tables import saved

#: Vectors of one cell that are held in memory together, at most about this many; as many are compared with them at once.
BLOCK = 2048


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, sample: int = 20_000, recall: float = 1.0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine in double precision is at least ``cosine``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest vec_id reachable by links, and ``kept``
    marks that one. Null and zero vectors, vectors with null or non-finite components, and vectors whose
    length isn't the most frequent one link with nothing.

    The codebooks are fitted on at most about ``sample`` vectors. With ``recall`` 1, every cell that a link can reach is
    probed, so all links are found; on vectors that vary evenly along many directions that is nearly every cell, and the work
    grows with the square of the table. A smaller ``recall`` is the share of links to expect, judged by the directions in which the
    sampled vectors differ from their neighbours. Equal vectors are compared once and counted by number. A full cell is held
    in several blocks.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = vectors.where(F.col("vec_id").isNotNull() & _is_usable(F.col("embedding")))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None or length.n < 2:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    usable = usable.where(F.size("embedding") == length.n).withColumn("same", F.sha2(F.to_json("embedding"), 256))
    classes = saved(usable.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                               F.first("embedding").alias("embedding")))
    total = classes.count()
    some = (classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < min(1_000_000, 1_000_000 * sample // total))
            .select("embedding").toArrow().column(0))
    fitted = _matrix(some if len(some) else classes.limit(1).select("embedding").toArrow().column(0))
    grid = Grid.fit(fitted, total, cosine, recall)

    dealt = saved(classes.mapInArrow(_dealer(grid), "cell long, probe int, vec_id long, copies long, vector binary"))
    chunks = (dealt.where("probe = 0").groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("chunks")))
    dealt = (dealt.join(chunks, "cell")
             .withColumn("chunk", F.explode(F.when(F.col("probe") > 0, F.sequence(F.lit(0), F.col("chunks") - 1))
                                            .otherwise(F.array(F.pmod(F.xxhash64("vec_id"), "chunks")))))
             .select(F.xxhash64("cell", "chunk").alias("block"), "probe", "vec_id", "copies", "vector"))
    found = saved(dealt.repartition("block").sortWithinPartitions("block", "probe", "vec_id")
                  .mapInArrow(_comparer(cosine), "a long, b long, n long"))
    links = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    component = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "vec_id")
    root = (classes.drop("embedding").join(links, "vec_id", "left").join(component, "vec_id", "left")
            .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
    return (vectors.withColumn("same", F.when(_is_usable(F.col("embedding")) & (F.size("embedding") == length.n),
                                              F.sha2(F.to_json("embedding"), 256)))
            .withColumn("same", F.when(F.col("vec_id").isNotNull(), F.col("same")))
            .join(root, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = lists.flatten().to_numpy().reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # the squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Grid:
    """Codebooks for both halves and the distance up to which cells are probed."""

    def __init__(self, books: tuple[np.ndarray, np.ndarray], reach: float):
        self.books, self.reach = books, reach

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, cosine: float, recall: float = 1.0) -> Grid:
        """``total`` vectors are to lie about half a block to a cell. Vectors of length 1 with at least ``cosine`` are at most
        the square root of 2 - 2 * cosine apart, so no link reaches a region that lies farther away. For a ``recall`` below 1
        the distance is one within which that share of partners would be met."""
        rng = np.random.default_rng(11)
        size = int(np.clip(np.sqrt(2 * total / BLOCK), 1, min(1024, len(sample))))
        half = sample.shape[1] // 2
        grid = cls((_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)), 2 * (1 - cosine) + 1e-9)
        if recall < 1:
            some = sample[rng.choice(len(sample), min(len(sample), 2000), replace=False)]
            needed = [grid.distance(x, partner) for x, partner in _partners(some, sample, cosine)]
            if needed:
                grid.reach = min(grid.reach, float(np.quantile(np.concatenate(needed), recall)) + 1e-9)
        return grid

    def distance(self, x: np.ndarray, partner: np.ndarray) -> np.ndarray:
        """How far each vector has to probe to meet its partner's cell."""
        half = self.books[0].shape[1]
        return sum(bound[np.arange(len(x)), _squares(part, book).argmin(axis=1)]
                   for bound, part, book in zip(self.bounds(x), (partner[:, :half], partner[:, half:]), self.books, strict=True))

    def bounds(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each half, a squared distance that each codeword's region is at least away from each vector (0 for its own, and
        for codewords too close to the own one to tell)."""
        half = self.books[0].shape[1]
        for part, book in zip((x[:, :half], x[:, half:]), self.books, strict=True):
            square = _squares(part, book)
            own = square.argmin(axis=1)
            apart = np.sqrt(_squares(book, book))[own]
            gap = np.where(apart > 1e-5, (square - square.min(axis=1, keepdims=True)) / np.maximum(2 * apart, 1e-5), 0)
            gap[np.arange(len(x)), own] = 0
            yield gap**2

    def cells(self, x: np.ndarray) -> Iterator[list[int]]:
        """The cells that each vector can reach, nearest first, its own at the start."""
        size = len(self.books[1])
        first, second = self.bounds(x)
        for u, v in zip(first, second, strict=True):
            near_u, near_v = (np.flatnonzero(w <= self.reach) for w in (u, v))
            near_u, near_v = near_u[np.argsort(u[near_u], kind="stable")], near_v[np.argsort(v[near_v], kind="stable")]
            yield [int(near_u[i]) * size + int(near_v[j]) for i, j in multi_sequence(u[near_u], v[near_v], self.reach)]


def multi_sequence(u: np.ndarray, v: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in two ascending lists, by ascending sum of their values, up to ``reach``."""
    heap = [(u[0] + v[0], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        if total > reach:
            return
        yield i, j
        if j + 1 < len(v):
            heapq.heappush(heap, (u[i] + v[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(u):
            heapq.heappush(heap, (u[i + 1] + v[0], i + 1, 0))


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ book.T + (book**2).sum(axis=1), 0)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    """Centres found by k-means."""
    book = x[rng.choice(len(x), size, replace=False)]
    for _ in range(turns):
        near = _squares(x, book).argmin(axis=1)
        count = np.bincount(near, minlength=size)
        total = np.zeros_like(book)
        np.add.at(total, near, x)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def _partners(some: np.ndarray, sample: np.ndarray, cosine: float, near: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Made-up partners that have just the wanted ``cosine`` with sampled vectors, in the directions of their nearest neighbours."""
    for begin in range(0, len(some) if len(sample) > near else 0, 250):
        x = some[begin: begin + 250]
        like = x @ sample.T
        like[like > 1 - 1e-9] = -1  # equal vectors have no direction
        for other in np.argpartition(-like, near, axis=1)[:, :near].T:
            aside = sample[other] - np.take_along_axis(like, other[:, None], axis=1) * x
            length = np.linalg.norm(aside, axis=1, keepdims=True)
            told = length[:, 0] > 1e-9
            yield x[told], cosine * x[told] + np.sqrt(1 - cosine**2) * aside[told] / length[told]


def _dealer(grid: Grid):
    """Deals each vector to its own cell, to be held (``probe`` 0) and to probe (1), and to those with higher numbers that it
    can reach (2), so that two cells meet from one side only."""

    def deal(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                x = _matrix(part.column("embedding"))
                probes = [[own, *(c for c in more if c > own)] for own, *more in grid.cells(x)]
                count = np.array([len(p) for p in probes])
                row = np.concatenate([np.arange(len(x)), np.repeat(np.arange(len(x)), count)])
                cell = np.concatenate([[p[0] for p in probes], *probes]).astype(np.int64)
                vector = pa.array([v.tobytes() for v in x], pa.binary()).take(pa.array(row))
                ids, copies = (part.column(c).take(pa.array(row)) for c in ("vec_id", "copies"))
                probe = np.where(np.arange(len(row)) < len(x), 0, np.where(cell == cell[row], 1, 2)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(probe), ids, copies, vector],
                                                 ["cell", "probe", "vec_id", "copies", "vector"])

    return deal


def _comparer(cosine: float):
    """For each probing vector, how many others of a block it links with (``b`` null), and links that join
    what is linked in the block. A block's held vectors come first and stay in memory; the probing ones pass by."""

    def compare(batches):
        block, held, known = None, [], None
        for batch in batches:
            blocks, probe = batch.column("block").to_numpy(), batch.column("probe").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (probe[1:] != probe[:-1])) + 1
            for begin, end in itertools.pairwise([0, *cuts.tolist(), len(blocks)] if len(blocks) else []):
                if blocks[begin] != block:
                    block, held, known = blocks[begin], [], None
                if not probe[begin]:
                    held.append(_vectors(batch.slice(begin, end - begin)))
                    continue
                if known is None:  # without any, nothing of the cell was dealt to this block
                    known, held = tuple(np.concatenate(part) for part in zip(*held, strict=True)), []
                for at in range(begin, end, BLOCK) if known else ():
                    yield from _links(_vectors(batch.slice(at, min(BLOCK, end - at))), known, cosine, probe[begin] > 1)

    return compare


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies, and the vectors as rows."""
    return (batch.column("vec_id").to_numpy(), batch.column("copies").to_numpy(),
            np.stack([np.frombuffer(v.as_buffer()) for v in batch.column("vector")]))


def _links(probing: tuple[np.ndarray, ...], held: tuple[np.ndarray, ...], cosine: float, visiting: bool) -> Iterator[pa.RecordBatch]:
    """Visiting vectors aren't held here, nor visited from here, so their links count for both ends at once."""
    (ids, own_copies, x), (held_ids, copies, held_x) = probing, held
    linked = (x @ held_x.T >= cosine) & (ids[:, None] != held_ids)
    counted, number = ids, linked @ copies
    if visiting:
        counted, number = np.concatenate([ids, held_ids]), np.concatenate([number, own_copies @ linked])
    met = np.flatnonzero(number)
    if not len(met):
        return
    nodes = np.unique(np.concatenate([ids[linked.any(axis=1)], held_ids[linked.any(axis=0)]]))
    both = np.zeros((len(nodes), len(nodes)), dtype=bool)
    a, b = np.nonzero(linked)
    a, b = np.searchsorted(nodes, ids[a]), np.searchsorted(nodes, held_ids[b])
    both[a, b] = both[b, a] = True
    label = local_stars(both)
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([counted[met], nodes[moved]])),
         pa.array(np.concatenate([np.zeros(len(met), np.int64), nodes[label[moved]]]), mask=np.arange(len(met) + len(moved)) < len(met)),
         pa.array(np.concatenate([number[met], np.zeros(len(moved), np.int64)]))], ["a", "b", "n"])
