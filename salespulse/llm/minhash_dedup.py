"""Near-duplicate documents by MinHash: banded signatures find candidates, full shingle sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm import words as W
from salespulse.llm.components import connected_components, local_stars
from salespulse.llm.tables import give_back, in_small_batches, runs, saved, typed

#: Documents that are compared with one another in one block, at most about this many.
BLOCK = 1024


def band_plan(similarity: float, miss: float = 1e-5, hashes: int = 224) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that lose a pair of exactly ``similarity`` with
    at most probability ``miss`` and need at most about ``hashes`` minima."""
    best = (math.ceil(math.log(miss) / math.log1p(-min(similarity, 0.999))), 1)
    for rows in range(2, 17):
        bands = math.ceil(math.log(miss) / math.log1p(-min(similarity, 0.999) ** rows))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``n`` consecutive lower-cased words; the whole
    sequence where there are fewer words, nothing where there are none."""
    for begin, end, words in W.lower_slices(texts):
        grams, bounds = W.grams(words, n)
        short, counts = W.whole(words), words.count()
        for i in range(end - begin):
            if counts[i] >= n:
                yield np.unique(grams[bounds[i]: bounds[i + 1]])
            else:
                yield short[i: i + (counts[i] > 0)]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest doc_id reachable by links and ``kept`` marks the
    one document that stays of each component. Documents without words link with nothing.

    Documents with equal sets count as one from the start, so copies cost nothing further. The bands'
    buckets join candidates to groups. Each group is compared in blocks with full sets; a group larger than
    a block is compared bucket by bucket, and a large bucket in pairs of blocks. A block returns links
    to the smallest document reachable in it, not all pairs. A doc_id that repeats stands for the same
    document each time; rows with a null doc_id are returned unlinked.
    """
    bands, rows = band_plan(percent / 100)
    docs = typed(in_small_batches(docs), doc_id="bigint", text="string")
    signed = saved(docs.mapInArrow(_signer(shingle_words, bands, rows),
                                   "doc_id long, n_shingles long, set_key long, bands array<long>"))
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc"))
    one = signed.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
    # dealt out anew, as each row becomes as many as there are bands
    one = one.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    member = one.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (member.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
              .where("size > 1"))
    member = saved(member.join(shared, "bucket"))

    groups = connected_components(member.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    groups = saved(groups.join(sizes, "component"))
    small = groups.where(F.col("members") <= BLOCK).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    large = (groups.where(F.col("members") > BLOCK).select(F.col("node").alias("doc_id")).join(member, "doc_id")
             .withColumn("chunks", F.ceil(F.col("size") * 2 / BLOCK))
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), "chunks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .where("chunks < 3 OR own != other")
             .select("doc_id", F.when(F.col("chunks") < 3, F.xxhash64("bucket"))
                     .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("block"))
             .distinct())
    sets = (docs.join(small.union(large).groupBy("doc_id").agg(F.collect_set("block").alias("blocks")), "doc_id")
            .mapInArrow(_set_writer(shingle_words), "blocks array<long>, doc_id long, shingles binary"))
    links = (sets.select(F.explode("blocks").alias("block"), "doc_id", "shingles").repartition("block")
             .sortWithinPartitions("block", "doc_id").mapInArrow(_comparer(percent), "a long, b long"))
    found = connected_components(links).withColumnRenamed("node", "doc")
    root = (classes.join(found, "doc", "left")
            .select("set_key", F.coalesce("component", "doc").alias("component")))
    return (signed.join(root, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _signer(n: int, bands: int, rows: int):
    def sign(batches):
        rng = np.random.default_rng(7)
        factor = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shift = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)
        weight = rng.integers(0, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            count, key, band = [], [], []
            for some in _packs(shingle_sets(batch.column("text"), n)):
                size = np.array([len(s) for s in some], dtype=np.int64)
                full = np.flatnonzero(size)
                keys = np.zeros(len(some), dtype=np.uint64)
                found = np.zeros((len(some), bands), dtype=np.uint64)
                if len(full):
                    flat = np.concatenate(some)
                    start = np.concatenate([[0], np.cumsum(size[full])[:-1]])
                    keys[full] = np.add.reduceat(W.mix(flat), start) + size[full].astype(np.uint64)
                    least = np.stack([np.minimum.reduceat(flat * a + b, start) for a, b in zip(factor, shift, strict=True)])
                    least = W.mix(least).reshape(bands, rows, -1)
                    found[full] = W.mix((least * weight[:, :, None]).sum(axis=1) + np.arange(bands, dtype=np.uint64)[:, None]).T
                count.append(size)
                key.append(keys)
                band.append(found)
            if count:
                flat = np.concatenate(band).ravel().view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(count)), pa.array(np.concatenate(key).view(np.int64)), lists],
                    ["doc_id", "n_shingles", "set_key", "bands"])
        give_back()

    return sign


def _packs(sets: Iterator[np.ndarray], most: int = 1 << 17) -> Iterator[list[np.ndarray]]:
    """Consecutive sets with about ``most`` hashes together."""
    held, size = [], 0
    for one in sets:
        held.append(one)
        size += len(one)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _set_writer(n: int):
    def write(batches):
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("blocks"), batch.column("doc_id"), sets],
                                             ["blocks", "doc_id", "shingles"])

    return write


def _comparer(percent: int):
    def compare(batches):
        a, b = [], []
        for block in runs(batches, "block"):
            if block.num_rows < 2:
                continue
            ids = block.column("doc_id").to_numpy()
            label = local_stars(linked_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")], percent))
            moved = np.flatnonzero(label != np.arange(len(ids)))
            a.append(ids[moved])
            b.append(ids[label[moved]])
            if len(a) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return compare


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``percent`` / 100 with which, as a matrix."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        both = np.full((2, 2), common)
    else:
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size)
        several = times[column] > 1
        column, row = (np.cumsum(times > 1) - 1)[column[several]], row[several]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        both = np.zeros((len(sets), len(sets)))
        step = 4096
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            low, high = np.searchsorted(column, [begin, begin + step])
            has = np.zeros((len(sets), step), dtype=np.float32)
            has[row[low:high], column[low:high] - begin] = 1
            both += has @ has.T
    return 100 * both >= percent * (size[:, None] + size[None, :] - both)
