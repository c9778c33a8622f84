"""Removal of long passages that repeat between documents, found through fixed-block anchors.

A passage of ``length`` words always contains a whole block of half that length from any division of its
text into consecutive blocks. So it is enough to index each document's non-overlapping blocks, and to
probe the index with every rolling window of the block's size. Around the hits, exact windows of the
full length decide; overlapping ones merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm import words as W
from salespulse.llm.tables import in_small_batches, runs, typed

#: Hashes that a task gathers before it sends them on by bucket.
PACK = 1 << 21
_PACKED = "bucket int, probe boolean, doc_ids binary, counts binary, hashes binary"


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs(doc_id, text)``.

    A word is removed if a run of ``length`` consecutive words that covers it also starts in a document with a
    smaller doc_id. Runs are judged on the texts as given, not on what is left of them. ``text`` holds
    the kept words, joined by single spaces. Null texts have no words; rows with a null doc_id keep all
    of theirs. Rows that repeat a doc_id are one document in several parts.

    Hashes travel packed by bucket, not as rows. What repeats within one task's documents is settled
    there, so a passage in very many documents is sent once for each pack, not for each document.
    """
    block = length // 2
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = typed(in_small_batches(docs), doc_id="bigint", text="string")
    known = docs.where("doc_id IS NOT NULL")

    anchored = (known.mapInArrow(_block_packer(block, buckets), _PACKED).repartition("bucket")
                .sortWithinPartitions("bucket", "probe").mapInArrow(_prober(), "doc_id long, hits binary"))
    hits = anchored.groupBy("doc_id").agg(F.collect_list("hits").alias("hits"))
    settled = (known.join(hits, "doc_id").mapInArrow(_window_packer(length, block, buckets), _PACKED)
               .repartition("bucket").sortWithinPartitions("bucket", "probe")
               .mapInArrow(_settler(), "doc_id long, repeated binary"))
    repeated = settled.groupBy("doc_id").agg(F.collect_list("repeated").alias("repeated"))
    whole = known.join(repeated, "doc_id", "left")
    nameless = docs.where("doc_id IS NULL").withColumn("repeated", F.lit(None).cast("array<binary>"))
    return whole.unionByName(nameless).mapInArrow(_remover(length), "doc_id long, n_words long, n_removed long, text string")


def _pack(place: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray, buckets: int, probe: bool, kind: type) -> Iterator[tuple]:
    """Rows with the hashes of each bucket, which ``place`` decides. ``doc_ids`` has equal values together."""
    bucket = (place % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket, doc_ids = bucket[order], doc_ids[order]
    hashes = (hashes[order] >> np.uint64(64 - 8 * np.dtype(kind).itemsize)).astype(kind)
    new = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (doc_ids[1:] != doc_ids[:-1])]))
    counts = np.diff(np.append(new, len(bucket))).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], bucket[new][1:] != bucket[new][:-1]]))
    for low, high in zip(first, np.append(first[1:], len(new)), strict=True):
        begin, end = new[low], new[high] if high < len(new) else len(bucket)
        yield (int(bucket[begin]), probe, doc_ids[new[low:high]].tobytes(), counts[low:high].tobytes(), hashes[begin:end].tobytes())


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["bucket", "probe", "doc_ids", "counts", "hashes"])


def _unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and doc_ids of packed rows."""
    doc_ids, counts, hashes = (np.frombuffer(b"".join(table.column(c).to_pylist()), k)
                               for c, k in (("doc_ids", np.int64), ("counts", np.uint32), ("hashes", kind)))
    return hashes, np.repeat(doc_ids, counts)


def _gathered(batches, find: Callable, send: Callable) -> Iterator[pa.RecordBatch]:
    """Sends what ``find`` gets from each slice of texts on in packs of about ``PACK`` hashes."""
    held, size = [], 0
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for begin, end, words in W.slices(batch.column("text")):
            for *hashes, row in find(words, batch, begin, end):
                held.append((*hashes, ids[begin:end][row]))
                size += len(row)
            if size >= PACK:
                yield from send(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if size:
        yield from send(*map(np.concatenate, zip(*held, strict=True)))


def _block_packer(block: int, buckets: int):
    def find(words, batch, begin, end):
        hashes, bounds = W.grams(words, block)
        row = np.repeat(np.arange(end - begin), np.diff(bounds))
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
        # the lowest bit, which the bucket and the sent part leave unused, marks blocks of the division
        yield (hashes << np.uint64(1)) | (place % block == 0).astype(np.uint64), row

    def send(marked, doc_ids):
        anchor = (marked & np.uint64(1)).astype(bool)
        hashes = W.mix(marked >> np.uint64(1))
        own, own_ids = hashes[anchor], doc_ids[anchor]
        order = np.lexsort((own_ids, own))
        own, own_ids = own[order], own_ids[order]
        ends = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
        keep = np.unique(np.concatenate([ends[:-1], ends[1:] - 1]))  # the smallest and largest doc_id of each block
        if len(keep):
            yield _rows(list(_pack(own[keep], own[keep], own_ids[keep], buckets, False, np.uint32)))
        if len(hashes):
            yield _rows(list(_pack(hashes, hashes, doc_ids, buckets, True, np.uint32)))

    return lambda batches: _gathered(batches, find, send)


def _halves(batches) -> Iterator[tuple[bool, pa.Table]]:
    """Packed rows by bucket: first all that aren't probes, as one table, then the probes, a batch at a time."""

    def marked():
        for batch in batches:
            bucket, probe = batch.column("bucket").to_numpy().astype(np.int64), batch.column("probe").to_numpy(zero_copy_only=False)
            # each batch of probes is a run of its own; indexes may span batches
            marked.turn += 1
            key = np.where(probe, marked.turn * (1 << 33) + bucket * 2 + 1, bucket * 2)
            yield batch.append_column("run", pa.array(key))

    marked.turn = 0
    for table in runs(marked(), "run"):
        yield table.column("probe")[0].as_py(), table


def _prober():
    """For each document the hashes of its windows that are a block of another document."""

    def probe(batches):
        at, keys, least, most = None, None, None, None
        for is_probe, table in _halves(batches):
            bucket = table.column("bucket")[0].as_py()
            hashes, doc_ids = _unpack(table, np.uint32)
            if not is_probe:
                order = np.lexsort((doc_ids, hashes))
                hashes, doc_ids = hashes[order], doc_ids[order]
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                at, keys, least, most = bucket, hashes[first], doc_ids[first], doc_ids[np.append(first[1:], len(hashes)) - 1]
            elif at == bucket:
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = (keys[place] == hashes) & ((least[place] != doc_ids) | (most[place] != doc_ids))
                yield from _answers(doc_ids[hit], (hashes[hit].astype(np.uint64) << np.uint64(32)) | np.uint64(bucket), "hits")

    return probe


def _answers(doc_ids: np.ndarray, values: np.ndarray, name: str) -> Iterator[pa.RecordBatch]:
    """One row for each document with its values."""
    if not len(doc_ids):
        return
    order = np.argsort(doc_ids, kind="stable")
    doc_ids, values = doc_ids[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], doc_ids[1:] != doc_ids[:-1]]))
    offsets = pa.array(np.append(first, len(doc_ids)) * 8, pa.int32())
    lists = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())])
    yield pa.RecordBatch.from_arrays([pa.array(doc_ids[first]), lists], ["doc_id", name])


def _joined(lists: pa.Array, i: int) -> np.ndarray:
    return np.frombuffer(b"".join(lists[i].as_py() or []), np.uint64)


def _window_packer(length: int, block: int, buckets: int):
    """Sends each window of the full length around a hit once for a pack, with the smallest doc_id that has it. The
    other documents of the pack are told at once. The least block hash in a window decides its bucket, so that
    neighbouring windows of a passage mostly go to the same one."""

    def find(words, batch, begin, end):
        anchors, at = W.grams(words, block)
        windows, bounds = W.grams(words, length)
        anchors = W.mix(anchors << np.uint64(1) >> np.uint64(1))
        keys = (anchors >> np.uint64(32) << np.uint64(32)) | anchors % np.uint64(buckets)
        least = W.sliding_minimum(anchors, length - block + 1)
        hits = batch.column("hits")
        for i in range(end - begin):
            size = bounds[i + 1] - bounds[i]
            if size:
                hit = np.concatenate([[0], np.cumsum(np.isin(keys[at[i]: at[i + 1]], _joined(hits, begin + i)))])
                near = hit[length - block + 1:][:size] > hit[:size]
                yield windows[bounds[i]: bounds[i + 1]][near], least[at[i]: at[i] + size][near], np.full(near.sum(), i)

    def send(windows, least, doc_ids):
        order = np.lexsort((doc_ids, windows))
        windows, least, doc_ids = windows[order], least[order], doc_ids[order]
        new = np.concatenate([[True], windows[1:] != windows[:-1]])
        first = doc_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = (doc_ids != first) & np.concatenate([[True], (windows[1:] != windows[:-1]) | (doc_ids[1:] != doc_ids[:-1])])
        for chosen, place, probe in ((new, least, False), (later, W.mix(doc_ids.astype(np.uint64)), True)):
            if chosen.any():
                order = np.flatnonzero(chosen)[np.argsort(doc_ids[chosen], kind="stable")]
                yield _rows(list(_pack(place[order], windows[order], doc_ids[order], buckets, probe, np.uint64)))

    return lambda batches: _gathered(batches, find, send)


def _settler():
    """For each document the windows that a document with a smaller doc_id has too."""

    def settle(batches):
        for later, table in _halves(batches):
            windows, doc_ids = _unpack(table, np.uint64)
            if not later:
                order = np.lexsort((doc_ids, windows))
                windows, doc_ids = windows[order], doc_ids[order]
                new = np.concatenate([[True], windows[1:] != windows[:-1]])
                repeat = doc_ids != doc_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
                windows, doc_ids = windows[repeat], doc_ids[repeat]
            yield from _answers(doc_ids, windows, "repeated")

    return settle


def _remover(length: int):
    def remove(batches):
        for batch in batches:
            repeated = batch.column("repeated")
            for begin, end, words in W.slices(batch.column("text")):
                windows, bounds = W.grams(words, length)
                total, removed, texts = words.count(), np.zeros(end - begin, dtype=np.int64), []
                for i in range(end - begin):
                    low, high = words.first[i], words.first[i + 1]
                    starts = np.zeros(0, dtype=np.int64)
                    if repeated[begin + i].is_valid and bounds[i + 1] > bounds[i]:
                        starts = np.flatnonzero(np.isin(windows[bounds[i]: bounds[i + 1]], _joined(repeated, begin + i)))
                    change = np.zeros(high - low + 1, dtype=np.int64)
                    change[starts] += 1
                    change[starts + length] -= 1
                    covered = np.cumsum(change[:-1]) > 0
                    removed[i] = covered.sum()
                    texts.append(_kept(words, low, high, covered))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(total), pa.array(removed), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return remove


def _kept(words: W.Words, low: int, high: int, covered: np.ndarray) -> bytes:
    """The words from ``low`` to ``high`` that aren't covered, joined by single spaces."""
    if low == high:
        return b""
    edge = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]]).astype(np.int8)))
    parts = [words.data[words.start[low + a]: words.end[low + b - 1]].tobytes() for a, b in zip(edge[::2], edge[1::2], strict=True)]
    return b" ".join(b" ".join(parts).split())
