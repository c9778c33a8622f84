"""Embeddings and web archives on small made-up tables."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from salespulse.llm import embedding_dedup, warc


@pytest.mark.parametrize("block", [4, 2048])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = np.concatenate([centres, centres[rng.integers(0, 30, 90)] + 0.25 * rng.standard_normal((90, 16)), centres[:5], 3 * centres[:2]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(len(x) + i, v, 1) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == reach.argmax(axis=1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(len(x), len(rows)))


@pytest.mark.parametrize("size", [64, 384])
def test_links_along_few_directions_are_found(spark, monkeypatch, size):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 128)
    rng = np.random.default_rng(4)
    x = rng.standard_normal((3000, 6)) @ rng.standard_normal((6, size))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [found[i] for i in range(len(x))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


@pytest.mark.parametrize("directions", [5, 64])
def test_links_found_while_probing_few_cells(spark, monkeypatch, directions):
    """Each vector has a few copies moved by just less than a link allows, in directions that the table has."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(6)
    basis = rng.standard_normal((directions, 64))
    x = rng.standard_normal((2000, directions)) @ basis
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((2000, directions)) @ basis
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.concatenate([x, x + 0.3 * aside])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(vectors, recall=0.99).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(found.values()) >= 0.98 * links.sum() > 0
    if directions == 64:
        grid = embedding_dedup.Grid.fit(unit, len(unit), 0.95, 0.99)
        assert np.mean([len(cells) for cells in grid.cells(unit)]) < 0.3 * len(grid.books[0]) ** 2


def test_probing_vectors_are_not_gathered():
    """Links come out while later probing vectors of the same block are still to be read."""
    read = []

    def batches():
        for i in range(6):
            read.append(i)
            yield pa.record_batch({"block": [7, 7], "probe": [i > 1] * 2, "vec_id": [2 * i, 2 * i + 1], "copies": [1, 1],
                                   "vector": [np.array([1.0, 0.0]).tobytes()] * 2})

    found = embedding_dedup._comparer(0.95)(batches())
    first = next(found)
    assert read == [0, 1, 2] and first.column("n").to_pylist()[:2] == [4, 4]
    assert sum(sum(b.column("n").to_pylist()) for b in found) == 3 * 2 * 4


def test_empty_vectors(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_hold_every_page(spark, tmp_path):
    long = "<p>é</p>" * 200
    html = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 9: long, 10: "x\r\n\r\n\0y" * 300}
    pages = spark.createDataFrame([(k, f"http://a.example/{k} \n" if k % 2 else None, v) for k, v in html.items()], "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    found = {r.page_id: r for r in warc.read_archives(spark.read.format("binaryFile").load(folder)).collect()}
    assert found.keys() == html.keys()
    for k, text in html.items():
        payload = (text or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 9) if k in (1, 2) else ("response", None))


def test_damaged_archives_are_refused():
    whole = warc.member({"WARC-Type": "metadata"}, b"abc" * 40_000)
    assert [r.block for r in warc.records(whole * 2)] == [b"abc" * 40_000] * 2
    with pytest.raises(ValueError):
        list(warc.records(whole[:-9]))
