"""Spelling variants, text quality and ranked search on small made-up tables, against plain Python versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salespulse.llm import quality, ranked_search, spelling

TYPE = "doc_id long, text string, n long, form string, score int, term string"
LONG = "x" * 20_000


def documents(spark, texts):
    """Texts with other columns, named like some that the operators return."""
    return spark.createDataFrame([(i, t, 1, "f", 2, "t") for i, t in texts], TYPE)


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def variants(n):
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize(("block", "together"), [(1 << 15, 512), (40, 3)])
def test_spelling_variants(spark, monkeypatch, block, together):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TOGETHER", together)
    rng = random.Random(3)
    words = {"".join(rng.choices("abÿé", k=rng.randrange(1, 8))): rng.randrange(1, 60) for _ in range(700)} | {LONG: 3, LONG + "y": 9}
    rows = [(w, n, "x") for w, n in words.items()] + [(None, 5, "x"), ("", 5, "x")]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n int, root string")).collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == variants(words)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "12 !", "Étage étage ÉTAGE", "Étage there,THERE there's thère×thêre", LONG + " " + LONG, "their their their their their their", LONG]
    found = {r.word: r.n for r in spelling.spelling_variants(documents(spark, [(1, t) for t in texts]), 5, 2).collect()}
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    assert found == {w: n for w, n in runs.items() if len(w) >= 5 and n >= 2}
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def ranked(texts, items, k):
    terms = [(i, Counter(TERM.findall(lower(t)))) for i, t in texts]
    size = [sum(c.values()) for _, c in terms]
    n, total = sum(s > 0 for s in size), sum(size)
    having = Counter(t for _, c in terms for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in TERM.findall(lower(text))}
        scores = []
        for (doc, c), s in zip(terms, size, strict=True):
            length = 10 + 90 * s * n // total if s else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in asked if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize(("grid", "together"), [(1 << 13, 1 << 18), (64, 30)])
def test_ranked_search(spark, monkeypatch, grid, together):
    monkeypatch.setattr(ranked_search, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(ranked_search, "RANGE", 8)
    monkeypatch.setattr(ranked_search, "TOGETHER", together)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Ünï", "漢字", "a_b"]
    texts = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(400)]
    texts += [(500 + i, texts[7][1]) for i in range(30)] + [(None, texts[7][1]), (600, None), (601, ""), (602, "w1 " * 60_000), (7, texts[7][1])]
    rng.shuffle(texts)
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(20, texts[7][1]), (21, None), (22, " . "), (23, "unknown"), (0, "w2, w3"), (None, "W1 w5")]
    table = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, rank int")
    found = ranked_search.rank_documents(documents(spark, texts), table, 7).collect()
    assert sorted((tuple(r) for r in found), key=repr) == ranked(texts, items, 7)


def test_search_of_empty_tables(spark):
    some, none = [(1, "a b")], []
    items = spark.createDataFrame(some, "item_id long, text string")
    assert ranked_search.rank_documents(documents(spark, none), items).count() == 0
    assert ranked_search.rank_documents(documents(spark, some), items.limit(0)).count() == 0


def test_search_leaves_out_what_cannot_win():
    """With one document far better than all others, few ranges are opened."""
    column = np.arange(4096)
    treap = ranked_search.Treap(np.zeros(4096, np.int64), column, np.where(column == 1000, 900, 5))
    opened = []
    finder = ranked_search.Finder(None, None, None, np.array([3]), None, 0, 0, 1)
    below = treap.below
    treap.below = lambda cells, quarter: opened.append(len(cells)) or below(cells, quarter)
    best = ranked_search.Best(1)
    finder.descend(treap, np.array([0]), pa.array(column), best)
    assert (best.score.tolist(), best.doc.to_pylist()) == ([2700], [1000]) and sum(opened) < 1200


def test_quality_of_held_out_texts(spark):
    """Bad texts are made up here: shouted, cut up by symbols, or one word again and again."""
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrd", k=rng.randrange(1, 9))) for _ in range(300)]
    rows = []
    for i in range(600):
        chosen = rng.choices(words, k=rng.randrange(8, 200))
        bad = i % 4 == 0
        if bad:
            chosen = [[w.upper() + "!!" for w in chosen], [w + " |" for w in chosen], [chosen[0]] * len(chosen)][rng.randrange(3)]
        rows.append((i, " ".join(chosen).capitalize() + "." if not bad else " ".join(chosen), not bad))
    texts = spark.createDataFrame([*rows, (1000, None, None), (1001, "", True), (1002, "ab " * 100_000, False)], "doc_id long, text string, good boolean")
    described = texts.withColumn("statistics", quality.statistics("text"))
    model = quality.fit(described.where("doc_id % 3 <> 0"))
    found = {r.doc_id: r for r in described.select("*", quality.score("statistics", model).alias("score")).collect()}
    held = [r for r in found.values() if r.doc_id % 3 == 0 and r.doc_id < 600]
    assert np.mean([(r.score >= 0.5) == r.good for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1000].score == found[1001].score


def test_density_is_that_of_a_normal_distribution(spark):
    rng = np.random.default_rng(4)
    d = len(quality.STATISTICS)
    x, good = rng.standard_normal((400, d)) @ rng.standard_normal((d, d)), rng.random(400) < 0.3
    x[good] += 1
    rows = spark.createDataFrame([(v.tolist(), bool(g)) for v, g in zip(x, good, strict=True)], "statistics array<double>, good boolean")
    model = quality.fit(rows, own=0.7, floor=0.1)
    own = [np.cov(x[good == g].T, bias=True) for g in (False, True)]
    both = own[0] * (~good).mean() + own[1] * good.mean()
    density = []
    for g in (False, True):
        c, away = 0.7 * own[g] + 0.3 * both + 0.1 * np.eye(d), x - x[good == g].mean(axis=0)
        density.append(np.log((good == g).mean()) - np.linalg.slogdet(c)[1] / 2 - np.einsum("ni,ij,nj->n", away, np.linalg.inv(c), away) / 2)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))))
    assert quality.fit(rows.where("good")) is None
    assert rows.select(quality.score("statistics", None).alias("s")).distinct().collect()[0].s == 0.5
