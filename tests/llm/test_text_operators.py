"""Corpus operators on small made-up tables, against plain Python versions of what they promise."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salespulse.llm import (bpe, language_id, license_scan, line_dedup, minhash_dedup, source_mix, substring_dedup, winnowing)

TYPE = "doc_id long, text string, lang string, source string, component_id string, kept int"
WORDS = [f"w{i}" for i in range(400)]
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, first=0):
    """Texts by doc_id, with columns named like some that the operators return."""
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, "x", 7) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, TYPE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randrange(60, 160))) for _ in range(25)]
    out = [None, "", "  \n\t", "one", "one", "two words", "ünï çödé 　x", "x" * 5000, *base]
    for text in base[:12]:
        words = text.split()
        for edits in (0, 1, 3, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(" ".join(copy))
    for text in base[12:18]:
        out.append(" ".join(rng.choices(WORDS, k=30)) + "\n" + " ".join(text.split()[3:58]) + "\tend")
    return out


def components(sets, linked):
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and linked(sets[i], sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates(spark, texts):
    sets = []
    for text in texts:
        words = SPACE.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    expected = components(sets, lambda a, b: 100 * len(a & b) >= 85 * len(a | b))
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(table(spark, texts), 3, 85).collect()}
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_large_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    whole = {tuple(r) for r in minhash_dedup.near_duplicates(table(spark, texts), 3, 85).collect()}
    monkeypatch.setattr(minhash_dedup, "BLOCK", 2)
    assert {tuple(r) for r in minhash_dedup.near_duplicates(table(spark, texts), 3, 85).collect()} == whole


def test_repeated_passages(spark, texts):
    words = [SPACE.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k: k + 50]), i)
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, texts)).collect()}
    for i, w in enumerate(words):
        covered = {j for k in range(len(w) - 49) if first[tuple(w[k: k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in covered)
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(w), len(covered), kept)


def test_repeated_lines(spark):
    docs = table(spark, ["a\nb\n\nc\nd", "x\n a\nb\nc\ny", None, "", "a\nb", "q\nq\nq\nq\nq", "x\n a\nb\nc\ny"])
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {0: ("a\nb\n\nc\nd", 5, 0), 1: ("x\ny", 5, 3), 2: (None, 0, 0), 3: ("", 1, 0), 4: ("a\nb", 2, 0),
                     5: ("q", 5, 4), 6: ("", 5, 5)}


def test_repeated_lines_with_other_white_space(spark):
    docs = table(spark, ["a\nb\nc", "x\r\n\ta\r\n\r\nb \t\r\nc\r\ny", "\r\n\r\n\r\n\r\n\r"])
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {0: ("a\nb\nc", 0), 1: ("x\r\ny", 4), 2: ("\r\n\r\n\r\n\r\n\r", 0)}


def test_fingerprints(spark, texts):
    docs = winnowing.with_fingerprint(winnowing.with_next_text(table(spark, texts).select("doc_id", "text")), "text", "print")
    rows = docs.select("*", winnowing.hashes("print").alias("hash"), winnowing.places("print").alias("place")).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) and all(found[i].next_text == texts[(i + 1) % len(texts)] for i in found)
    same = defaultdict(set)
    for i, text in enumerate(texts):
        same[text or ""].add(tuple(found[i].print))
        assert found[i].place == sorted(found[i].place)
        pieces = re.findall(r"[^\x20\x09-\x0D]{1,8}", text or "")
        gaps = [b - a for a, b in zip([-1, *found[i].place], [*found[i].place, len(pieces) - 4], strict=True)]
        assert len(pieces) < 13 or max(gaps) <= 8, "each window of eight grams keeps one"
    assert all(len(prints) == 1 for prints in same.values())


def test_source_mix(spark, texts):
    docs = table(spark, texts)
    rows = source_mix.mix_sources(docs).collect()
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(7)).collect())
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(SPACE.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weight, closed = {"a": 3, "b": 1, None: 2}, {}
    left = 1.5 * sum(size.values())
    while True:  # clamp and share out again until none is above its limit
        free = [s for s in weight if s not in closed]
        share = {s: (left - sum(closed.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 2 * size[s]]
        if not above:
            break
        closed |= {s: 2 * size[s] for s in above}
    assert target == pytest.approx(closed | share)
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)


def test_tokens(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [*texts, "It's THE <|endoftext|>end", "<|ENDOFTEXT|>", "á ́b H̱ İ", "a\xa0b\x1cc"]
    for r in bpe.encode_documents(table(spark, odd), path).collect():
        ids = library.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("leaf", [5, 16, 64])
def test_long_runs_are_encoded_as_a_tree(leaf):
    codec, rng = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), leaf), random.Random(leaf)
    for letters in ("a", "ab", "theandingion", "abcé.-1<|>the"):
        for _ in range(25):
            run = "".join(rng.choices(letters, k=rng.randrange(leaf, 30 * leaf)))
            assert codec.encode_run(run) == codec.tokenizer.encode(run, add_special_tokens=False).ids


def test_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 4 != 0"))
    tried = docs.where("doc_id % 4 = 0").select("lang", language_id.language("text", model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in tried) > 0.97 * len(tried) and all(0 <= r.p.score <= 1 for r in tried)
    odd = table(spark, [None, "", "12 !? %", "é"]).select("doc_id", language_id.language("text", model).alias("p")).collect()
    assert {r.doc_id: r.p.lang_pred == "und" for r in odd} == {0: True, 1: True, 2: True, 3: False}
    assert language_id.fit(docs.where("lang IS NULL")) is None
    assert docs.limit(1).select(language_id.language("text", None).alias("p")).first().p.lang_pred == "und"


def test_documents_without_any_language_label_stay(spark):
    docs = table(spark, [None, "", "12 !? %", "é", "some text", "1\n日本"]).withColumn("lang", F.lit(None).cast("string"))
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {(3, None), (4, None), (5, None)}


def test_licence_notices(spark):
    filler = " ".join(WORDS)
    mit = license_scan.NOTICES["MIT permission"]
    docs = table(spark, [None, "", filler, f"{filler}\nReleased under the MIT License.", mit.upper(), f"{filler} {mit.replace('free of charge', 'gratis')} {filler}",
                         "Released under the", "licensed under the apache license version 2.0"])
    found = {(r.doc_id, r.notice, r.first_word) for r in license_scan.find_notices(docs).collect()}
    assert found == {(3, "MIT statement", 400), (4, "MIT permission", 0), (5, "MIT permission", 405), (7, "Apache-2.0 statement", 0)}


def test_usual_wordings_of_licences(spark):
    wordings = {"© 2020 A. B. All rights reserved.": {"All rights reserved"}, "Licensed under the MIT License": {"MIT statement"},
                "It comes under the terms of the GNU GPL, version 2.": {"GPL-2.0 statement"}, "released under the ISC licence": {"ISC statement"},
                "Distributed under the GNU Lesser General Public License v2.1": {"LGPL-2.1 statement"}, "SPDX-License-Identifier: MPL-2.0": {"MPL-2.0 statement"},
                "licensed under the AGPLv3": {"AGPL-3.0 statement"}, "She worked under MIT guidance; all rights": set(),
                license_scan.NOTICES["GPL-2.0 header"]: {"GPL-2.0 header", "GPL statement"}}
    docs = table(spark, [*wordings, license_scan.NOTICES["MPL-2.0 text"]])
    found = defaultdict(set)
    for r in license_scan.find_notices(docs).collect():
        found[r.doc_id].add(r.notice)
    assert [found[i] for i in range(len(wordings))] == list(wordings.values())
    assert "MPL-2.0 text" in found[len(wordings)]


def test_short_notices_are_found_whole(spark):
    docs = table(spark, ["x no copies! no copies. y", "no", "copies no"])
    assert [tuple(r) for r in license_scan.find_notices(docs, {"none": "No copies"}).collect()] == [(0, "none", 1, 1.0)]


def test_empty_tables(spark):
    docs = table(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (minhash_dedup.near_duplicates(docs), substring_dedup.remove_repeats(docs), line_dedup.remove_repeated_lines(docs),
                  source_mix.mix_sources(docs), bpe.encode_documents(docs, path), license_scan.find_notices(docs),
                  winnowing.with_next_text(docs), docs.select(language_id.language("text", language_id.fit(docs)))):
        assert found.count() == 0


def test_digests_of_kept_text(spark):
    text = "b " * 3
    kept = substring_dedup.remove_repeats(table(spark, [text])).first().text
    assert hashlib.sha256(kept.encode()).hexdigest() == hashlib.sha256(b"b b b").hexdigest()


def test_short_notices_in_random_texts(spark):
    """Every place of a wording is found, except within a longer one and where the same notice goes on."""
    rng = random.Random(9)
    wordings = {f"n{i}": [" ".join(rng.choices("abcd", k=rng.randrange(1, 6))) for _ in range(2)] for i in range(6)}
    texts = ["; ".join(rng.choices("ABCDEF", k=rng.randrange(0, 40))) for _ in range(120)]
    expected = set()
    first = {}
    for name, own in wordings.items():
        for wording in own:
            first.setdefault(tuple(wording.split()), name)
    for i, text in enumerate(texts):
        words = text.lower().replace(";", "").split()
        places = sorted((k, -k - len(w), name) for w, name in first.items() for k in range(len(words)) if tuple(words[k: k + len(w)]) == w)
        reach, last = 0, None
        for begin, end, name in places:
            if -end > reach:
                if name != last or begin > reach:
                    expected.add((i, name, begin))
                reach, last = -end, name
    found = license_scan.find_notices(table(spark, texts), wordings).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.notice, r.first_word) for r in found} == expected


def test_one_inserted_character_hardly_changes_a_fingerprint(spark):
    rng = random.Random(3)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
    latin = " ".join(rng.choices(WORDS, k=3000))
    docs = spark.createDataFrame([(t, t[:5] + "x" + t[5:]) for t in (chinese, latin, chinese + "\n" + latin)], "a string, b string")
    docs = winnowing.with_fingerprint(winnowing.with_fingerprint(docs, "a", "one"), "b", "other")
    assert all(r.like > 0.98 for r in docs.select(winnowing.likeness(winnowing.hashes("one"), winnowing.hashes("other")).alias("like")).collect())


def test_fingerprints_keep_the_rightmost_minimum_of_each_window(spark, texts):
    rows = winnowing.with_fingerprint(table(spark, texts), "text", "print", doublings=2)
    single = winnowing.with_fingerprint(table(spark, texts), "text", "every", doublings=0)  # all grams
    every = {r.doc_id: r.every for r in single.select("doc_id", "every").collect()}
    for r in rows.select("doc_id", "print").collect():
        grams = every[r.doc_id]
        windows = [grams[i: i + 4] for i in range(max(1, len(grams) - 3))]
        assert r.print == list(dict.fromkeys(min(w) for w in windows if w))


def test_pipeline_stages_with_missing_and_repeated_ids(spark):
    rng = random.Random(7)
    unique = [" ".join(rng.choices(WORDS, k=50)) for _ in range(40)]
    rows = [(i if i % 4 else None, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(unique)] + [(50, unique[1] + " more words", "en", "a", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(unique)
    mixed = corpus_pipeline.mixed(spark, docs, "")
    plan = source_mix.mix_sources(docs).where("doc_id IS NULL").groupBy("source").agg(F.max("copies").alias("n"), F.max("part").alias("part")).collect()
    assert mixed.columns == docs.columns and any(r.n + r.part for r in plan)
    assert {r.source for r in mixed.where("doc_id IS NULL").select("source").distinct().collect()} == {r.source for r in plan if r.n or r.part}


def test_long_runs_are_not_remembered():
    codec = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    for _ in range(20):
        run = "".join(rng.choices("abcdefgh", k=30_000))
        assert all(codec.encode(f"one {run} two {run}".encode()))
    assert sum(len(k) + len(v) for held in (codec.ids, codec.texts) for k, v in held.items()) < 200
