"""Search of documents for licence notices. MinHash over overlapping windows proposes, and exact containment decides."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm import words as W
from salespulse.llm.license_notices import NOTICES
from salespulse.llm.tables import in_small_batches


class Template(NamedTuple):
    name: str
    shingles: np.ndarray
    minima: np.ndarray


class Phrases:
    """Short wordings, which must occur whole, by their number of words. Windows are as long as the wording and start at every word.
    Their shingles are pairs of words, so a window with a wording has the same least hash, and is proposed without fail."""

    def __init__(self, wordings: Sequence[tuple[str, str]]):
        self.names = list(dict.fromkeys(name for name, _ in wordings))
        number = {name: i for i, name in enumerate(self.names)}
        found: dict[int, dict[int, int]] = {}
        minima: dict[int, set[int]] = {}
        for i, (name, text) in enumerate(wordings):
            words = next(W.plain_slices(pa.array([text], pa.string())))[2]
            n = len(words.hash)
            if not n:
                raise ValueError(f"a wording without words: {name}")
            total = W.sums(words)
            found.setdefault(n, {}).setdefault(int(W.grams_at(total, np.array([0]), n)[0]), number[name])
            minima.setdefault(n, set()).add(int(self.minima(total, n)[0]))
        self.proposed = {n: np.array(sorted(keys), np.uint64) for n, keys in minima.items()}
        self.found = {n: (np.array(sorted(keys), np.uint64), np.array([keys[k] for k in sorted(keys)])) for n, keys in found.items()}

    @staticmethod
    def minima(total: np.ndarray, n: int) -> np.ndarray:
        """The least shingle hash of every window of ``n`` words."""
        size = min(n, 2)
        return W.sliding_minimum(W.grams_at(total, np.arange(max(len(total) - size, 0)), size), n - size + 1)

    def scan(self, words: W.Words) -> Iterator[tuple[int, str, int, float]]:
        """Text, name, first word and 1.0 for each place. A wording within a longer one doesn't count."""
        total, places = W.sums(words), []
        for n, (known, name) in self.found.items():
            least = self.minima(total, n)
            maybe = np.zeros(1 << 16, dtype=bool)
            maybe[self.proposed[n] & np.uint64(0xFFFF)] = True
            at = np.flatnonzero(maybe[least & np.uint64(0xFFFF)])
            at = at[np.isin(least[at], self.proposed[n])]
            row = np.searchsorted(words.first, at, "right") - 1
            fits = at + n <= words.first[row + 1]
            at, row = at[fits], row[fits]
            keys = W.grams_at(total, at, n)
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            same = known[place] == keys
            places += zip(at[same].tolist(), (-at[same] - n).tolist(), row[same].tolist(), name[place[same]].tolist(), strict=True)
        reach, last = 0, (-1, -1)
        for begin, end, row, name in sorted(places):
            if -end > reach:
                if (row, name) != last or begin > reach:
                    yield row, self.names[name], begin - int(words.first[row]), 1.0
                reach, last = -end, (row, name)


class Scanner:
    """Templates in classes of similar size. Windows of a class are as long as its largest template and a
    quarter more, and start every quarter of that. So each notice lies whole in a window."""

    def __init__(self, notices: Mapping[str, str], shingle_words: int, percent: int, miss: float):
        self.n, self.percent = shingle_words, percent
        names, texts = list(notices), pa.array([*notices.values()], pa.string())
        if not names:
            self.classes, self.rivals = {}, {}
            return
        sets: list[np.ndarray] = []
        for begin, end, words in W.plain_slices(texts):
            grams, bounds = W.grams(words, shingle_words)
            sets += [np.unique(grams[bounds[i]: bounds[i + 1]]) for i in range(end - begin)]
        self.rivals = {names[i]: {names[j] for j, other in enumerate(sets) if j != i and 100 * len(np.intersect1d(own, other)) >= percent * len(own)}
                       for i, own in enumerate(sets)}
        classes: dict[int, list[int]] = {}
        for i, s in enumerate(sets):
            classes.setdefault(4 ** math.ceil(math.log(max(len(s), 4), 4)), []).append(i)
        # the least similarity of a template and the window that holds enough of it
        least = min(percent / 100 * len(sets[i]) / (size + size // 4 + (100 - percent) / 100 * len(sets[i])) for size, own in classes.items() for i in own)
        bands = math.ceil(math.log(miss) / math.log1p(-least))
        rng = np.random.default_rng(23)
        self.factor = rng.integers(0, 2**63, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = rng.integers(0, 2**63, bands, dtype=np.uint64)
        self.classes = {size: [Template(names[i], sets[i], np.array([(sets[i] * a + b).min() for a, b in zip(self.factor, self.shift, strict=True)]))
                               for i in own] for size, own in classes.items()}

    def candidates(self, grams: np.ndarray, size: int, templates: list[Template]) -> np.ndarray:
        """For each block of a quarter of ``size`` grams, which templates share a band with a window of five blocks from
        there on. A band is one minimum."""
        step = size // 4
        starts = np.arange(0, len(grams), step)
        near = np.zeros((len(starts), len(templates)), dtype=bool)
        for k, (a, b) in enumerate(zip(self.factor, self.shift, strict=True)):
            block = np.minimum.reduceat(grams * a + b, starts) if step > 1 else grams * a + b
            window = block.copy()
            for i in range(1, min(5, len(block))):
                np.minimum(window[:-i], block[i:], out=window[:-i])
            for t, template in enumerate(templates):
                near[:, t] |= window == template.minima[k]
        return near

    def scan(self, grams: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, float]]:
        """Text, template name, first gram and containment of each notice found among the texts' grams. Where the text
        of one template holds enough of another, as with versions of a licence, the one with the larger containment counts."""
        found = list(self._places(grams, bounds))
        for row, name, first, last, share in found:
            if not any(r == row and other in self.rivals[name] and more > share and begin <= last and first <= end for r, other, begin, end, more in found):
                yield row, name, int(first - bounds[row]), share

    def _places(self, grams: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        for size, templates in self.classes.items() if len(grams) else ():
            step = size // 4
            near = self.candidates(grams, size, templates)
            for t, template in enumerate(templates):
                for row, (begin, end) in self._regions(np.flatnonzero(near[:, t]) * step, bounds, size + step):
                    inside = np.flatnonzero(np.isin(grams[begin:end], template.shingles))
                    share = len(np.unique(grams[begin:end][inside])) / len(template.shingles)
                    if 100 * share >= self.percent:
                        yield row, template.name, int(begin + inside[0]), int(begin + inside[-1]), share

    @staticmethod
    def _regions(starts: np.ndarray, bounds: np.ndarray, length: int):
        """Windows cut at the ends of the texts they touch; of windows that overlap, all that they cover together."""
        held = None
        for start in starts.tolist():
            row = int(np.searchsorted(bounds, start, "right")) - 1
            while row < len(bounds) - 1 and bounds[row] < start + length:
                begin, end = max(start, int(bounds[row])), min(start + length, int(bounds[row + 1]))
                if begin < end:
                    if held and held[0] == row and begin <= held[1][1]:
                        held = row, (held[1][0], max(end, held[1][1]))
                    else:
                        if held:
                            yield held
                        held = row, (begin, end)
                row += 1
        if held:
            yield held


def find_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, shingle_words: int = 5, percent: int = 80,
                 miss: float = 1e-5) -> DataFrame:
    """``doc_id, notice, first_word, containment`` for each place of ``docs(doc_id, text)`` with a notice.

    A notice is one text or a list of wordings. A text is found where a stretch of a document holds at least ``percent``
    of its distinct runs of ``shingle_words`` words. A wording from a list, or a text of fewer words than that, must occur
    whole. Case and punctuation don't count. ``first_word`` is the number of the first such
    word in the text, from 0. Places of the same notice that touch are one. Enough bands are taken that a
    window that holds a notice is proposed with a probability of at least 1 - ``miss``. Null texts have no notices.

    Only the notices are sent to the tasks; they are given by the caller and few.
    """
    texts = {name: text for name, text in notices.items() if isinstance(text, str)}
    few = {name for (name, text) in texts.items() if next(W.plain_slices(pa.array([text])))[2].count()[0] < shingle_words}
    scanner = Scanner({name: text for name, text in texts.items() if name not in few}, shingle_words, percent, miss)
    phrases = Phrases([(name, wording) for name, text in notices.items() if name in few or name not in texts
                       for wording in ([text] if name in few else text)])

    def scan(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for begin, _, words in W.plain_slices(batch.column("text")):
                found = [*phrases.scan(words), *scanner.scan(*W.grams(words, shingle_words))]
                if found:
                    row, name, first, share = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array([begin + r for r in row])), pa.array(name), pa.array(first, pa.int64()), pa.array(share)],
                                                     ["doc_id", "notice", "first_word", "containment"])

    return in_small_batches(docs).select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, notice string, first_word long, containment double")
