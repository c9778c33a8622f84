"""Words and word n-grams of many texts at once, as numpy arrays over Arrow string buffers.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D). Words and n-grams
are represented by 64-bit polynomial hashes with fixed random coefficients. Prefix sums give the hash
of any run in constant time, so an n-gram costs the same for every n.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked on in slices of about this many bytes, so that temporaries stay in the CPU cache.
SLICE_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_IS_ALNUM = np.zeros(256, dtype=bool)
_IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASES = {"byte": 0x9E3779B97F4A7C13, "word": 0xD1342543DE82EF93}
_powers: dict[tuple[str, bool], np.ndarray] = {}


def _power(base: str, n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of an odd base (or of its inverse) modulo 2**64."""
    have = _powers.get((base, inverse))
    if have is None or len(have) < n:
        value = pow(_BASES[base], -1 if inverse else 1, 2**64)
        steps = np.full(max(n, SLICE_BYTES + 2 if base == "byte" else SLICE_BYTES // 4), value, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base, inverse] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a string array; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Cut an array of texts into runs of whole texts of about ``SLICE_BYTES`` and find their words.
    Yields the first text, the text after the last, and the words."""
    yield from _slices(texts, _BYTE_VALUE, _IS_WORD)


def lower_slices(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Like :func:`slices`, with A-Z read as a-z."""
    yield from _slices(texts, _LOWER_VALUE, _IS_WORD)


def plain_slices(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Like :func:`lower_slices`, with words ending at ASCII punctuation too."""
    yield from _slices(texts, _LOWER_VALUE, _IS_ALNUM)


def _slices(texts: pa.Array, values: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    at, data = string_buffers(texts)
    begin, n = 0, len(at) - 1
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + SLICE_BYTES, "right")) - 1)
        yield begin, end, _words(at[begin: end + 1] - at[begin], data[at[begin]: at[end]], values, is_word)
        begin = end


def _words(at: np.ndarray, data: np.ndarray, values: np.ndarray, is_word: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = at[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]  # one text ends and the next begins within a run of word bytes
    starts[cut] = True
    ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power("byte", len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power("byte", len(data) + 1, True)[start])
    return Words(data, np.searchsorted(start, at), start, end, hashes)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words within a text, and the bounds of each text's runs
    (``bounds[i]:bounds[i + 1]`` belong to text ``i``, in order). Texts with fewer words have none."""
    counts = np.maximum(words.count() - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], counts)
    return grams_at(sums(words), at, n), bounds


def sums(words: Words) -> np.ndarray:
    """Prefix sums that :func:`grams_at` takes."""
    total = np.zeros(len(words.hash) + 1, dtype=np.uint64)
    np.cumsum(words.hash * _power("word", len(words.hash)), out=total[1:])
    return total


def grams_at(total: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that start at the words ``at``."""
    return mix((total[at + n] - total[at]) * _power("word", len(total), True)[at])


def whole(words: Words) -> np.ndarray:
    """One hash for each text's whole word sequence."""
    size = len(words.hash)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(words.hash * _power("word", size), out=total[1:])
    first, last = words.first[:-1], words.first[1:]
    return mix((total[last] - total[first]) * _power("word", size + 1, True)[first] + (last - first).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:])
