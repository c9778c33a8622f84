"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding.

White space separates what the tokenizer encodes, so a text's tokens are those of its words, and each
word is encoded once and remembered. A long run without white space is encoded as a tree: its halves
on their own, then growing windows round the join until both sides agree.
"""

from __future__ import annotations

import os
import re
import string
import struct
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.tables import give_back, in_small_batches
from salespulse.llm.words import string_buffers

#: Runs without white space are encoded in parts of at most this many symbols.
LEAF = 2048
#: Words that a Python worker remembers: the first ones for good, as frequent words come early, and as many
#: later ones until it starts afresh with those.
REMEMBERED = 100_000
#: Words of more bytes are encoded for each text anew, so that the remembered ones stay within some MB.
LONGEST = 64


#: Lower-case letters, then marks: the words whose pieces are told without the tokenizer's patterns.
PLAIN = re.compile(rb"([a-z]+)([!-/:-@\[-`{-~]*)")


_codecs: dict[str, Codec] = {}


class Codec:
    """One tokenizer file. ``encode`` gives what the library gives without special tokens being added, and
    with truncation and padding off."""

    def __init__(self, path: str, leaf: int = LEAF):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.model = self.tokenizer.model
        # token ids of each remembered word, and its tokens as text, each after a space
        self.ids: dict[bytes, bytes] = {}
        self.texts: dict[bytes, bytes] = {}
        self.first: tuple[dict[bytes, bytes], dict[bytes, bytes]] | None = None
        # the tokenizer ignores case; plain words then need not be remembered in every case
        self.folds = self.tokenizer.encode("ABC", add_special_tokens=False).ids == self.tokenizer.encode("abc", add_special_tokens=False).ids
        # the tokenizer parts letters from the marks after them, and changes neither
        self.parts = self._pieces("ab" + string.punctuation) == ["ab", string.punctuation]
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("(" + "|".join(re.escape(t.content) for t in added) + ")") if added else None
        self._added_lower = [t.content.encode().lower() for t in added]

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """The token ids of a UTF-8 text, as little-endian unsigned 32-bit integers, and the text decoded from them."""
        lower = text.lower()  # A-Z only
        special = any(content in lower for content in self._added_lower)
        # accents that follow their letter (U+0300 to U+036F) may join a capital and not its small letter
        if self.folds and not special and (text.isascii() or not (b"\xcc" in text or b"\xcd" in text)):
            text = lower
        words = text.split()
        new = {*words}.difference(self.ids)
        if new:
            if len(self.ids) + len(new) > 2 * REMEMBERED:
                self.first = self.first or tuple(dict(islice(d.items(), REMEMBERED)) for d in (self.ids, self.texts))
                self.ids, self.texts = map(dict, self.first)
                new = {*words}.difference(self.ids)
            self._learn(new, self.parts and not special)
        found = b"".join(map(self.ids.__getitem__, words)), b"".join(map(self.texts.__getitem__, words))[1:]
        for word in new:
            if len(word) > LONGEST:
                del self.ids[word], self.texts[word]
        return found

    def _learn(self, words: set[bytes], plain: bool) -> None:
        """Remembers the tokens of new words: plain ones from their letters and marks, others through the whole tokenizer."""
        ids, texts, others = self.ids, self.texts, []
        for word in words:
            match = PLAIN.fullmatch(word) if plain and len(word) <= LONGEST else None
            if match is None:
                others.append(word)
                continue
            pieces = [piece for piece in match.groups() if piece]
            for piece in pieces:
                if piece not in ids:
                    tokens = self.model.tokenize(piece.decode())
                    ids[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
                    texts[piece] = "".join([" " + t.value for t in tokens]).encode()
            if len(pieces) > 1:
                ids[word], texts[word] = ids[pieces[0]] + ids[pieces[1]], texts[pieces[0]] + texts[pieces[1]]
        short, long = [w for w in others if len(w) <= self.leaf], [w for w in others if len(w) > self.leaf]
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in short], add_special_tokens=False)]
        found += [self.encode_run(w.decode()) for w in long]
        decoded = self.tokenizer.decode_batch(found, skip_special_tokens=False)
        for word, i, t in zip(short + long, found, decoded, strict=True):
            ids[word], texts[word] = struct.pack(f"<{len(i)}I", *i), b" " + t.encode() if i else b""

    def encode_run(self, run: str) -> list[int]:
        """Token ids of a run without white space, as a tree where it is long."""
        ids: list[int] = []
        for part in self.added.split(run) if self.added else [run]:
            special = self.tokenizer.token_to_id(part) if self.added and self.added.fullmatch(part) else None
            if special is not None:
                ids.append(special)
            elif part:
                for symbols in self._pieces(part):
                    ids += [i for i, _ in self.tree(symbols)]
        return ids

    def tree(self, symbols: str) -> list[tuple[int, int]]:
        """Tokens and their lengths: halves encoded on their own, then joined, from the leaves up."""
        level = [self._plain(symbols[at: at + self.leaf]) for at in range(0, len(symbols), self.leaf)]
        start, size = [*range(0, len(symbols), self.leaf)], len(symbols)
        while len(level) > 1:
            ends = [*start[2::2], size]
            level = [self._join(symbols[a:b], *level[k: k + 2]) if k + 1 < len(level) else level[k]
                     for k, a, b in zip(range(0, len(level), 2), start[::2], ends, strict=False)]
            start = start[::2]
        return level[0]

    def _plain(self, symbols: str) -> list[tuple[int, int]]:
        return [(t.id, len(t.value.removesuffix(self.suffix) if self.suffix else t.value)) for t in self.model.tokenize(symbols)]

    def _join(self, symbols: str, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Encodes a window round the join again, twice as many tokens each time, until it begins with a
        token of the left side and runs into the tokens of the right side. The end of a window that isn't the
        end of the text counts for nothing, as it may be taken for the end of a word."""
        middle = sum(n for _, n in left)
        take = 4
        while True:
            from_left, from_right = min(take, len(left)), min(take, len(right))
            begin = middle - sum(n for _, n in left[-from_left:])
            end = middle + sum(n for _, n in right[:from_right])
            window = self._plain(symbols[begin:end])
            if from_left == len(left) or window[:2] == left[-from_left:][:2]:
                if from_right == len(right):
                    return left[:-from_left] + window
                places, at = {}, middle
                for k, (_, n) in enumerate(right[:from_right]):
                    places[at] = k
                    at += n
                at = begin
                for k, (_, n) in enumerate(window[:-2]):
                    there = places.get(at)
                    if there is not None and at + n + window[k + 1][1] < end and window[k: k + 2] == right[there: there + 2]:
                        return left[:-from_left] + window[:k] + right[there:]
                    at += n
            take *= 2


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs(doc_id, text)``: ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers, ``decoded`` the text that the tokenizer makes of them. A null
    text is an empty one and has no tokens.

    Every executor must be able to read ``tokenizer_path``, the file of a tokenizer that separates words at
    white space and has no decoder, so that tokens are decoded with a space between them.
    """
    return (in_small_batches(docs).select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_encoder(tokenizer_path), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string"))


def _encoder(path: str):
    def encode(batches):
        codec = _codecs.get(path) or _codecs.setdefault(path, Codec(path))  # a reused worker has its words already
        if codec.tokenizer.decoder is not None:
            raise ValueError("the tokenizer has a decoder; its tokens can't be decoded word by word")
        for batch in batches:
            at, data = string_buffers(batch.column("text"))
            for begin in range(0, batch.num_rows, 500):
                end = min(begin + 500, batch.num_rows)
                found = [codec.encode(data[at[i]: at[i + 1]].tobytes()) for i in range(begin, end)]
                ids = [i for i, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([t for _, t in found], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
        give_back()

    return encode
