"""Document fingerprints by winnowing: hashes of overlapping grams, of which each window keeps its minimum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A gram is this many consecutive pieces. A piece is a word, or a character of a run too long for one, as in writing without spaces.
GRAM = 5
PIECE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,24}(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
#: Bits of a fingerprint entry that hold the gram's place; the others hold its hash.
PLACE_BITS = 24
_PLACES = (1 << PLACE_BITS) - 1


def with_fingerprint(docs: DataFrame, text: str, name: str, doublings: int = 3) -> DataFrame:
    """``docs`` with a column ``name``: the fingerprint of column ``text`` as an ascending list of places, each
    entry with its gram's hash (:func:`hashes`) and place (:func:`places`).

    Each window of ``2 ** doublings`` consecutive grams keeps the gram with the least hash, the rightmost one on
    ties. So any passage of ``GRAM + 2 ** doublings - 1`` pieces that two texts share leaves at least one common
    hash. Case doesn't count. A text with fewer pieces than a gram is one gram; one without any has an
    empty fingerprint, as has a null text.
    """
    pieces, grams = f"_pieces_{name}", f"_grams_{name}"
    docs = docs.withColumn(pieces, F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(PIECE), F.lit(0)))
    hashed = F.transform(pieces, lambda _, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(pieces, i + 1, GRAM)), PLACE_BITS + 1), PLACE_BITS)
                         .bitwiseOR(F.lit(_PLACES) - i.bitwiseAND(F.lit(_PLACES))))
    docs = docs.withColumn(grams, F.slice(hashed, 1, F.greatest(F.size(pieces) - GRAM + 1, F.lit(1))))
    least = grams
    for step in range(doublings):
        # minima of windows twice as long; entries with equal hashes compare by place, the rightmost first
        docs = docs.withColumn(f"{grams}_{step}", F.zip_with(least, F.slice(least, 2**step + 1, F.size(grams)), lambda a, b: F.least(a, b)))
        least = f"{grams}_{step}"
    docs = docs.withColumn(name, F.array_distinct(F.slice(least, 1, F.greatest(F.size(grams) - 2**doublings + 1, F.lit(1)))))
    return docs.drop(pieces, grams, *[f"{grams}_{step}" for step in range(doublings)])


def hashes(fingerprint: str | Column) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS))


def places(fingerprint: str | Column) -> Column:
    """Numbers of the first pieces of the chosen grams, from 0 (modulo 2**24)."""
    return F.transform(fingerprint, lambda x: F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES)))


def as_text(fingerprint: str | Column) -> Column:
    """The hashes in order, in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(F.shiftright(x, PLACE_BITS))), " ")


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of distinct hashes that two lists have in common, from 0 to 1; 1 for two empty ones."""
    a, b = F.array_distinct(a), F.array_distinct(b)
    return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(1.0))


def with_next_text(docs: DataFrame, most_blocks: int = 100_000) -> DataFrame:
    """``doc_id, text, next_text`` for ``docs(doc_id, text)``: the text of the document with the next larger doc_id, and
    for the last document that of the first.

    Documents are dealt into ranges of doc_id, at most ``most_blocks``, and look for their successor there. The
    first document of each range is also sent to the range before, for the last one there.
    """
    count, low, high = docs.agg(F.count("doc_id"), F.min("doc_id"), F.max("doc_id")).first()
    if not count:
        return docs.select("doc_id", "text", F.lit(None).cast("string").alias("next_text"))
    blocks = min(most_blocks, -(-count // 256))
    width = -(-(high - low + 1) // blocks)
    block = F.floor((F.col("doc_id") - F.lit(low)) / F.lit(width)).cast("long")
    firsts = docs.groupBy(block.alias("own")).agg(F.min("doc_id").alias("first"))
    around = Window.orderBy("own")
    last = F.max("own").over(Window.partitionBy())
    firsts = firsts.select("first", F.coalesce(F.lag("own").over(around), last).alias("before"))  # at most most_blocks rows
    dealt = (docs.select("doc_id", "text", block.alias("own")).join(F.broadcast(firsts), F.col("doc_id") == F.col("first"), "left")
             .withColumn("to", F.explode(F.when(F.col("first").isNull(), F.array(F.struct(F.col("own").alias("block"), F.lit(False).alias("guest"))))
                                         .otherwise(F.array(F.struct(F.col("own").alias("block"), F.lit(False).alias("guest")),
                                                            F.struct(F.col("before").alias("block"), F.lit(True).alias("guest"))))))
             .select("doc_id", "text", "to.*"))
    order = Window.partitionBy("block").orderBy("guest", "doc_id")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("NOT guest").select("doc_id", "text", "next_text")
