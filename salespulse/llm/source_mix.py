"""Mixing sources to target weights: capped water-filling, then whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.llm.tables import saved

#: Parts into which each source is dealt at random; the mix decides on whole parts and looks into one.
PARTS = 1024


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``.

    The sources by code point, null last, get the ``weights`` in turn, from the start again when they run
    out. They share ``share`` times all sizes. No target exceeds ``max_epochs`` times its source's size; what is
    over goes to the other sources by weight, until none is above.

    That end is found at once: sources reach their limit in the order of limit / weight. So a running sum
    tells, for each source, what is left for it and those after it.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    # the level rises from source to source while limits are met, and falls after the first one below its limit
    level = limited.withColumn("level", left / F.sum("weight").over(after))
    return level.select("source", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, part, taken`` for every row of ``docs(doc_id, source, text)``.

    ``size`` counts words. Each document is taken ``copies`` times whole, and ``part`` words of it once more: either all,
    none, or, for one document of a source, what its target still lacks. ``taken`` is the sum in words, so
    that a source's taken words equal its target up to rounding. Which documents are repeated depends on
    ``seed`` and doc_id only. A document without words is taken once, with 0 words, if its source is. Rows
    that repeat a doc_id are taken alike.

    Each source is dealt into parts by a seeded hash. Sums per part tell which parts are taken once more as a whole;
    only the part in which the target is reached is ordered. No source is ever gathered in one task.
    """
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
                  .withColumn("deal", F.pmod("draw", F.lit(PARTS))))
    parts = saved(sized.groupBy("source", "deal").agg(F.sum("size").alias("deal_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("deal_size").alias("source_size")), weights, share, max_epochs)
    before = Window.partitionBy("source").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    plan = (parts.withColumn("before", F.coalesce(F.sum("deal_size").over(before), F.lit(0)))
            .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)).cast("long"))
            .withColumn("wanted", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long") - F.col("before"))
            .withColumnsRenamed({"source": "_source", "deal": "_deal"}))
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("deal") == F.col("_deal"))).drop("_source", "_deal")
    columns = ("doc_id", "source", "size", "source_size", "target", "copies", "part")
    split = F.expr("wanted > 0 AND wanted < deal_size")
    whole = dealt.where(~split).withColumn("part", F.when(F.col("wanted") >= F.col("deal_size"), F.col("size")).otherwise(0)).select(*columns)
    order = Window.partitionBy("source", "deal").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    partly = (dealt.where(split).withColumn("wanted", F.col("wanted") - F.coalesce(F.sum("size").over(order), F.lit(0)))
              .withColumn("part", F.least("size", F.greatest("wanted", F.lit(0)))).select(*columns))
    return whole.union(partly).withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
