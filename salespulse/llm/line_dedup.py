"""Removal of repeated groups of lines: windows of consecutive lines, hashed and compared globally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "array<struct<begin:int,end:int>>"
#: ASCII white space.
WHITE = " \t\n\v\f\r"


def repeated_line_spans(docs: DataFrame, lines: int = 3) -> DataFrame:
    """``doc_id, spans`` for the rows of ``docs(doc_id, text)`` with lines that repeat an earlier passage.

    A window is ``lines`` consecutive lines of a text, blank ones left out and white space at both ends
    ignored. The first place of a window is the one with the smallest doc_id, then the smallest line number;
    its other places are covered. ``spans`` holds the covered stretches, merged where they touch or
    overlap, as line numbers from 0, both ends included.
    """
    filled = F.filter(F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), F.trim(line, F.lit(WHITE)).alias("line"))),
                      lambda x: x["line"] != "")
    windows = (docs.where("doc_id IS NOT NULL").select("doc_id", filled.alias("filled"))
               .where(F.size("filled") >= lines)
               .select("doc_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("filled") - lines + 1), lambda i: _window("filled", i, lines))).alias("w"))
               .select("doc_id", "w.*"))
    first = (windows.groupBy("key", "check").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    covered = windows.join(first, ["key", "check"]).where("struct(doc_id, begin) != first").select("doc_id", "begin", "end")
    by_place = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (covered.distinct().withColumn("starts", F.coalesce((F.col("begin") > reached + 1).cast("int"), F.lit(1)))
            .withColumn("stretch", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "stretch").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def _window(filled: str, i: Column, lines: int) -> Column:
    part = F.slice(filled, i, lines)
    text = F.transform(part, lambda x: x["line"])
    return F.struct(part[0]["at"].alias("begin"), part[lines - 1]["at"].alias("end"),
                    F.xxhash64(text).alias("key"), F.hash(text).alias("check"))


def remove_repeated_lines(docs: DataFrame, lines: int = 3) -> DataFrame:
    """All rows and columns of ``docs``, with the covered lines taken out of ``text``, and two columns more, which
    replace any of the same name: ``n_lines`` and ``n_removed``.

    A null text has no lines and stays null. Texts of fewer than ``lines`` lines that aren't blank keep all of
    them, and so do rows with a null doc_id. Rows that repeat a doc_id are the same document.
    """
    spans = repeated_line_spans(docs.select("doc_id", "text"), lines).select(
        F.col("doc_id").alias("_covered_doc"), F.col("spans").alias("_covered_spans"))
    found = docs.join(spans, docs["doc_id"] == spans["_covered_doc"], "left")
    all_lines = F.split("text", "\n")
    kept = F.filter(all_lines, lambda _, at: ~F.exists("_covered_spans", lambda s: at.between(s["begin"], s["end"])))
    removed = F.aggregate("_covered_spans", F.lit(0), lambda n, s: n + s["end"] - s["begin"] + 1)
    return (found.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long"))
            .withColumn("n_removed", F.coalesce(removed, F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_covered_spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_covered_doc", "_covered_spans"))
