"""Training corpus from raw documents: language, repeated lines, near-duplicates, source mix, tokens.

Each stage takes the session, the documents that the stage before kept, and the folder of tables, and returns the
documents that go on, with the columns of ``documents``; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm import bpe, language_id, line_dedup, minhash_dedup, source_mix
from salespulse.llm.queries import TOKENIZER
from salespulse.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose language can't be told: null texts and those without a letter. ``lang`` is filled in
    where it was missing, unless no text has one to learn from."""
    model = language_id.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.language("text", model))
    return (found.where(F.col("_found.lang_pred") != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns))


def new_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes out groups of lines that an earlier document has; documents of which nothing is left are dropped."""
    found = line_dedup.remove_repeated_lines(docs)
    return _measured(found.where("n_removed = 0 OR trim(text) != ''").select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one of rows that repeat both doc_id and text."""
    groups = minhash_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come near their target weights. The one document of a source
    that the mix wants in part is taken if at least half of it is wanted. Rows with the same doc_id, or none, are taken alike."""
    wanted = F.col("copies") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("int")
    plan = source_mix.mix_sources(docs).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(F.max(wanted).alias("_times"))
    times = docs.join(plan.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return times.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document of the mix, and the text that they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
