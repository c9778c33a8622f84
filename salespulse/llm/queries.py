"""Corpus jobs over a folder of tables: each applies one operator, with its usual parameters, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm import (bpe, embedding_dedup, language_id, license_scan, line_dedup, minhash_dedup, quality, ranked_search,
                            source_mix, substring_dedup, warc, winnowing)
from salespulse.llm.tables import in_small_batches, saved
from salespulse.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, found by probing for 99.9 % of the links."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), recall=0.999)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labels; ``held_out`` marks the others."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found")).select("doc_id", "held_out", "found.*")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the groups of three lines that an earlier document or passage has."""
    return line_dedup.remove_repeated_lines(documents(spark, tables).select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document, and how
    alike they are."""
    docs = documents(spark, tables).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = winnowing.with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    changed = F.floor(F.col("n_chars") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - changed),
                                              F.substring("next_text", F.lit(1), changed)))
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "next")):
        docs = winnowing.with_fingerprint(docs, text, name).withColumn(f"{name}_hashes", winnowing.hashes(name))
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       winnowing.as_text("own").alias("fingerprint"), winnowing.as_text("changed").alias("edited_fingerprint"),
                       winnowing.likeness("own_hashes", "changed_hashes").alias("near_edited"),
                       winnowing.likeness("own_hashes", "next_hashes").alias("near_next"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages into web archives in the shared folder, and lists what the archives hold."""
    folder = fresh_dir(spark, "page_archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return warc.read_archives(spark.read.format("binaryFile").load(folder))


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return (bpe.encode_documents(documents(spark, tables), path)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word sequences."""
    return minhash_dedup.near_duplicates(documents(spark, tables), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 50 words or more that an earlier document has."""
    return (substring_dedup.remove_repeats(documents(spark, tables))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.find_notices(documents(spark, tables))


def source_mix_plan(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document is taken for a mix in which the sources weigh 3, 1 and 2 in turn."""
    return source_mix.mix_sources(documents(spark, tables))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is good text, learnt from three quarters of the labels; ``held_out`` marks the others."""
    docs = saved(in_small_batches(documents(spark, tables)).select("doc_id", quality.statistics("text").alias("statistics"))
                 .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2))
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = quality.fit(docs.where("NOT held_out").join(labels, "doc_id"))
    return (docs.select("doc_id", "held_out", quality.score("statistics", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def benchmark_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.rank_documents(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
