"""Prepare a text corpus for training: from raw documents to token files.

Stages, each a function of (spark, docs, folder) that returns the next stage's
documents with unchanged columns; the last one returns the index of the token
files. ``run`` writes what a stage keeps before the next one reads it, so a lost
executor never repeats an earlier stage.

Every stage accepts nulls in any column, empty tables, repeated rows and extra
columns. The duplicate stage keeps one document of each group, and one without
an id only where no document of its group has one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.benchmark_overlap import benchmark_overlaps
from churnwise.llm.language import identify_language, learn_languages
from churnwise.llm.mixing import mix_sources, word_count
from churnwise.llm.simhash import simhash_groups
from churnwise.llm.token_files import new_folder, read_token_checksums, write_token_files


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or two languages fit alike."""
    return docs.where(identify_language(docs, learn_languages(docs))["accepted"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    # Ids may be missing or repeated; with the text's hash each document has a key of its own.
    keyed = docs.select(F.struct("*").alias("doc"), F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text")).alias("key"))
    first = (simhash_groups(keyed.select("key", "doc.text"), id_col="key").where(F.col("doc_id") == F.col("component_id"))
             .select(F.col("doc_id").alias("kept_key")).distinct())
    kept = keyed.join(first, F.col("key") == F.col("kept_key"), "left_semi").select("doc.*")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("found") == 0).select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for: not at all, once or twice."""
    mixed = mix_sources(docs, F.array("source"), word_count(F.col("text")), F.col("doc_id"))
    return mixed.withColumn("copy", F.explode("sources")).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return what they hold of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_checksums(write_token_files(docs, path, new_folder(spark, "corpus")))


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
