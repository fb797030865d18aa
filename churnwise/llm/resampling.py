"""Select documents that resemble a target set, by importance resampling.

Two generative models are counted over hashed n-grams: one of the target texts,
one of the whole corpus. The ratio of the probabilities that they give a text is its
importance weight. Every text is weighed as if it had the same number of n-grams, so
long and short ones are drawn alike. Adding seeded Gumbel noise to the logarithm and
taking the largest k draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import NOT_ALPHANUMERIC, WHITESPACE, gram_hashes, hash_words, within_texts
from churnwise.operators.ranking import ordered_positions
from churnwise.session import materialize

#: Marks between words, such as "." or "###", are n-grams too: they tell prose from debris.
_BETWEEN_MARKS = ~NOT_ALPHANUMERIC | WHITESPACE


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and marks, and the text that each is in."""
    words, marks = hash_words(texts, NOT_ALPHANUMERIC), hash_words(texts, _BETWEEN_MARKS)
    of_word, of_mark = (np.repeat(np.arange(len(texts)), np.diff(x.first)) for x in (words, marks))
    inside = within_texts(words.first, 2)
    hashes = np.concatenate([words.hashes, gram_hashes(words.hashes, 2)[inside], marks.hashes])
    return (hashes % np.uint64(buckets)).astype(np.int64), np.concatenate([of_word, of_word[:len(inside)][inside], of_mark])


def count_features(docs: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of each bucket in a table's ``text``; tasks sum before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                total += np.bincount(features(batch.column(0).slice(at, 1000), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").sum("n").toPandas()
    out = np.zeros(buckets)
    out[counts["bucket"]] = counts["sum(n)"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray, prior: float = 1.0) -> np.ndarray:
    """Logarithm of target over raw probability for each bucket.

    ``prior`` occurrences at the raw rate are added to each bucket of the
    target, so a bucket too rare to tell anything has a ratio near one.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    return np.log((target + prior) / (expected + prior))


def mean_ratios(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and the mean logarithm of the ratio over all n-grams of the text; null if it has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found, owner = features(part.column(1), len(shared.value))
                total, n = np.bincount(owner, shared.value[found], len(part)), np.bincount(owner, minlength=len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total / np.maximum(n, 1), mask=n == 0)], ["doc_id", "mean"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, mean double")


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text",
             buckets: int = 1 << 18, grams: int = 100, seed: int = 11) -> DataFrame:
    """Draw ``share`` of the rows, favouring those that resemble the ``target`` texts.

    Returns ``doc_id``, ``log_weight`` and ``rank`` (1 is drawn first) of the
    rows drawn. Models hold ``buckets`` numbers, whatever the corpus size. The
    weight is the ratio of the models for ``grams`` n-grams like the text's own;
    more of them leave less to chance. Null and empty texts have weight zero and
    are drawn last; repeated rows get equal noise and are ranked next to each
    other; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    target = target.select(F.col(text_col).cast("string").alias("text"))
    ratios = log_ratios(count_features(target, buckets), count_features(docs, buckets))
    weighed = mean_ratios(docs, ratios).select(
        "doc_id", F.coalesce(F.col("mean") * grams, F.lit(float("-inf"))).alias("log_weight"))
    keyed = materialize(weighed.withColumn("key", -F.col("log_weight") - gumbel(F.col("doc_id"), seed)))
    most = round(share * keyed.count())
    return ordered_positions(keyed, ["key", "doc_id"], "rank").where(F.col("rank") <= most).select("doc_id", "log_weight", "rank")


def good_documents(spark: SparkSession, folder: str, most: int = 20_000) -> DataFrame:
    """Draw from all documents as many as the labels say are good and not toxic, by resemblance to labelled good ones.

    The target is at most ``most`` labelled documents, chosen by a hash of their id.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("double"))).first()[0] or 0.0
    chosen = labels.where(good).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return resample(docs, docs.join(F.broadcast(chosen), "doc_id", "left_semi"), share)
