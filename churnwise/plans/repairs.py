"""Keys of service and personal rows that match no contract, and the contract keys one typing error away.

Two keys are one edit apart only if they, or what is left after taking one
character out of either, have a text in common. Joining on such texts finds all
pairs without comparing every key with every other. Each key has about as many
such texts as characters, so the texts of the contract keys are never sent to
one place: they stream past those of the keys without a contract, which are few
in ordinary extracts, or both are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.session import materialize
from churnwise.sources.tables import KEY, Sources, read_sources

SERVICES = ("internet", "personal", "phone")
# Up to this many texts, some 50 MB, are copied to every executor instead of shuffling the other side.
BROADCAST_TEXTS = 500_000


def _shortened(key: Column) -> Column:
    """The key itself and each text that results from taking out one character, as hashes."""
    rest = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(key), F.lit(1))),
                       lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.char_length(key))))
    return F.array_distinct(F.transform(F.concat(F.array(key), rest), lambda t: F.xxhash64(t)))


def one_edit_apart(left: DataFrame, right: DataFrame, broadcast_texts: int = BROADCAST_TEXTS) -> DataFrame:
    """Pairs of rows whose keys differ by one inserted, deleted or replaced character.

    The first column of each table is its key; keys are distinct and null ones match
    nothing. ``left`` should be the smaller table. Other columns are kept.
    """
    a, b = left.columns[0], right.columns[0]
    texts = materialize(left.withColumn("__text", F.explode(_shortened(F.col(a)))))
    texts = F.broadcast(texts) if texts.count() <= broadcast_texts else texts.hint("merge")
    near = right.withColumn("__text", F.explode(_shortened(F.col(b)))).join(texts, "__text")
    return near.where(F.levenshtein(a, b) == 1).select(*left.columns, *right.columns).distinct()


def key_repairs_from(sources: Sources) -> DataFrame:
    """For each source and key without a contract, the contract keys one edit away.

    ``candidates`` counts them, and ``already_present`` tells whether the source
    also has a row under the contract's key.
    """
    tables = ("contract", *SERVICES)
    rows = reduce(DataFrame.unionByName, [
        getattr(sources, name).select(F.col(KEY).alias("key"), *[F.lit(name == t).alias(t) for t in tables])
        for name in tables])
    # One row per key, with the tables that hold it.
    keys = materialize(rows.groupBy("key").agg(*[F.max(t).alias(t) for t in tables]))
    orphans = keys.where(~F.col("contract")).select(
        F.col("key").alias("customer_id"), *[F.col(s).alias(f"orphan_{s}") for s in SERVICES])
    contracts = keys.where("contract").select(F.col("key").alias("contract_id"), *SERVICES)
    pairs = one_edit_apart(orphans, contracts).withColumn(
        "candidates", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
    by_source = F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(f"orphan_{s}").alias("orphan"), F.col(s).alias("already_present"))
        for s in SERVICES]))
    return (pairs.select("customer_id", "contract_id", "candidates", by_source.alias("s")).where("s.orphan")
            .select("s.source", "customer_id", "contract_id", "candidates", "s.already_present"))


def key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return key_repairs_from(read_sources(spark, folder))
