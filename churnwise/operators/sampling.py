"""Seeded, exact-size sampling and resampling.

Sizes are exact (``ceil(0.25 n)`` validation rows, ``round(0.3 n)`` sampled
rows) and the chosen rows depend only on the seed and the rows' contents:
never on partitioning, input order or task retries. Rows are ordered by a
seeded hash and cut at the wanted size; identical rows are interchangeable, so
a group of copies simply contributes as many rows as fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ranking import expand_copies, hash_bucket, row_hash, seeded_ranks
from churnwise.session import store


ROWS_PER_PARTITION = 50_000


def round_half_even(x: float) -> int:
    """Round to the nearest integer, halves to even."""
    return int(round(x))


def with_seeded_rank(df: DataFrame, seed: int, rank_col: str = "__rank",
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Every input row once, with a distinct seeded rank 1..n and the total ``__n``."""
    cols = list(cols or df.columns)
    ranked = seeded_ranks(df.select(*cols), seed)
    return expand_copies(ranked, "__copies", "__first", rank_col).drop("__copies", "__first")


def mark_chosen(df: DataFrame, seed: int, size_of: Callable[[int], int], chosen: str = "__chosen") -> DataFrame:
    """Every row once, with ``chosen`` true for exactly ``size_of(n)`` of the ``n`` rows.

    Rows fall into 65,536 buckets by a seeded hash of their values. Whole
    buckets are taken until the size is reached, and only the rows of the
    bucket that holds the cut are ranked, so the others are never shuffled.
    """
    keyed = store(df.withColumn("__bucket", hash_bucket(row_hash(seed, df.columns))))
    sizes = sorted(tuple(r) for r in keyed.groupBy("__bucket").count().collect())
    left = size_of(sum(n for _, n in sizes))
    for bucket, n in sizes:
        if n > left:
            cut = bucket
            break
        left -= n
    else:
        return keyed.withColumn(chosen, F.lit(True)).drop("__bucket")
    whole = keyed.where(F.col("__bucket") != cut).withColumn(chosen, F.col("__bucket") < cut).drop("__bucket")
    ranked = with_seeded_rank(keyed.where(F.col("__bucket") == cut).drop("__bucket"), seed)
    return whole.unionByName(store(ranked.withColumn(chosen, F.col("__rank") <= left).drop("__rank", "__n")))


def train_valid_split(df: DataFrame, seed: int = 12345, valid_share: float = 0.25) -> DataFrame:
    """Add ``split``: exactly ``ceil(valid_share * n)`` rows 'valid', the rest 'train'."""
    marked = mark_chosen(df, seed, lambda n: math.ceil(valid_share * n))
    return marked.withColumn("split", F.when(F.col("__chosen"), "valid").otherwise("train")).drop("__chosen")


def sample_fraction(df: DataFrame, fraction: float = 0.3, seed: int = 1234) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows without replacement, seeded."""
    return mark_chosen(df, seed, lambda n: round_half_even(fraction * n)).where("__chosen").drop("__chosen")


def shuffle_rows(df: DataFrame, seed: int = 1234, position: str = "position") -> DataFrame:
    """Every row once with ``position``: a seeded permutation of 1..n."""
    return with_seeded_rank(df, seed, position).drop("__n").withColumn(
        position, F.col(position).cast("bigint"))


def place_rows(df: DataFrame, seed: int = 1234) -> DataFrame:
    """``df`` in partitions that depend on its rows alone, not on the cluster or the input order.

    Seeded fits draw random numbers per partition, so this makes them
    repeatable. Iterative fits run a job per step, so a partition holds enough
    rows to be worth a task.
    """
    parts = max(1, math.ceil(df.count() / ROWS_PER_PARTITION))
    h = row_hash(seed, df.columns)
    # Copies of a row have places of their own, so a large group of them fills no partition.
    copies = expand_copies(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")).withColumn("__one", F.lit(1)),
                           "__copies", "__one", "__copy", spread=False)
    placed = copies.withColumn("__h", h).repartitionById(
        parts, F.pmod(F.xxhash64("__h", "__copy"), F.lit(parts)).cast("int"))
    return placed.sortWithinPartitions(hash_bucket(F.col("__h")), "__h", *df.columns).select(*df.columns)


def upsample(df: DataFrame, label: str = "churned", repeat: int = 3,
             copy_col: str | None = "copy_no") -> DataFrame:
    """Each positive row ``repeat`` times (copy 1..repeat), each negative row once."""
    times = F.when(F.col(label) == 1, F.lit(repeat)).otherwise(F.lit(1))
    out = df.withColumn("__copy", F.explode(F.sequence(F.lit(1), times)))
    if copy_col:
        return out.withColumnRenamed("__copy", copy_col)
    return out.drop("__copy")


def downsample(df: DataFrame, label: str = "churned", fraction: float = 0.3,
               seed: int = 1234) -> DataFrame:
    """All positive rows plus a seeded ``round_half_even(fraction * n0)`` of the negatives."""
    pos = df.where(F.col(label) == 1)
    neg = sample_fraction(df.where(F.col(label) != 1), fraction, seed)
    return pos.unionByName(neg)


def class_weights(df: DataFrame, label: str = "churned") -> dict:
    """Balanced class weights ``n / (2 n_c)``, fitted on ``df`` (one number per class)."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    return {c: n / (2 * k) for c, k in counts.items()}


def weight_column(weights: dict, label: str = "churned") -> Column:
    """Column expression giving each row its class weight."""
    expr = None
    for c, w in weights.items():
        expr = (F.when(F.col(label) == c, F.lit(float(w))) if expr is None
                else expr.when(F.col(label) == c, F.lit(float(w))))
    return expr if expr is not None else F.lit(None).cast("double")


def balanced_weights(df: DataFrame, label: str = "churned") -> DataFrame:
    """``df`` with ``weight`` = n / (2 * rows of the row's class)."""
    return df.withColumn("weight", weight_column(class_weights(df, label), label))


def fold_assignment(df: DataFrame, k: int, seed: int, key: str = "customer_id",
                    label: str | None = None) -> DataFrame:
    """One row per distinct key with ``fold`` in 0..k-1, balanced in distinct keys.

    With ``label``, keys are stratified by their maximum label: within each
    class, keys per fold differ by at most one.
    """
    # Keys are distinct here, so each holds one rank.
    fold = ((F.col("__first") - 1) % k).cast("int").alias("fold")
    if label is None:
        keys = df.select(key).distinct()
        return seeded_ranks(keys, seed).select(key, fold)
    keys = df.groupBy(key).agg(F.max(label).alias("__class"))
    out = None
    for cls in [0, 1]:
        part = seeded_ranks(keys.where(F.col("__class") == cls), seed).select(key, fold)
        out = part if out is None else out.unionByName(part)
    return out


def assign_folds(df: DataFrame, k: int, seed: int = 12345, key: str = "customer_id",
                 label: str | None = None) -> DataFrame:
    """``df`` with ``fold``: all rows of one key share a fold."""
    return df.join(fold_assignment(df, k, seed, key, label), key)
