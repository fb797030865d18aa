"""Full outer join of one large fact source with several keyed side sources.

A plain chain of full outer joins shuffles every input on the key once per
join and sends every row of a hot key (one house account may hold a large
share of all rows) to a single task, where Spark cannot split it: adaptive
skew handling does not apply to full outer joins.

``outer_join_on_key`` computes the same rows (a key with k rows in one source
and m in another gives k*m rows; a key missing from a source gives nulls)
with one skew-proof plan:

1. The side sources, whose rows for one key are all copies of each other, are
   stacked and aggregated to one row per key with a copy count per source.
   The aggregation is combined map-side, so a hot key costs one row per task.
2. The fact source is left-joined to that table. Keys holding a large share
   of the fact rows (``hot_keys``, a list of bounded size) are joined to a
   broadcast of their side rows instead, so their rows never go through a
   shuffle; the remaining keys use a sort-merge join.
3. The fact source's keys enter the same aggregation as a presence flag, so
   side keys absent from the fact source are a filter on the same shuffled
   table (no second pass over the side sources).
4. Rows are repeated by the product of the side copy counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Many more than the hot keys, so that few other keys share their buckets.
HASH_BUCKETS = 1 << 16


def _copy_count(name: str) -> str:
    return f"__copies_{name}"


def collapse_copies(sides: dict[str, DataFrame], key: str, hot: Sequence = ()) -> DataFrame:
    """One row per key over all side sources, with a copy count per source.

    Each side source must hold, for one key, only copies of one row. Columns
    of a source where the key is absent are null and its count is 0. ``__hot``
    tells whether the key is one of ``hot``.
    """
    value_cols = {n: [c for c in df.columns if c != key] for n, df in sides.items()}
    all_cols = [(n, c, dict(df.dtypes)[c]) for n, df in sides.items() for c in value_cols[n]]
    stacked = None
    for n, df in sides.items():
        sel = [F.col(key)]
        for n2, c, t in all_cols:
            sel.append((F.col(c) if n2 == n else F.lit(None).cast(t)).alias(c))
        for n2 in sides:
            sel.append(F.lit(1 if n2 == n else 0).alias(_copy_count(n2)))
        # Keys are never null in the sources; the explicit filter also makes the
        # two uses of this table plan identically, so Spark shuffles it once.
        part = df.where(F.col(key).isNotNull()).select(*sel)
        stacked = part if stacked is None else stacked.unionByName(part)
    aggs = [F.max(c).alias(c) for _, c, _ in all_cols]
    aggs += [F.sum(_copy_count(n)).alias(_copy_count(n)) for n in sides]
    # An aggregate, not a test of the key afterwards: Spark would push that test
    # below the shuffle and build one side table per use.
    aggs.append(F.max(F.col(key).isin(list(hot)) if hot else F.lit(False)).alias("__hot"))
    return stacked.groupBy(key).agg(*aggs)


def repeat_rows(df: DataFrame, times: Column, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``times`` times (at least once), at most ``chunk`` copies per array."""
    chunks = df.withColumn("__times", times.cast("bigint")).withColumn(
        "__start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__times") - 1, F.lit(chunk).cast("bigint"))))
    left = F.least(F.col("__times") - F.col("__start"), F.lit(chunk)).cast("int")
    return chunks.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), left))).drop("__times", "__start", "__copy")


def copies_of(sides: Sequence[str]) -> Column:
    """How often a fact row repeats: the product of its key's copy counts, absent sources counting 1."""
    copies = F.lit(1).cast("bigint")
    for n in sides:
        copies = copies * F.greatest(F.coalesce(F.col(_copy_count(n)), F.lit(0)), F.lit(1))
    return copies


def hot_keys(fact: DataFrame, key: str, min_rows: int = 100_000,
             max_keys: int = 10_000) -> list:
    """Keys holding more than ``max(min_rows, n / max_keys)`` of the ``n`` fact rows.

    At most ``max_keys`` keys can pass that threshold, so the list brought to
    the driver (and the side rows later broadcast for these keys) has a proven
    size bound. Rows are counted by the keys' hashes first, so only keys that share
    a hash bucket with a hot one are ever shuffled.
    """
    n = fact.count()
    threshold = max(min_rows, -(-n // max_keys))

    def frequent(rows: DataFrame, by: Column) -> list:
        counts = rows.groupBy(by.alias("__by")).agg(F.count(F.lit(1)).alias("__rows"))
        return [r[0] for r in counts.where(F.col("__rows") > threshold).select("__by").limit(max_keys + 1).collect()]
    bucket = F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS))
    buckets = frequent(fact, bucket)
    return frequent(fact.where(bucket.isin(buckets)), F.col(key)) if buckets else []


def outer_join_on_key(fact: DataFrame, sides: dict[str, DataFrame], key: str,
                      column_order: Sequence[str] | None = None,
                      hot: Sequence | None = None) -> DataFrame:
    """Full outer join of ``fact`` and every side source on ``key`` (exact text match).

    The result has the key once, then the fact columns, then each side's
    columns, in the given order if ``column_order`` is set. Fact rows of the
    ``hot`` keys (see ``hot_keys``) are joined to a broadcast of their few side
    rows where they are read, so no task receives a hot key's rows.
    """
    # The fact source's keys join the same aggregation as a flag, so the side
    # table is shuffled once and serves both the matched and the side-only rows.
    fact_name = "__fact"
    side_table = collapse_copies({**sides, fact_name: fact.select(key)}, key, hot or ())
    in_fact = F.col(_copy_count(fact_name)) > 0
    if hot:
        # The condition (always true) keeps Spark from copying the key test to the side
        # table, where it would be pushed below the shuffle and split it in three.
        is_hot = F.when(F.spark_partition_id() >= 0, F.coalesce(F.col(key).isin(list(hot)), F.lit(False)))
        cold = ~is_hot
        # At most len(hot) rows, bounded by hot_keys.
        hot_sides = F.broadcast(side_table.where(in_fact & F.col("__hot")))
        matched = (fact.where(is_hot).join(hot_sides, on=key, how="left")
                   .unionByName(fact.where(cold).join(side_table.where(in_fact & ~F.col("__hot")),
                                                      on=key, how="left")))
    else:
        matched = fact.join(side_table.where(in_fact & ~F.col("__hot")), on=key, how="left")
    # Hot keys are all in the fact source; naming the flag keeps the three uses alike.
    unmatched = side_table.where(~in_fact & ~F.col("__hot"))
    both = matched.unionByName(unmatched, allowMissingColumns=True)
    out = repeat_rows(both, copies_of(list(sides)))
    cols = list(column_order) if column_order else (
        [key] + [c for c in fact.columns if c != key]
        + [c for df in sides.values() for c in df.columns if c != key])
    return out.select(*cols)
