"""Exact positions and seeded ranks without a single-partition window.

A global ``row_number()`` window moves every row into one task. The operators
here rank at scale instead:

* ``ordered_positions`` numbers rows of distinct sort keys 1..n. The rows are
  range-partitioned and sorted by Spark; each partition's row count gives the
  offset of its first row (a table with one row per partition); a row's
  position is its partition offset plus its index in the partition.
* ``seeded_ranks`` gives every input row a distinct rank 1..n in a seeded
  pseudo-random order that does not depend on partitioning or input order.
  Copies of one row are first collapsed into one row with a count (a group of
  copies may be very large), distinct rows are ordered by a 64-bit hash of
  seed and content, bucketed by the hash's top bits (uniform, so buckets are
  balanced), and ranked inside their bucket after a prefix sum of bucket
  sizes. Each copy group then owns a contiguous block of ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize, store

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def ordered_positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ascending ``order_cols`` order.

    Rows must be distinct in ``order_cols`` for positions to be unique.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ordered.withColumns({
        "__pid": F.spark_partition_id(),
        "__local": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running total is taken over that small table.
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.partitionBy(F.lit(0)).orderBy("__pid")) - F.col("__n"))
        .alias("__offset"))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(out_col, F.col("__offset") + F.col("__local") + 1)
            .drop("__pid", "__local", "__offset"))


def row_hash(seed: int, cols: Sequence[str]) -> Column:
    """64-bit seeded hash of the given columns' values."""
    return F.xxhash64(F.lit(f"seed:{seed}"), *[F.col(c) for c in cols])


def hash_bucket(h: Column, bits: int = 16) -> Column:
    """The top ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(h, 64 - bits).cast("int")


def seeded_ranks(df: DataFrame, seed: int, cols: Sequence[str] | None = None,
                 bucket_bits: int = 16) -> DataFrame:
    """Distinct rows of ``df`` with ``__copies`` and a block of seeded ranks.

    Returns one row per distinct row with ``__copies`` (its multiplicity),
    ``__first`` (rank of its first copy, 1-based) and ``__n`` (total rows).
    The copies of a row hold ranks ``__first .. __first + __copies - 1``.
    """
    cols = list(cols or df.columns)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    h = row_hash(seed, cols)
    # Written once: both the bucket sizes and the ranking window read it, and
    # without this the whole upstream plan would run twice.
    keyed = store(distinct.withColumns({
        "__h": h,
        "__bucket": hash_bucket(h, bucket_bits),
    }))
    # Bucket sizes: at most 2**bucket_bits rows, so the prefix sum runs on a small table.
    sizes = keyed.groupBy("__bucket").agg(F.sum("__copies").alias("__bucket_rows"))
    all_buckets = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "__bucket",
        (F.sum("__bucket_rows").over(all_buckets.orderBy("__bucket"))
         - F.col("__bucket_rows")).alias("__offset"),
        F.sum("__bucket_rows").over(all_buckets).alias("__n"))
    within = Window.partitionBy("__bucket").orderBy("__h", *cols)
    ranked = keyed.withColumn("__before", F.sum("__copies").over(within) - F.col("__copies"))
    return (ranked.join(F.broadcast(offsets), "__bucket")
            .withColumn("__first", F.col("__offset") + F.col("__before") + 1)
            .drop("__h", "__bucket", "__offset", "__before"))


def expand_copies(df: DataFrame, copies: str, first: str | None = None,
                  rank_col: str | None = None, chunk: int = 10000,
                  spread: bool = True) -> DataFrame:
    """Repeat each row ``copies`` times; optionally number the copies from ``first``.

    A row with a huge count is first cut into chunks of at most ``chunk``
    copies, and (with ``spread``) chunks are spread over tasks by a hash of the
    row and chunk number, so one large copy group is generated by many tasks.
    """
    n_chunks = F.ceil(F.col(copies) / F.lit(chunk)).cast("int")
    chunked = df.withColumn("__chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    chunked = chunked.withColumn(
        "__chunk_len",
        F.least(F.lit(chunk), F.col(copies) - F.col("__chunk") * F.lit(chunk)).cast("int"))
    if spread:
        chunked = chunked.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    out = chunked.withColumn("__i", F.explode(F.sequence(F.lit(0), F.col("__chunk_len") - 1)))
    if rank_col:
        out = out.withColumn(rank_col, F.col(first) + F.col("__chunk") * F.lit(chunk) + F.col("__i"))
    return out.drop("__chunk", "__chunk_len", "__i")


def ordered_prefix_sums(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                        partitions: int | None = None) -> DataFrame:
    """Add ``__before_<c>``: the sum of ``c`` over all rows earlier in ``order_cols`` order.

    Rows should be distinct in ``order_cols`` (aggregate first). Rows are
    range-partitioned by Spark; each range is summed locally, and the totals
    of earlier ranges (one row per range) are added through a broadcast join.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n_parts, *order_cols)
                          .withColumn("__pid", F.spark_partition_id()))
    running = (Window.partitionBy("__pid").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ordered.withColumns({f"__run_{c}": F.sum(c).over(running) for c in sum_cols})
    totals = ordered.groupBy("__pid").agg(*[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    # One row per range: the running total over ranges runs on a small table.
    ranges = Window.partitionBy(F.lit(0)).orderBy("__pid")
    offsets = totals.select("__pid", *[
        (F.sum(f"__tot_{c}").over(ranges) - F.col(f"__tot_{c}")).alias(f"__off_{c}")
        for c in sum_cols])
    out = local.join(F.broadcast(offsets), "__pid")
    out = out.withColumns({
        f"__before_{c}": F.col(f"__off_{c}") + F.col(f"__run_{c}") - F.col(c) for c in sum_cols})
    return out.drop("__pid", *[f"__run_{c}" for c in sum_cols], *[f"__off_{c}" for c in sum_cols])
