"""Connected components of a link table, by alternating star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize


def _to_smallest(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Link each row's far end ``b`` to the smallest node ``m`` seen from its near end ``a``."""
    # Written first, so the join below has a plain exchange on either side and a hub's rows can be split.
    smallest = materialize(ends.groupBy("a").agg(F.min("b").alias("m")))
    return edges.join(smallest, "a")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node that is not the smallest itself.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, rows with a null end are ignored. Returns
    ``node`` and ``component``; a component's smallest node has no row.
    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one.
    The link table never grows, and no group of links is gathered in a task.
    """
    a, b = edges.columns
    links = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    links = materialize(links)  # a > b in every row
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of each node go to the smallest of its neighbours and itself.
        near = both.select("a", F.least("a", "b").alias("b"))
        large = (_to_smallest(links.select(F.col("b").alias("a"), F.col("a").alias("far")), near)
                 .select(F.col("far").alias("a"), F.col("m").alias("b")).distinct())
        large = materialize(large)
        # Smaller neighbours, and the node itself, go to the smallest one.
        joined = _to_smallest(large.withColumnRenamed("b", "far"), large)
        small = (joined.select(F.explode(F.array("a", "far")).alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        links = materialize(small)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
