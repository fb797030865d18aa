"""What users did before they bought: each purchase with the click that came last before it.

This is an as-of join of a table with itself, done with one window over both kinds
of event. A busy user would be one long window, so users are cut into hours; each
hour begins with the user's last click from the hours before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def last_before(events: DataFrame, what: str = "purchase", before: str = "click") -> DataFrame:
    """Every event of type ``what`` with the user's latest earlier event of type ``before``.

    Of events at the same time the one with the smaller ``event_id`` is earlier.
    An event without a user or a time, and one with nothing before it, has nulls
    in ``<before>_id`` and ``<before>_ts``. Repeated rows are returned as often as they occur.
    """
    rows = events.where(F.col("event_type").isin(what, before)).select(
        "event_id", "user_id", "ts", "value", (F.col("event_type") == before).alias("earlier"))
    told = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    timed = rows.where(told).withColumn("hour", hour)
    place = F.struct("ts", "event_id")

    # One row per user and hour: the last click in it, then the last one before it.
    hours = timed.groupBy("user_id", "hour").agg(F.max(F.when(F.col("earlier"), place)).alias("last"))
    past = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_id", "hour", F.max("last").over(past).alias("last")).where("last is not null").select(
        "last.event_id", "user_id", "last.ts", F.lit(None).cast("double").alias("value"), F.lit(True).alias("earlier"), "hour")

    so_far = Window.partitionBy("user_id", "hour").orderBy("ts", "event_id", "earlier").rowsBetween(Window.unboundedPreceding, 0)
    matched = timed.unionByName(carried).withColumn("found", F.last(F.when(F.col("earlier"), place), ignorenulls=True).over(so_far))
    untold = rows.where(~told).withColumn("found", F.lit(None).cast(matched.schema["found"].dataType))
    return matched.drop("hour").unionByName(untold).where(~F.col("earlier")).select(
        F.col("event_id").alias(f"{what}_id"), "user_id", F.col("ts").alias(f"{what}_ts"), "value",
        F.col("found.event_id").alias(f"{before}_id"), F.col("found.ts").alias(f"{before}_ts"))


def last_click_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase in ``events`` with the click that led to it."""
    return last_before(spark.read.parquet(f"{folder}/events.parquet"))
