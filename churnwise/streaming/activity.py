"""Daily activity from the event stream, with late events kept apart.

A day stays open until events have come that are ``delay`` younger than its end (the
watermark). What arrives for it later no longer changes its totals, so a day that was
reported as complete keeps its figures; late events are stored as they came. Each
batch writes only folders named after it, so a batch that runs again after a failure
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.plans.reports import MONEY, money_sum
from churnwise.session import new_run_folder
from churnwise.streaming.jobs import _run, _source

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
TOTALS = f"day date, event_type string, events bigint, value {MONEY}, latest timestamp_ntz, batch bigint"


def _watermark(totals: DataFrame, delay_hours: int) -> DataFrame:
    """One row: the time up to which all events are taken to have come; null before the first one."""
    return totals.agg((F.max("latest") - F.make_dt_interval(hours=F.lit(delay_hours))).alias("watermark"))


def count_days(spark: SparkSession, source_path: str, out_path: str, checkpoint: str, delay_hours: int = 24,
               max_files: int | None = None) -> DataFrame:
    """Process the event files that have arrived and return the totals of all days so far.

    ``out_path`` keeps each batch's share of the totals and its late events.
    Events without a time belong to no day; they are stored with the late ones.
    """
    reader = spark.readStream.schema(EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    totals, late_events = f"{out_path}/totals", f"{out_path}/late"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            known = spark.read.schema(TOTALS).parquet(totals).where(F.col("batch") < batch_id)
            watermark = _watermark(known, delay_hours).first()["watermark"]
        else:
            watermark = None
        day = F.to_date("ts")
        closed = F.date_add(day, 1).cast("timestamp_ntz") <= F.lit(watermark).cast("timestamp_ntz")
        rows = batch.withColumns({"day": day, "late": F.coalesce(closed, F.col("ts").isNull())})
        rows.where("late").drop("late").write.mode("overwrite").parquet(f"{late_events}/batch={batch_id}")
        (rows.where("not late").groupBy("day", "event_type")
         .agg(F.count(F.lit(1)).alias("events"), money_sum("value").alias("value"), F.max("ts").alias("latest"))
         .write.mode("overwrite").parquet(f"{totals}/batch={batch_id}"))

    _run(reader.parquet(source_path).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return read_days(spark, out_path, delay_hours)


def read_days(spark: SparkSession, out_path: str, delay_hours: int = 24) -> DataFrame:
    """Events and their value per day and type, the number of late events left out, and whether the day is complete."""
    totals = spark.read.schema(TOTALS).parquet(f"{out_path}/totals")
    late = spark.read.schema(f"{EVENTS}, day date, batch bigint").parquet(f"{out_path}/late").where("day is not null")
    none = F.lit(0).cast("bigint")
    both = totals.select("day", "event_type", "events", "value", none.alias("late")).unionByName(
        late.select("day", "event_type", none.alias("events"), F.lit(None).cast(MONEY).alias("value"), F.lit(1).cast("bigint").alias("late")))
    complete = F.date_add("day", 1).cast("timestamp_ntz") <= F.col("watermark")
    return (both.groupBy("day", "event_type").agg(F.sum("events").alias("events"), money_sum("value").alias("value"),
                                                  F.sum("late").alias("late_events"))
            .join(F.broadcast(_watermark(totals, delay_hours)))  # one row
            .select("day", "event_type", "events", "value", "late_events", complete.alias("complete")))


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals of ``events``, from the table read as a stream."""
    ws = new_run_folder(spark, "stream_daily_activity")
    return count_days(spark, _source(folder, "events"), f"{ws}/out", f"{ws}/checkpoint")
