"""Silent users: spans of time in which a user of the event stream did nothing.

Events arrive in any order. What a batch brings is reduced to the first and last
event of each user in each span of the silence's length; no silence fits inside one. These rows merge by
minimum and maximum, so a late event, a repeated one or a replayed batch needs no
special care, and a busy user has few rows. Each batch then writes the silences of
the users it touched, and readers take each user's newest ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.session import new_run_folder
from churnwise.streaming.jobs import _run, _source

EVENTS = "user_id bigint, ts timestamp_ntz"
SPANS = "user_id bigint, span bigint, first timestamp_ntz, last timestamp_ntz"


def activity_spans(events: DataFrame, hours: int) -> DataFrame:
    """First and last event per user and span of ``hours``; events without a user or a time don't count."""
    # Microseconds since 1970: whole seconds alone would let an event slip into the next span.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    span = F.floor(micros / F.lit(hours * 3_600_000_000)).cast("bigint")
    return (events.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", span.alias("span"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))


def silences(spans: DataFrame, hours: int) -> DataFrame:
    """Each user's gaps of ``hours`` or more, and their last event, after which nothing has come yet."""
    merged = spans.groupBy("user_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("span"))
    return (merged.select("user_id", F.col("last").alias("last_seen"), following.alias("next_seen"))
            .where(F.col("next_seen").isNull() | (F.col("next_seen") >= F.col("last_seen") + F.make_dt_interval(hours=F.lit(hours)))))


def watch_silence(spark: SparkSession, source_path: str, out_path: str, checkpoint: str, hours: int = 48,
                  max_files: int | None = None) -> DataFrame:
    """Process the event files that have arrived and return all silences known so far.

    ``out_path`` keeps the users' activity and silences, a folder for each batch;
    a batch that runs again writes the same rows again.
    """
    reader = spark.readStream.schema(EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    activity = f"{out_path}/activity"

    def apply(batch: DataFrame, batch_id: int) -> None:
        activity_spans(batch, hours).write.mode("overwrite").parquet(f"{activity}/batch={batch_id}")
        known = spark.read.schema(f"{SPANS}, batch bigint").parquet(activity)
        touched = known.where(F.col("batch") == batch_id).select("user_id").distinct()
        (silences(known.join(touched, "user_id", "left_semi"), hours)
         .write.mode("overwrite").parquet(f"{out_path}/silences/batch={batch_id}"))

    _run(reader.parquet(source_path).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return read_silences(spark, out_path, hours)


def read_silences(spark: SparkSession, out_path: str, hours: int = 48) -> DataFrame:
    """All silences: those that ended, and those that have lasted ``hours`` by the latest event of any user."""
    schema = "user_id bigint, last_seen timestamp_ntz, next_seen timestamp_ntz, batch bigint"
    rows = spark.read.schema(schema).parquet(f"{out_path}/silences")
    newest = rows.groupBy("user_id").agg(F.max("batch").alias("batch"))
    current = rows.join(newest, ["user_id", "batch"])
    latest = current.agg(F.max("last_seen").alias("latest"))  # one row
    long_enough = F.col("latest") >= F.col("last_seen") + F.make_dt_interval(hours=F.lit(hours))
    return (current.join(F.broadcast(latest)).where(F.col("next_seen").isNotNull() | long_enough)
            .select("user_id", "last_seen", "next_seen"))


def stream_silent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users of ``events`` who did nothing for two days or more, from the table read as a stream."""
    ws = new_run_folder(spark, "stream_silent_users")
    return watch_silence(spark, _source(folder, "events"), f"{ws}/out", f"{ws}/checkpoint")
