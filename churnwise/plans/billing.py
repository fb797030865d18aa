"""Billing over time: contracts that overlap, and how recurring revenue moves from month to month.

Both reports turn contracts into events (a contract begins, a contract ends),
count them per customer and day or month, and take running sums. A customer has
few distinct days however many contracts they hold, so an account with a large
share of all contracts is as cheap as any other, and no two contracts are paired.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.derived import SNAPSHOT_DATE
from churnwise.plans.reports import MONEY
from churnwise.sources.tables import read_table
from churnwise.streaming.jobs import typed_contract

# Contract rows that a task compares at once to find equal ones.
ROWS_PER_PARTITION = 250_000
MOVES = ["joined", "returned", "raised", "lowered", "left"]


def _contracts(raw: DataFrame) -> DataFrame:
    """Typed contracts, equal rows once, with the day from which they no longer run."""
    # Few rows are equal, so removing some before the shuffle would only fill each task's memory.
    parts = max(1, math.ceil(raw.count() / ROWS_PER_PARTITION))
    return typed_contract(raw.repartition(parts, *raw.columns).distinct()).withColumn("stop", F.to_date("end_date"))


def overlapping_contracts_from(contract: DataFrame) -> DataFrame:
    """Customers with days on which two or more of their contracts run.

    A contract runs from its first day to the day before its end, or to the snapshot
    date. Days are counted up to the snapshot date.
    """
    after = F.lit(SNAPSHOT_DATE.date()) + F.lit(1)
    runs = _contracts(contract).select("customer_id", "begin_date", F.least(F.coalesce("stop", after), after).alias("stop"))
    events = runs.where("begin_date < stop").select("customer_id", F.explode(F.array(
        F.struct(F.col("begin_date").alias("day"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.col("stop").alias("day"), F.lit(0).alias("begins"), F.lit(1).alias("ends")))).alias("e"))
    days = events.groupBy("customer_id", "e.day").agg(F.sum("e.begins").alias("begins"), F.sum("e.ends").alias("ends"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumns({"running": F.sum(F.col("begins") - F.col("ends")).over(by_day),
                             "next": F.lead("day").over(by_day)})
    # Contracts that begin on a day overlap each other and those that run on from earlier days.
    older, several = F.col("running") - F.col("begins"), F.col("running") >= 2
    pairs = F.col("begins") * older + F.expr("begins * (begins - 1) div 2")
    return (days.groupBy("customer_id").agg(
        F.sum("begins").alias("contracts"), F.sum(pairs).alias("overlapping_pairs"), F.max("running").alias("most_at_once"),
        F.min(F.when(several, F.col("day"))).alias("first_day"), F.max(F.when(several, F.date_sub("next", 1))).alias("last_day"),
        F.sum(F.when(several, F.datediff("next", "day"))).cast("bigint").alias("overlap_days")).where("most_at_once >= 2"))


def _months(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def revenue_movement_from(contract: DataFrame) -> DataFrame:
    """Customers and monthly charges at each month's end, and what changed since the end before.

    A contract counts at a month's end if it has begun and ends on a later day. Every month from the first
    contract's to the snapshot's has a row. A missing monthly charge counts as 0.
    """
    last = SNAPSHOT_DATE.year * 12 + SNAPSHOT_DATE.month - 1
    runs = _contracts(contract).select(
        "customer_id", _months(F.col("begin_date")).alias("since"), _months(F.col("stop")).alias("until"),
        F.coalesce(F.col("monthly_charges").cast(MONEY), F.lit(0).cast(MONEY)).alias("charge"))
    # A contract that ends on a month's last day does not run at that month's end.
    counted = runs.where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    events = counted.select("customer_id", F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("contracts"), F.col("charge").alias("charge")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("contracts"), (-F.col("charge")).alias("charge")))).alias("e"))
    months = (events.where(F.col("e.month") <= last).groupBy("customer_id", "e.month")
              .agg(F.sum("e.contracts").alias("contracts"), F.sum("e.charge").alias("charge")))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    state = months.withColumns({"now": F.sum("contracts").over(by_month) > 0, "revenue": F.sum("charge").over(by_month)})
    state = state.withColumns({
        "before": F.coalesce(F.lag("now").over(by_month), F.lit(False)),
        "ever": F.coalesce(F.max("now").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))})
    now, before, ever = F.col("now"), F.col("before"), F.col("ever")
    change = {"joined": (now & ~ever, F.col("revenue")), "returned": (now & ~before & ever, F.col("revenue")),
              "raised": (now & before & (F.col("charge") > 0), F.col("charge")),
              "lowered": (now & before & (F.col("charge") < 0), -F.col("charge")),
              "left": (~now & before, -F.col("charge"))}
    moved = state.groupBy("month").agg(
        *[F.count(F.when(cond, 1)).alias(f"{m}_customers") for m, (cond, _) in change.items()],
        *[F.sum(F.when(cond, amount)).alias(f"{m}_revenue") for m, (cond, amount) in change.items()])
    spine = runs.agg(F.min("since").alias("first")).where(F.col("first") <= last).select(
        F.explode(F.sequence("first", F.lit(last))).alias("month"))
    # One row a month from here on.
    all_months = spine.join(moved, "month", "left").fillna(0)
    running = Window.partitionBy(F.lit(0)).orderBy("month")
    net = {"customers": F.expr("joined_customers + returned_customers - left_customers"),
           "revenue": F.expr("joined_revenue + returned_revenue + raised_revenue - lowered_revenue - left_revenue")}
    closing = all_months.withColumns({f"closing_{k}": F.sum(v).over(running) for k, v in net.items()})
    full = closing.withColumns({f"opening_{k}": F.col(f"closing_{k}") - v for k, v in net.items()})
    name = F.format_string("%04d-%02d", F.expr("month div 12"), F.expr("month % 12 + 1"))
    return full.select(
        name.alias("month"),
        *[F.col(f"{m}_customers").cast("bigint").alias(f"{m}_customers") for m in ("opening", "joined", "returned", "left", "closing")],
        *[F.col(f"{m}_revenue").cast(MONEY).alias(f"{m}_revenue") for m in ("opening", *MOVES, "closing")])


def overlapping_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_contracts_from(read_table(spark, folder, "contract"))


def revenue_movement(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_movement_from(read_table(spark, folder, "contract"))
