"""Data-quality reports over the raw sources.

These read the raw extracts as delivered and count what the cleaning step
will repair or drop: repeated keys and rows, keys that match no contract,
blank and malformed charges, unparseable dates. Every count is an
aggregation combined map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import parsing
from churnwise.functions.derived import SNAPSHOT_DATE
from churnwise.operators.ranking import ordered_positions
from churnwise.plans.customer import (CUSTOMER_COLUMNS, build_customer_view, consolidate)
from churnwise.sources.tables import KEY, SOURCE_NAMES, Sources, read_sources, read_table


def blank_charge_rows_from(contract: DataFrame) -> DataFrame:
    """Contract rows whose raw total charge is exactly one space (not yet billed)."""
    return contract.where(F.col("TotalCharges") == F.lit(" "))


def customers_without_internet_from(consolidated: DataFrame) -> DataFrame:
    """Joined raw rows whose key has no internet row."""
    return consolidated.where(F.col("InternetService").isNull())


def duplicate_keys_of(df: DataFrame, source: str) -> DataFrame:
    """Keys with more than one row in one source, with row and distinct-row counts.

    Rows are first collapsed to distinct rows with a count (nulls compare
    equal in grouping), then grouped by key; both steps combine map-side.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct.groupBy(KEY).agg(F.sum("__n").alias("rows"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.where(F.col("rows") > 1)
            .select(F.lit(source).alias("source"), KEY, "rows", "distinct_rows"))


def duplicate_customer_keys_from(sources: Sources) -> DataFrame:
    """Repeated keys of all four sources."""
    out = None
    for name, df in zip(SOURCE_NAMES, sources):
        part = duplicate_keys_of(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def key_presence(sources: Sources) -> DataFrame:
    """One row per distinct key with a flag for each source that holds it."""
    stacked = None
    for name, df in zip(SOURCE_NAMES, sources):
        part = df.select(KEY, *[F.lit(n == name).alias(f"in_{n}") for n in SOURCE_NAMES])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy(KEY).agg(*[F.max(f"in_{n}").alias(f"in_{n}") for n in SOURCE_NAMES])


def orphan_customers_from(sources: Sources) -> DataFrame:
    """Keys missing from contract or from personal, with the sources they appear in."""
    p = key_presence(sources)
    return p.where(~F.col("in_contract") | ~F.col("in_personal"))


def _long(stats: DataFrame, source: str, checks: list[str]) -> DataFrame:
    """Turn a one-row aggregate into (source, check, count) rows."""
    entries = F.array(*[F.struct(F.lit(ch).alias("check"), F.col(ch).cast("bigint").alias("count"))
                        for ch in checks])
    return (stats.select(F.explode(entries).alias("c"))
            .select(F.lit(source).alias("source"), "c.check",
                    F.coalesce("c.count", F.lit(0).cast("bigint")).alias("count")))


def source_validation_from(sources: Sources, snapshot: _dt.datetime = SNAPSHOT_DATE) -> DataFrame:
    """Counts per (source, check): sizes, repeats, unmatched keys, unparseable values."""
    presence = key_presence(sources)
    parts = []
    for name, df in zip(SOURCE_NAMES, sources):
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = distinct_rows.groupBy(KEY).agg(F.sum("__n").alias("__rows"),
                                                 F.count(F.lit(1)).alias("__distinct"))
        stats = per_key.agg(
            F.sum("__rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("__rows") > 1, 1)).alias("repeated_keys"),
            (F.sum("__rows") - F.sum("__distinct")).alias("repeated_rows"),
        )
        parts.append(_long(stats, name, ["rows", "distinct_keys", "repeated_keys", "repeated_rows"]))
        if name == "contract":
            tc, end, begin = F.col("TotalCharges"), F.col("EndDate"), F.col("BeginDate")
            valid_begin = F.coalesce(parsing.is_valid_date(begin), F.lit(False))
            checks = df.agg(
                F.count(F.when(tc == " ", 1)).alias("blank_total_charges"),
                F.count(F.when(tc.isNotNull() & (tc != " ") & ~parsing.is_plain_decimal(tc), 1))
                .alias("bad_total_charges"),
                F.count(F.when(tc.isNull(), 1)).alias("null_total_charges"),
                F.count(F.when(end.isNotNull() & (end != "No")
                               & ~F.coalesce(parsing.is_valid_timestamp(end), F.lit(False)), 1))
                .alias("bad_end_date"),
                F.count(F.when(~valid_begin, 1)).alias("bad_begin_date"),
                F.count(F.when(valid_begin & (begin.try_cast("date")
                                              > F.lit(snapshot.date())), 1))
                .alias("begins_after_cutoff"),
            )
            parts.append(_long(checks, name, [
                "blank_total_charges", "bad_total_charges", "null_total_charges",
                "bad_end_date", "bad_begin_date", "begins_after_cutoff"]))
    # Keys absent from contract, for all four sources from one pass over the key table.
    unmatched = presence.agg(*[
        F.count(F.when(F.col(f"in_{n}") & ~F.col("in_contract"), 1)).alias(n) for n in SOURCE_NAMES])
    entries = F.array(*[F.struct(F.lit(n).alias("source"), F.lit("keys_not_in_contract").alias("check"),
                                 F.col(n).cast("bigint").alias("count")) for n in SOURCE_NAMES])
    parts.append(unmatched.select(F.explode(entries).alias("c")).select("c.source", "c.check", "c.count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_of(df: DataFrame, source: str) -> DataFrame:
    """Position, type, non-null count and row count of every column of one table."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(types[c]).alias("type"), F.col(f"__nn{i}").alias("non_null"))
        for i, c in enumerate(cols)])
    return (counts.select(F.explode(entries).alias("e"), F.col("__rows").alias("rows"))
            .select(F.lit(source).alias("source"), "e.column", "e.position", "e.type",
                    "e.non_null", "rows"))


def profile_table_from(sources: Sources, cv: DataFrame) -> DataFrame:
    """Schema and completeness profile of the raw sources and the customer table."""
    out = None
    for name, df in list(zip(SOURCE_NAMES, sources)) + [("customer_view", cv)]:
        part = profile_of(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def sorted_raw_charges_from(contract: DataFrame) -> DataFrame:
    """Distinct raw total-charge texts with their position in code-point order."""
    distinct = contract.select(F.col("TotalCharges").alias("value")).where(
        F.col("value").isNotNull()).distinct()
    return ordered_positions(distinct, ["value"]).select("value", "position")


def preview_from(cv: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by all columns (key first), nulls first."""
    return cv.orderBy(*[F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]).limit(n)


# --------------------------------------------------------------------------------------

def blank_charge_rows(spark: SparkSession, folder: str) -> DataFrame:
    return blank_charge_rows_from(read_table(spark, folder, "contract"))


def customers_without_internet(spark: SparkSession, folder: str) -> DataFrame:
    return customers_without_internet_from(consolidate(read_sources(spark, folder)))


def duplicate_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_customer_keys_from(read_sources(spark, folder))


def orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_customers_from(read_sources(spark, folder))


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    return source_validation_from(read_sources(spark, folder))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return profile_table_from(s, build_customer_view(s))


def sorted_raw_charges(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_raw_charges_from(read_table(spark, folder, "contract"))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview_from(build_customer_view(read_sources(spark, folder)))
