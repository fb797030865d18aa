"""Declared schemas of the four raw sources and a Parquet reader.

The sources arrive as delivered: text values are never trimmed or case-folded,
and their column names and types are the sources' own. Reading with a declared
schema (instead of inferring one) keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

KEY = "customerID"


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


CONTRACT_SCHEMA = StructType(
    _strings(KEY, "BeginDate", "EndDate", "Type", "PaperlessBilling", "PaymentMethod")
    + [StructField("MonthlyCharges", DoubleType(), True)]
    + _strings("TotalCharges")
)

INTERNET_SCHEMA = StructType(
    _strings(KEY, "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
             "TechSupport", "StreamingTV", "StreamingMovies")
)

PERSONAL_SCHEMA = StructType(
    _strings(KEY, "gender")
    + [StructField("SeniorCitizen", LongType(), True)]
    + _strings("Partner", "Dependents")
)

PHONE_SCHEMA = StructType(_strings(KEY, "MultipleLines"))

SCHEMAS = {
    "contract": CONTRACT_SCHEMA,
    "internet": INTERNET_SCHEMA,
    "personal": PERSONAL_SCHEMA,
    "phone": PHONE_SCHEMA,
}

SOURCE_NAMES = tuple(SCHEMAS)


class Sources(NamedTuple):
    """The four raw extracts, one DataFrame each."""

    contract: DataFrame
    internet: DataFrame
    personal: DataFrame
    phone: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw source ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read all four raw sources from a folder of Parquet tables."""
    return Sources(*(read_table(spark, folder, n) for n in SOURCE_NAMES))
