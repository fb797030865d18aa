"""The customer table: join, type, clean and derive the four raw sources.

``consolidate`` joins the raw sources on ``customerID`` (full outer, exact
text match, values left raw). ``clean_customers`` types and fills the joined
columns and derives the churn flag, effective end, tenure in 30-day months and
the charge gap. ``customer_view`` does both from a folder of Parquet tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import derived, parsing
from churnwise.operators.joins import hot_keys, outer_join_on_key
from churnwise.session import new_run_folder
from churnwise.sources.tables import KEY, SCHEMAS, Sources, read_sources

log = logging.getLogger(__name__)

RAW_COLUMNS = [KEY] + [f.name for n in SCHEMAS for f in SCHEMAS[n].fields if f.name != KEY]

# Raw source names and the snake-case names of the customer table.
RENAMES = {
    "customerID": "customer_id",
    "BeginDate": "begin_date",
    "EndDate": "end_date",
    "Type": "type",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "MultipleLines": "multiple_lines",
}

# Services a customer without an internet or phone row does not subscribe to.
FILL_NO_COLUMNS = [
    "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "multiple_lines",
]

ADDON_COLUMNS = [
    "online_security", "online_backup", "device_protection", "tech_support",
    "streaming_tv", "streaming_movies",
]

# The fourteen categorical columns of the customer table.
CATEGORICAL_COLUMNS = [
    "type", "paperless_billing", "payment_method", "internet_service", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
    "gender", "partner", "dependents", "multiple_lines",
]

CUSTOMER_COLUMNS = [
    "customer_id", "begin_date", "end_date", "type", "paperless_billing", "payment_method",
    "monthly_charges", "total_charges", "internet_service", "online_security", "online_backup",
    "device_protection", "tech_support", "streaming_tv", "streaming_movies", "gender",
    "senior_citizen", "partner", "dependents", "multiple_lines", "churned", "effective_end",
    "tenure_months", "charge_gap",
]


def consolidate(sources: Sources, hot_key_min_rows: int = 100_000) -> DataFrame:
    """Full outer join of the four raw sources on ``customerID``, values left raw.

    A key with k rows in one source and m in another gives k*m rows; a key
    missing from a source gives nulls in that source's columns. Keys with more
    than ``hot_key_min_rows`` contract rows (such as a house account) are
    joined without a shuffle.
    """
    sides = {"internet": sources.internet, "personal": sources.personal, "phone": sources.phone}
    hot = hot_keys(sources.contract, KEY, min_rows=hot_key_min_rows)
    return outer_join_on_key(sources.contract, sides, KEY, column_order=RAW_COLUMNS, hot=hot)


def type_contract_columns(df: DataFrame) -> DataFrame:
    """Parse the contract's raw text columns (already renamed to snake case).

    ``begin_date`` must parse (one- or two-digit month and day) or the job
    fails; ``end_date`` is null unless it is a valid date and time;
    ``total_charges`` is 0 unless it is a plain decimal number.
    """
    return df.withColumns({
        "begin_date": parsing.parse_date_strict(F.col("begin_date")),
        "end_date": parsing.parse_timestamp_lenient(F.col("end_date")),
        "total_charges": parsing.parse_amount_or_zero(F.col("total_charges")),
    })


def clean_customers(joined: DataFrame) -> DataFrame:
    """Type, fill and derive the joined raw columns into the customer table."""
    df = joined.withColumnsRenamed(RENAMES)
    df = type_contract_columns(df)
    df = df.withColumn("senior_citizen", F.col("senior_citizen").cast("tinyint"))
    df = df.fillna("No", subset=FILL_NO_COLUMNS)
    end = F.col("end_date")
    df = df.withColumns({
        "churned": derived.churn_flag(end),
        "effective_end": derived.effective_end(end),
    })
    df = df.withColumn("tenure_months",
                       derived.tenure_months(F.col("begin_date"), F.col("effective_end")))
    df = df.withColumn("charge_gap", derived.charge_gap(
        F.col("monthly_charges"), F.col("tenure_months"), F.col("total_charges")))
    return df.select(*CUSTOMER_COLUMNS)


def build_customer_view(sources: Sources, hot_key_min_rows: int = 100_000) -> DataFrame:
    """The customer table from already loaded raw sources."""
    return clean_customers(consolidate(sources, hot_key_min_rows))


def consolidate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw full outer join of the four sources read from ``folder``."""
    return consolidate(read_sources(spark, folder))


def customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, cleaned and derived customer table from the sources in ``folder``."""
    return build_customer_view(read_sources(spark, folder))


def write_customer_view(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Build the customer table, write it as Parquet to ``path``, and read it back.

    The path must be new; by default it is a folder under the checkpoint folder, which the log names.
    """
    path = path or new_run_folder(spark, "customer_view")
    customer_view(spark, folder).write.parquet(path)
    log.info("customer table written to %s", path)
    return spark.read.parquet(path)
