"""Derived customer fields: churn flag, effective end, tenure and charge gap."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot date of the extracts: contracts still open are measured up to it.
SNAPSHOT_DATE = _dt.datetime(2020, 1, 31)
# Tenure is counted in months of 30 days.
SECONDS_PER_MONTH = 30 * 24 * 3600


def churn_flag(end_date: Column) -> Column:
    """1 when a cancellation date exists, else 0."""
    return end_date.isNotNull().cast("int")


def effective_end(end_date: Column, snapshot: _dt.datetime = SNAPSHOT_DATE) -> Column:
    """The cancellation date, or the snapshot date for an active contract."""
    return F.coalesce(end_date, F.lit(snapshot).cast("timestamp_ntz"))


def tenure_months(begin_date: Column, end: Column) -> Column:
    """Elapsed time in 30-day months, rounded half to even; negatives are kept."""
    seconds = F.timestamp_diff("SECOND", begin_date.cast("timestamp_ntz"), end)
    return F.bround(seconds / F.lit(float(SECONDS_PER_MONTH)), 0).cast("bigint")


def charge_gap(monthly: Column, tenure: Column, total: Column) -> Column:
    """Monthly charge times tenure minus the total billed.

    A positive gap means the customer was billed less than monthly charge
    times tenure.
    """
    return monthly * tenure - total
