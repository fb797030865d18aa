"""Parsing of the raw text columns into typed values.

All parsers are native Column expressions (no Python UDFs), so they run inside
whole-stage code generation.

* Start dates are strict: month and day may have one or two digits, anything
  else that is not null fails the job.
* End dates are lenient: ``No``, junk, impossible dates and nulls all mean
  "no cancellation" (null), because an unparseable end date marks an active
  customer.
* Total charges are lenient: only a plain decimal number is read, everything
  else (one space for a contract not yet billed, thousands commas, null)
  becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted by the parsers. Texts of these forms are cast, which is much faster than a date pattern.
DATE_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PLAIN_DECIMAL_REGEX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date(c: Column | str) -> Column:
    """True when the text is a real calendar date of the accepted form."""
    c = _col(c)
    return c.rlike(DATE_REGEX) & c.try_cast("date").isNotNull()


def parse_date_strict(c: Column | str, name: str = "BeginDate") -> Column:
    """Text to date; null stays null, any other unparseable text raises an error."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(is_valid_date(c), c.try_cast("date"))
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {name}: "), c)).cast("date"))
    )


def is_valid_timestamp(c: Column | str) -> Column:
    """True when the text is a real date and time of the accepted form."""
    c = _col(c)
    return c.rlike(TIMESTAMP_REGEX) & c.try_cast("timestamp_ntz").isNotNull()


def parse_timestamp_lenient(c: Column | str) -> Column:
    """Text to a zone-less timestamp; anything unparseable becomes null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_REGEX), c.try_cast("timestamp_ntz"))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (sign, digits, one dot)."""
    return _col(c).rlike(PLAIN_DECIMAL_REGEX)


def parse_amount_or_zero(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else 0."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double")).otherwise(F.lit(0.0))
