"""CSV extracts with headers, read from a primary folder or all from a fallback.

Columns bind by header name (a missing required column fails), text keeps its
leading and trailing spaces (a one-space total charge survives), empty fields
and ``NA`` are null, and numbers get the declared types. The four files are
always read from one folder: the primary when every file is there, else the
fallback. Only a missing path triggers the fallback; any other error is
raised.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.plans.customer import build_customer_view
from churnwise.sources.tables import SCHEMAS, SOURCE_NAMES, Sources

MISSING_TOKENS = ("", "NA")


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """One source from CSV with a header, typed by its declared schema."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("escape", '"').option("multiLine", multi_line).option("mode", "FAILFAST").csv(path))
    cols = []
    for field in SCHEMAS[name].fields:
        text = F.col(f"`{field.name}`")
        text = F.when(text.isin(*MISSING_TOKENS), F.lit(None)).otherwise(text)
        cols.append(text.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_csv_sources(spark: SparkSession, primary: str, fallback: str,
                     multi_line: bool = True) -> tuple[Sources, str]:
    """The four sources from ``<folder>/<name>.csv``, and which folder was used."""
    for label, folder in (("primary", primary), ("fallback", fallback)):
        try:
            frames = [read_csv_table(spark, f"{folder.rstrip('/')}/{n}.csv", n, multi_line)
                      for n in SOURCE_NAMES]
            return Sources(*frames), label
        except AnalysisException as err:
            if label == "fallback" or not _is_missing_path(err):
                raise
    raise AssertionError("unreachable")


def csv_customer_view(spark: SparkSession, primary: str, fallback: str) -> DataFrame:
    """The customer table built from CSV extracts."""
    return build_customer_view(read_csv_sources(spark, primary, fallback)[0])


def csv_load_report(spark: SparkSession, primary: str, fallback: str) -> DataFrame:
    """One row per source: the folder it was read from and its data rows."""
    sources, label = read_csv_sources(spark, primary, fallback)
    out = None
    for name, df in zip(SOURCE_NAMES, sources):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), F.lit(label).alias("folder"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one source as CSV with a header, keeping leading and trailing spaces."""
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("escape", '"').mode("overwrite").csv(path))
