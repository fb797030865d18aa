"""A kept table of customer accounts that each month's extracts bring up to date.

Every update writes a complete new version to a folder of its own and then adds
one row to the table's list of versions. Readers take the newest version on that list, so
an update that fails at any point leaves the table as it was. Earlier versions
stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.plans.reports import MONEY
from churnwise.plans.retention import customer_accounts_from
from churnwise.sources.tables import Sources

VERSIONS = "number bigint, folder string"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as err:
        if (err.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def _newest(spark: SparkSession, path: str):
    return _versions(spark, path).orderBy(F.desc("number"), "folder").first()


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the account table kept at ``path``."""
    newest = _newest(spark, path)
    if newest is None:
        raise ValueError(f"no account table at {path}")
    return spark.read.parquet(f"{path}/{newest['folder']}")


def account_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Customers whose account differs: new, gone, or changed in the columns listed.

    Without an old table every account is new.
    """
    old = new.limit(0) if old is None else old
    columns = [c for c in new.columns if c != "customer_id"]
    both = (old.select("customer_id", F.struct(*columns).alias("old"))
            .join(new.select("customer_id", F.struct(*columns).alias("new")), "customer_id", "full"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.size(differing) > 0, "changed")
    nothing = F.lit(0).cast(MONEY)
    return both.select(
        "customer_id", change.alias("change"), F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"),
        (F.coalesce("new.open_monthly_charges", nothing) - F.coalesce("old.open_monthly_charges", nothing))
        .cast(MONEY).alias("charges_change")).where("change IS NOT NULL")


def refresh_accounts(spark: SparkSession, extracts: Sources, path: str) -> DataFrame:
    """Bring the account table at ``path`` up to date with ``extracts``, or create it, and return what changed.

    A second run with the same extracts returns no rows.
    """
    newest = _newest(spark, path)
    old = spark.read.parquet(f"{path}/{newest['folder']}") if newest else None
    folder = f"accounts-{uuid.uuid4().hex}"
    customer_accounts_from(extracts).write.parquet(f"{path}/{folder}")
    number = newest["number"] + 1 if newest else 0
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return account_changes(old, spark.read.parquet(f"{path}/{folder}"))
