"""Churn and revenue for every combination of customer dimensions, with all subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.plans.customer import customer_view
from churnwise.plans.reports import money_sum

CUBE_DIMENSIONS = ["type", "internet_service", "payment_method", "gender"]


def churn_cube_from(cv: DataFrame, dims: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Customers, churn and revenue for every subset of ``dims``, down to the grand total.

    A dimension that a row sums over is null, and so is one whose value is missing.
    ``summed_over`` tells them apart: it names the dimensions that the row sums over.
    """
    cells = cv.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), F.sum("churned").alias("churned"),
                                  money_sum("total_charges").alias("charges"))
    # The cube repeats its input for every subset, so it gets one row per cell instead of one per customer.
    summed_over = F.array_compact(F.array(*[F.when(F.grouping(d) == 1, F.lit(d)) for d in dims]))
    cube = cells.cube(*dims).agg(
        F.concat_ws(",", summed_over).alias("summed_over"), F.sum("n").alias("customers"),
        F.sum("churned").cast("bigint").alias("churned_customers"), money_sum("charges").alias("revenue"))
    return cube.select(*dims, "summed_over", "customers", "churned_customers",
                       (F.col("churned_customers") / F.col("customers")).alias("churn_rate"), "revenue")


def churn_cube(spark: SparkSession, folder: str) -> DataFrame:
    return churn_cube_from(customer_view(spark, folder))
