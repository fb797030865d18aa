"""Internet add-ons taken together, and whether they go with more or less churn than their customers' contracts explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.plans.customer import ADDON_COLUMNS, customer_view


def service_bundles_from(cv: DataFrame) -> DataFrame:
    """Customers, churn and expected churn of every set of add-ons that some customer has.

    A customer belongs to each set whose add-ons they all have. The expected rate is
    the mean churn rate of customers with the same contract type, internet service and year of tenure.
    """
    rows = cv.where(F.col("begin_date").isNotNull() & (F.col("internet_service") != "No"))
    owned = F.lit(0)
    for i, c in enumerate(ADDON_COLUMNS):
        owned = owned.bitwiseOR(F.coalesce((F.col(c) == "Yes").cast("int"), F.lit(0)) * (1 << i))
    alike = ["type", "internet_service", "year"]
    counts = (rows.withColumns({"owned": owned, "year": F.floor(F.col("tenure_months") / 12)}).groupBy(*alike, "owned")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("churned").alias("churned")))
    # From here on a row stands for all customers that are alike and have the same add-ons.
    group = Window.partitionBy(*alike)
    rated = counts.withColumn("expected", F.col("rows") * F.sum("churned").over(group) / F.sum("rows").over(group))
    sets = F.explode(F.filter(F.sequence(F.lit(1), F.lit((1 << len(ADDON_COLUMNS)) - 1)), lambda b: b.bitwiseAND(F.col("owned")) == b))
    names = F.array_compact(F.array(*[F.when(F.col("set").bitwiseAND(1 << i) != 0, c) for i, c in enumerate(ADDON_COLUMNS)]))
    return (rated.withColumn("set", sets).groupBy("set")
            .agg(F.sum("rows").alias("customers"), F.sum("churned").alias("churned_customers"), F.sum("expected").alias("expected"))
            .select(F.array_join(names, "+").alias("bundle"), F.size(names).alias("size"), "customers", "churned_customers",
                    (F.col("churned_customers") / F.col("customers")).alias("churn_rate"),
                    (F.col("expected") / F.col("customers")).alias("expected_rate")))


def service_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return service_bundles_from(customer_view(spark, folder))
