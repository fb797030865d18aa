"""Tenure and charge distributions, category levels and single-feature churn metrics.

Distribution reports first count rows per distinct value (tenure is a small
integer, so this table is tiny), then compute bins, quantiles and whiskers on
that table. Approximate variants use Spark's streaming quantile sketch and
HyperLogLog for inputs too large to count exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.plans.customer import CATEGORICAL_COLUMNS, FILL_NO_COLUMNS, customer_view
from churnwise.plans.reports import _melt

QUARTILES = [0.25, 0.5, 0.75]
HISTOGRAM_BINS = 25


def tenure_histogram_from(cv: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width tenure bins for churned customers and for all customers.

    Bin b covers [lo + (b-1)w, lo + bw), the last bin also holds the maximum;
    a constant tenure widens the range by 0.5 each way. Empty bins are kept.
    """
    t = cv.where(F.col("tenure_months").isNotNull())
    pops = F.array(F.lit("all"), F.when(F.col("churned") == 1, F.lit("churned")))
    per_value = (t.select(F.explode(pops).alias("population"), "tenure_months")
                 .where(F.col("population").isNotNull())
                 .groupBy("population", "tenure_months").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("population")
    ranged = per_value.withColumns({
        "__min": F.min("tenure_months").over(w).cast("double"),
        "__max": F.max("tenure_months").over(w).cast("double"),
    }).withColumns({
        "__lo": F.when(F.col("__min") == F.col("__max"), F.col("__min") - 0.5).otherwise(F.col("__min")),
        "__hi": F.when(F.col("__min") == F.col("__max"), F.col("__max") + 0.5).otherwise(F.col("__max")),
    })
    # Multiply before dividing so integer edges fall in the right bin exactly.
    b = F.floor((F.col("tenure_months") - F.col("__lo")) * bins / (F.col("__hi") - F.col("__lo"))) + 1
    counted = (ranged.withColumn("bin", F.least(b, F.lit(bins)).cast("int"))
               .groupBy("population", "bin").agg(F.sum("n").alias("rows")))
    edges = (ranged.select("population", "__lo", "__hi").distinct()
             .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    width = (F.col("__hi") - F.col("__lo")) / bins
    return (edges.join(counted, ["population", "bin"], "left")
            .select("population", "bin",
                    (F.col("__lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("__lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def tenure_box_stats_from(cv: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts by churn status."""
    per_value = (cv.where(F.col("tenure_months").isNotNull())
                 .groupBy("churned", "tenure_months").agg(F.count(F.lit(1)).alias("n")))
    q = per_value.groupBy("churned").agg(
        F.percentile(F.col("tenure_months"), F.array(*[F.lit(p) for p in QUARTILES]),
                     F.col("n")).alias("__q"))
    q = q.select("churned", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    t = F.col("tenure_months")
    # Both sides hold one row per distinct tenure or per churn status.
    return per_value.join(q, "churned").groupBy("churned", "q1", "median", "q3").agg(
        F.min(F.when(t >= lo, t)).alias("lower_whisker"),
        F.max(F.when(t <= hi, t)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((t < lo) | (t > hi), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("outliers"),
    )


def approx_tenure_quartiles_from(cv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate tenure quartiles per churn status (rank error about n/accuracy)."""
    agg = (cv.where(F.col("tenure_months").isNotNull()).groupBy("churned")
           .agg(F.percentile_approx("tenure_months", QUARTILES, accuracy).alias("__v")))
    qs = F.arrays_zip(F.array(*[F.lit(p) for p in QUARTILES]).alias("q"), F.col("__v").alias("value"))
    return (agg.select("churned", F.explode(qs).alias("e"))
            .select("churned", F.col("e.q").alias("q"), F.col("e.value").cast("bigint").alias("value")))


def approx_charge_quartiles_from(cv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of monthly and total charges over all rows."""
    agg = cv.agg(*[F.percentile_approx(c, QUARTILES, accuracy).alias(c)
                   for c in ("monthly_charges", "total_charges")])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(p).alias("q"), F.col(c)[i].alias("value"))
        for c in ("monthly_charges", "total_charges") for i, p in enumerate(QUARTILES)])
    return agg.select(F.explode(entries).alias("e")).select("e.column", "e.q", "e.value")


def category_levels_from(cv: DataFrame) -> DataFrame:
    """Ordered levels (code 0, 1, ... in code-point order) of the fourteen categorical columns.

    The filled service columns always have the level 'No'.
    """
    m = _melt(cv, CATEGORICAL_COLUMNS, []).where(F.col("level").isNotNull())
    distinct = m.select("dimension", "level").distinct()
    spark = cv.sparkSession
    always_no = spark.createDataFrame([(c, "No") for c in FILL_NO_COLUMNS], "dimension string, level string")
    levels = distinct.select("dimension", "level").unionByName(always_no).distinct()
    # One row per level: the numbering window runs on a small table.
    w = Window.partitionBy("dimension").orderBy("level")
    return levels.select(F.col("dimension").alias("column"), "level",
                         (F.row_number().over(w) - 1).cast("int").alias("code"))


def charge_churn_auc_from(cv: DataFrame) -> DataFrame:
    """Exact ROC AUC of the monthly charge as a churn score, with class counts."""
    return metrics.roc_auc(cv.where(F.col("monthly_charges").isNotNull()),
                           "churned", "monthly_charges")


def approx_charge_churn_auc_from(cv: DataFrame) -> DataFrame:
    """ROC AUC of the monthly charge from quantile bins, for very large inputs."""
    return metrics.approx_roc_auc(cv.where(F.col("monthly_charges").isNotNull()),
                                  "churned", "monthly_charges")


def rule_accuracy_from(cv: DataFrame) -> DataFrame:
    """Accuracy of predicting churn for exactly the month-to-month contracts."""
    pred = F.coalesce((F.col("type") == "Month-to-month").cast("int"), F.lit(0))
    return metrics.accuracy(cv.withColumn("__pred", pred), "churned", "__pred")


def _segment_rates(cv: DataFrame) -> DataFrame:
    # Rows and churned rows per contract type; null type is one group.
    return cv.groupBy("type").agg(F.count(F.lit(1)).alias("__n"),
                                  F.sum("churned").cast("double").alias("__s"))


def segment_rate_mse_from(cv: DataFrame) -> DataFrame:
    """Mean squared error of the contract-type churn rate used as the score.

    For a 0/1 label and the group mean p as score, a group of n rows
    contributes n * p * (1 - p) squared error, so no join back to rows is needed.
    """
    g = _segment_rates(cv).withColumn("__p", F.col("__s") / F.col("__n"))
    return g.agg(F.sum("__n").cast("bigint").alias("rows"),
                 (F.sum(F.col("__n") * F.col("__p") * (1 - F.col("__p"))) / F.sum("__n")).alias("mse"))


def segment_rate_log_loss_from(cv: DataFrame) -> DataFrame:
    """Log loss of the clipped contract-type churn rate used as the probability."""
    g = _segment_rates(cv).withColumn(
        "__p", metrics.clip_probability(F.col("__s") / F.col("__n")))
    ll = F.col("__s") * F.log("__p") + (F.col("__n") - F.col("__s")) * F.log(1 - F.col("__p"))
    return g.agg(F.sum("__n").cast("bigint").alias("rows"),
                 (-F.sum(ll) / F.sum("__n")).alias("log_loss"))


def _from_folder(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(customer_view(spark, folder))
    run.__name__ = fn.__name__.removesuffix("_from")
    run.__doc__ = fn.__doc__
    return run


tenure_histogram = _from_folder(tenure_histogram_from)
tenure_box_stats = _from_folder(tenure_box_stats_from)
approx_tenure_quartiles = _from_folder(approx_tenure_quartiles_from)
approx_charge_quartiles = _from_folder(approx_charge_quartiles_from)
category_levels = _from_folder(category_levels_from)
charge_churn_auc = _from_folder(charge_churn_auc_from)
approx_charge_churn_auc = _from_folder(approx_charge_churn_auc_from)
rule_accuracy = _from_folder(rule_accuracy_from)
segment_rate_mse = _from_folder(segment_rate_mse_from)
segment_rate_log_loss = _from_folder(segment_rate_log_loss_from)
