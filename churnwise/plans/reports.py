"""Revenue, churn and tenure reports over the customer table.

Every report is one or two aggregations over the customer table. Aggregations
are combined map-side before the shuffle, so a hot customer or a dominant
segment costs one partial row per task. Shares are computed on the small
aggregated result, never on customer rows. Money is summed as
``decimal(18,2)`` so totals are exact to the cent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.plans.customer import ADDON_COLUMNS, customer_view

# Dimensions of the segment reports, in report order.
SEGMENT_DIMENSIONS = [
    "churned", "type", "paperless_billing", "payment_method", "internet_service", "gender",
    "senior_citizen", "partner", "dependents", "multiple_lines",
]
SHARE_DIMENSIONS = ["churned", "type", "paperless_billing", "payment_method",
                    "internet_service", "gender"]
CUSTOMER_SHARE_DIMENSIONS = ["gender", "senior_citizen", "partner", "dependents",
                             "multiple_lines"]

MONEY = "decimal(18,2)"
END_DATE_DISPLAY = "yyyy-MM-dd HH:mm:ss"


def money_sum(c: str | Column) -> Column:
    """Exact sum of a dollar amount, to the cent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast(MONEY)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when the whole is 0 or null."""
    return F.lit(100.0) * part.cast("double") / F.nullif(whole.cast("double"), F.lit(0.0))


def end_date_display(c: str = "end_date") -> Column:
    """The end date as shown in reports: the timestamp, or 'No' while active."""
    return F.coalesce(F.date_format(F.col(c), END_DATE_DISPLAY), F.lit("No"))


def _melt(df: DataFrame, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per (input row, dimension) with the dimension's value as text."""
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level"))
        for d in dims
    ])
    return (df.select(F.explode(pairs).alias("p"), *measures)
            .select("p.dimension", "p.level", *measures))


def _all_rows(df: DataFrame) -> Window:
    # The aggregate holds one row per (dimension, level): a handful of rows.
    return Window.partitionBy(F.lit(0))


def segment_totals(cv: DataFrame, dims: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Rows, churned rows and revenue per (dimension, level), plus the overall revenue.

    The overall revenue (null levels included) comes from the same scan as a
    pseudo-dimension, so shares need no second pass over customer rows.
    """
    m = _melt(cv.withColumn("__all", F.lit("")), list(dims) + ["__all"],
              ["churned", "total_charges"])
    agg = (m.where(F.col("level").isNotNull())
           .groupBy("dimension", "level")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.sum("churned").cast("bigint").alias("churned_customers"),
                money_sum("total_charges").alias("revenue")))
    total = F.max(F.when(F.col("dimension") == "__all", F.col("revenue"))).over(_all_rows(agg))
    return (agg.withColumn("total_revenue", total)
            .where(F.col("dimension") != "__all"))


def revenue_by_segment_from(cv: DataFrame) -> DataFrame:
    """Rows and revenue per level of the ten customer dimensions."""
    return segment_totals(cv).select("dimension", "level", "customers", "revenue")


def revenue_share_from(cv: DataFrame) -> DataFrame:
    """Percent of all revenue per level of six customer dimensions."""
    t = segment_totals(cv, SHARE_DIMENSIONS)
    return t.select("dimension", "level",
                    percent(F.col("revenue"), F.col("total_revenue")).alias("revenue_pct"))


def segment_churn_revenue_from(cv: DataFrame) -> DataFrame:
    """Customers, churn rate, revenue and revenue share per level of ten dimensions."""
    t = segment_totals(cv)
    return t.select(
        "dimension", "level", "customers", "churned_customers",
        (F.col("churned_customers") / F.col("customers")).alias("churn_rate"),
        "revenue",
        percent(F.col("revenue"), F.col("total_revenue")).alias("revenue_pct"),
    )


def churn_revenue_share_from(cv: DataFrame) -> DataFrame:
    """Customers, revenue and share of all revenue, for churned and active rows."""
    agg = cv.groupBy("churned").agg(F.count(F.lit(1)).alias("customers"),
                                    money_sum("total_charges").alias("revenue"))
    total = F.sum("revenue").over(_all_rows(agg))
    return agg.select("churned", "customers", "revenue",
                      percent(F.col("revenue"), total).alias("revenue_pct"))


def customer_share_from(cv: DataFrame) -> DataFrame:
    """Percent of customers per level of five personal and phone dimensions."""
    m = _melt(cv, CUSTOMER_SHARE_DIMENSIONS, [])
    agg = (m.where(F.col("level").isNotNull())
           .groupBy("dimension", "level").agg(F.count(F.lit(1)).alias("rows")))
    return agg.select("dimension", "level", "rows",
                      percent(F.col("rows"),
                              F.sum("rows").over(Window.partitionBy("dimension"))).alias("pct"))


def contract_internet_summary_from(cv: DataFrame) -> DataFrame:
    """Customers, churn, revenue and mean tenure per contract type and internet service."""
    return cv.groupBy("type", "internet_service").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("bigint").alias("churned_customers"),
        money_sum("total_charges").alias("revenue"),
        F.avg("tenure_months").alias("mean_tenure"),
    )


def tenure_by_contract_type_from(cv: DataFrame) -> DataFrame:
    """Tenure statistics per contract type and churn status."""
    return cv.groupBy("type", "churned").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("tenure_months").alias("mean_tenure"),
        F.min("tenure_months").alias("min_tenure"),
        F.max("tenure_months").alias("max_tenure"),
    )


def monthly_churn_counts_from(cv: DataFrame) -> DataFrame:
    """Churned customers, their revenue and mean tenure per month of cancellation."""
    return (cv.where(F.col("churned") == 1)
            .groupBy(F.date_format("end_date", "yyyy-MM").alias("end_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 money_sum("total_charges").alias("revenue"),
                 F.avg("tenure_months").alias("mean_tenure")))


def charge_gap_by_churn_from(cv: DataFrame) -> DataFrame:
    """Mean charge gap of active and churned customers."""
    return cv.groupBy("churned").agg(F.count(F.lit(1)).alias("rows"),
                                     F.avg("charge_gap").alias("mean_charge_gap"))


def global_totals_from(cv: DataFrame) -> DataFrame:
    """Rows, revenue, non-null charge count and mean tenure of the whole table."""
    return cv.agg(F.count(F.lit(1)).alias("rows"),
                  money_sum("total_charges").alias("revenue"),
                  F.count("total_charges").alias("charges_count"),
                  F.avg("tenure_months").alias("mean_tenure"))


def customer_count_from(cv: DataFrame) -> DataFrame:
    """Exact number of distinct customer keys (two-phase distinct aggregation)."""
    return cv.agg(F.count_distinct("customer_id").alias("customers"))


def approx_customer_count_from(cv: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer keys (2% standard error)."""
    return cv.agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def churned_customers_from(cv: DataFrame) -> DataFrame:
    """The churned cohort, all columns."""
    return cv.where(F.col("churned") == 1)


def churned_tenure_summary_from(cv: DataFrame) -> DataFrame:
    """Mean (rounded half to even), min and max tenure, count and mean gap of churned rows."""
    return cv.where(F.col("churned") == 1).agg(
        F.bround(F.avg("tenure_months"), 0).cast("bigint").alias("mean_tenure"),
        F.min("tenure_months").alias("min_tenure"),
        F.max("tenure_months").alias("max_tenure"),
        F.count("customer_id").alias("customers"),
        F.avg("charge_gap").alias("mean_charge_gap"),
    )


def churned_tenure_distribution_from(cv: DataFrame) -> DataFrame:
    """Count and percent of churned rows at each tenure (denominator: all churned rows)."""
    agg = (cv.where(F.col("churned") == 1)
           .groupBy("tenure_months").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(_all_rows(agg))
    return (agg.withColumn("pct", percent(F.col("rows"), total))
            .where(F.col("tenure_months").isNotNull()))


def charges_pivot_from(cv: DataFrame) -> DataFrame:
    """Mean total charges of active and churned rows, by contract type and by payment method."""
    m = _melt(cv, ["type", "payment_method"], ["churned", "total_charges"])
    return (m.where(F.col("level").isNotNull())
            .groupBy("dimension", "level")
            .agg(F.avg(F.when(F.col("churned") == 0, F.col("total_charges"))).alias("active_mean"),
                 F.avg(F.when(F.col("churned") == 1, F.col("total_charges"))).alias("churned_mean")))


def value_counts_from(cv: DataFrame) -> DataFrame:
    """Frequency and rank of each displayed end date and each add-on value."""
    shown = cv.withColumn("end_date", end_date_display())
    m = _melt(shown, ["end_date"] + ADDON_COLUMNS, [])
    agg = (m.where(F.col("level").isNotNull())
           .groupBy("dimension", "level").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("dimension").orderBy(F.desc("rows"), F.asc("level"))
    return agg.select(F.col("dimension").alias("column"), F.col("level").alias("value"), "rows",
                      F.row_number().over(w).alias("rank"))


def end_date_values_from(cv: DataFrame) -> DataFrame:
    """Distinct end dates as displayed ('No' while active)."""
    return cv.select(end_date_display().alias("end_date")).distinct()


# --------------------------------------------------------------------------------------
# Entry points reading the raw sources from a folder.

def _from_folder(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(customer_view(spark, folder))
    run.__name__ = fn.__name__.removesuffix("_from")
    run.__doc__ = fn.__doc__
    return run


churn_revenue_share = _from_folder(churn_revenue_share_from)
segment_churn_revenue = _from_folder(segment_churn_revenue_from)
revenue_by_segment = _from_folder(revenue_by_segment_from)
revenue_share = _from_folder(revenue_share_from)
customer_share = _from_folder(customer_share_from)
contract_internet_summary = _from_folder(contract_internet_summary_from)
tenure_by_contract_type = _from_folder(tenure_by_contract_type_from)
monthly_churn_counts = _from_folder(monthly_churn_counts_from)
charge_gap_by_churn = _from_folder(charge_gap_by_churn_from)
global_totals = _from_folder(global_totals_from)
customer_count = _from_folder(customer_count_from)
approx_customer_count = _from_folder(approx_customer_count_from)
churned_customers = _from_folder(churned_customers_from)
churned_tenure_summary = _from_folder(churned_tenure_summary_from)
churned_tenure_distribution = _from_folder(churned_tenure_distribution_from)
charges_pivot = _from_folder(charges_pivot_from)
value_counts = _from_folder(value_counts_from)
end_date_values = _from_folder(end_date_values_from)


# Tenure bands in months: (label, lower bound inclusive, upper bound exclusive).
TENURE_BANDS = [
    ("before start", None, 0),
    ("0-4", 0, 5),
    ("5-11", 5, 12),
    ("12-23", 12, 24),
    ("24-47", 24, 48),
    ("48+", 48, None),
]


def tenure_band(c: str = "tenure_months") -> Column:
    """The tenure band of a row (null tenure gives null)."""
    expr = None
    for label, lo, hi in TENURE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tenure_band_churn_from(cv: DataFrame) -> DataFrame:
    """Rows, churned rows, churn rate and revenue per tenure band (early churn at a glance)."""
    return (cv.where(F.col("tenure_months").isNotNull())
            .groupBy(tenure_band().alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("churned").cast("bigint").alias("churned_customers"),
                 money_sum("total_charges").alias("revenue"))
            .withColumn("churn_rate", F.col("churned_customers") / F.col("customers"))
            .select("tenure_band", "customers", "churned_customers", "churn_rate", "revenue"))


tenure_band_churn = _from_folder(tenure_band_churn_from)


def monthly_churn_by_contract_from(cv: DataFrame) -> DataFrame:
    """Churned customers and churn rate per month of cancellation and contract type.

    Customers are first counted by type, start month and end month; all later
    steps work on these counts, whose number does not grow with the customers.
    A customer is in service in a month if they cancelled in it, or had started
    by its end and had not cancelled yet.
    """
    month = lambda c: F.date_format(c, "yyyy-MM")
    spans = (cv.where(F.col("begin_date").isNotNull())
             .groupBy("type", month("begin_date").alias("begun"), month("end_date").alias("ended"))
             .agg(F.count(F.lit(1)).alias("n")))
    months = spans.where(F.col("ended").isNotNull()).select(F.col("ended").alias("end_month")).distinct()
    pairs = spans.crossJoin(F.broadcast(months))
    left = F.col("ended") == F.col("end_month")
    stayed = (F.col("begun") <= F.col("end_month")) & (F.col("ended").isNull() | (F.col("ended") > F.col("end_month")))
    counts = pairs.groupBy("end_month", "type").agg(
        F.sum(F.when(left, F.col("n")).otherwise(0)).alias("churned_customers"),
        F.sum(F.when(left | stayed, F.col("n")).otherwise(0)).alias("in_service"))
    return counts.withColumn("churn_rate", F.when(F.col("in_service") > 0, F.col("churned_customers") / F.col("in_service")))


monthly_churn_by_contract = _from_folder(monthly_churn_by_contract_from)
