"""Retention reports: survival by contract type, customer accounts, and forecasts put to the test.

``retention_curve`` estimates how many customers stay for how long;
``customer_accounts`` brings all contracts of a customer into one row;
``churn_rate_backtest`` predicts each recent month's cancellations from the
months before it and sets them beside what happened; ``remaining_tenure`` uses
all these months to tell how long each active customer will stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.models import estimators as est
from churnwise.models.logistic import fit_logistic_models, margin
from churnwise.operators.joins import collapse_copies
from churnwise.operators.metrics import roc_auc_value
from churnwise.plans.customer import customer_view
from churnwise.plans.features import INDICATORS, with_indicators
from churnwise.plans.reports import MONEY, money_sum
from churnwise.session import store
from churnwise.sources.tables import KEY, Sources, read_sources
from churnwise.streaming.jobs import typed_contract

FIRST_FITTED_MONTH = "2019-10"
TEST_MONTHS = ("2019-11", "2019-12", "2020-01")
# Known at the start of a month; total charges and the charge gap are not.
BACKTEST_FEATURES = ["monthly_charges", "senior_citizen", "tenure"] + [name for name, _, _ in INDICATORS]
# What exposures and forecasts read of a customer row.
EXPOSED_COLUMNS = ["customer_id", "begin_date", "end_date", "churned", "tenure_months", "monthly_charges", "senior_citizen"] + [
    name for name, _, _ in INDICATORS]


def retention_curve_from(cv: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers kept after each month of tenure, by contract type."""
    counts = (cv.where(F.col("tenure_months") >= 0).groupBy("type", "tenure_months")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("churned").alias("churned_customers")))
    # One row per type and month from here on.
    by_type = Window.partitionBy("type")
    counts = counts.withColumn("at_risk", F.sum("rows").over(by_type.orderBy(F.desc("tenure_months"))))
    kept = 1 - F.col("churned_customers") / F.col("at_risk")
    return counts.withColumn("retention", F.product(kept).over(by_type.orderBy("tenure_months"))).select(
        "type", "tenure_months", "at_risk", "churned_customers", "retention")


def customer_accounts_from(sources: Sources) -> DataFrame:
    """One row per customer found in any source; contract rows that are equal throughout count once."""
    is_open = F.col("end_date").isNull()
    contracts = typed_contract(sources.contract.distinct()).groupBy(F.col("customer_id").alias(KEY)).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(is_open, 1)).alias("open_contracts"),
        F.min("begin_date").alias("first_begin"),
        F.max("end_date").alias("last_end"),
        money_sum(F.when(is_open, F.col("monthly_charges"))).alias("open_monthly_charges"),
        money_sum("total_charges").alias("total_charges"))
    accounts = collapse_copies({
        "contract": contracts,
        "internet": sources.internet.select(KEY, F.col("InternetService").alias("internet_service")),
        "phone": sources.phone.select(KEY, F.col("MultipleLines").alias("multiple_lines")),
        "personal": sources.personal.select(KEY, "gender", F.col("SeniorCitizen").cast("tinyint").alias("senior_citizen")),
    }, KEY)
    none = F.lit(0)
    return accounts.select(
        F.col(KEY).alias("customer_id"),
        F.coalesce("contracts", none).alias("contracts"),
        F.coalesce("open_contracts", none).alias("open_contracts"),
        "first_begin", "last_end",
        F.coalesce("open_monthly_charges", none.cast(MONEY)).alias("open_monthly_charges"),
        F.coalesce("total_charges", none.cast(MONEY)).alias("total_charges"),
        F.coalesce("internet_service", F.lit("No")).alias("internet_service"),
        F.coalesce("multiple_lines", F.lit("No")).alias("multiple_lines"),
        "gender", "senior_citizen")


def exposures(cv: DataFrame) -> DataFrame:
    """One row per complete customer row and month it entered as a subscriber; ``churned`` if it cancelled in it."""
    return exposures_of(with_indicators(cv))


def exposures_of(complete: DataFrame) -> DataFrame:
    """The same from complete rows with their indicators."""
    months = F.explode(F.array(*[F.lit(m) for m in (FIRST_FITTED_MONTH, *TEST_MONTHS)]))
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    rows = complete.withColumn("month", months).withColumn("first_day", first_day)
    rows = rows.where((F.col("begin_date") < F.col("first_day"))
                      & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("first_day"))))
    cancelled = F.coalesce(F.date_format("end_date", "yyyy-MM") == F.col("month"), F.lit(False))
    return rows.select(
        "customer_id", "month", cancelled.cast("int").alias("churned"), "monthly_charges", "senior_citizen",
        F.bround(F.datediff("first_day", "begin_date") / 30, 0).alias("tenure"), *[n for n, _, _ in INDICATORS])


def churn_rate_backtest_from(cv: DataFrame) -> DataFrame:
    """Expected and actual cancellations of each test month, by a model of the months before it.

    A month without subscribers, or without any in the months before, has no
    expected number and no AUC.
    """
    rows = est.assemble(store(exposures(cv)), BACKTEST_FEATURES)
    out = []
    for month in TEST_MONTHS:
        before, test = rows.where(F.col("month") < month), rows.where(F.col("month") == month)
        customers, churned = test.agg(F.count(F.lit(1)), F.coalesce(F.sum("churned"), F.lit(0))).first()
        expected = auc = None
        if customers and not before.isEmpty():
            scored = est.fit_linear_regression(before, True).score(test)
            expected, auc = scored.agg(F.sum("score")).first()[0], roc_auc_value(scored, "churned", "score")
        out.append((month, customers, churned, expected, auc))
    return cv.sparkSession.createDataFrame(
        out, "month string, customers bigint, churned bigint, expected double, auc double")


def remaining_tenure_from(cv: DataFrame, months: int = 24) -> DataFrame:
    """Months that each active customer is expected to stay within the next ``months``, and what they will pay.

    The chance of cancelling within a month is logistic in the customer's features
    and moves with tenure, the others staying as they are. It is 0 where nobody cancelled.
    """
    # Stored, as both the exposures and the result read them.
    rows = store(with_indicators(cv).select(*EXPOSED_COLUMNS))
    seen = store(exposures_of(rows).select("churned", *BACKTEST_FEATURES))
    weights = [0.0] * (len(BACKTEST_FEATURES) + 1)
    cancelled = seen.agg(F.max("churned")).first()[0]
    if cancelled:
        weights = fit_logistic_models(seen, BACKTEST_FEATURES, "churned", [(1.0, None)])[0, 0].tolist()
    active = rows.where("churned = 0").withColumn("tenure", F.col("tenure_months"))
    per_month = weights[1 + BACKTEST_FEATURES.index("tenure")]
    odds = active.withColumn("odds", margin(weights, BACKTEST_FEATURES))

    def stay(left: Column, month: Column) -> Column:
        # One minus the logistic function.
        going = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("odds") + month * per_month)) if cancelled else F.lit(1.0)
        share = left["share"] * going
        return F.struct(share.alias("share"), (left["months"] + share).alias("months"))
    start = F.struct(F.lit(1.0).alias("share"), F.lit(0.0).alias("months"))
    expected = F.aggregate(F.sequence(F.lit(0), F.lit(months - 1)), start, stay)["months"]
    return odds.select("customer_id", "tenure_months", "monthly_charges", expected.alias("expected_months")).withColumn(
        "expected_revenue", F.col("monthly_charges") * F.col("expected_months"))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return retention_curve_from(customer_view(spark, folder))


def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_accounts_from(read_sources(spark, folder))


def churn_rate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return churn_rate_backtest_from(customer_view(spark, folder))


def remaining_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return remaining_tenure_from(customer_view(spark, folder))
