"""Model input: the feature table, the training and validation sets, and resampling.

``feature_table`` turns customer rows into ten numeric features and the churn
label. ``training_sets`` splits them 75/25 with a seeded exact-size choice and
standardises the four continuous features with training statistics; the
result is written to the checkpoint folder (or persisted) once and reused by
every model. The remaining entry points expose the samplers, encoders and
fold assignments on their own.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import encoding, sampling
from churnwise.plans.customer import customer_view
from churnwise.session import store

log = logging.getLogger(__name__)

CONTINUOUS_FEATURES = ["monthly_charges", "total_charges", "tenure_months", "charge_gap"]
# Drop-first indicators: (output column, source column, level).
INDICATORS = [
    ("type_one_year", "type", "One year"),
    ("type_two_year", "type", "Two year"),
    ("internet_service_fiber_optic", "internet_service", "Fiber optic"),
    ("internet_service_no", "internet_service", "No"),
    ("gender_male", "gender", "Male"),
]
FEATURES = ["monthly_charges", "total_charges", "senior_citizen", "tenure_months", "charge_gap"] + [
    name for name, _, _ in INDICATORS]
LABEL = "churned"
KEY = "customer_id"
FEATURE_TABLE_COLUMNS = [KEY] + FEATURES + [LABEL]

SPLIT_SEED = 12345
SAMPLE_SEED = 1234
VALID_SHARE = 0.25
UPSAMPLE_REPEAT = 3
DOWNSAMPLE_FRACTION = 0.3


def _complete_condition():
    cond = None
    # The charge gap is defined where these are. Testing it too would parse every date again.
    for c in ["monthly_charges", "total_charges", "senior_citizen", "tenure_months"]:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def complete_rows(cv: DataFrame) -> DataFrame:
    """Rows of the customer table where every feature is defined."""
    return cv.where(_complete_condition())


def with_indicators(cv: DataFrame) -> DataFrame:
    """Complete customer rows with the 0/1 indicators beside their columns."""
    return complete_rows(cv).withColumns({
        name: F.coalesce((F.col(src) == F.lit(level)).cast("int"), F.lit(0))
        for name, src, level in INDICATORS})


def feature_table_from(cv: DataFrame) -> DataFrame:
    """Ten numeric features and the churn label per complete customer row (repeats kept)."""
    return with_indicators(cv).select(*FEATURE_TABLE_COLUMNS)


@dataclass
class TrainingSets:
    """Scaled feature rows with a ``split`` column, the same rows unscaled, and the fitted scaler."""

    rows: DataFrame
    unscaled: DataFrame
    scaler: encoding.ScalerModel

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train").drop("split")

    @property
    def valid(self) -> DataFrame:
        return self.rows.where(F.col("split") == "valid").drop("split")

    def sampled(self, sampling_name: str, placed: bool = True) -> DataFrame:
        """Scaled training rows under one sampling, ``placed`` for fits that draw random numbers per partition.

        Rows are chosen by their unscaled values: the last digits of scaled ones
        depend on the order in which Spark summed the statistics.
        """
        train = self.unscaled.where(F.col("split") == "train").drop("split")
        chosen = resample(train, sampling_name)
        if placed:
            chosen = sampling.place_rows(chosen, SAMPLE_SEED)
        return self.scaler.transform(chosen).select(*FEATURE_TABLE_COLUMNS)


def build_training_sets(features: DataFrame, seed: int = SPLIT_SEED,
                        valid_share: float = VALID_SHARE) -> TrainingSets:
    """Split 75/25 by a seeded exact-size choice and scale with training statistics."""
    split = sampling.train_valid_split(features.select(*FEATURE_TABLE_COLUMNS), seed, valid_share)
    scaler = encoding.fit_scaler(split.where(F.col("split") == "train"), CONTINUOUS_FEATURES)
    rows = scaler.transform(split).select(*FEATURE_TABLE_COLUMNS, "split")
    return TrainingSets(rows, split, scaler)


def training_sets_for(spark: SparkSession, folder: str) -> TrainingSets:
    """Training sets built from the raw sources in ``folder``."""
    return build_training_sets(feature_table_from(customer_view(spark, folder)))


def resample(train: DataFrame, sampling_name: str) -> DataFrame:
    """The training rows under one sampling: original, upsampled or downsampled."""
    if sampling_name == "original":
        return train
    if sampling_name == "upsampled":
        return sampling.upsample(train, LABEL, UPSAMPLE_REPEAT, copy_col=None)
    if sampling_name == "downsampled":
        return sampling.downsample(train, LABEL, DOWNSAMPLE_FRACTION, SAMPLE_SEED)
    raise ValueError(f"unknown sampling {sampling_name!r}")


SAMPLINGS = ["original", "upsampled", "downsampled"]


# --------------------------------------------------------------------------------------
# Entry points reading the raw sources from a folder.

def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table. Logs how many customer rows it leaves out for want of a contract, personal data or a charge."""
    rows = store(customer_view(spark, folder))
    kept = complete_rows(rows)
    every, complete = rows.count(), kept.count()
    log.warning("feature table: %d of %d customer rows left out as incomplete", every - complete, every)
    return feature_table_from(kept)


def training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row once, scaled, with ``split`` 'train' or 'valid'."""
    return training_sets_for(spark, folder).rows


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    return sampling.train_valid_split(ft, SPLIT_SEED, VALID_SHARE).select(KEY, LABEL, "split")


def sample_fraction(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    return sampling.sample_fraction(ft, DOWNSAMPLE_FRACTION, SAMPLE_SEED).select(*FEATURE_TABLE_COLUMNS)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    return sampling.shuffle_rows(ft, SAMPLE_SEED).select(*FEATURE_TABLE_COLUMNS, "position")


def upsample(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    return sampling.upsample(ft, LABEL, UPSAMPLE_REPEAT).withColumn(
        "copy_no", F.col("copy_no").cast("int"))


def downsample(spark: SparkSession, folder: str) -> DataFrame:
    # Stored, as each class reads the rows.
    ft = store(feature_table_from(customer_view(spark, folder)))
    return sampling.downsample(ft, LABEL, DOWNSAMPLE_FRACTION, SAMPLE_SEED).select(*FEATURE_TABLE_COLUMNS)


def resampled_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    n, churned = F.col("n"), F.col(LABEL) == 1
    rows = {"original": n,
            "upsampled": F.when(churned, n * UPSAMPLE_REPEAT).otherwise(n),
            "downsampled": F.when(churned, n).otherwise(F.bround(n * F.lit(DOWNSAMPLE_FRACTION), 0).cast("bigint"))}
    # The samplers' sizes are exact, so counting the feature rows once is enough.
    sizes = F.explode(F.array(*[F.struct(F.lit(s).alias("sampling"), rows[s].alias("rows")) for s in SAMPLINGS]))
    return (ft.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).select(LABEL, sizes.alias("s"))
            .select("s.sampling", LABEL, "s.rows").where(F.col("rows") > 0))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    cv = customer_view(spark, folder)
    return encoding.one_hot_encode(cv, ["type", "internet_service", "gender"], KEY)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    scaler = encoding.fit_scaler(ft, CONTINUOUS_FEATURES)
    return scaler.transform(ft).select(KEY, *CONTINUOUS_FEATURES)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    ft = feature_table_from(customer_view(spark, folder))
    return sampling.balanced_weights(ft, LABEL).select(KEY, LABEL, "weight")


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    # Stored, as both the keys and the rows are read.
    ft = store(feature_table_from(customer_view(spark, folder)).select(KEY, LABEL))
    return sampling.assign_folds(ft, 3, SPLIT_SEED, KEY).select(KEY, LABEL, "fold")


def stratified_kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    ft = store(feature_table_from(customer_view(spark, folder)).select(KEY, LABEL))
    return sampling.assign_folds(ft, 5, SPLIT_SEED, KEY, label=LABEL).select(KEY, LABEL, "fold")
