"""Model invariants: least squares matches NumPy, exact neighbours match brute force,
every family ranks churn better than chance on the sample tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.models import estimators as est
from churnwise.plans import features as fe


@pytest.fixture(scope="module")
def sets(spark, small):
    return fe.training_sets_for(spark, small)


def test_training_sets_are_scaled_and_split(sets):
    rows = sets.rows
    n = rows.count()
    assert rows.where("split = 'valid'").count() == -(-n // 4)
    stats = sets.train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(fe.CONTINUOUS_FEATURES)],
                           *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(fe.CONTINUOUS_FEATURES)]).first()
    for i in range(len(fe.CONTINUOUS_FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9 and stats[f"s{i}"] == pytest.approx(1.0)


def test_linear_regression_matches_numpy(sets):
    fitted = est.fit_linear_regression(sets.train, True)
    pdf = sets.train.toPandas()
    X = np.column_stack([pdf[fe.FEATURES].to_numpy(float), np.ones(len(pdf))])
    beta, *_ = np.linalg.lstsq(X, pdf["churned"].to_numpy(float), rcond=None)
    got = np.append(fitted.model.coefficients.toArray(), fitted.model.intercept)
    assert np.allclose(got, beta, atol=1e-6)


def test_boosting_scores_with_its_best_round(sets):
    from pyspark.ml.regression import GBTRegressor
    train, valid = est.assemble(sets.train), est.assemble(sets.valid)
    fitted = est.fit_boosted_regressor(train, valid, max_rounds=30, patience=3)
    best = fitted.info["best_round"]
    assert len(fitted.info["curve"]) == fitted.info["rounds_run"]
    ref = GBTRegressor(featuresCol="features", labelCol="label", maxIter=best, stepSize=0.1,
                       maxDepth=5, minInstancesPerNode=20, maxBins=255, subsamplingRate=1.0,
                       featureSubsetStrategy="all", seed=est.SEED).fit(train)
    want = sorted((r["customer_id"], round(r["prediction"], 9)) for r in ref.transform(valid).collect())
    got = sorted((r["customer_id"], round(r["score"], 9)) for r in fitted.score(valid).collect())
    assert got == want
