"""Logistic fits against the conditions that hold at the best weights, and what is built on them."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.models import estimators as est
from churnwise.plans import experiment as ex
from churnwise.plans import features as fe
from churnwise.plans.customer import customer_view


def test_logistic_scores_work_in_a_session_that_observes_queries(spark, small):
    from pyspark.sql import Observation
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    sets = fe.training_sets_for(spark, small)
    assert est.fit_logistic_regression(est.assemble(sets.train)).score(sets.valid).count() == sets.valid.count()


def test_feature_table_tells_how_many_rows_it_leaves_out(spark, small, caplog):
    with caplog.at_level(logging.WARNING):
        kept = fe.feature_table(spark, small).count()
    every = customer_view(spark, small).count()
    assert f"{every - kept} of {every} customer rows left out" in caplog.text


def test_calibration_matches_pooled_training_rates(spark, tmp_path):
    rows = [(0.1, 0, "train"), (0.2, 1, "train"), (0.3, 0, "train"), (0.5, 1, "train"), (0.5, 1, "train"),
            (0.0, 1, "valid"), (0.25, 0, "valid"), (0.4, 0, "valid"), (0.9, 0, "valid")]
    scores = spark.createDataFrame(rows, "score double, churned int, split string")
    got = {r["score"]: r["probability"] for r in ex.calibrate(scores, f"{tmp_path}/kept").collect()}
    assert got == pytest.approx({0.0: 0.0, 0.1: 0.0, 0.2: 0.5, 0.25: 0.5, 0.3: 0.5, 0.4: 0.75, 0.5: 1.0, 0.9: 1.0})
    assert ex.calibrate(scores.where("split = 'valid'"), f"{tmp_path}/none").where("probability IS NOT NULL").count() == 0
