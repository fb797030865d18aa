"""Report selection, at-risk ranking, the kept model and what is read from its scores."""

import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.models import estimators as est
from churnwise.plans import experiment as ex
from churnwise.plans import features as fe
from churnwise.plans.retention import churn_rate_backtest, remaining_tenure
from churnwise.session import store


def test_report_keeps_each_family_at_its_sampling(spark):
    rows = [(m, s, 0.705 + i * 0.01 + j * 0.001, "score")
            for i, m in enumerate(ex.MODELS) for j, s in enumerate(["original", "upsampled", "downsampled"])]
    comparison = spark.createDataFrame(rows, "model string, sampling string, auc double, score_kind string")
    report = {r["model"]: (r["sampling"], r["auc"]) for r in ex.report_from_comparison(comparison).collect()}
    assert set(report) == set(ex.MODELS)
    assert report["decision_tree"][0] == "downsampled"
    assert report["logistic_regression"][0] == "upsampled"
    assert report["knn"][0] == "original"
    # 0.705 + 0.002 = 0.707 rounds to 0.71; values are rounded to two places.
    assert report["decision_tree"][1] == 0.71


def test_at_risk_ranks_active_customers_by_best_score(spark):
    scores = spark.createDataFrame(
        [("a", 0, 0.2, "train"), ("a", 0, 0.9, "valid"), ("b", 0, 0.9, "train"),
         ("c", 1, 0.99, "valid"), ("d", 0, 0.5, "valid")],
        "customer_id string, churned int, score double, split string")
    got = [(r["customer_id"], r["score"], r["rank"]) for r in
           ex.at_risk_from(scores, top=2).orderBy("rank").collect()]
    assert got == [("a", 0.9, 1), ("b", 0.9, 2)]


def _rounded(df):
    return Counter((r["customer_id"], r["churned"], round(r["score"], 9)) for r in df.collect())


def test_downsampled_training_rows_do_not_depend_on_partitioning(spark, small):
    rows = fe.feature_table(spark, small).persist()
    chosen = [_rounded(fe.build_training_sets(rows.repartition(n)).sampled("downsampled")
                       .withColumn("score", F.col("charge_gap") + F.col("total_charges"))) for n in (1, 7)]
    assert chosen[0] == chosen[1]


def test_deciles_split_rows_by_score_and_keep_ties_together(spark):
    scores = spark.createDataFrame([(i / 100, i % 2) for i in range(20)] + [(0.5, 1)] * 20, "score double, churned int")
    got = {r["decile"]: (r["rows"], r["churn_rate"]) for r in ex.calibration_from(scores).collect()}
    assert got == {1: (4, 0.5), 2: (4, 0.5), 3: (4, 0.5), 4: (4, 0.5), 5: (4, 0.5), 6: (20, 1.0)}


def test_effects_add_up_to_the_score(spark, small):
    reasons = ex.churn_reasons(spark, small)
    effects = [c for c in reasons.columns if c.endswith("_effect")]
    assert len(effects) == 8
    base = reasons.select("base_score").distinct().collect()
    assert len(base) == 1
    for r in reasons.limit(200).collect():
        assert r["base_score"] + sum(r[c] for c in effects) == pytest.approx(r["score"])
        assert r[f"{r['main_reason']}_effect"] == max(r[c] for c in effects)


def test_backtest_months_use_earlier_months_only(spark, small):
    rows = {r["month"]: r for r in churn_rate_backtest(spark, small).collect()}
    assert set(rows) == {"2019-11", "2019-12", "2020-01"}
    assert all(0 <= r["churned"] <= r["customers"] for r in rows.values())


def test_early_stopping_fits_both_models_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)

    def fit(train, valid):
        both.wait()
        return est.BoostedFit(None, None, {"curve": [0.5, 0.4], "best_round": 2})
    monkeypatch.setattr(est, "fit_boosted_regressor", fit)
    monkeypatch.setattr(est, "fit_boosted_classifier", fit)
    rows = ex.early_stopping_from(ex.Prepared(None, {"original": None}, spark.range(1))).collect()
    assert [tuple(r) for r in rows] == [(m, i, loss, i == 2) for m in ("boosted_regressor", "boosted_classifier")
                                        for i, loss in ((1, 0.5), (2, 0.4))]


@pytest.mark.parametrize("query", [fe.downsample, fe.kfold_assign, fe.stratified_kfold_assign, remaining_tenure])
def test_rows_read_twice_are_joined_once(spark, small, query):
    # Whatever the result still reads was stored on the way.
    assert not [f for f in query(spark, small).inputFiles() if f.endswith("contract.parquet")]


def test_training_rows_are_kept_without_their_vectors(spark, small, monkeypatch):
    kept = []
    monkeypatch.setattr(ex, "keep_placed", lambda df: kept.append(df) or df)
    rows = ex.prepare(spark, small, ["original"]).train["original"]
    assert est.VECTOR in rows.columns and [est.VECTOR in df.columns for df in kept] == [False]


def test_stored_rows_come_back_whole(spark):
    rows = spark.createDataFrame([("a", 1.5, None), ("a", 1.5, None), (None, None, 2)], "k string, x double, n tinyint")
    stored = store(rows)
    assert stored.dtypes == rows.dtypes and Counter(stored.collect()) == Counter(rows.collect())
    assert stored.inputFiles() and store(rows.limit(0)).count() == 0


@pytest.mark.parametrize("query", [ex.linear_regression, ex.grid_search_linear, ex.at_risk_customers])
def test_least_squares_reads_the_stored_rows_as_they_are(spark, small, monkeypatch, query):
    monkeypatch.setattr(fe.sampling, "place_rows", None)
    assert query(spark, small).count() > 0
