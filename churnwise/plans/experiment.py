"""Churn model queries: single models, tuning reports, the 24-cell comparison.

Each model query trains on the training rows of ``training_sets`` (under one
sampling: original, upsampled or downsampled) and scores the validation rows,
which are never resampled. ``model_comparison`` tunes and scores eight model
families under three samplings and reports the validation ROC AUC of each
cell; ``model_report`` keeps one cell per family; ``final_model`` fits the
chosen least-squares model; ``train_and_report`` runs it all from the raw
tables, preparing the data once.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.models import estimators as est
from churnwise.models import tuning
from churnwise.models.final import KeptModel, load_model
from churnwise.models.knn import knn_scores, knn_scores_of_sets
from churnwise.operators.metrics import roc_auc_value
from churnwise.operators.ranking import ordered_prefix_sums
from churnwise.plans import features as fe
from churnwise.session import keep_placed, materialize, new_run_folder, store

log = logging.getLogger(__name__)

MODELS = ["decision_tree", "random_forest", "linear_regression", "boosted_regressor",
          "logistic_regression", "boosted_classifier", "knn", "mlp"]
LABEL_SCORED = {"decision_tree", "logistic_regression"}
# The sampling at which each family is reported.
REPORTED_SAMPLING = {m: "original" for m in MODELS}
REPORTED_SAMPLING.update({"decision_tree": "downsampled", "logistic_regression": "upsampled"})
KNN_K = 100


@dataclass
class Prepared:
    """Training sets assembled once: scaled rows, per-sampling training rows, validation rows."""

    sets: fe.TrainingSets
    train: dict
    valid: DataFrame


def prepare(spark: SparkSession, folder: str, samplings: Sequence[str] = fe.SAMPLINGS, placed: bool = True) -> Prepared:
    """Build, scale and keep the training sets and their samplings once.

    Least squares draws no random numbers, so it needs no rows ``placed`` and reads the stored sets.
    Feature vectors are put together as rows are read; kept ones would double the rows' size.
    """
    sets = fe.training_sets_for(spark, folder)
    train = {s: est.assemble(keep_placed(sets.sampled(s)) if placed else sets.sampled(s, placed=False)) for s in samplings}
    return Prepared(sets, train, est.assemble(sets.valid))


def _results_frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------------------
# Single models with their stated parameters.

def fit_fixed(name: str, train: DataFrame, valid: DataFrame):
    """Fit one family with its default parameters; returns a scorer of DataFrames."""
    if name == "decision_tree":
        return est.fit_decision_tree(train, 6).score
    if name == "random_forest":
        return est.fit_random_forest(train, 15, 4).score
    if name == "linear_regression":
        return est.fit_linear_regression(train, True).score
    if name == "boosted_regressor":
        return est.fit_boosted_regressor(train, valid).score
    if name == "logistic_regression":
        return est.fit_logistic_regression(train, 10.0, "l2", balanced=True).score
    if name == "boosted_classifier":
        return est.fit_boosted_classifier(train, valid).score
    if name == "mlp":
        return est.fit_mlp(train).score
    if name == "knn":
        return lambda df: knn_scores(train, df, fe.FEATURES, fe.CONTINUOUS_FEATURES, KNN_K)
    raise ValueError(name)


def model_scores(spark: SparkSession, folder: str, name: str, sampling: str = "original") -> DataFrame:
    """Validation rows scored by one model family trained under one sampling."""
    p = prepare(spark, folder, [sampling], placed=name != "linear_regression")
    return fit_fixed(name, p.train[sampling], p.valid)(p.valid)


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, folder: str, sampling: str = "original") -> DataFrame:
        return model_scores(spark, folder, name, sampling)
    run.__name__ = name
    run.__doc__ = f"Validation rows scored by {name.replace('_', ' ')} (customer_id, churned, score)."
    return run


decision_tree = _query("decision_tree")
random_forest = _query("random_forest")
linear_regression = _query("linear_regression")
boosted_regressor = _query("boosted_regressor")
logistic_regression = _query("logistic_regression")
boosted_classifier = _query("boosted_classifier")
knn_classifier = _query("knn")
mlp_classifier = _query("mlp")


def approx_knn_classifier(spark: SparkSession, folder: str, sampling: str = "original") -> DataFrame:
    """Nearest-neighbour scores that accept the first grid level with enough candidates."""
    p = prepare(spark, folder, [sampling])
    return knn_scores(p.train[sampling], p.valid, fe.FEATURES, fe.CONTINUOUS_FEATURES, KNN_K, approximate=True)


# --------------------------------------------------------------------------------------
# Tuning reports.

def _depth_sweep_rows(p: Prepared) -> list:
    results = tuning.parallel_map(lambda s: tuning.depth_sweep(p.train[s], p.valid),
                                  fe.SAMPLINGS, len(fe.SAMPLINGS))
    rows = []
    for s, res in zip(fe.SAMPLINGS, results):
        best = tuning.best_index([a for _, a in res])
        rows += [(s, d, a, i == best) for i, (d, a) in enumerate(res)]
    return rows


def depth_sweep_from(p: Prepared) -> DataFrame:
    return _results_frame(p.valid.sparkSession, _depth_sweep_rows(p),
                          "sampling string, depth int, auc double, best boolean")


def _forest_rows(p: Prepared) -> list:
    def search(s):
        grid = tuning.FOREST_GRID["original" if s == "original" else "resampled"]
        return tuning.grid_search_forest(p.train[s], grid)
    results = tuning.parallel_map(search, fe.SAMPLINGS, len(fe.SAMPLINGS))
    rows = []
    for s, res in zip(fe.SAMPLINGS, results):
        best = tuning.best_index([m for _, _, m in res], higher_is_better=False)
        rows += [(s, t, d, m, i == best) for i, (t, d, m) in enumerate(res)]
    return rows


def grid_search_forest_from(p: Prepared) -> DataFrame:
    return _results_frame(p.valid.sparkSession, _forest_rows(p),
                          "sampling string, trees int, depth int, mse double, best boolean")


def _linear_rows(p: Prepared) -> list:
    res = tuning.grid_search_linear(p.train["original"])
    best = tuning.best_index([m for _, m in res], higher_is_better=False)
    return [(i, m, j == best) for j, (i, m) in enumerate(res)]


def grid_search_linear_from(p: Prepared) -> DataFrame:
    return _results_frame(p.valid.sparkSession, _linear_rows(p),
                          "intercept boolean, mse double, best boolean")


def _logistic_rows(p: Prepared) -> list:
    results = tuning.parallel_map(lambda s: tuning.grid_search_logistic(p.train[s]),
                                  fe.SAMPLINGS, len(fe.SAMPLINGS))
    rows = []
    for s, res in zip(fe.SAMPLINGS, results):
        best = tuning.best_index([a for _, _, a in res])
        rows += [(s, c, pen, a, i == best) for i, (c, pen, a) in enumerate(res)]
    return rows


def grid_search_logistic_from(p: Prepared) -> DataFrame:
    return _results_frame(p.valid.sparkSession, _logistic_rows(p),
                          "sampling string, c double, penalty string, accuracy double, best boolean")


def early_stopping_from(p: Prepared) -> DataFrame:
    models = [("boosted_regressor", est.fit_boosted_regressor), ("boosted_classifier", est.fit_boosted_classifier)]
    # A round is a chain of short jobs with few tasks, so the two fits share the cluster.
    fits = tuning.parallel_map(lambda m: m[1](p.train["original"], p.valid), models, len(models))
    rows = [(name, i + 1, float(v), i + 1 == f.info["best_round"])
            for (name, _), f in zip(models, fits) for i, v in enumerate(f.info["curve"])]
    return _results_frame(p.valid.sparkSession, rows,
                          "model string, round int, loss double, best boolean")


def _with_prepared(fn, samplings: Sequence[str] = fe.SAMPLINGS, placed: bool = True):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(prepare(spark, folder, samplings, placed))
    run.__name__ = fn.__name__.removesuffix("_from")
    run.__doc__ = fn.__doc__
    return run


depth_sweep = _with_prepared(depth_sweep_from)
grid_search_forest = _with_prepared(grid_search_forest_from)
grid_search_linear = _with_prepared(grid_search_linear_from, ["original"], placed=False)
grid_search_logistic = _with_prepared(grid_search_logistic_from)
early_stopping = _with_prepared(early_stopping_from, ["original"])


# --------------------------------------------------------------------------------------
# The comparison, the report and the final model.

def _auc(scored: DataFrame) -> float | None:
    return roc_auc_value(scored, est.LABEL, "score")


def _decision_tree_cells(p: Prepared) -> list:
    # Depth by validation AUC of the predicted class.
    rows = _depth_sweep_rows(p)
    return [("decision_tree", r[0], r[2]) for r in rows if r[3]]


def _forest_cells(p: Prepared) -> list:
    # Trees and depth by 3-fold MSE, then refitted on the whole sampling.
    out = []
    forest = _forest_rows(p)
    for s in fe.SAMPLINGS:
        t, d = [(r[1], r[2]) for r in forest if r[0] == s and r[4]][0]
        out.append(("random_forest", s, _auc(est.fit_random_forest(p.train[s], t, d).score(p.valid))))
    return out


def _linear_cells(p: Prepared) -> list:
    # Intercept chosen once, on the original training rows.
    intercept = [r[0] for r in _linear_rows(p) if r[2]][0]
    return [("linear_regression", s,
             _auc(est.fit_linear_regression(p.train[s], intercept).score(p.valid)))
            for s in fe.SAMPLINGS]


def _logistic_cells(p: Prepared) -> list:
    # C and penalty by 5-fold accuracy, refitted with balanced weights.
    out = []
    logistic = _logistic_rows(p)
    for s in fe.SAMPLINGS:
        c, pen = [(r[1], r[2]) for r in logistic if r[0] == s and r[4]][0]
        fitted = est.fit_logistic_regression(p.train[s], c, pen, balanced=True)
        out.append(("logistic_regression", s, _auc(fitted.score(p.valid))))
    return out


def _knn_cells(p: Prepared) -> list:
    # One search: the samplings are copies of the same rows.
    scored = materialize(knn_scores_of_sets([p.train[s] for s in fe.SAMPLINGS], p.valid, fe.FEATURES,
                                            fe.CONTINUOUS_FEATURES, KNN_K))
    return [("knn", s, _auc(scored.select(est.KEY, est.LABEL, F.col("scores")[i].alias("score"))))
            for i, s in enumerate(fe.SAMPLINGS)]


def _simple_cells(name: str, fit: Callable) -> Callable[[Prepared], list]:
    def run(p: Prepared) -> list:
        aucs = tuning.parallel_map(lambda s: _auc(fit(p, s)), fe.SAMPLINGS, len(fe.SAMPLINGS))
        return [(name, s, a) for s, a in zip(fe.SAMPLINGS, aucs)]
    run.__name__ = name
    return run


FAMILY_CELLS = [
    _decision_tree_cells,
    _forest_cells,
    _linear_cells,
    _simple_cells("boosted_regressor",
                  lambda p, s: est.fit_boosted_regressor(p.train[s], p.valid).score(p.valid)),
    _logistic_cells,
    _simple_cells("boosted_classifier",
                  lambda p, s: est.fit_boosted_classifier(p.train[s], p.valid).score(p.valid)),
    _knn_cells,
    _simple_cells("mlp", lambda p, s: est.fit_mlp(p.train[s]).score(p.valid)),
]


def comparison_rows(p: Prepared, parallelism: int = 8) -> list:
    """(model, sampling, auc, score_kind) for the 8 families under the 3 samplings.

    Families are tuned and fitted concurrently; each submits its own Spark jobs.
    """
    def timed(fn):
        t0 = time.perf_counter()
        out = fn(p)
        log.info("%s: %.1f s", getattr(fn, "__name__", "family"), time.perf_counter() - t0)
        return out
    cells = [c for part in tuning.parallel_map(timed, FAMILY_CELLS, parallelism) for c in part]
    order = {m: i for i, m in enumerate(MODELS)}
    cells.sort(key=lambda r: (order[r[0]], fe.SAMPLINGS.index(r[1])))
    return [(m, s, a, "label" if m in LABEL_SCORED else "score") for m, s, a in cells]


def model_comparison_from(p: Prepared, path: str) -> DataFrame:
    """The 24-cell comparison, written to ``path`` as one small file."""
    spark = p.valid.sparkSession
    df = _results_frame(spark, comparison_rows(p),
                        "model string, sampling string, auc double, score_kind string")
    df.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def report_from_comparison(comparison: DataFrame) -> DataFrame:
    """One row per family at its reported sampling, AUC rounded half to even to 2 places."""
    spark = comparison.sparkSession
    chosen = spark.createDataFrame(list(REPORTED_SAMPLING.items()), "model string, sampling string")
    return (comparison.join(F.broadcast(chosen), ["model", "sampling"], "left_semi")
            .select("model", "sampling", F.bround("auc", 2).alias("auc")))


def fit_final(p: Prepared) -> KeptModel:
    """Least squares with intercept on the original training rows."""
    return KeptModel(est.fit_linear_regression(p.train["original"], True).model, p.sets.scaler)


def final_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the final model, keep it at ``path`` for scoring, and report its validation AUC.

    Without a path it is kept in a new folder under the checkpoint folder, which the log names.
    """
    p = prepare(spark, folder, ["original"], placed=False)
    final = fit_final(p)
    path = path or new_run_folder(spark, "final_model")
    final.save(path)
    log.info("final model kept at %s", path)
    return _results_frame(spark, [("linear_regression", _auc(final.score_scaled(p.valid)),
                                   p.train["original"].count(), p.valid.count())],
                          "model string, auc double, train_rows bigint, valid_rows bigint")


def score_customers(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every feature row scored by the final model kept at ``model_path``, or by one fitted now."""
    if model_path:
        final, sets = load_model(spark, model_path), fe.training_sets_for(spark, folder)
        return final.score(sets.unscaled).select(est.KEY, est.LABEL, "score", "split")
    p = prepare(spark, folder, ["original"], placed=False)
    return fit_final(p).score_scaled(p.sets.rows).select(est.KEY, est.LABEL, "score", "split")


def calibration_from(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score beside the observed churn rate per tenth of the rows, lowest scores first.

    Rows of equal score share a tenth, that of the first of them.
    """
    counts = materialize(scores.groupBy("score").agg(F.count(F.lit(1)).alias("rows"), F.sum(est.LABEL).alias("churned")))
    total = counts.agg(F.sum("rows")).first()[0] or 1
    # Whole-number arithmetic: a quotient just below a whole number must not be rounded up.
    decile = ((F.col("__before_rows") * bins - F.pmod(F.col("__before_rows") * bins, F.lit(total))) / total + 1)
    return (ordered_prefix_sums(counts, ["score"], ["rows"])
            .groupBy(decile.cast("int").alias("decile"))
            .agg(F.sum("rows").alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("mean_score"),
                 (F.sum("churned") / F.sum("rows")).alias("churn_rate")))


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the final model's scores can be read as churn rates, on validation customers."""
    return calibration_from(score_customers(spark, folder).where(F.col("split") == "valid"))


def calibrate(scores: DataFrame, path: str) -> DataFrame:
    """Add ``probability``, the churn rate that training customers of such a score have, and keep the function at ``path``.

    Isotonic regression on the 'train' rows: never falling, straight between
    neighbouring training scores and level beyond them. Null without training rows.
    """
    # Equal scores share one value, so a row for each distinct score is enough.
    train = (scores.where(F.col("split") == "train").groupBy("score")
             .agg(F.avg(est.LABEL).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows")))
    if train.isEmpty():
        return scores.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows", predictionCol="probability").fit(train)
    model.save(path)
    return model.transform(scores)


def calibrated_scores(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Final-model scores beside churn probabilities that can be added up; the function is kept at ``path``
    or in a new folder under the checkpoint folder, which the log names."""
    path = path or new_run_folder(spark, "calibration")
    out = calibrate(store(score_customers(spark, folder)), path)
    log.info("calibration kept at %s", path)
    return out.select(est.KEY, est.LABEL, "score", "split", "probability")


# The model's variables and the features each one stands for.
VARIABLES = {c: [c] for c in ("monthly_charges", "total_charges", "senior_citizen", "tenure_months", "charge_gap")} | {
    v: [name for name, source, _ in fe.INDICATORS if source == v] for v in ("type", "internet_service", "gender")}


def churn_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How much each variable moves an active customer's score from the mean score, and which raises it most."""
    p = prepare(spark, folder, ["original"], placed=False)
    final = fit_final(p)
    means = p.train["original"].agg(*[F.avg(c).alias(c) for c in fe.FEATURES]).first()
    weights = dict(zip(est.FEATURES, (float(w) for w in final.model.coefficients)))
    base = final.model.intercept + sum(weights[c] * means[c] for c in fe.FEATURES) if means[0] is not None else None
    effects = {v: sum((F.lit(weights[c]) * (F.col(c) - F.lit(means[c])) for c in cols), F.lit(0.0))
               for v, cols in VARIABLES.items()}
    scored = final.score_scaled(p.sets.rows.where(F.col(est.LABEL) == 0)).select(
        est.KEY, "score", F.lit(base).cast("double").alias("base_score"),
        *[e.alias(f"{v}_effect") for v, e in effects.items()])
    # The smallest negated effect is the largest effect; equal ones go by name.
    ranked = F.array(*[F.struct((-F.col(f"{v}_effect")).alias("e"), F.lit(v).alias("name")) for v in VARIABLES])
    return scored.withColumn("main_reason", F.array_min(ranked)["name"])


def at_risk_from(scores: DataFrame, top: int = 1000) -> DataFrame:
    """Active customers with the highest final-model score, best first; the first ``top``."""
    best = (scores.where(F.col(est.LABEL) == 0).groupBy(est.KEY)
            .agg(F.max("score").alias("score")))
    # Spark keeps only the top rows of each partition before merging them.
    head = best.orderBy(F.desc("score"), F.asc(est.KEY)).limit(top)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"), F.asc(est.KEY))
    return head.withColumn("rank", F.row_number().over(w).cast("int"))


def train_and_report_from(p: Prepared, path: str) -> DataFrame:
    comparison = model_comparison_from(p, path)
    report = report_from_comparison(comparison)
    auc = _auc(fit_final(p).score_scaled(p.valid))
    spark = p.valid.sparkSession
    final_row = spark.createDataFrame([("final_linear_regression", "original", auc)],
                                      "model string, sampling string, auc double")
    return report.unionByName(final_row.select("model", "sampling", F.bround("auc", 2).alias("auc")))


def model_comparison(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tune, fit and score the 24 cells; the table is written to ``path``, by default
    a new folder under the checkpoint folder."""
    return model_comparison_from(prepare(spark, folder), path or new_run_folder(spark, "model_comparison"))


def train_and_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """From the raw tables to the eight-model report and the final model, preparing data once."""
    return train_and_report_from(prepare(spark, folder), path or new_run_folder(spark, "model_comparison"))


def model_report(spark: SparkSession, folder: str, comparison_path: str | None = None) -> DataFrame:
    """The comparison reduced to each family's reported sampling.

    Reads the table that ``model_comparison`` wrote to ``comparison_path``, or runs the comparison.
    """
    comparison = spark.read.parquet(comparison_path) if comparison_path else model_comparison(spark, folder)
    return report_from_comparison(comparison)


def at_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 active customers the final model scores highest."""
    return at_risk_from(score_customers(spark, folder))
