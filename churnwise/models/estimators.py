"""The eight churn model families, fitted with ``pyspark.ml`` on feature DataFrames.

Every family offers ``fit(train, valid)`` returning a ``Fitted`` model whose
``score(df)`` yields ``(customer_id, churned, score)``. Training rows stay in
Spark: only fitted parameters reach the driver.

* decision_tree: Gini classification tree, scored by its predicted class.
* random_forest: bagged regression trees on the 0/1 label, score = mean output.
* linear_regression: least squares on the 0/1 label, unclipped prediction.
* boosted_regressor: squared-loss boosting, early stopping on validation MSE.
* logistic_regression: class-balanced L1/L2 logistic model, predicted class.
* boosted_classifier: logistic-loss boosting, early stopping on validation log
  loss, score = P(churn).
* knn: share of churners among the nearest training rows (see ``knn``).
* mlp: feed-forward network with hidden layers of 100 and 50 units, P(churn).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.models.logistic import margin
from churnwise.operators import sampling

log = logging.getLogger(__name__)

FEATURES = ["monthly_charges", "total_charges", "senior_citizen", "tenure_months", "charge_gap",
            "type_one_year", "type_two_year", "internet_service_fiber_optic",
            "internet_service_no", "gender_male"]
LABEL = "churned"
KEY = "customer_id"
VECTOR = "features"
SEED = 1234
MAX_TREE_DEPTH = 30  # the deepest tree Spark grows
TREE_BINS = 256
# Deep trees: keep each row's node id cached between levels instead of
# shipping the growing trees to every task at every level.
TREE_MEMORY_MB = 1024


def assemble(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector and a double ``label`` column (once)."""
    if VECTOR in df.columns:
        return df if "label" in df.columns else df.withColumn("label", F.col(LABEL).cast("double"))
    out = VectorAssembler(inputCols=list(features), outputCol=VECTOR).transform(
        df.withColumns({c: F.col(c).cast("double") for c in features}))
    return out.withColumn("label", F.col(LABEL).cast("double"))


def _ensure_assembled(df: DataFrame) -> DataFrame:
    return df if VECTOR in df.columns else assemble(df)


@dataclass
class Fitted:
    """A fitted model and the expression that turns its output into a churn score."""

    model: object
    score_expr: Callable[[DataFrame], DataFrame]
    info: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """``(customer_id, churned, score)`` for every row of ``df``."""
        out = self.score_expr(self.model.transform(_ensure_assembled(df)))
        return out.select(KEY, LABEL, F.col("score").cast("double").alias("score"))


@dataclass
class BoostedFit:
    """A boosting fit that scores with the trees up to its best round."""

    model: object
    scorer: object
    info: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """``(customer_id, churned, score)`` for every row of ``df``."""
        out = self.scorer.score(df)
        return out.select(KEY, LABEL, F.col("score").cast("double").alias("score"))


@dataclass
class LogisticFit:
    """A logistic model scored by its predicted class, from its weights alone.

    Spark's fitted model keeps the session in its training summary, and can't be sent to
    tasks once that session has observed a query.
    """

    weights: list[float]
    info: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """``(customer_id, churned, score)`` for every row of ``df``."""
        return df.select(KEY, LABEL, (margin(self.weights, FEATURES) > 0).cast("double").alias("score"))


def _prediction(df: DataFrame) -> DataFrame:
    return df.withColumn("score", F.col("prediction"))


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("score", vector_to_array(F.col("probability"))[1])


def warn_if_cut(depth: int, trees: Sequence) -> None:
    """Warn if a tree stopped at Spark's depth limit although a deeper one was asked for."""
    if depth > MAX_TREE_DEPTH and any(t.depth == MAX_TREE_DEPTH for t in trees):
        log.warning("trees of depth %d were asked for and stopped at depth %d, the deepest Spark grows",
                    depth, MAX_TREE_DEPTH)


def fit_decision_tree(train: DataFrame, depth: int = 6, seed: int = SEED) -> Fitted:
    est = DecisionTreeClassifier(featuresCol=VECTOR, labelCol="label", impurity="gini",
                                 maxDepth=min(depth, MAX_TREE_DEPTH), maxBins=TREE_BINS, seed=seed,
                                 cacheNodeIds=True, maxMemoryInMB=TREE_MEMORY_MB)
    model = est.fit(_ensure_assembled(train))
    warn_if_cut(depth, [model])
    return Fitted(model, _prediction, {"depth": depth})


def fit_random_forest(train: DataFrame, trees: int = 15, depth: int = 4, seed: int = SEED) -> Fitted:
    est = RandomForestRegressor(featuresCol=VECTOR, labelCol="label", numTrees=trees,
                                maxDepth=min(depth, MAX_TREE_DEPTH), featureSubsetStrategy="all",
                                bootstrap=True, maxBins=TREE_BINS, seed=seed,
                                cacheNodeIds=True, maxMemoryInMB=TREE_MEMORY_MB)
    model = est.fit(_ensure_assembled(train))
    warn_if_cut(depth, model.trees)
    return Fitted(model, _prediction, {"trees": trees, "depth": depth})


def fit_linear_regression(train: DataFrame, intercept: bool = True) -> Fitted:
    """Ordinary least squares (normal equations), no penalty."""
    est = LinearRegression(featuresCol=VECTOR, labelCol="label", solver="normal", regParam=0.0,
                           elasticNetParam=0.0, fitIntercept=intercept, standardization=False)
    return Fitted(est.fit(_ensure_assembled(train)), _prediction, {"intercept": intercept})


def fit_logistic_regression(train: DataFrame, c: float = 10.0, penalty: str = "l2",
                            balanced: bool = True, max_iter: int = 100, tol: float = 1e-4) -> LogisticFit:
    """Logistic regression minimising C * sum(w * loss) + penalty(beta).

    Spark minimises mean(w * loss) + regParam * penalty, so regParam is
    1 / (C * sum of weights); the L2 penalty carries the usual 1/2.
    """
    df = _ensure_assembled(train)
    if balanced:
        weights = sampling.class_weights(df, LABEL)
        df = df.withColumn("weight", sampling.weight_column(weights, LABEL))
        total = df.agg(F.sum("weight")).first()[0]
    else:
        df = df.withColumn("weight", F.lit(1.0))
        total = df.count()
    reg = 1.0 / (c * total) if total else 0.0
    est = LogisticRegression(featuresCol=VECTOR, labelCol="label", weightCol="weight",
                             regParam=reg, elasticNetParam=1.0 if penalty == "l1" else 0.0,
                             standardization=False, fitIntercept=True, maxIter=max_iter,
                             tol=tol, threshold=0.5)
    model = est.fit(df)
    return LogisticFit([float(model.intercept), *map(float, model.coefficients)], {"c": c, "penalty": penalty, "balanced": balanced})


def patience_stop(losses: Sequence[float], patience: int = 10) -> tuple[int, int]:
    """(rounds run, best round), both 1-based, under a patience rule.

    Training stops at the first round that comes ``patience`` rounds after
    the best (strictly lowest) loss so far; the best round is the earliest
    round with the lowest loss among those run.
    """
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        if i - best >= patience:
            return i + 1, best + 1
    return len(losses), best + 1


def _grow_until_stopped(make, train, curve_of, max_rounds, patience, start=None):
    """Fit boosting rounds until the patience rule stops (or ``max_rounds``).

    Rounds are added by refitting with twice as many, since boosting without
    subsampling is deterministic: a longer fit begins with the same trees.
    Returns the fit, the loss curve, the rounds run and the best round.
    """
    rounds = min(max_rounds, start or max(2 * patience + 5, 1))
    while True:
        model = make(rounds).fit(train)
        curve = curve_of(model)
        run, best = patience_stop(curve, patience)
        if run < len(curve) or len(curve) >= max_rounds:
            break
        rounds = min(max_rounds, rounds * 2)
    return model, curve, run, best


class _FirstRounds:
    """A boosting fit scored with its first ``rounds`` trees only."""

    def __init__(self, model, rounds: int, probability: bool):
        self.model, self.rounds, self.probability = model, rounds, probability

    def score(self, df: DataFrame) -> DataFrame:
        from churnwise.models.trees import score_first_trees
        return score_first_trees(self.model, self.rounds, _ensure_assembled(df), FEATURES,
                                 [KEY, LABEL], self.probability)


def fit_boosted_regressor(train: DataFrame, valid: DataFrame, max_rounds: int = 100,
                          patience: int = 10, step: float = 0.1, depth: int = 5,
                          seed: int = SEED) -> Fitted:
    """Squared-loss boosting; the curve of validation MSE picks the round used to score."""
    tr, va = _ensure_assembled(train), _ensure_assembled(valid)

    def make(rounds):
        return GBTRegressor(featuresCol=VECTOR, labelCol="label", lossType="squared",
                            maxIter=rounds, stepSize=step, maxDepth=depth,
                            minInstancesPerNode=20, maxBins=255, subsamplingRate=1.0,
                            featureSubsetStrategy="all", seed=seed, cacheNodeIds=True,
                            maxMemoryInMB=TREE_MEMORY_MB)
    model, curve, run, best = _grow_until_stopped(
        make, tr, lambda m: list(m.evaluateEachIteration(va, "squared")), max_rounds, patience)
    return BoostedFit(model, _FirstRounds(model, best, probability=False),
                      {"curve": curve[:run], "best_round": best, "rounds_run": run})


def fit_boosted_classifier(train: DataFrame, valid: DataFrame, max_rounds: int = 100,
                           patience: int = 10, step: float = 0.3, depth: int = 6,
                           seed: int = SEED) -> Fitted:
    """Logistic-loss boosting; validation log loss per round picks the round used to score."""
    tr, va = _ensure_assembled(train), _ensure_assembled(valid)

    def make(rounds):
        return GBTClassifier(featuresCol=VECTOR, labelCol="label", lossType="logistic",
                             maxIter=rounds, stepSize=step, maxDepth=depth, maxBins=255,
                             subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed,
                             cacheNodeIds=True, maxMemoryInMB=TREE_MEMORY_MB)
    # Spark's logistic boosting loss is twice the mean log loss of its probabilities.
    model, curve, run, best = _grow_until_stopped(
        make, tr, lambda m: [v / 2.0 for v in m.evaluateEachIteration(va)], max_rounds, patience)
    return BoostedFit(model, _FirstRounds(model, best, probability=True),
                      {"curve": curve[:run], "best_round": best, "rounds_run": run})


def fit_mlp(train: DataFrame, hidden: Sequence[int] = (100, 50), seed: int = SEED,
            max_iter: int = 100) -> Fitted:
    """Feed-forward network (sigmoid hidden units, softmax output, L-BFGS)."""
    est = MultilayerPerceptronClassifier(featuresCol=VECTOR, labelCol="label",
                                         layers=[len(FEATURES), *hidden, 2], seed=seed,
                                         maxIter=max_iter, solver="l-bfgs")
    return Fitted(est.fit(_ensure_assembled(train)), _probability, {"hidden": list(hidden)})
