"""Feature encoders fitted on data: drop-first indicators and standard scaling.

Fitting brings only small parameters to the driver (the sorted levels of a
categorical column, or a mean and deviation per column); applying them is a
projection with literal values, which stays inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of ``col`` in code-point order; the driver holds the levels."""
    return fit_levels_of(df, [col])[col]


def fit_levels_of(df: DataFrame, cols: Sequence[str]) -> dict:
    """Sorted levels of several columns from one pass (see ``fit_levels``)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                for c in cols])).alias("p")
    distinct = df.select(pairs).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    levels = {c: [] for c in cols}
    for r in distinct.collect():
        levels[r["c"]].append(r["v"])
    return {c: sorted(vals, key=lambda v: v.encode("utf-8")) for c, vals in levels.items()}


def drop_first_indicators(col: str, levels: Sequence[str]):
    """Array of 0/1 indicators, one per level but the first; null gives all zeros."""
    # One array literal compared element by element: the expression stays small for any number of levels.
    others = F.lit(list(levels)[1:]) if len(levels) > 1 else F.array().cast("array<string>")
    return F.transform(others, lambda v: F.coalesce((F.col(col).cast("string") == v).cast("int"), F.lit(0)))


def one_hot_encode(df: DataFrame, cols: Sequence[str], key: str = "customer_id") -> DataFrame:
    """``key`` plus ``<col>_indicators`` arrays from levels fitted on ``df``."""
    levels = fit_levels_of(df, cols)
    out = [F.col(key)]
    for c in cols:
        out.append(drop_first_indicators(c, levels[c]).alias(f"{c}_indicators"))
    return df.select(*out)


@dataclass(frozen=True)
class ScalerModel:
    """Mean and population standard deviation per column (a zero deviation counts as 1)."""

    means: dict
    stds: dict

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: ((F.col(c) - F.lit(self.means[c])) / F.lit(self.stds[c])).cast("double")
            for c in self.means})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.col(c) * F.lit(self.stds[c]) + F.lit(self.means[c]) for c in self.means})


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Fit means and population deviations of ``cols`` in one aggregation."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    means = {c: float(row[f"m_{i}"] or 0.0) for i, c in enumerate(cols)}
    stds = {c: float(row[f"s_{i}"]) if row[f"s_{i}"] else 1.0 for i, c in enumerate(cols)}
    return ScalerModel(means, stds)
