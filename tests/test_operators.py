"""Samplers, ranks, encoders and metrics: exact sizes, laws and hand-computed answers."""

import math

import pytest
from pyspark.sql import functions as F

from churnwise.functions.parsing import parse_amount_or_zero
from churnwise.operators import encoding, sampling
from churnwise.operators.ranking import ordered_positions
from churnwise.plans.distributions import tenure_box_stats_from, tenure_histogram_from


def _labelled(spark, neg, pos):
    rows = [(f"n{i:03d}", float(i), 0) for i in range(neg)] + [(f"p{i:03d}", float(i), 1) for i in range(pos)]
    return spark.createDataFrame(rows, "customer_id string, x double, churned int")


def test_split_sizes_and_independence_from_partitioning(spark):
    rows = [(f"c{i:05d}", float(i % 97), i % 4 == 0) for i in range(7043)]
    df = spark.createDataFrame(rows, "customer_id string, x double, flag boolean")
    a = sampling.train_valid_split(df)
    counts = dict(a.groupBy("split").count().collect())
    assert counts == {"train": 5282, "valid": 1761}
    b = sampling.train_valid_split(df.repartition(7).orderBy(F.rand(3)))
    key = lambda d: sorted(r["customer_id"] for r in d.where("split = 'valid'").collect())
    assert key(a) == key(b)


def test_split_with_a_large_group_of_copies(spark):
    # Made-up rows: one row repeated 500 times among 100 distinct rows.
    rows = [("same", 1.0)] * 500 + [(f"c{i}", float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "customer_id string, x double")
    out = sampling.train_valid_split(df)
    assert out.count() == 600
    assert out.where("split = 'valid'").count() == 150
    assert out.where("customer_id = 'same'").count() == 500


def test_sample_fraction_and_shuffle(spark):
    df = _labelled(spark, 15, 4)
    assert sampling.sample_fraction(df, 0.3, 1234).count() == round(0.3 * 19)
    s = sampling.shuffle_rows(df, 1234)
    assert sorted(r["position"] for r in s.collect()) == list(range(1, 20))


def test_upsample_and_downsample_counts(spark):
    df = _labelled(spark, 15, 4)
    up = dict(sampling.upsample(df).groupBy("churned").count().collect())
    assert up == {0: 15, 1: 12}
    down = dict(sampling.downsample(df).groupBy("churned").count().collect())
    assert down == {0: 4, 1: 4}


def test_balanced_weights(spark):
    df = _labelled(spark, 3, 1)
    w = {r["churned"]: r["weight"] for r in sampling.balanced_weights(df).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_folds_keep_customers_together_and_balance(spark):
    rows = [(f"c{i % 50:03d}", float(i), int(i % 50 < 12)) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id string, x double, churned int")
    plain = sampling.assign_folds(df, 3, 12345)
    per_key = plain.groupBy("customer_id").agg(F.countDistinct("fold").alias("k"))
    assert per_key.where("k > 1").count() == 0
    sizes = [r[1] for r in plain.groupBy("fold").agg(F.countDistinct("customer_id")).collect()]
    assert max(sizes) - min(sizes) <= 1
    strat = sampling.assign_folds(df, 5, 12345, label="churned")
    for cls in (0, 1):
        sizes = [r[1] for r in strat.where(F.col("churned") == cls).groupBy("fold")
                 .agg(F.countDistinct("customer_id")).collect()]
        assert max(sizes) - min(sizes) <= 1


def test_ordered_positions(spark):
    df = spark.createDataFrame([(v,) for v in [" ", "10.5", "2.00", "1,234.00", "9"]], "value string")
    got = {r["value"]: r["position"] for r in ordered_positions(df, ["value"], partitions=3).collect()}
    assert got == {" ": 1, "1,234.00": 2, "10.5": 3, "2.00": 4, "9": 5}


def test_scaler(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    model = encoding.fit_scaler(train, ["x"])
    valid = spark.createDataFrame([(5.0,)], "x double")
    assert [r["x"] for r in model.transform(train).collect()] == [-1.0, 1.0]
    assert model.transform(valid).first()["x"] == 3.0
    const = encoding.fit_scaler(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"])
    assert const.stds["x"] == 1.0


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("a", "Month-to-month"), ("b", "One year"), ("c", "Two year"), ("d", None)],
                               "customer_id string, type string")
    got = {r["customer_id"]: r["type_indicators"] for r in encoding.one_hot_encode(df, ["type"]).collect()}
    assert got == {"a": [0, 0], "b": [1, 0], "c": [0, 1], "d": [0, 0]}


def test_histogram_and_box_stats(spark):
    cv = spark.createDataFrame([(v, 1) for v in [0, 1, 2, 3, 4]], "tenure_months bigint, churned int")
    h = tenure_histogram_from(cv, bins=2).where("population = 'all'").orderBy("bin").collect()
    assert [r["rows"] for r in h] == [2, 3]
    cv2 = spark.createDataFrame([(v, 0) for v in [1, 2, 3, 4, 100]], "tenure_months bigint, churned int")
    b = tenure_box_stats_from(cv2).first()
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (1, 4, 1)


def test_one_class_weighs_half(spark):
    df = spark.createDataFrame([(1,), (1,)], "churned int")
    assert {r["weight"] for r in sampling.balanced_weights(df).collect()} == {0.5}


def test_one_hot_accepts_any_number_of_levels(spark):
    df = spark.range(10_001).select(F.col("id").alias("customer_id"), F.lpad(F.col("id").cast("string"), 5, "0").alias("type"))
    row = encoding.one_hot_encode(df, ["type"]).where("customer_id = 3").first()
    assert len(row["type_indicators"]) == 10_000 and row["type_indicators"][2] == 1 and sum(row["type_indicators"]) == 1


def test_number_with_line_end_is_not_plain(spark):
    df = spark.createDataFrame([("30.00\n",), ("30.00",)], "t string")
    assert [r[0] for r in df.select(parse_amount_or_zero("t")).collect()] == [0.0, 30.0]


def test_rows_are_placed_by_two_shuffles_whatever_their_order(spark, monkeypatch):
    monkeypatch.setattr(sampling, "ROWS_PER_PARTITION", 100)
    df = spark.createDataFrame([(i, i / 7) for i in range(300)] + [(-1, None)] * 300, "a int, b double")
    placed = sampling.place_rows(df.repartition(3))
    parts = placed.rdd.glom().collect()
    assert parts == sampling.place_rows(df.repartition(5).orderBy(F.desc("a"))).rdd.glom().collect()
    assert sorted(r[0] for p in parts for r in p) == sorted([*range(300), *[-1] * 300])
    # Copies of one row are spread as well.
    assert len(parts) == 6 and all(sum(r[0] == -1 for r in p) > 10 for p in parts)
    plan = sampling.place_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
