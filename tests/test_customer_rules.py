"""Cleaning and derivation rules on small hand-made rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.plans.customer import build_customer_view, consolidate, type_contract_columns
from churnwise.sources.tables import SCHEMAS, Sources

# Made-up contract rows covering each rule: (id, BeginDate, EndDate, Monthly, Total,
# churned, tenure_months, charge_gap).
CASES = [
    ("A", "2020-01-01", "No", 30.0, "30.00", 0, 1, 0.0),
    ("B", "2020-02-01", "No", 50.0, " ", 0, 0, 0.0),
    ("C", "2019-10-01", "2019-12-01 00:00:00", 70.0, "150.50", 1, 2, -10.5),
    ("D", "2020-01-16", "No", 20.0, "10.00", 0, 0, -10.0),
    ("E", "2019-12-17", "No", 20.0, "30.00", 0, 2, 10.0),
    ("F", "2019-11-17", "No", 20.0, "50.00", 0, 2, -10.0),
    ("G", "2019-01-01", "garbage", 10.0, "NaN", 0, 13, 130.0),
    ("H", "2014-01-01", "2020-01-01 00:00:00", 100.0, "7200.00", 1, 73, 100.0),
    ("I", "2019-1-1", "2019-3-2 00:00:00", 10.0, "20.00", 1, 2, 0.0),
    ("J", "2019-01-01", "2019-02-30 00:00:00", 10.0, "1,234.50", 0, 13, 130.0),
]


def _sources(spark, contract_rows, internet=(), personal=None, phone=()):
    contract = spark.createDataFrame(contract_rows, SCHEMAS["contract"])
    if personal is None:
        personal = [(r[0], "Female", 0, "No", "No") for r in contract_rows]
    return Sources(contract, spark.createDataFrame(list(internet), SCHEMAS["internet"]),
                   spark.createDataFrame(list(personal), SCHEMAS["personal"]),
                   spark.createDataFrame(list(phone), SCHEMAS["phone"]))


def test_derived_fields(spark):
    rows = [(c[0], c[1], c[2], "Month-to-month", "Yes", "Mailed check", c[3], c[4]) for c in CASES]
    cv = build_customer_view(_sources(spark, rows))
    got = {r["customer_id"]: r for r in cv.collect()}
    for cid, _, _, _, _, churned, tenure, gap in CASES:
        r = got[cid]
        assert (r["churned"], r["tenure_months"]) == (churned, tenure), cid
        assert r["charge_gap"] == pytest.approx(gap), cid
    assert got["C"]["end_date"] == dt.datetime(2019, 12, 1)
    assert got["A"]["effective_end"] == dt.datetime(2020, 1, 31)
    assert got["B"]["total_charges"] == 0.0
    assert got["I"]["begin_date"] == dt.date(2019, 1, 1)


def test_outer_join_keeps_every_key_and_multiplies_repeats(spark):
    contract = [(k, "2019-01-01", "No", "One year", "No", "Mailed check", 10.0, "10.00") for k in "ABC"]
    internet = [("A", "DSL", "No", "No", "No", "No", "No", "No"),
                ("C", "DSL", "No", "No", "No", "No", "No", "No"),
                ("C", "DSL", "No", "No", "No", "No", "No", "No")]
    personal = [(k, "Male", 1, "No", "No") for k in "ABC"]
    phone = [("B", "Yes"), ("Z", "No")]
    joined = consolidate(_sources(spark, contract, internet, personal, phone))
    rows = joined.collect()
    keys = sorted(r["customerID"] for r in rows)
    assert keys == ["A", "B", "C", "C", "Z"]
    z = [r for r in rows if r["customerID"] == "Z"][0]
    assert z["BeginDate"] is None and z["gender"] is None and z["MultipleLines"] == "No"
    cv = build_customer_view(_sources(spark, contract, internet, personal, phone))
    b = [r for r in cv.collect() if r["customer_id"] == "B"][0]
    assert b["internet_service"] == "No" and b["multiple_lines"] == "Yes"


def test_hot_key_with_many_contracts(spark):
    # One made-up house account with many contracts and a single personal row.
    contract = [("HOUSE", f"2019-{m:02d}-01", "No", "Month-to-month", "No", "Mailed check", 5.0, "5.00")
                for m in range(1, 13)] * 20
    cv = build_customer_view(_sources(spark, contract, personal=[("HOUSE", None, 0, "No", "No")]))
    assert cv.count() == 240
    assert cv.where(F.col("senior_citizen") == 0).count() == 240


def test_unparseable_begin_date_fails(spark):
    rows = [("X", "x", "No", "One year", "No", "Mailed check", 10.0, "1.00")]
    df = spark.createDataFrame(rows, SCHEMAS["contract"]).withColumnsRenamed(
        {"BeginDate": "begin_date", "EndDate": "end_date", "TotalCharges": "total_charges"})
    with pytest.raises(Exception):
        type_contract_columns(df).collect()


def test_hot_keys_join_without_shuffle_gives_the_same_rows(spark, small):
    from churnwise.plans.customer import consolidate
    from churnwise.sources.tables import read_sources
    from tests.oracle import normalized
    src = read_sources(spark, small)
    hot_path = consolidate(src, hot_key_min_rows=50)
    plain = consolidate(src, hot_key_min_rows=10**9)
    assert normalized(hot_path.collect()) == normalized(plain.collect())
    hot_path.collect()
    plan = hot_path._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan
    # Contracts are read for hot and other keys, and all four sources once for the side table.
    assert plan.count("FileScan") <= 6


def test_rows_of_many_copies_repeat_in_parts(spark):
    from churnwise.operators.joins import repeat_rows
    df = spark.createDataFrame([("a", 1), ("b", 25), ("c", 10)], "k string, n int")
    got = {r["k"]: r["count"] for r in repeat_rows(df, F.col("n"), chunk=10).groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 25, "c": 10}


def test_hot_keys_are_those_above_the_threshold(spark):
    from churnwise.operators.joins import hot_keys
    keys = spark.createDataFrame([(f"k{i}",) for i in range(300)] + [("house",)] * 30 + [("shop",)] * 21 + [("home",)] * 20, "k string")
    assert sorted(hot_keys(keys, "k", min_rows=20)) == ["house", "shop"]
    assert hot_keys(keys, "k", min_rows=30) == []


def test_dates_are_cast_and_not_matched_to_a_pattern(spark):
    from churnwise.functions import parsing
    texts = ["2020-1-5", "2020-02-29", "2019-02-29", "0000-01-01", "2020-01", " 2020-01-01", "2020-13-01", "No", None]
    ends = ["2020-1-5 01:02:03", "2019-02-29 00:00:00", "2020-01-01 24:00:00", "2020-01-01T00:00:00", "2020-01-01", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parsing.is_valid_date("t"))
    assert [r[0] for r in got.collect()] == [True, True, False, False, False, False, False, False, False]
    got = spark.createDataFrame([(t,) for t in ends], "t string").select(parsing.parse_timestamp_lenient("t"))
    assert [str(r[0]) for r in got.collect()] == ["2020-01-05 01:02:03"] + ["None"] * 5
    assert "yyyy" not in got._jdf.queryExecution().optimizedPlan().toString()
