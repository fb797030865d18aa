"""Monthly churn by contract type on hand-made customers."""

from churnwise.plans.reports import monthly_churn_by_contract_from


def test_months_and_types_are_all_paired(spark):
    rows = [("a", "2019-01-05", "2019-03-02"), ("a", "2019-02-01", None), ("a", "2019-04-01", None),
            ("b", "2019-03-31", None), (None, "2019-01-01", "2019-04-30"), ("a", None, "2018-01-01")]
    cv = spark.createDataFrame(rows, "type string, begin_date string, end_date string").selectExpr(
        "type", "to_date(begin_date) AS begin_date", "to_date(end_date) AS end_date")
    got = {(r[0], r[1]): tuple(r)[2:] for r in monthly_churn_by_contract_from(cv).collect()}
    assert got == {("2019-03", "a"): (1, 2, 0.5), ("2019-03", "b"): (0, 1, 0.0), ("2019-03", None): (0, 1, 0.0),
                   ("2019-04", "a"): (0, 2, 0.0), ("2019-04", "b"): (0, 1, 0.0), ("2019-04", None): (1, 1, 1.0)}


def test_contracts_are_compared_in_more_parts_as_they_grow(spark, monkeypatch):
    from churnwise.plans import billing
    from churnwise.sources.tables import SCHEMAS
    monkeypatch.setattr(billing, "ROWS_PER_PARTITION", 10)
    rows = [(f"c{i % 35}", "2019-01-01", "No", "One year", "No", "Mailed check", 1.0, "1.00") for i in range(70)]
    found = billing._contracts(spark.createDataFrame(rows, SCHEMAS["contract"]))
    assert found.rdd.getNumPartitions() == 7 and found.count() == 35
