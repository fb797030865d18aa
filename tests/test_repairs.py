import pytest

from churnwise.plans import repairs


@pytest.mark.parametrize("broadcast_texts", [0, repairs.BROADCAST_TEXTS])
def test_texts_of_the_larger_side_are_never_broadcast(spark, broadcast_texts):
    left = spark.createDataFrame([("ab ",), ("xyz",), (None,)], "customer_id string")
    right = spark.createDataFrame([("ab", True), ("abc", False), ("xzy", True), ("ab ", True)], "contract_id string, phone boolean")
    pairs = repairs.one_edit_apart(left, right, broadcast_texts)
    assert {tuple(r) for r in pairs.collect()} == {("ab ", "ab", True), ("ab ", "abc", False)}
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    # The texts of the left side alone may be copied to every executor.
    assert ("SortMergeJoin" in plan) == (broadcast_texts == 0)
    assert "BuildLeft" not in plan
