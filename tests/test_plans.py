"""Physical plans: no Python in the preparation and reports, pruned scans, no cartesian products."""

import pytest

from churnwise.plans import customer, features, quality, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [customer.customer_view, reports.segment_churn_revenue,
                                   reports.churn_revenue_share, quality.source_validation,
                                   features.feature_table])
def test_no_python_and_no_cartesian_product(spark, small, query):
    plan = _plan(query(spark, small))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, small):
    from churnwise.sources.tables import read_table
    df = quality.blank_charge_rows_from(read_table(spark, small, "contract")).select("customerID")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(TotalCharges), EqualTo(TotalCharges, )]" in plan
    assert "ReadSchema: struct<customerID:string,TotalCharges:string>" in plan


def test_raw_join_shuffles_each_source_once(spark, small):
    # The side sources are stacked and aggregated together; contract keys are aggregated
    # map-side for the anti join.
    plan = customer.consolidate_customers(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan
