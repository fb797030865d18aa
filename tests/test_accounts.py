"""The kept account table: what changes, what a repeated or failed update does."""

import pytest
from pyspark.sql import functions as F

from churnwise.plans.accounts import read_accounts, refresh_accounts
from churnwise.plans.retention import customer_accounts_from
from churnwise.session import new_run_folder
from churnwise.sources.tables import read_sources
from tests.oracle import normalized


def test_updates_list_changes_and_repeat_without_any(spark, small):
    sources, path = read_sources(spark, small), new_run_folder(spark, "accounts")
    keys = sorted(r[0] for r in sources.personal.select("customerID").distinct().collect())
    gone, cheaper, fresh = keys[3], keys[10], keys[20]
    with pytest.raises(ValueError):
        read_accounts(spark, path)
    old = sources._replace(**{n: getattr(sources, n).where(F.col("customerID") != fresh) for n in sources._fields})
    assert refresh_accounts(spark, old, path).where("change != 'new'").count() == 0
    new = sources._replace(**{n: getattr(sources, n).where(F.col("customerID") != gone) for n in sources._fields})
    new = new._replace(personal=new.personal.withColumn("gender", F.when(F.col("customerID") == cheaper, "x").otherwise(F.col("gender"))))
    got = {r["customer_id"]: (r["change"], r["changed_columns"]) for r in refresh_accounts(spark, new, path).collect()}
    assert got == {gone: ("gone", None), cheaper: ("changed", "gender"), fresh: ("new", None)}
    assert refresh_accounts(spark, new, path).count() == 0
    kept = normalized(read_accounts(spark, path).collect())
    assert kept == normalized(customer_accounts_from(new).collect())
    broken = new._replace(contract=new.contract.withColumn("BeginDate", F.lit("unreadable")))
    with pytest.raises(Exception, match="unparseable"):
        refresh_accounts(spark, broken, path)
    assert normalized(read_accounts(spark, path).collect()) == kept
