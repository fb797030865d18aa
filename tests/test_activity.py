"""Daily totals from a stream: late events stay apart, and restarts lose and double nothing."""

import datetime as dt
import tempfile
from collections import Counter

from churnwise.streaming.activity import EVENTS, count_days


def test_late_events_are_kept_apart_across_restarts(spark):
    start, ws = dt.datetime(2024, 1, 1), tempfile.mkdtemp(prefix="churnwise-days-")

    def arrive(events):
        rows = [(i, None if hour is None else start + dt.timedelta(hours=hour), 1, kind, 1.25, None) for i, (hour, kind) in enumerate(events)]
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{ws}/in")
        got = count_days(spark, f"{ws}/in", f"{ws}/out", f"{ws}/checkpoint", delay_hours=24, max_files=1)
        return {((r["day"] - start.date()).days, r["event_type"]): (r["events"], float(r["value"] or 0), r["late_events"], r["complete"])
                for r in got.collect()}

    assert arrive([(1, "view"), (30, "view"), (None, "view")]) == {(0, "view"): (1, 1.25, 0, False), (1, "view"): (1, 1.25, 0, False)}
    # Hour 2 comes while its day is open; hour 48 closes that day.
    assert arrive([(2, "view"), (48, "click"), (48, None)]) == {
        (0, "view"): (2, 2.5, 0, True), (1, "view"): (1, 1.25, 0, False),
        (2, "click"): (1, 1.25, 0, False), (2, None): (1, 1.25, 0, False)}
    # Both events of the closed day are late, also the one of a new type.
    got = arrive([(3, "view"), (4, "error"), (31, "view")])
    assert got[0, "view"] == (2, 2.5, 1, True) and got[0, "error"] == (0, 0.0, 1, True) and got[1, "view"] == (2, 2.5, 0, False)
    late = spark.read.parquet(f"{ws}/out/late").collect()
    assert Counter(r["event_type"] for r in late) == {"view": 2, "error": 1}


def test_no_events(spark):
    ws = tempfile.mkdtemp(prefix="churnwise-days-")
    spark.createDataFrame([], EVENTS).write.parquet(f"{ws}/in")
    assert count_days(spark, f"{ws}/in", f"{ws}/out", f"{ws}/checkpoint").count() == 0
