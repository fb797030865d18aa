"""Silences from a stream equal those of all events at once, whatever order they come in."""

import datetime as dt
import random
import tempfile

from churnwise.streaming.silence import watch_silence


def _expected(events):
    times = {}
    for user, ts in events:
        if user is not None and ts is not None:
            times.setdefault(user, set()).add(ts)
    latest, two_days, out = max(max(t) for t in times.values()), dt.timedelta(hours=48), set()
    for user, seen in times.items():
        seen = sorted(seen)
        out |= {(user, a, b) for a, b in zip(seen, seen[1:]) if b - a >= two_days}
        out |= {(user, seen[-1], None)} if latest - seen[-1] >= two_days else set()
    return out


def test_late_and_repeated_events_and_restarts(spark):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    events = [(rng.randint(1, 12), start + dt.timedelta(hours=rng.randint(0, 900))) for _ in range(150)]
    events += events[:20] + [(None, start), (3, None), (50, start), (50, start + dt.timedelta(hours=48)), (51, start),
                             (51, start + dt.timedelta(hours=48) - dt.timedelta(microseconds=1))]
    rng.shuffle(events)
    ws = tempfile.mkdtemp(prefix="churnwise-stream-")
    for i in range(3):
        part = spark.createDataFrame(events[i::3], "user_id bigint, ts timestamp_ntz")
        part.repartition(2).write.mode("append").parquet(f"{ws}/in")
        got = watch_silence(spark, f"{ws}/in", f"{ws}/out", f"{ws}/checkpoint", max_files=1)
        arrived = [e for k in range(i + 1) for e in events[k::3]]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == _expected(arrived)
