"""The latest earlier click of every purchase, against a search through all clicks."""

import datetime as dt
import random

from churnwise.plans.journeys import last_before


def test_ties_hot_users_and_missing_values(spark):
    rng, start = random.Random(3), dt.datetime(1969, 12, 31, 20)
    events = [(i, start + dt.timedelta(minutes=20 * rng.randint(0, 60)), rng.choice([1, 1, 1, 2, 3, None]),
               rng.choice(["click", "purchase", "view", None]), 1.0) for i in range(400)]
    events += events[:30] + [(900, None, 1, "purchase", 2.0), (901, None, 1, "click", 2.0), (902, start, 9, "purchase", 2.0)]

    def latest(p):
        clicks = [(ts, i) for i, ts, user, kind, _ in events if kind == "click" and None not in (user, ts) and user == p[2]]
        earlier = [c for c in clicks if p[1] is not None and c < (p[1], p[0])]
        return max(earlier)[::-1] if earlier else (None, None)

    expected = [(e[0], e[2], e[1], e[4], *latest(e)) for e in events if e[3] == "purchase"]
    df = spark.createDataFrame(events, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double")
    got = [tuple(r) for r in last_before(df.repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
