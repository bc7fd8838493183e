"""The event counter against a brute-force count on random events with one very busy key,
repeated timestamps and starts that coincide with events."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from segmentkit.operators.events import _count_in_one_window, count_events_after

BASE = dt.datetime(2024, 1, 1)


def brute(starts, events):
    out = {}
    for key, start in set(starts):
        if key is None or start is None:
            continue
        out[(key, start)] = (sum(1 for k, t, kind in events if k == key and t is not None and t > start and kind),
                             sum(1 for k, t, kind in events if k == key and t is not None and t > start and not kind))
    return out


def run(spark, starts, events, salts, **how):
    s = spark.createDataFrame(starts, "k bigint, start timestamp_ntz")
    e = spark.createDataFrame(events, "k bigint, t timestamp_ntz, kind boolean")
    from pyspark.sql import functions as F
    got = count_events_after(s, e, "k", "start", "t", salts=salts,
                             kinds={"a": F.col("kind"), "b": ~F.col("kind")}, **how).collect()
    return {(r.k, r.start): (r.a, r.b) for r in got}


minutes = st.integers(0, 60 * 24 * 4).map(lambda m: BASE + dt.timedelta(minutes=m))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), minutes)), max_size=8),
       st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), minutes, st.booleans()), max_size=80),
       st.sampled_from([1, 3, 8]))
def test_counts_match_brute_force(spark, starts, events, salts):
    events = events + [(k, t, True) for k, t in starts if k is not None and t is not None]
    assert run(spark, starts, events, salts) == brute(starts, events)


def test_busy_key_spread_over_salts(spark):
    rng = random.Random(5)
    events = [(7, BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 86400)), rng.random() < 0.5)
              for _ in range(20_000)]
    events += [(8, BASE + dt.timedelta(hours=h), True) for h in range(50)]
    starts = [(7, BASE + dt.timedelta(hours=h, minutes=13)) for h in range(0, 72, 5)] + [(8, BASE)]
    assert run(spark, starts, events, 16) == brute(starts, events)


def test_busy_and_other_keys_are_counted_alike(spark):
    rng = random.Random(6)
    events = [(k, BASE + dt.timedelta(minutes=rng.randrange(4000)), rng.random() < 0.5)
              for k, n in ((1, 300), (2, 40), (3, 5)) for _ in range(n)]
    starts = [(k, BASE + dt.timedelta(minutes=m)) for k in (1, 2, 3, 4) for m in (0, 7, 7, 1500, 3999)]
    expected = brute(starts, events)
    for busy in (0, 100, 1000):
        assert run(spark, starts, events, 4, busy=busy) == expected


def test_events_of_other_keys_are_shuffled_once(spark):
    starts = spark.createDataFrame([(1, BASE)], "k bigint, start timestamp_ntz")
    events = spark.createDataFrame([(1, BASE, 1)], "k bigint, _t timestamp_ntz, _kinds bigint")
    plan = _count_in_one_window(starts, events, "k", "start", ["n"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
