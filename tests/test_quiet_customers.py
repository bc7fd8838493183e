"""Alerts for quiet customers, from contacts that arrive late and in several runs."""

from __future__ import annotations

import datetime as dt
import random

from segmentkit.sources.schemas import SOURCE_SCHEMAS
from segmentkit.streaming import jobs

QUIET = dt.timedelta(days=90)


def silences(contacts: list, now: dt.datetime) -> set:
    """The alerts that are due ``now``, by comparing all contacts of a customer."""
    return {(who, at, at + QUIET) for who, at in contacts if at + QUIET <= now
            and not any(w == who and at < other <= at + QUIET for w, other in contacts)}


def test_alerts_follow_late_contacts_and_restarts(spark, tmp_path):
    rng, start = random.Random(4), dt.datetime(2023, 1, 1)
    folders = [str(tmp_path / name) for name in ("notes", "calls", "checkpoint", "table")]
    events = [(n, rng.choice([1, 1, 2, 3]), start + dt.timedelta(hours=rng.randrange(24 * 700))) for n in range(36)]
    events += [(100, 5, start), (101, 5, start + QUIET), (102, 6, start), (103, 6, start + QUIET + dt.timedelta(seconds=1))]
    rng.shuffle(events)
    contacts, latest, withdrawn, seen = [], start, 0, set()
    for k in range(0, len(events), 10):
        notes, calls = [], []
        for n, who, at in events[k:k + 10]:
            talk = [None, 20, 21, None][n % 4]
            if n % 2:
                calls.append((n, who, at, talk))
            else:
                notes.append((n, who, None, at, None))
            if n % 2 == 0 or (talk or 0) > 20:
                contacts.append((who, at))
            latest = max(latest, at)
        for rows, folder, table in ((notes, folders[0], "customer_notifications"), (calls, folders[1], "customer_calls")):
            spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # a run without new events changes nothing
            found = [tuple(r) for r in jobs.stream_quiet_customers(spark, *folders).collect()]
            assert sorted(found) == sorted(silences(contacts, latest))
        withdrawn += len(seen - set(found))
        seen = set(found)
    assert seen and withdrawn
