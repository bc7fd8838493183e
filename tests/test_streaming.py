"""Streaming jobs fed in id-ordered slices, stopped and restarted between slices, against the
batch jobs over the whole table."""

from __future__ import annotations

from itertools import zip_longest
import os
from pathlib import Path
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from segmentkit.config import RunConfig
from segmentkit.operators.lookups import customer_lookups
from segmentkit.plans import extracts, scoring
from segmentkit.sources.keyed import KeyedTable
from segmentkit.sources.tables import SourceTables
from segmentkit.streaming import jobs


def slices(df, column, n=3):
    cuts = df.agg(F.percentile_approx(column, [i / n for i in range(1, n)], 1000)).first()[0]
    bounds = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(column) > lo
        if hi is not None:
            cond &= F.col(column) <= hi
        yield df.where(cond)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return SourceTables(spark, odd_dir)


def feed(df, column, landing, run):
    result = None
    for part in slices(df, column):
        part.write.mode("append").parquet(landing)
        result = run()
    again = run()
    assert sorted(again.collect(), key=str) == sorted(result.collect(), key=str)
    return result


def test_touch_and_call_aggregates(spark, tables):
    work = tempfile.mkdtemp()
    notes = tables["customer_notifications"]
    touch = feed(notes, "id", f"{work}/n", lambda: jobs.stream_last_touch(
        spark, f"{work}/n", f"{work}/ckn", f"{work}/tn"))
    batch = notes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("touches"),
                                             F.max_by("created_at", "id").alias("last_touch"),
                                             F.max("created_at").alias("latest_created_at"))
    assert_same_rows(rows_of(touch), rows_of(batch, touch.columns))
    calls = tables["customer_calls"]
    act = feed(calls, "id", f"{work}/c", lambda: jobs.stream_call_activity(
        spark, f"{work}/c", f"{work}/ckc", f"{work}/tc"))
    last = customer_lookups(None, notes.limit(0), calls, tables["customer_users"].limit(0))
    by_customer = {r.customer_id: r.last_call for r in last.collect()}
    for r in act.collect():
        assert r.last_call == by_customer.get(r.customer_id)
    totals = {r.customer_id: (r[1], r[2], r[3]) for r in calls.groupBy("customer_id").agg(
        F.count(F.lit(1)), F.count_if(F.col("talk_duration") > 20),
        F.coalesce(F.sum("talk_duration"), F.lit(0))).collect()}
    assert {r.customer_id: (r.calls, r.qualifying_calls, r.talk_seconds) for r in act.collect()} == totals


def test_daily_counts_keep_late_rows(spark, tables):
    work = tempfile.mkdtemp()
    notes = tables["customer_notifications"]
    daily = feed(notes, "id", f"{work}/n", lambda: jobs.stream_daily_touch_counts(
        spark, f"{work}/n", f"{work}/ck", f"{work}/t"))
    batch = notes.groupBy("customer_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("touches"))
    assert_same_rows(rows_of(daily), rows_of(batch, daily.columns))


def test_payment_extract_and_latest_status(spark, tables):
    work = tempfile.mkdtemp()
    payments = tables["payments"]
    result = None
    for part in slices(payments, "id"):
        part.write.mode("append").parquet(f"{work}/p")
        jobs.stream_payment_extract(spark, f"{work}/p", f"{work}/ck1", f"{work}/x",
                                    tables["customer_payments"], tables["customer_agreements"])
        result = jobs.stream_latest_payment_status(spark, f"{work}/x", f"{work}/ck2", f"{work}/t")
    streamed = jobs.stream_payment_extract(spark, f"{work}/p", f"{work}/ck1", f"{work}/x",
                                           tables["customer_payments"], tables["customer_agreements"])
    batch = extracts.extract_payment(tables, RunConfig())
    assert_same_rows(rows_of(streamed), rows_of(batch, streamed.columns))
    expected = scoring.latest_payment_status(batch)
    assert_same_rows(rows_of(result), rows_of(expected, result.columns))


def test_rating_merge_and_contact_counts(spark, tables):
    work = tempfile.mkdtemp()
    rated = extracts.extract_satisfaction(tables, RunConfig(), keep_notification_id=True)
    result = feed(rated, "notification_id", f"{work}/r", lambda: jobs.stream_latest_satisfaction(
        spark, f"{work}/r", f"{work}/ck", f"{work}/t")) if rated.count() else None
    if result is not None:
        expected = scoring.latest_satisfaction(rated.drop("notification_id"))
        assert_same_rows(rows_of(result), rows_of(expected, result.columns))
    notes, calls = tables["customer_notifications"], tables["customer_calls"]
    counts = None
    for n_part, c_part in zip_longest(slices(notes, "id"), slices(calls, "id")):
        n_part, c_part = n_part or notes.limit(0), c_part or calls.limit(0)
        n_part.write.mode("append").parquet(f"{work}/n")
        c_part.write.mode("append").parquet(f"{work}/c")
        counts = jobs.stream_provider_contact_counts(spark, f"{work}/n", f"{work}/c", f"{work}/ck2",
                                                     f"{work}/t2", tables["providers"])
    expected = extracts.contact_counts(tables["providers"], notes, calls)
    assert_same_rows(rows_of(counts), rows_of(expected, counts.columns))


def test_replayed_batches_are_applied_once(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    table = KeyedTable(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"], schema)

    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    batch = spark.createDataFrame([(1, 2), (None, 1)], schema)
    table.upsert(batch, 1, add)
    table.upsert(batch, 2, add)
    table.upsert(batch, 2, add)
    assert sorted(table.read().collect(), key=str) == sorted([(1, 4), (None, 2)], key=str)


def part_files(folder):
    return {f: f.stat().st_mtime_ns for f in Path(folder).rglob("key_part=*/*.parquet")}


def test_merges_write_only_parts_with_changes(spark):
    schema = "k long, t string"
    folder = os.path.join(tempfile.mkdtemp(), "t")
    rows = {k: str(k) for k in range(200)} | {None: "none"}

    def frame():
        return spark.createDataFrame(list(rows.items()), schema)

    table = KeyedTable(spark, folder, ["k"], frame().schema, parts=8)
    stored, counts = table.merge_snapshot(frame(), 1)
    assert counts == {"inserted": 201, "updated": 0, "deleted": 0, "unchanged": 0}
    before = part_files(folder)
    assert len(before) == 8
    rows[7] = "new"
    stored, counts = table.merge_snapshot(frame(), 2)
    assert counts["updated"] == 1 and counts["unchanged"] == 200
    after = part_files(folder)
    assert before.items() <= after.items() and len(after) == 9
    assert dict(map(tuple, stored.collect())) == rows
    del rows[None], rows[8]
    stored, counts = table.merge_snapshot(frame(), 3)
    assert counts["deleted"] == 2 and dict(map(tuple, stored.collect())) == rows
    assert table.merge_snapshot(frame(), 4)[1]["unchanged"] == len(rows)
    again = KeyedTable(spark, folder, ["k"], frame().schema)  # keeps the table's own parts
    rows |= {9: "nine", None: "back"}
    stored = again.upsert(spark.createDataFrame([(9, "nine"), (None, "back")], schema), 5)
    assert again.parts == 8 and dict(map(tuple, stored.collect())) == rows
    assert again.merge_snapshot(frame().limit(0), 6)[0].count() == 0 and again.read().count() == 0
    assert table.read(5).count() == len(rows)
