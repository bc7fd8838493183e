"""Runs from changes, as-of lookups, nearby places and delay summaries against plain versions of them."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmentkit.operators.asof import latest_as_of
from segmentkit.operators.nearby import close_pairs
from segmentkit.plans import changes, delays, history, reports, runs
from segmentkit.plans.extracts import extract_payment, extract_potentials, payment_as_of
from segmentkit.sources.tables import FrameTables, SourceTables

SOURCES = changes.FEATURE_SOURCES


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def states(spark, odd_dir):
    """The source tables and an earlier state: rows missing, changed and since removed."""
    now = SourceTables(spark, odd_dir)
    before = {name: now[name] for name in SOURCES}
    before["customer_calls"] = before["customer_calls"].where("customer_id % 7 <> 1")
    before["providers"] = before["providers"].withColumn(
        "image_count", F.when(F.col("customer_id") % 11 == 2, 99).otherwise(F.col("image_count")))
    gone = before["customer_notifications"].where("customer_id % 13 = 3").withColumn("id", F.col("id") + 10_000_000)
    before["customer_notifications"] = before["customer_notifications"].union(gone)
    return FrameTables(before), now


def test_changed_customers_are_those_whose_rows_differ(spark, states):
    before, now = states
    expected = set()
    for name in SOURCES:
        old, new = rows(before[name]), rows(now[name])
        at = now[name].columns.index("customer_id")
        expected |= {r[at] for r in (old - new) + (new - old)}
    found = [r[0] for r in changes.changed_customers(before, now).collect()]
    assert expected and sorted(found) == sorted(expected)
    assert changes.changed_customers(now, now).isEmpty()


def test_a_null_and_a_value_may_not_change_places(spark):
    kind = "customer_id long, a long, b long"
    old, new = (FrameTables({"t": spark.createDataFrame([r], kind)}) for r in ((1, None, 5), (1, 5, None)))
    assert [r[0] for r in changes.changed_customers(old, new, ("t",)).collect()] == [1]


def test_carried_features_equal_a_full_extract(spark, states):
    before, now = states
    changed = changes.changed_customers(before, now)
    carried = changes.carry_potentials(extract_potentials(before), changed, now)
    assert rows(carried) == rows(extract_potentials(now))


def test_a_run_without_changes_recomputes_nothing(spark, sf_small, tmp_path):
    tables = SourceTables(spark, sf_small)
    stored = runs.store_potentials(spark, tables, runs.DEFAULT, str(tmp_path / "earlier"))
    segments = runs.segments_from_changes(spark, tables, tables, stored, str(tmp_path / "today"))
    assert rows(segments.drop("recomputed")) == rows(runs.segments_for(spark, sf_small))
    assert segments.where("recomputed").isEmpty()
    assert rows(spark.read.parquet(str(tmp_path / "today" / "potentials"))) == rows(stored)


def test_segments_of_several_dates_share_the_extracts_that_are_alike(spark, sf_small, monkeypatch):
    days, extracted = ["2024-01-15", "2024-07-15"], []

    def counted(tables, cfg):
        extracted.append(cfg)
        return extract_potentials(tables, cfg)

    monkeypatch.setattr(runs.extracts, "extract_potentials", counted)
    together = runs.segments_for_dates(spark, sf_small, days)
    assert len(extracted) == 1
    for day, segments in zip(days, together, strict=True):
        assert rows(segments) == rows(runs.segments_for(spark, sf_small, runs.DEFAULT.at(day)))


def test_stored_payments_get_the_delays_of_another_date(spark, sf_small):
    tables = SourceTables(spark, sf_small)
    earlier, later = (runs.DEFAULT.at(day) for day in ("2021-01-15", "2024-07-15"))
    expected = rows(extract_payment(tables, earlier))
    assert rows(extract_payment(tables, later)) != expected
    assert rows(payment_as_of(extract_payment(tables, later), earlier.as_of)) == expected


@pytest.mark.parametrize("block_days", [1, 31, 5000])
def test_latest_as_of_equals_a_plain_lookup(spark, block_days):
    rng = random.Random(block_days)
    def day():
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * rng.randrange(500))

    known = {(rng.choice([1, 1, 1, 2, 3]), day()): rng.choice([None, "a", "b", "c"]) for _ in range(60)}
    asked = [(rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, day(), day(), day()]), n) for n in range(300)]
    asked += [(key, at, -1) for key, at in known] * 2  # the very moment counts
    values = spark.createDataFrame([(*k, v) for k, v in known.items()], "k long, since timestamp_ntz, v string")
    found = latest_as_of(spark.createDataFrame(asked, "k long, at timestamp_ntz, n long"), values, "k", "at", "since", block_days)
    expected = Counter()
    for key, at, n in asked:
        times = [t for k, t in known if k == key and at and t <= at]
        expected[key, at, n, max(times, default=None), known[key, max(times)] if times else None] += 1
    assert found.columns == ["k", "at", "n", "since", "v"] and rows(found) == expected
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_payment_tier_takes_the_best_tier_of_the_last_snapshot(spark):
    days = [dt.date(2024, 1, 15), dt.date(2024, 4, 15)]
    past = spark.createDataFrame(
        [(1, "Elit", days[0]), (1, "Umut yok", days[0]), (1, "Umut yok", days[1]), (1, "Umut yok", days[1]),
         (2, "Potansiyeli var", days[0])], "customer_id long, RFMScore_cat string, date date")
    due = [(1, 1, days[0]), (2, 1, dt.date(2024, 4, 14)), (3, 1, days[1]), (4, 1, dt.date(2024, 1, 14)),
           (5, 2, dt.date(2025, 1, 1)), (6, 3, days[1]), (7, None, days[1])]
    payment = spark.createDataFrame([(*d, 4) for d in due], "payment_id long, customer_id long, payment_due_date date, payment_delay int")
    found = {r.payment_id: (r.tier_date, r.tier) for r in history.payment_tier_at_due_date(payment, past).collect()}
    assert found == {1: (days[0], "Elit"), 2: (days[0], "Elit"), 3: (days[1], "Umut yok"), 4: (None, None),
                     5: (days[0], "Potansiyeli var"), 6: (None, None), 7: (None, None)}


def metres(a, b) -> float:
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("crowd", [3, 2000])
def test_close_pairs_equal_all_comparisons(spark, crowd):
    rng = random.Random(crowd)
    centres = [(41.0, 29.0), (89.999, 10.0), (-0.001, 179.999), (0.001, -179.999), (60.0, -0.001)]
    spots = [(n % 90, la + rng.uniform(-0.02, 0.02) if la < 89 else rng.uniform(89.98, 90), lo + rng.uniform(-0.02, 0.02)
              if la < 89 else rng.uniform(-180, 180)) for n, (la, lo) in enumerate(centres * 24)]
    spots += [(200 + n, 41.0, 29.0) for n in range(20)] + [(None, 41.0, 29.0), (300, None, 29.0)]
    expected = {}
    for a, *p in spots:
        for b, *q in spots:
            if None not in (a, b, *p, *q) and a < b and metres(p, q) <= 1000:
                expected[a, b] = min(metres(p, q), expected.get((a, b), math.inf))
    places = spark.createDataFrame(spots * 2, "id long, lat double, lng double")
    found = close_pairs(places, "id", "lat", "lng", 1000, crowd).collect()
    assert len(found) == len(expected) > 200
    assert all(abs(r.distance_m - expected[r.a, r.b]) < 1e-3 for r in found)


def test_nearby_listings_share_customers_and_categories(spark):
    listed = [(1, 7, 3, 41.0, 29.0, None), (1, 8, None, 41.0, 29.0, None), (2, 8, None, 41.001, 29.0, None),
              (3, 9, 3, 41.0, 29.001, None), (4, 7, 3, 41.0, 29.0, dt.datetime(2024, 1, 1)), (5, 7, 3, 0.0, 0.0, None),
              (6, 7, 3, 0.0, 0.0, None), (7, 7, 3, None, 29.0, None)]
    providers = spark.createDataFrame(listed, "provider_id long, customer_id long, category_id int, map_lat double, "
                                              "map_lng double, deleted_at timestamp_ntz")
    found = {(r.provider_a, r.provider_b): (r.same_customer, r.same_category)
             for r in reports.nearby_listing_pairs(providers).collect()}
    assert found == {(1, 2): (True, False), (1, 3): (False, True), (2, 3): (False, False)}


def test_delay_percentiles_keep_their_rank_error(spark):
    rng = random.Random(3)
    paid = [(dt.date(2023 + n % 2, 1 + n % 12, 1 + n % 28), int(rng.gauss(0, 40)) if n % 9 else None) for n in range(30_000)]
    paid.append((dt.date(2020, 2, 29), -5))
    summaries = delays.summarise_delays(spark.createDataFrame(paid, "payment_due_date date, payment_delay int"))
    first, second = summaries.where("month < '2024-01-01'"), summaries.where("month >= '2024-01-01'")
    found = delays.delay_percentiles(first.union(second)).collect()
    starts = {"month": lambda d: d.replace(day=1), "quarter": lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1),
              "year": lambda d: dt.date(d.year, 1, 1)}
    assert {(r.period, r.starts_on) for r in found} == {(p, f(d)) for d, x in paid if x is not None for p, f in starts.items()}
    for r in found:
        mine = [x for d, x in paid if x is not None and starts[r.period](d) == r.starts_on]
        assert len(mine) == r.payments
        for value, rank in ((r.median_delay, 0.5), (r.p90_delay, 0.9)):
            assert sum(x < value for x in mine) <= (rank + 0.01) * len(mine)
            assert sum(x <= value for x in mine) >= (rank - 0.01) * len(mine)
