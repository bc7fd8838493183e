"""Time under contract, the lapse forecast and arrears, on worked examples."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from segmentkit.plans import contracts, reports, runs
from segmentkit.sources.schemas import PAYMENT_SCHEMA, SOURCE_SCHEMAS

TERMS = SOURCE_SCHEMAS["customer_agreement_terms"]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_runs_join_adjoining_terms_and_part_at_one_free_day(spark):
    terms = spark.createDataFrame([
        (1, 1, 7, day("2024-01-01"), day("2024-12-31")),
        (2, 1, 7, day("2024-02-01"), day("2024-02-10")),  # inside the first
        (3, 2, 7, day("2025-01-01"), day("2025-01-31")),  # follows on the next day
        (4, 2, 7, day("2025-02-02"), day("2025-02-03")),  # one free day before
        (5, 3, 7, day("2025-02-01"), day("2025-01-01")),  # called off
        (6, 4, 8, day("2024-05-01"), day("2024-05-01")),
    ], TERMS)
    rows = contracts.contract_spans(terms).orderBy("customer_id", "starts_on").collect()
    assert [tuple(r) for r in rows] == [
        (7, day("2024-01-01"), day("2025-01-31"), 3, None),
        (7, day("2025-02-02"), day("2025-02-03"), 1, 1),
        (8, day("2024-05-01"), day("2024-05-01"), 1, None)]


def test_a_lapse_is_a_free_day_within_the_horizon(spark):
    cutoff = day("2024-03-31")
    ends = {1: 89, 2: 90, 3: 0, 4: -1}  # days covered after the cutoff
    rows = [(c, c, c, day("2024-01-01"), cutoff + dt.timedelta(days=n)) for c, n in ends.items()]
    rows.append((5, 3, 3, cutoff + dt.timedelta(days=2), day("2025-01-01")))  # comes back after a free day
    dates = spark.createDataFrame([(cutoff,)], "as_of date")
    lapses = contracts.lapses_after(spark.createDataFrame(rows, TERMS), dates, 90).collect()
    assert {r["customer_id"]: r["lapsed"] for r in lapses} == {1: True, 2: False, 3: True}


def test_forecast_ranks_lapses_and_ignores_later_rows(spark, sf_small, tmp_path):
    model = str(tmp_path / "model")
    first = {r[0]: r for r in runs.run_backtest_lapse_forecast(spark, sf_small, model_path=model).collect()}
    assert os.path.isdir(model)
    lapsed, stayed = ([r[1] for r in first.values() if r[2] is outcome] for outcome in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in lapsed for b in stayed)
    assert wins >= 0.75 * len(lapsed) * len(stayed)

    # Later terms are left out and later contacts doubled: outcomes may change, forecasts may not.
    cutoff = F.lit("2024-04-01").cast("date")
    for name, time in (("customer_agreement_terms", "starts_on"), ("customer_notifications", "created_at"),
                       ("customer_calls", "created_at")):
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        later = table.where(F.col(time) >= cutoff)
        changed = table.where(F.col(time) < cutoff)
        (changed if time == "starts_on" else changed.union(later).union(later)) \
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    again = {r[0]: r[1] for r in runs.run_backtest_lapse_forecast(spark, str(tmp_path)).collect()}
    assert again.keys() == first.keys()
    assert all(abs(again[c] - first[c][1]) < 1e-9 for c in first)


def test_arrears_count_unpaid_invoices_due_before_the_run_date(spark):
    def invoice(customer, status, due, paid=None, amount=10.0):
        return (1, 1, 1, day("2024-01-01"), customer, 1, status, day(due), paid and day(paid), amount, None)

    payment = spark.createDataFrame([
        invoice(1, "waiting", "2024-07-14"), invoice(1, None, "2024-07-01", amount=2.5),
        invoice(1, "waiting", "2024-07-15"),  # due on the run date
        invoice(1, "waiting", "2024-06-01", paid="2024-07-20"),
        invoice(2, "PAID", "2024-01-01"), invoice(2, "Cancelled", "2024-01-01"), invoice(2, "refunded", "2024-01-01"),
    ], PAYMENT_SCHEMA)
    assert [tuple(r) for r in reports.customer_arrears(payment, "2024-07-15").collect()] == [
        (1, 2, 12.5, day("2024-07-01"), 14)]
