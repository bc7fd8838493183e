"""Extract rules on small hand-built tables (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from segmentkit.config import RunConfig
from segmentkit.operators.lookups import current_price, customer_lookups
from segmentkit.plans import extracts, scoring
from segmentkit.sources.schemas import LISTING_COLUMNS, SOURCE_SCHEMAS
from segmentkit.sources.tables import FrameTables

D, T = dt.date, dt.datetime
CFG = RunConfig().at("2024-01-31")


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def listing(provider_id, customer_id, started=None, promo=0, deleted=None, city=1, category=1):
    rec = dict.fromkeys(n for n, _ in LISTING_COLUMNS)
    rec.update(provider_id=provider_id, customer_id=customer_id, is_promotion=promo,
               product_started_at=started, city_id=city, category_id=category)
    return tuple(rec[n] for n, _ in LISTING_COLUMNS) + (deleted,)


def test_payment_delay_rules(spark):
    links = frame(spark, "customer_payments", [
        (1, 10, 5, 100, None), (2, 10, 5, 100, None), (3, 10, 5, 100, None), (4, 10, 5, 100, None),
        (5, 10, 24126, 100, None), (6, 10, None, 100, None), (7, 10, 5, 100, T(2024, 1, 1)),
        (8, 99, 5, 100, None)])
    payments = frame(spark, "payments", [
        (1, None, 1.0, T(2024, 1, 1), "paid", D(2024, 1, 31), D(2024, 1, 30), None),   # due on as_of
        (2, None, 5.0, T(2023, 1, 1), "Cancelled", D(2023, 2, 1), D(2023, 2, 5), None),
        (3, 2, 5.0, T(2023, 1, 1), None, D(2023, 2, 1), None, None),                    # overdue unpaid
        (4, 3, 5.0, T(2023, 1, 1), "PAID", D(2023, 2, 10), D(2023, 2, 7), None),       # 3 days early
        (5, 3, 5.0, T(2023, 1, 1), "paid", D(2023, 2, 10), D(2023, 2, 7), None),       # excluded customer
        (6, 3, 5.0, T(2023, 1, 1), "paid", D(2023, 2, 10), D(2023, 2, 7), None),       # no customer
        (7, 3, 5.0, T(2023, 1, 1), "paid", D(2023, 2, 10), D(2023, 2, 7), None),       # deleted link
        (8, 3, 5.0, T(2023, 1, 1), "paid", D(2023, 2, 10), D(2023, 2, 7), None)])      # no agreement
    agreements = frame(spark, "customer_agreements", [(10, 5, "active", 1.0, None)])
    tables = FrameTables({"customer_payments": links, "payments": payments, "customer_agreements": agreements})
    rows = {r.payment_id: r for r in extracts.extract_payment(tables, CFG).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert [rows[i].payment_delay for i in (1, 2, 3, 4)] == [None, None, None, -3]
    assert rows[1].recurring_month == 1 and rows[2].recurring_month is None
    assert rows[4].payment_status_id == "PAID" and rows[1].payment_created_at == D(2024, 1, 1)


def test_lookups_follow_ids_and_ignore_soft_deletes(spark):
    notes = frame(spark, "customer_notifications", [
        (1, 5, None, T(2024, 3, 1), None), (2, 5, None, T(2024, 1, 1), None)])
    calls = frame(spark, "customer_calls", [
        (1, 5, T(2024, 1, 2), 30), (2, 5, T(2024, 1, 3), 20), (3, 5, T(2024, 1, 4), None)])
    users = frame(spark, "customer_users", [(1, 5, None), (2, 5, T(2024, 1, 5)), (3, 6, None)])
    agreements = frame(spark, "customer_agreements", [
        (1, 5, "ACTIVE", 10.0, None), (2, 5, "active", None, T(2024, 1, 1)), (3, 5, "passive", 7.0, None),
        (4, 7, None, 3.0, None)])
    got = {r.customer_id: r for r in customer_lookups(agreements, notes, calls, users, 20).collect()}
    assert got[5].current_products_price is None          # highest active id has no price
    assert got[5].last_touch == T(2024, 1, 1)              # highest id, not latest time
    assert got[5].last_call == T(2024, 1, 2)               # 20 and NULL do not qualify
    assert got[5].last_seen_at == T(2024, 1, 5)
    assert got[6].last_seen_at is None
    prices = {r.customer_id: (r.agreement_id, r.price) for r in current_price(agreements).collect()}
    assert prices == {5: (2, None)}


def test_counts_start_strictly_after_the_listing_start(spark):
    start = T(2024, 1, 10, 12)
    providers = spark.createDataFrame([listing(1, 5, start), listing(2, 5, None), listing(3, 5, start),
                                       listing(4, 6, T(2024, 1, 1))],
                                      SOURCE_SCHEMAS["providers"])
    notes = frame(spark, "customer_notifications", [
        (1, 5, None, start, None), (2, 5, None, T(2024, 1, 10, 13), None),
        (3, 5, None, T(2024, 1, 9), None), (4, 5, None, T(2024, 2, 1), None),
        (5, 6, None, T(2023, 12, 31, 23, 59), None)])
    calls = frame(spark, "customer_calls", [
        (1, 5, T(2024, 1, 11), 20), (2, 5, T(2024, 1, 11), 21), (3, 5, T(2024, 1, 10, 12, 0, 1), 99)])
    counts = {(r.customer_id, r.product_started_at): (r.touch_count, r.call_count)
              for r in extracts.contact_counts(providers, notes, calls, CFG).collect()}
    assert counts == {(5, start): (2, 2), (6, T(2024, 1, 1)): (0, 0)}
    tables = FrameTables({"providers": providers, "customer_notifications": notes,
                          "customer_calls": calls, "customer_users": frame(spark, "customer_users", []),
                          "customer_agreements": frame(spark, "customer_agreements", [])})
    pot = {r.provider_id: (r.touch_count, r.call_count) for r in extracts.extract_potentials(tables, CFG).collect()}
    assert pot == {1: (2, 2), 2: (0, 0), 3: (2, 2), 4: (0, 0)}


def test_ratings_window_opens_in_the_month_of_the_first_valid_subscription(spark):
    providers = spark.createDataFrame([listing(100, 5), listing(101, 5, deleted=T(2024, 1, 1)),
                                       listing(102, 24126), listing(103, 8, city=99)],
                                      SOURCE_SCHEMAS["providers"])
    subs = frame(spark, "provider_product_price", [
        (1, 50, 100, D(2024, 2, 29), D(2024, 3, 31), 1, 0, None),
        (2, 50, 100, D(2023, 11, 5), D(2024, 3, 31), 1, 0, None),
        (3, 50, 100, D(2023, 1, 5), None, 1, 0, None),           # open end is not valid
        (4, 50, 101, D(2022, 1, 5), D(2025, 1, 1), 1, 0, None),  # deleted listing
        (5, 50, 102, D(2022, 1, 5), D(2025, 1, 1), 1, 0, None),  # excluded customer
        (6, 50, 103, D(2022, 1, 5), D(2025, 1, 1), 1, 0, None)])  # unknown city
    config = frame(spark, "config", [("city", 1, "İstanbul"), ("provider_category", 1, "Düğün"),
                                     ("satisfaction_status", 4, "memnun"), ("legacy_satisfaction", 5, "eski")])
    tables = FrameTables({
        "provider_product_price": subs, "providers": providers, "config": config,
        "product_price": frame(spark, "product_price", [(50, 7, 10.0)]),
        "products": frame(spark, "products", [(7, 0, None)]),
        "product_feature": frame(spark, "product_feature", [(1, 7, None, None), (2, 7, 3, None)]),
        "customer_notifications": frame(spark, "customer_notifications", [
            (1, 5, 100, T(2023, 10, 31, 23, 59), 4), (2, 5, 100, T(2023, 11, 1), 4),
            (3, 5, None, T(2024, 5, 1), 4), (4, 5, 100, T(2024, 1, 1), 5), (5, 5, 100, T(2024, 1, 2), None)]),
    })
    cfg = RunConfig().at("2024-03-31")
    active = {r.customer_id: (r.first_starts_on, r.min_date)
              for r in extracts.extract_active_customers(tables, cfg).collect()}
    assert active == {5: (D(2023, 11, 5), D(2023, 11, 1))}
    sat = sorted((r.satisfaction_date, r.provider_id, r.value)
                 for r in extracts.extract_satisfaction(tables, cfg).collect())
    assert sat == [(T(2023, 11, 1), 100, "memnun"), (T(2024, 5, 1), None, "memnun")]


def test_latest_rating_and_status_choices(spark):
    sat = spark.createDataFrame([
        (5, 100, T(2024, 1, 1), "a", 1), (5, 100, T(2024, 1, 2), "b", 2), (5, 100, T(2024, 1, 2), "c", 3),
        (5, None, T(2024, 1, 1), "d", 4), (5, None, T(2023, 1, 1), "e", 5)],
        "customer_id bigint, provider_id bigint, satisfaction_date timestamp_ntz, value string, value_id int")
    got = {(r.customer_id, r.provider_id): r.value for r in scoring.latest_satisfaction(sat).collect()}
    assert got == {(5, 100): "c", (5, None): "d"}
    pay = spark.createDataFrame([(1, 5, "paid"), (2, 5, None), (3, 6, None)],
                                "payment_id bigint, customer_id bigint, payment_status_id string")
    status = {r.customer_id: r.payment_status_id for r in scoring.latest_payment_status(pay).collect()}
    assert status == {5: "paid"}
