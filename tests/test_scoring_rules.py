"""The scoring rules on a worked example of eight listings, and its variations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmentkit.config import RunConfig
from segmentkit.functions import customer_class, split_class
from segmentkit.plans import scoring
from segmentkit.sources.schemas import (PAYMENT_SCHEMA, POTENTIALS_SCHEMA, SATISFACTION_SCHEMA,
                                        SCORES_SCHEMA)

AS_OF = RunConfig().at("2024-01-31")
T = dt.datetime
# Made-up listings of a worked example (not real accounts).
# provider, customer, is_promotion, price, membership, budget, gap, content, contact, last_touch
EXAMPLE = [
    (1, 10, 0, 100.0, 1, None, 40.0, 0, 0, T(2024, 1, 28, 10)),
    (2, 20, 0, 200.0, 3, 3.0, 20.0, 1, 1, None),
    (3, 30, None, 300.0, 2, 5.0, 10.0, 2, 4, T(2024, 1, 20)),
    (4, 40, 0, 400.0, 1, 9.0, 0.0, 4, 2, T(2024, 1, 15)),
    (5, 40, 0, 400.0, 2, 2.0, None, None, 2, T(2024, 1, 15)),
    (6, 60, 1, 999.0, 9, 99.0, 99.0, 99, 99, T(2024, 1, 30)),
    (7, 70, 0, None, 9, 99.0, 99.0, 99, 99, T(2024, 1, 30)),
    (8, 80, 0, 999.0, 0, 99.0, 99.0, 99, 99, T(2024, 1, 30)),
]


def potentials(spark, rows=EXAMPLE, last_seen=T(2024, 1, 1), video=None):
    names = POTENTIALS_SCHEMA.fieldNames()
    out = []
    for p, c, promo, price, months, budget, gap, content, contact, touch in rows:
        rec = dict.fromkeys(names)
        rec.update(provider_id=p, customer_id=c, is_promotion=promo, current_products_price=price,
                   membership_length=months, budget_value=budget, lead_read_gap_min=gap,
                   touch_count=contact, call_count=contact, last_touch=touch,
                   last_call=T(2024, 1, 10), last_seen_at=last_seen)
        for col in ("image_count", "video_count", "discount_count", "review_count", "lead_count",
                    "view_count"):
            rec[col] = content
        if video is not None:
            rec["video_count"] = video
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, POTENTIALS_SCHEMA)


def score(spark, pot, recency="table"):
    empty_pay = spark.createDataFrame([], PAYMENT_SCHEMA)
    empty_sat = spark.createDataFrame([], SATISFACTION_SCHEMA)
    scores = scoring.score_providers(pot, empty_pay, empty_sat, AS_OF, recency=recency)
    return {r.provider_id: r for r in scores.collect()}


def test_only_ids_and_measures_are_stored_for_the_scores(spark):
    seen = []
    scoring.score_providers(potentials(spark), spark.createDataFrame([], PAYMENT_SCHEMA),
                            spark.createDataFrame([], SATISFACTION_SCHEMA), AS_OF,
                            stage=lambda measures: seen.append(measures.columns) or measures)
    assert seen == [["provider_id", "customer_id", "Recency", "Frequency", "Monetary"]]


def test_worked_example_scores_and_labels(spark):
    pot = potentials(spark)
    rows = score(spark, pot)
    assert sorted(rows) == [1, 2, 3, 4, 5]
    expected = {1: (2.0, 0.0, 0.0, "111", 3), 2: (1.0, 0.75, 50.0, "221", 5),
                3: (0.5, 3.0, 150.0, "333", 9), 4: (0.0, 7.5, 400.0, "444", 12),
                5: (None, None, 50.0, "141", 6)}
    for p, (r, f, m, code, total) in expected.items():
        row = rows[p]
        assert (row.Recency, row.Monetary, row.RFMScore, row.RFMScore_num) == (r, m, code, total)
        assert row.Frequency == pytest.approx(f) if f is not None else row.Frequency is None
    cuts = {r.measure: (r.q25, r.q50, r.q75) for r in scoring.measure_cut_points(
        scoring.listing_measures(pot, AS_OF)).collect()}
    assert cuts["Recency"] == (0.375, 0.75, 1.25)
    assert cuts["Frequency"] == pytest.approx((0.5625, 1.875, 4.125))
    assert cuts["Monetary"] == (50.0, 50.0, 150.0)
    labels = {r.provider_id: r for r in scoring.label_segments(
        spark.createDataFrame(list(rows.values()), SCORES_SCHEMA), AS_OF).collect()}
    assert (labels[1].RFMScore_cat, labels[1].Recency, labels[1].Frequency, labels[1].Monetary) == \
        ("Umut yok", "Haber Yok", "Nadiren", "Bronze")
    assert (labels[3].RFMScore_cat, labels[3].Recency, labels[3].Frequency, labels[3].Monetary) == \
        ("Geleceği parlak", "İletişimdeyiz", "Mükerrer", "Gold")
    assert labels[4].RFMScore_cat == "Elit" and labels[4].Recency == "Tazecik"
    assert labels[5].RFMScore == 141 and labels[5].RFMScore_numb == 6
    assert labels[5].date == dt.date(2024, 1, 31)


def _with_touch(when):
    rows = list(EXAMPLE)
    rows[0] = rows[0][:-1] + (when,)
    return rows


@pytest.mark.parametrize("touch,factor,r_scores", [
    (T(2024, 1, 30, 10), 0, [4, 4, 4, 4, 1]),
    (T(2024, 1, 31, 10), -1, [4, 3, 2, 1, 1]),
])
def test_recency_factor_at_or_after_the_run_date(spark, touch, factor, r_scores):
    pot = potentials(spark, _with_touch(touch))
    got = scoring.recency_factor(scoring.eligible_listings(pot, AS_OF)).first()
    assert got.factor == factor
    rows = score(spark, pot)
    assert [rows[p].R_Quartile for p in range(1, 6)] == r_scores


def test_missing_logins_make_recency_missing(spark):
    rows = score(spark, potentials(spark, last_seen=None))
    assert all(r.Recency is None and r.R_Quartile == 1 for r in rows.values())


def test_constant_count_makes_frequency_missing(spark):
    rows = score(spark, potentials(spark, video=3))
    assert all(r.Frequency is None and r.F_Quartile == 4 for r in rows.values())


def test_days_are_floored_from_midnight(spark):
    from pyspark.sql import functions as F
    from segmentkit.functions import days_since

    df = spark.createDataFrame([(T(2024, 1, 30),), (T(2024, 1, 30, 10),), (T(2024, 1, 31),),
                                (T(2024, 1, 31, 10),), (None,)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(days_since(F.col("ts"), "2024-01-31")).collect()]
    assert got == [1, 0, 0, -1, None]


def test_per_row_recency_uses_each_rows_least_days(spark):
    rows = score(spark, potentials(spark), recency="per_row")
    # Provider 1: least of touch 2 days, call 21, login 30 -> 2, times gap' 1.0.
    assert rows[1].Recency == 2.0
    # Provider 2: no touch -> filled with the touch maximum (16 days), call 21, login 30 -> 16 * 0.5.
    assert rows[2].Recency == 8.0


def test_no_eligible_listing_gives_an_empty_result(spark):
    rows = [r for r in EXAMPLE if r[0] >= 6]
    assert score(spark, potentials(spark, rows)) == {}


def test_labels_and_tiers_are_configuration(spark):
    from dataclasses import replace

    # Made-up label sets: English names, one containing the class separator.
    cfg = replace(AS_OF, recency_labels={1: "Lost", 2: "Cooling", 3: "Warm", 4: "Fresh-ish"},
                  tiers=((3, 6, "Low"), (7, 9, "Mid"), (10, 12, "High")))
    rows = list(score(spark, potentials(spark)).values())
    labelled = {r.provider_id: r for r in scoring.label_segments(
        spark.createDataFrame(rows, SCORES_SCHEMA), cfg).collect()}
    assert labelled[4].Recency == "Fresh-ish" and labelled[4].RFMScore_cat == "High"
    assert labelled[1].Recency == "Lost" and labelled[1].RFMScore_cat == "Low"
    assert labelled[3].Frequency == "Mükerrer" and labelled[3].RFMScore_cat == "Mid"


def test_a_class_splits_into_its_names(spark):
    row = spark.createDataFrame([("Tazecik", "Nadiren", "Gold")], "r string, f string, m string") \
        .select(customer_class(F.col("r"), F.col("f"), F.col("m")).alias("c")) \
        .select("c", *[split_class(F.col("c"), k).alias(f"p{k}") for k in range(4)]).first()
    assert tuple(row) == ("Tazecik-Nadiren-Gold", "Tazecik", "Nadiren", "Gold", None)
