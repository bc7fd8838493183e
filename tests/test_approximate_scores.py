"""Approximate cut points against the exact ones over the test tables, within the rank bound,
and scores that follow them."""

from __future__ import annotations

import datetime as dt

import numpy as np

from segmentkit.plans import runs, scoring
from segmentkit.plans.extracts import known_before
from segmentkit.sources.tables import FrameTables


def test_approx_cut_points_stay_within_the_rank_bound(spark, sf_mid):
    pot = runs.run_extract_potentials(spark, sf_mid)
    measures = scoring.listing_measures(pot).select(*scoring.MEASURES).toPandas()
    approx = {r.measure: r for r in scoring.measure_cut_points(scoring.listing_measures(pot), True).collect()}
    for m in scoring.MEASURES:
        x = np.sort(measures[m].dropna().to_numpy())
        n = len(x)
        assert approx[m].present == n
        for p, q in zip((0.25, 0.5, 0.75), (approx[m].q25, approx[m].q50, approx[m].q75)):
            assert q in set(x)
            lo, hi = np.searchsorted(x, q, "left"), np.searchsorted(x, q, "right")
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_approx_scores_follow_their_cut_points(spark, sf_mid):
    approx = runs.run_approx_provider_scores(spark, sf_mid).toPandas()
    exact = runs.run_score_providers(spark, sf_mid).toPandas()
    assert len(approx) == len(exact)
    assert set(approx.columns) == set(exact.columns)
    for col, q in (("F_Quartile", "Frequency"), ("M_Quartile", "Monetary")):
        ordered = approx.dropna(subset=[q]).sort_values(q)
        assert ordered[col].is_monotonic_increasing
    same = (approx.sort_values(["provider_id", "customer_id", "Recency", "Monetary"]).RFMScore.to_numpy()
            == exact.sort_values(["provider_id", "customer_id", "Recency", "Monetary"]).RFMScore.to_numpy())
    assert same.mean() > 0.9


def test_cut_points_move_with_what_was_known(spark, sf_small):
    drift = {r.measure: r for r in runs.run_segment_cut_point_drift(spark, sf_small).collect()}
    assert set(drift) == {"Recency", "Frequency", "Monetary"}
    assert drift["Frequency"].q25_change != 0


def test_cut_point_changes(spark):
    schema = "measure string, q25 double, q50 double, q75 double, present long"
    earlier = spark.createDataFrame([("Recency", 1.0, 2.0, 4.0, 9), ("Monetary", None, None, None, 0)], schema)
    later = spark.createDataFrame([("Recency", 1.5, 2.0, 3.0, 10), ("Monetary", 1.0, 1.0, 1.0, 1)], schema)
    rows = {r.measure: r for r in runs.cut_point_drift(earlier, later).collect()}
    assert [rows["Recency"][f"{q}_change"] for q in ("q25", "q50", "q75")] == [0.5, 0.0, -1.0]
    assert rows["Monetary"].q50_change is None and rows["Monetary"].present_to == 1


def test_only_earlier_listings_and_contacts_are_known(spark):
    at = dt.datetime
    frames = {name: spark.createDataFrame([(k, t) for k, t in enumerate((at(2024, 4, 14, 23), at(2024, 4, 15), None))],
                                          f"id int, {column} timestamp_ntz")
              for name, column in (("providers", "product_started_at"), ("customer_notifications", "created_at"),
                                   ("customer_calls", "created_at"), ("customer_users", "last_seen_at"),
                                   ("customer_agreements", "deleted_at"))}
    known = known_before(FrameTables(frames), "2024-04-15")
    kept = {name: sorted(r.id for r in known[name].collect()) for name in frames}
    assert kept == {"providers": [0, 2], "customer_notifications": [0], "customer_calls": [0],
                    "customer_users": [0, 1, 2], "customer_agreements": [0, 1, 2]}
