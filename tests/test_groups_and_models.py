"""Account groups against a union-find, heavy callers against exact counts, and the models
against brute-force and held-out checks."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from segmentkit.operators.graph import connected_groups
from segmentkit.plans import models, reports, runs
from segmentkit.sources.tables import SourceTables


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in pairs:
        by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {n: find(n) for n in nodes}
    groups = {}
    for n, r in roots.items():
        groups.setdefault(r, []).append(n)
    return {n: (min(groups[r]), len(groups[r])) for n, r in roots.items()}


def test_groups_on_a_chain_and_isolated_nodes(spark):
    # Made-up links: 1-2 share listing 10, 2-3 share 11, 3-4 share 12; 5 alone; 6-7 share 13.
    pairs = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (5, None), (6, 13), (7, 13), (None, 13)]
    df = spark.createDataFrame(pairs, "customer_id bigint, provider_id bigint")
    got = {r.customer_id: (r.group_id, r.group_size) for r in connected_groups(df, df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_groups_match_union_find(spark, sf_mid):
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in runs.run_customer_account_groups(spark, sf_mid).collect()}
    t = SourceTables(spark, sf_mid)
    rows = [tuple(r) for r in t["providers"].select("customer_id", "provider_id").collect()] + \
           [tuple(r) for r in t["customer_payments"].select("customer_id", "provider_id").collect()]
    nodes = {c for c, _ in rows if c is not None}
    pairs = [(c, p) for c, p in rows if c is not None and p is not None]
    assert got == union_find(pairs, nodes)


def test_heavy_callers_meet_the_error_bounds(spark, sf_mid):
    calls = SourceTables(spark, sf_mid)["customer_calls"]
    exact = Counter(r.customer_id for r in calls.select("customer_id").collect())
    n = sum(exact.values())
    got = {r.customer_id: r.approx_calls for r in reports.heavy_keys(calls, "customer_id").collect()}
    for c, k in exact.items():
        if k > 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    assert all(abs(v - exact[c]) <= 0.001 * n for c, v in got.items())
    assert 4217 in got


def test_kmeans_assigns_each_listing_to_its_nearest_centre(spark, sf_mid):
    out = runs.run_kmeans_provider_segments(spark, sf_mid).toPandas()
    placed = out.dropna(subset=["segment"])
    assert len(placed) > 0 and placed["segment"].nunique() <= 4
    centres = placed.groupby("segment")[["r_norm", "f_norm", "m_norm"]].mean()
    pts = placed[["r_norm", "f_norm", "m_norm"]].to_numpy()
    d = np.linalg.norm(pts[:, None, :] - centres.to_numpy()[None, :, :], axis=2)
    agree = (centres.index.to_numpy()[d.argmin(axis=1)] == placed["segment"].to_numpy()).mean()
    assert agree > 0.95
    assert (out["segment"].isna() == out[["r_norm", "f_norm", "m_norm"]].isna().any(axis=1)).all()


def test_lapse_propensity_beats_chance_on_held_out_customers(spark, sf_mid):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    out = runs.run_agreement_lapse_propensity(spark, sf_mid)
    rows = out.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(0.0 <= r.lapse_probability <= 1.0 for r in rows)
    held = out.where((F.col("split") == "holdout") & F.col("lapsed").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", labelCol="lapsed").evaluate(held)
    assert auc > 0.5


def test_clusters_with_a_constant_measure_and_without_rows(spark):
    rows = [(k, k, 0.0, float(k % 7), float(k % 3)) for k in range(40)]
    scored = spark.createDataFrame(rows, "provider_id long, customer_id long, Recency double, Frequency double, "
                                         "Monetary double")
    placed = models.kmeans_segments(scored, k=3)
    assert placed.where("segment is not null and r_norm = 0").count() == 40
    assert models.kmeans_segments(scored.limit(0)).count() == 0


def test_contact_gap_counts_whole_days_before_the_run_date(spark):
    segments = spark.createDataFrame([(k, "Gold") for k in range(5)], "customer_id long, RFMScore_cat string")
    contacts = spark.createDataFrame([(0, "2024-04-16 00:00:00"), (1, "2024-04-15 23:00:00"), (2, "2024-07-15 09:00:00"),
                                      (3, "2024-01-01 00:00:00"), (3, "2024-07-01 00:00:00")], "customer_id long, at string")
    contacts = contacts.select("customer_id", F.col("at").cast("timestamp_ntz").alias("created_at"))
    row = reports.contact_gap_report(segments, contacts, "2024-07-15").first()
    assert (row["listings"], row["stale_listings"]) == (5, 3)
