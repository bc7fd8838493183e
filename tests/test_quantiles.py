"""Exact and approximate quantiles against numpy on random data with many ties."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentkit.operators import stats
from segmentkit.operators.stats import approx_quantiles, exact_quantiles


def run_exact(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "group string, value double")
    return {r.group: r for r in exact_quantiles(df, list(groups)).collect()}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=0, max_size=60))
def test_exact_matches_numpy(spark, values):
    got = run_exact(spark, {"a": values})["a"]
    present = np.array([v for v in values if v is not None], dtype=float)
    assert got.present == len(present)
    if len(present) == 0:
        assert got.q25 is None and got.q50 is None
        return
    expected = np.quantile(present, [0.25, 0.5, 0.75], method="linear")
    for a, b in zip((got.q25, got.q50, got.q75), expected):
        assert a == pytest.approx(b, rel=1e-12, abs=1e-9)


def test_large_groups_with_skew_and_ties(spark):
    rng = np.random.default_rng(3)
    big = np.concatenate([np.zeros(40_000), rng.integers(0, 50, 30_000), rng.normal(0, 1, 30_000)])
    rows = [("g", float(v)) for v in big] + [("h", float(v)) for v in rng.exponential(1.0, 5_001)]
    df = spark.createDataFrame(rows, "group string, value double").repartition(7)
    got = {r.group: r for r in exact_quantiles(df, ["g", "h", "none"]).collect()}
    for g in ("g", "h"):
        x = np.array([v for k, v in rows if k == g])
        exp = np.quantile(x, [0.25, 0.5, 0.75], method="linear")
        assert (got[g].q25, got[g].q50, got[g].q75) == pytest.approx(tuple(exp), rel=1e-12, abs=1e-12)
    assert got["none"].present == 0 and got["none"].q50 is None
    approx = {r.group: r for r in approx_quantiles(df, ["g", "h"]).collect()}
    for g in ("g", "h"):
        x = np.sort(np.array([v for k, v in rows if k == g]))
        n = len(x)
        for p, q in zip((0.25, 0.5, 0.75), (approx[g].q25, approx[g].q50, approx[g].q75)):
            assert q in set(x)
            lo, hi = np.searchsorted(x, q, "left"), np.searchsorted(x, q, "right")
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_a_missed_bracket_widens_by_steps(spark, monkeypatch):
    ranked, pick = [], stats._pick

    def watched(spark, vals, targets):
        ranked.append({key: vals.where(f"_v between {t['lo']} and {t['hi']}").count() for key, t in targets.items()})
        return pick(spark, vals, targets)

    monkeypatch.setattr(stats, "_MARGINS", (-0.1, *stats._MARGINS[1:]))  # the first bracket lies beside every rank
    monkeypatch.setattr(stats, "_pick", watched)
    values = np.random.default_rng(5).normal(0, 1, 20_000)
    df = spark.createDataFrame([("a", float(v)) for v in values], "group string, value double")
    row = exact_quantiles(df, ["a"]).first()
    assert (row.q25, row.q50, row.q75) == pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)
    assert len(ranked) == 2 and max(ranked[1].values()) < 100
