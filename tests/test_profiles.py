"""Profiles against plain pandas computations over the listing table, and a made-up table
with constant, all-NULL and mixed columns."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest

from segmentkit.operators import profile
from segmentkit.sources.tables import SourceTables


@pytest.fixture(scope="module")
def providers(spark, sf_mid):
    return SourceTables(spark, sf_mid)["providers"]


@pytest.fixture(scope="module")
def frame(providers):
    return providers.toPandas()


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_columns(providers, frame):
    got = {r.column_name: r for r in profile.profile_columns(providers).collect()}
    assert list(got) == list(frame.columns)
    for col in frame.columns:
        s = frame[col]
        assert got[col].present == int(s.notna().sum())
        assert got[col].missing == int(s.isna().sum())
        assert got[col].distinct_values == int(s.dropna().nunique())
    assert got["valid_product_ids"].data_type == "string"
    assert got["last_update_at"].data_type == "timestamp_ntz"


def test_numeric(providers, frame):
    got = {r.column_name: r for r in profile.profile_numeric(providers).collect()}
    numeric = [f.name for f in providers.schema.fields if f.dataType.simpleString() in ("int", "bigint", "double")]
    assert list(got) == numeric
    for col in numeric:
        x = frame[col].dropna().astype(float).to_numpy()
        r = got[col]
        if len(x) == 0:
            assert r.min_value is None and r.zeros == 0
            continue
        q = np.quantile(x, [0.25, 0.5, 0.75], method="linear")
        assert close(r.q25, q[0]) and close(r.q50, q[1]) and close(r.q75, q[2])
        assert close(r.mean, x.mean()) and r.zeros == int((x == 0).sum())
        m2 = ((x - x.mean()) ** 2).mean()
        if len(x) > 1:
            assert close(r.stddev, x.std(ddof=1), 1e-7)
        if m2 > 0:
            m3 = ((x - x.mean()) ** 3).mean()
            m4 = ((x - x.mean()) ** 4).mean()
            assert close(r.skewness, m3 / m2 ** 1.5, 1e-6) and close(r.kurtosis, m4 / m2 ** 2 - 3, 1e-6)


def test_top_values(providers, frame):
    got = profile.profile_top_values(providers, 10).collect()
    cols = [f.name for f in providers.schema.fields if f.dataType.simpleString() in ("int", "bigint", "string")]
    for col in cols:
        counts = frame[col].dropna().value_counts()
        keys = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        mine = sorted((r for r in got if r.column_name == col), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(keys) + 1))
        assert [(r.value, r.value_count) for r in mine] == [(str(int(k)) if not isinstance(k, str) else k, v)
                                                            for k, v in keys]


def test_histogram(providers, frame):
    got = profile.profile_histogram(providers, 10).collect()
    for col in {r.column_name for r in got}:
        x = frame[col].dropna().astype(float).to_numpy()
        lo, hi = x.min(), x.max()
        rows = [r for r in got if r.column_name == col]
        if hi == lo:
            assert [(r.bin, r.bin_count) for r in rows] == [(0, len(x))]
            continue
        w = (hi - lo) / 10
        bins = np.minimum(np.floor((x - lo) / w), 9).astype(int)
        assert [r.bin_count for r in sorted(rows, key=lambda r: r.bin)] == [int((bins == b).sum()) for b in range(10)]
        assert sum(r.bin_count for r in rows) == len(x)


def test_correlations_ratios_and_uncertainty(providers, frame):
    corr = {(r.column_a, r.column_b): r for r in profile.profile_correlations(providers).collect()}
    for (a, b), r in corr.items():
        both = frame[[a, b]].dropna().astype(float)
        assert r.pairs == len(both)
        if len(both) >= 2 and both[a].std() > 0 and both[b].std() > 0:
            assert close(r.pearson_r, float(np.corrcoef(both[a], both[b])[0, 1]), 1e-7)
    ratios = profile.profile_correlation_ratios(providers).collect()
    for r in ratios[:12]:
        both = frame[[r.categorical_column, r.numeric_column]].dropna()
        x = both[r.numeric_column].astype(float)
        g = both.groupby(both[r.categorical_column].astype(str))[r.numeric_column]
        between = (g.count() * (g.mean() - x.mean()) ** 2).sum()
        total = ((x - x.mean()) ** 2).sum()
        assert r.pairs == len(both)
        assert close(r.eta, math.sqrt(between / total) if total > 0 else None, 1e-7)
    unc = profile.profile_uncertainty(providers).collect()
    for r in unc[:6]:
        both = frame[[r.column_x, r.column_y]].dropna().astype(str)
        n = len(both)

        def h(counts):
            p = counts / n
            return float(-(p * np.log(p)).sum())

        hx = h(both[r.column_x].value_counts())
        hy = h(both[r.column_y].value_counts())
        hxy = h(both.value_counts())
        expected = (hx + hy - hxy) / hx if hx > 0 else None
        assert close(r.uncertainty, expected, 1e-7)


def test_edge_columns_do_not_raise(spark):
    # Made-up table: a constant column, an all-NULL column and text with case and spaces.
    rows = [(1, None, "a", 2.0), (1, None, "A", 2.0), (1, None, " a", 2.0), (1, None, None, 2.0)]
    df = spark.createDataFrame(rows, "k int, empty double, t string, c double")
    cols = {r.column_name: r for r in profile.profile_columns(df).collect()}
    assert cols["t"].distinct_values == 3 and cols["empty"].missing == 4
    num = {r.column_name: r for r in profile.profile_numeric(df).collect()}
    assert num["empty"].zeros == 0 and num["empty"].q50 is None
    assert num["c"].skewness is None and num["c"].stddev == 0.0
    hist = profile.profile_histogram(df).collect()
    assert {(r.column_name, r.bin, r.bin_count) for r in hist} == {("k", 0, 4), ("c", 0, 4)}
    assert profile.profile_correlations(df).collect()[0].pearson_r is None
    assert {r.uncertainty for r in profile.profile_uncertainty(df).collect()} == {None, 0.0}
    summary = profile.profile_table(df, "t").first()
    assert (summary.row_count, summary.duplicate_rows) == (4, 0)
    empty = profile.profile_table(df.limit(0), "e").first()
    assert (empty.row_count, empty.duplicate_rows) == (0, 0)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    calls = SourceTables(spark, sf_mid)["customer_calls"]
    frame = calls.toPandas()
    for r in profile.approx_distinct(calls, 0.01).collect():
        exact = frame[r.column_name].dropna().nunique()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_profiles_of_each_table_are_stored(spark):
    from segmentkit.plans.profiling import profile_tables

    out = os.path.join(tempfile.mkdtemp(), "profiles")
    tables = {"a": spark.createDataFrame([(1, "x"), (1, "x"), (3, None)], "n int, t string"),
              "b": spark.createDataFrame([], "n int")}
    rows = {r.table_name: (r.row_count, r.column_count, r.duplicate_rows) for r in profile_tables(spark, tables, out).collect()}
    assert rows == {"a": (3, 2, 1), "b": (0, 1, 0)}
    columns = {r.column_name: (r.missing, r.distinct_values) for r in spark.read.parquet(f"{out}/a/columns").collect()}
    assert columns == {"n": (0, 2), "t": (1, 1)}
    numeric = spark.read.parquet(f"{out}/a/numeric").first()
    assert (numeric.column_name, numeric.q50) == ("n", 1.0)
    assert spark.read.parquet(f"{out}/b/columns").first().distinct_values == 0
