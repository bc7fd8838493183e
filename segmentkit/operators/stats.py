"""Whole-table statistics: extrema and quantiles, exact or approximate.

Quantile inputs are in long form, one row per (group, value), so the same plan serves three
measures or every numeric column of a profiled table.

Exact quantiles use linear interpolation between order statistics: for the sorted non-NULL
values v0..v(n-1) of a group, quantile p is v(i) + (h - i)(v(i+1) - v(i)) with h = p(n - 1)
and i = floor(h). Spark's ``percentile`` aggregate gathers every distinct value of a group in
one task, which does not scale to billions of rows. Instead:

1. one aggregate finds n and approximate values just below and above each target rank
   (``percentile_approx`` keeps a fixed-size summary per partition, merged on the reducer);
2. a second pass counts the values below each bracket and groups the distinct values inside
   it (a number bounded by the summary's accuracy, not by n); a window over those reads off
   v(i) and v(i+1). A bracket that turns out not to hold both target ranks is widened step by
   step and ranked again, so the answer is exact in every case.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_PROBS = (0.25, 0.5, 0.75)
DEFAULT_NAMES = ("q25", "q50", "q75")
_ACCURACY = 100_000
#: How far the bracket around a rank reaches, as a share of all values; the next one follows a miss.
_MARGINS = (4.0 / _ACCURACY, 1e-3, 0.02, 1.0)


def extrema(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with ``min_<c>``, ``max_<c>`` and ``present_<c>`` for every column, one pass."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.count(c).alias(f"present_{c}")]
    return df.agg(*aggs)


def to_long(df: DataFrame, columns: list[str], group: str = "group", value: str = "value",
            ids: list[str] | None = None) -> DataFrame:
    """Stack ``columns`` (cast to double) into (group, value) rows, NULL values dropped."""
    entries = F.array(*[F.struct(F.lit(c).alias(group), F.col(c).cast("double").alias(value))
                        for c in columns])
    keep = list(ids or [])
    return (df.select(*keep, F.explode(entries).alias("_kv"))
            .select(*keep, F.col(f"_kv.{group}").alias(group), F.col(f"_kv.{value}").alias(value))
            .where(F.col(value).isNotNull()))


def _group_frame(spark: SparkSession, groups: list[str], group: str) -> DataFrame:
    return spark.createDataFrame([(g, i) for i, g in enumerate(groups)], f"{group} string, _order int")


def exact_quantiles(long_df: DataFrame, groups: list[str], group: str = "group",
                    value: str = "value", probs=DEFAULT_PROBS, names=DEFAULT_NAMES) -> DataFrame:
    """Exact interpolated quantiles per group, plus ``present`` (n).

    Every group in ``groups`` gets one row, in that order; a group without values has NULL
    quantiles and present 0. The statistics are computed when the function is called (two
    passes over ``long_df``, rarely three); only a few numbers per group reach the driver.
    """
    spark = long_df.sparkSession
    vals = long_df.select(F.col(group).cast("string").alias("_g"),
                          F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Counts and approximate brackets are one small row per group; then the distinct values inside
    # each bracket are ranked. Only what missed its ranks goes on to the next margin.
    targets, picked = {}, {}
    for margin in _MARGINS:
        tried = {key: t for key, t in _brackets(vals, probs, margin).items() if not picked.get(key, {}).get("ok")}
        targets.update(tried)
        picked.update(_pick(spark, vals, tried))
        if all(p["ok"] for p in picked.values()):
            break

    out = []
    for g in groups:
        qs, n = [], 0
        for j in range(len(probs)):
            t = targets.get((g, j))
            if t is None:
                qs.append(None)
                continue
            n = t["n"]
            v_lo, v_hi = picked[(g, j)]["v_lo"], picked[(g, j)]["v_hi"]
            qs.append(v_lo if t["h"] == t["k_lo"] else v_lo + (t["h"] - t["k_lo"]) * (v_hi - v_lo))
        out.append((g, *qs, n))
    schema = f"{group} string, " + ", ".join(f"{nm} double" for nm in names) + ", present long"
    return spark.createDataFrame(out, schema)


def _brackets(vals: DataFrame, probs, margin: float) -> dict:
    """For each (group, j): n, the exact position h of quantile j, the ranks k_lo and k_hi around it
    and approximate values lo and hi that lie ``margin`` of all values below and above it."""
    bounds = [b for p in probs for b in (max(0.0, p - margin), min(1.0, p + margin))]
    summary = vals.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(b) for b in bounds]), _ACCURACY).alias("_b")).collect()
    targets = {}
    for row in summary:
        n = int(row["_n"])
        for j, p in enumerate(probs):
            h = float(p) * float(n - 1)
            k_lo = int(math.floor(h))
            targets[(row["_g"], j)] = dict(n=n, h=h, k_lo=k_lo, k_hi=min(k_lo + 1, n - 1),
                                           lo=row["_b"][2 * j], hi=row["_b"][2 * j + 1])
    return targets


def _pick(spark: SparkSession, vals: DataFrame, targets: dict) -> dict:
    """For each (group, j) target: the values at ranks k_lo and k_hi, found among the distinct
    values inside the bracket [lo, hi] (NULL bounds are open), and whether the bracket held
    both ranks."""
    rows = [(g, j, t["lo"], t["hi"], t["k_lo"], t["k_hi"]) for (g, j), t in targets.items()]
    spec = spark.createDataFrame(rows, "_g string, _j int, _lo double, _hi double, _klo long, _khi long")
    below = F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo"))
    inside = ~below & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    # Values below the bracket collapse into one row with a NULL key, which sorts first, so a
    # running sum over the keys counts every value up to and including the current one.
    tagged = (vals.join(F.broadcast(spec), "_g")
              .where(below | inside)
              .groupBy("_g", "_j", "_klo", "_khi", F.when(inside, F.col("_v")).alias("_key"))
              .agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy("_g", "_j").orderBy(F.col("_key").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = F.col("_key")
    found = (tagged.withColumn("_cum", F.sum("_c").over(order))
             .groupBy("_g", "_j").agg(
                 F.min(F.when(key.isNotNull() & (F.col("_cum") >= F.col("_klo") + 1), key)).alias("_vlo"),
                 F.min(F.when(key.isNotNull() & (F.col("_cum") >= F.col("_khi") + 1), key)).alias("_vhi"),
                 F.max("_cum").alias("_upto"),
                 F.max(F.when(key.isNull(), F.col("_c"))).alias("_below"),
                 F.first("_klo").alias("_klo"), F.first("_khi").alias("_khi"))
             .collect())
    out = {k: {"ok": False, "v_lo": None, "v_hi": None} for k in targets}
    for r in found:
        below_n = r["_below"] or 0
        ok = below_n <= r["_klo"] and r["_upto"] >= r["_khi"] + 1 and r["_vlo"] is not None
        out[(r["_g"], r["_j"])] = {"ok": ok, "v_lo": r["_vlo"], "v_hi": r["_vhi"]}
    return out


def approx_quantiles(long_df: DataFrame, groups: list[str], group: str = "group",
                     value: str = "value", probs=DEFAULT_PROBS, names=DEFAULT_NAMES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a fixed-size summary: each is an input value whose
    rank is within n/accuracy of p*n. ``present`` stays exact."""
    spark = long_df.sparkSession
    agg = (long_df.where(F.col(value).isNotNull())
           .groupBy(group)
           .agg(F.percentile_approx(F.col(value).cast("double"),
                                    F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q"),
                F.count(F.lit(1)).alias("_n")))
    return (_group_frame(spark, groups, group).join(agg, group, "left")
            .select(group, *[F.col("_q")[j].alias(names[j]) for j in range(len(probs))],
                    F.coalesce(F.col("_n"), F.lit(0)).alias("present"), "_order")
            .orderBy("_order").drop("_order"))
