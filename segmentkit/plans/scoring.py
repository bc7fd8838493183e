"""Scoring listings by recency, frequency and monetary value, and naming the scores.

The plan has two global barriers, each a one-row statistics frame broadcast back to the rows:
feature extrema (for min-max normalisation and the recency factor) and the quartile cut points
of the three measures. Satisfaction and payment status only ride along, so they are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.config import RunConfig
from segmentkit.functions import (date_lit, days_since, frequency, label_score, label_tier,
                                  monetary, normalise, quartile_score, score_code, score_sum)
from segmentkit.operators.stats import approx_quantiles, exact_quantiles, extrema, to_long

NORMALISED = ["budget_value", "lead_read_gap_min", "lead_count", "view_count", "image_count",
              "video_count", "discount_count", "review_count", "touch_count", "call_count"]
COUNTS = ["lead_count", "view_count", "image_count", "video_count", "discount_count",
          "review_count", "touch_count", "call_count"]
DAYS = {"days_since_last_touch": "last_touch", "days_since_last_call": "last_call",
        "days_since_last_seen": "last_seen_at"}
MEASURES = ["Recency", "Frequency", "Monetary"]


def eligible_listings(potentials: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Listings that can be scored: not promotional (NULL passes), a positive current price and
    a positive tenure. A missing budget becomes ``cfg.budget_fill``; the floored days since the
    last touch, call and login are added."""
    rows = potentials.where(~F.col("is_promotion").eqNullSafe(1)
                            & (F.col("current_products_price") > 0)
                            & (F.col("membership_length") > 0))
    rows = rows.withColumn("budget_value", F.coalesce(F.col("budget_value"),
                                                      F.lit(float(cfg.budget_fill))))
    for out, ts in DAYS.items():
        rows = rows.withColumn(out, days_since(F.col(ts), cfg.as_of).cast("int"))
    return rows


def feature_stats(eligible: DataFrame) -> DataFrame:
    """One row: extrema and present counts of the normalised features and the days columns."""
    return extrema(eligible, NORMALISED + list(DAYS))


def feature_bounds(eligible: DataFrame) -> DataFrame:
    """One row per normalised feature: min_value, max_value, present."""
    stats = feature_stats(eligible)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"),
                              F.col(f"min_{c}").cast("double").alias("min_value"),
                              F.col(f"max_{c}").cast("double").alias("max_value"),
                              F.col(f"present_{c}").cast("long").alias("present"))
                     for c in NORMALISED])
    return stats.select(F.inline(rows))


def recency_factor(eligible: DataFrame) -> DataFrame:
    """One row: the minima of the three days columns and the table-wide factor, their least,
    NULL when any minimum is NULL."""
    stats = feature_stats(eligible)
    mins = [F.col("min_days_since_last_touch"), F.col("min_days_since_last_call"),
            F.col("min_days_since_last_seen")]
    any_null = mins[0].isNull() | mins[1].isNull() | mins[2].isNull()
    return stats.select(mins[0].cast("int").alias("min_days_touch"),
                        mins[1].cast("int").alias("min_days_call"),
                        mins[2].cast("int").alias("min_days_seen"),
                        F.when(~any_null, F.least(*mins)).cast("int").alias("factor"))


def score_features(eligible: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Eligible rows with normalised features and filled days columns.

    Counts, budget and lead gap become (x - min) / (max - min) over the eligible rows (NULL
    when max = min). A missing days-since-touch or -call is filled with that column's maximum;
    days since last login is never filled. ``_gap`` keeps the normalised gap and the raw days
    minima for the recency measure.
    """
    if stats is None:
        stats = feature_stats(eligible)
    rows = eligible.crossJoin(F.broadcast(stats))
    out = {c: normalise(F.col(c), F.col(f"min_{c}"), F.col(f"max_{c}")) for c in NORMALISED}
    for c in ("days_since_last_touch", "days_since_last_call"):
        out[c] = F.coalesce(F.col(c), F.col(f"max_{c}")).cast("int")
    mins = [F.col(f"min_{c}") for c in DAYS]
    any_null = mins[0].isNull() | mins[1].isNull() | mins[2].isNull()
    out["_factor"] = F.when(~any_null, F.least(*mins))
    return rows.select(*[c for c in eligible.columns if c not in out], *[v.alias(k) for k, v in out.items()])


def measures(features: DataFrame, cfg: RunConfig = RunConfig(), recency: str = "table") -> DataFrame:
    """Adds Monetary, Frequency and Recency.

    ``recency="table"`` multiplies the normalised lead gap by one table-wide factor: the least
    of the three days-since minima. ``recency="per_row"`` uses each row's own least days value
    instead (filled touch and call days, unfilled login days).
    """
    counts = {c: F.col(c) for c in COUNTS}
    if recency == "table":
        k = F.col("_factor")
    elif recency == "per_row":
        k = F.least(F.col("days_since_last_touch"), F.col("days_since_last_call"),
                    F.col("days_since_last_seen"))
    else:
        raise ValueError(f"unknown recency mode {recency!r}")
    return features.select(
        "*",
        monetary(F.col("current_products_price"), F.col("budget_value")).alias("Monetary"),
        frequency(counts, F.col("membership_length"), cfg.contact_weight).alias("Frequency"),
        (k.cast("double") * F.col("lead_read_gap_min")).alias("Recency"))


def measure_cut_points(scored: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per measure (Recency, Frequency, Monetary): q25, q50, q75 and present."""
    long_df = to_long(scored, MEASURES, group="measure", value="value")
    if approximate:
        return approx_quantiles(long_df, MEASURES, group="measure", value="value")
    return exact_quantiles(long_df, MEASURES, group="measure", value="value")


def apply_cut_points(scored: DataFrame, cuts: DataFrame) -> DataFrame:
    """Quartile scores, code and sum against the one-row-per-measure cut points."""
    wide = cuts.groupBy().agg(*[
        F.max(F.when(F.col("measure") == m, F.col(q))).alias(f"{m}_{q}")
        for m in MEASURES for q in ("q25", "q50", "q75")])
    rows = scored.crossJoin(F.broadcast(wide))

    def qs(m):
        return F.col(f"{m}_q25"), F.col(f"{m}_q50"), F.col(f"{m}_q75")

    r = quartile_score(F.col("Recency"), *qs("Recency"), reverse=True)
    f = quartile_score(F.col("Frequency"), *qs("Frequency"))
    m = quartile_score(F.col("Monetary"), *qs("Monetary"))
    return rows.select(*scored.columns, r.alias("R_Quartile"), f.alias("F_Quartile"),
                       m.alias("M_Quartile")) \
        .withColumn("RFMScore", score_code(F.col("R_Quartile"), F.col("F_Quartile"),
                                           F.col("M_Quartile"))) \
        .withColumn("RFMScore_num", score_sum(F.col("R_Quartile"), F.col("F_Quartile"),
                                              F.col("M_Quartile")))


def latest_satisfaction(satisfaction: DataFrame) -> DataFrame:
    """Per (customer_id, provider_id), NULL provider included as its own group: the rating with
    the latest date, ties broken by the higher code. A partial aggregate over a struct, so no
    group is ever sorted or held whole."""
    best = F.max(F.struct("satisfaction_date", "value_id", "value")).alias("_r")
    return (satisfaction.groupBy("customer_id", "provider_id").agg(best)
            .select("customer_id", "provider_id", F.col("_r.satisfaction_date").alias("satisfaction_date"),
                    F.col("_r.value").alias("value"), F.col("_r.value_id").alias("value_id")))


def latest_payment_status(payment: DataFrame) -> DataFrame:
    """Per customer with a known status: the status of its highest payment id (NULL statuses
    are skipped, never chosen)."""
    best = F.max(F.struct("payment_id", "payment_status_id")).alias("_p")
    return (payment.where(F.col("payment_status_id").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(best)
            .select("customer_id", F.col("_p.payment_id").alias("payment_id"),
                    F.col("_p.payment_status_id").alias("payment_status_id")))


def attach_statuses(rows: DataFrame, payment: DataFrame, satisfaction: DataFrame) -> DataFrame:
    """Adds satisfaction_status (latest rating of the listing's pair) and payment_status_id
    (customer's latest known status). NULL keys never match."""
    sat = latest_satisfaction(satisfaction).where(F.col("provider_id").isNotNull()) \
        .select("customer_id", "provider_id", F.col("value").alias("satisfaction_status"))
    pay = latest_payment_status(payment).select("customer_id", "payment_status_id")
    return rows.join(sat, ["provider_id", "customer_id"], "left").join(pay, "customer_id", "left")


SCORE_COLUMNS = ["provider_id", "customer_id", "satisfaction_status", "payment_status_id",
                 "Recency", "Monetary", "Frequency", "R_Quartile", "F_Quartile", "M_Quartile",
                 "RFMScore", "RFMScore_num"]
FEATURE_COLUMNS = ["provider_id", "customer_id", "lead_count", "view_count", "image_count",
                   "video_count", "discount_count", "review_count", "touch_count", "call_count",
                   "membership_length", "budget_value", "current_products_price",
                   "lead_read_gap_min", "days_since_last_call", "days_since_last_touch",
                   "days_since_last_seen", "satisfaction_status", "payment_status_id"]


def provider_score_features(potentials: DataFrame, payment: DataFrame, satisfaction: DataFrame,
                            cfg: RunConfig = RunConfig()) -> DataFrame:
    """The scoring feature table: eligible listings with normalised features and statuses."""
    feats = score_features(eligible_listings(potentials, cfg))
    return attach_statuses(feats, payment, satisfaction).select(*FEATURE_COLUMNS)


def listing_measures(potentials: DataFrame, cfg: RunConfig = RunConfig(),
                     recency: str = "table") -> DataFrame:
    """Eligible listings with their three measures."""
    return measures(score_features(eligible_listings(potentials, cfg)), cfg, recency)


def score_providers(potentials: DataFrame, payment: DataFrame, satisfaction: DataFrame,
                    cfg: RunConfig = RunConfig(), recency: str = "table",
                    approximate: bool = False, stage=None) -> DataFrame:
    """Quartile scores of every eligible listing (the rfm_segmentation table).

    ``stage``, when given, stores the per-listing measures and returns them read back; the
    cut points and the scores then read the stored measures instead of recomputing the
    normalisation behind them.
    """
    scored = listing_measures(potentials, cfg, recency).select("provider_id", "customer_id", *MEASURES)
    if stage is not None:
        scored = stage(scored)
    cuts = measure_cut_points(scored, approximate=approximate)
    ranked = apply_cut_points(scored, cuts)
    return attach_statuses(ranked, payment, satisfaction).select(*SCORE_COLUMNS)


SEGMENT_COLUMNS = ["provider_id", "customer_id", "RFMScore", "RFMScore_cat", "satisfaction_status",
                   "payment_status_id", "RFMScore_numb", "Recency", "Frequency", "Monetary", "date"]


def label_segments(scores: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Names the three scores, assigns the tier of the score sum and stamps the run date.

    The score columns are read from the three-digit code so a stored scores table works too.
    """
    code = F.col("RFMScore")
    r = F.substring(code, 1, 1).cast("int")
    f = F.substring(code, 2, 1).cast("int")
    m = F.substring(code, 3, 1).cast("int")
    return scores.select(
        "provider_id", "customer_id",
        code.cast("int").alias("RFMScore"),
        label_tier(F.col("RFMScore_num"), cfg.tiers).alias("RFMScore_cat"),
        "satisfaction_status", "payment_status_id",
        F.col("RFMScore_num").cast("int").alias("RFMScore_numb"),
        label_score(r, cfg.recency_labels).alias("Recency"),
        label_score(f, cfg.frequency_labels).alias("Frequency"),
        label_score(m, cfg.monetary_labels).alias("Monetary"),
        date_lit(cfg.as_of).alias("date"))
