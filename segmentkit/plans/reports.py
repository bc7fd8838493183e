"""Distributions and cross-counts of scores and segments, and key checks of the extracts.

Every report is a grouped count with a map-side partial aggregate; shares divide by a
per-tier total computed over the already aggregated rows (a handful per tier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions import customer_class, label_tier
from segmentkit.operators.nearby import close_pairs


def _counted(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("listings"))


def score_code_distribution(scores: DataFrame) -> DataFrame:
    """Listings per three-digit code, largest first, then by code."""
    return _counted(scores, ["RFMScore"]).orderBy(F.desc("listings"), F.asc("RFMScore"))


def score_sum_distribution(scores: DataFrame) -> DataFrame:
    """Listings per score sum that occurs, in score order."""
    return _counted(scores, ["RFMScore_num"]).orderBy("RFMScore_num")


def customer_class_distribution(segments: DataFrame) -> DataFrame:
    """Listings per (Recency, Frequency, Monetary) label triple, with the joined class name."""
    counted = _counted(segments, ["Recency", "Frequency", "Monetary"])
    return (counted.select(customer_class(*map(F.col, ("Recency", "Frequency", "Monetary"))).alias("customer_class"),
                           "Recency", "Frequency", "Monetary", "listings")
            .orderBy(F.desc("listings"), F.asc("customer_class")))


def tier_distribution(segments: DataFrame) -> DataFrame:
    """Listings per tier, largest first."""
    return _counted(segments, ["RFMScore_cat"]).orderBy(F.desc("listings"), F.asc("RFMScore_cat"))


def tier_cross_counts(segments: DataFrame, column: str) -> DataFrame:
    """Listings per (tier, ``column``) with the share of the tier; NULL is its own group and
    text is compared exactly."""
    counted = _counted(segments, ["RFMScore_cat", column])
    tier_total = F.sum("listings").over(Window.partitionBy("RFMScore_cat"))
    return counted.select("RFMScore_cat", column, "listings",
                          (F.col("listings") / tier_total).alias("share"))


def payment_delay_by_tier(payment: DataFrame, segments: DataFrame) -> DataFrame:
    """Payment punctuality per tier: each payment row joins the distinct (listing, customer,
    tier) triples of the segments and counts once per tier it meets."""
    tiers = segments.select("provider_id", "customer_id", "RFMScore_cat").distinct()
    joined = payment.select("provider_id", "customer_id", "payment_delay") \
        .join(tiers, ["provider_id", "customer_id"])
    return joined.groupBy("RFMScore_cat").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count("payment_delay").cast("long").alias("with_delay"),
        F.count_if(F.col("payment_delay") > 0).cast("long").alias("late"),
        F.avg(F.col("payment_delay").cast("double")).alias("avg_delay"))


def provider_customer_conflicts(payment: DataFrame) -> DataFrame:
    """Listings the payment extract attributes to more than one customer."""
    return (payment.where(F.col("provider_id").isNotNull())
            .groupBy("provider_id")
            .agg(F.count_distinct("customer_id").cast("long").alias("customer_count"),
                 F.count(F.lit(1)).cast("long").alias("payment_rows"))
            .where(F.col("customer_count") > 1))


def duplicate_provider_rows(providers: DataFrame) -> DataFrame:
    """Every listing row whose provider_id occurs more than once, with the occurrence count.

    The counts come from a partially aggregated ``groupBy`` joined back, so a provider id with
    very many rows is never gathered into one window partition.
    """
    occurrences = providers.groupBy("provider_id").agg(F.count(F.lit(1)).cast("long").alias("occurrences")) \
        .where(F.col("occurrences") > 1)
    return providers.select("provider_id", "customer_id", "last_update_at", "deleted_at") \
        .join(occurrences, "provider_id")


def heavy_keys(df: DataFrame, key: str, report_share: float = 0.0075, out: str = "approx_calls") -> DataFrame:
    """Keys holding more than ``report_share`` of all rows, with their row counts.

    The count per key is a partially aggregated ``groupBy``: each input partition ships one
    running count per key it holds, so even a key with a third of all rows costs one small
    record per partition, and the reported counts are exact (error 0). The threshold sits
    between the share every heavy key must reach and the share no reported key may fall
    under; the total is one more global count.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col(out) > F.col("_n") * F.lit(float(report_share)))
            .select(key, F.col(out).cast("long").alias(out)))


def customer_rollup(segments: DataFrame, tiers) -> DataFrame:
    """One row per customer: its scored listings, how many sit in each tier, its best score
    sum and the tier of that sum. ``tiers`` are the (low, high, name) bands of the run."""
    counts = [F.count_if(F.col("RFMScore_cat") == name).cast("long").alias(f"tier_{i + 1}")
              for i, (_, _, name) in enumerate(tiers)]
    out = segments.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("listings"), *counts,
        F.max("RFMScore_numb").cast("int").alias("best_score_sum"))
    return out.withColumn("best_tier", label_tier(F.col("best_score_sum"), tiers))


def satisfaction_trend_by_tier(satisfaction: DataFrame, segments: DataFrame) -> DataFrame:
    """Ratings per tier and calendar month: each rating joins the distinct (listing, customer,
    tier) triples of the segments (NULL keys never match); ``ratings`` counts them and
    ``mean_rating`` averages their codes."""
    tiers = segments.select("provider_id", "customer_id", "RFMScore_cat").distinct()
    rated = satisfaction.select("provider_id", "customer_id", "satisfaction_date", "value_id") \
        .join(tiers, ["provider_id", "customer_id"])
    return rated.groupBy("RFMScore_cat", F.trunc(F.col("satisfaction_date").cast("date"), "month").alias("month")) \
        .agg(F.count(F.lit(1)).cast("long").alias("ratings"),
             F.avg(F.col("value_id").cast("double")).alias("mean_rating"))


def contact_gap_report(segments: DataFrame, contacts: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per tier: listings, and those whose customer had no contact in the ``days`` days before
    ``as_of``. ``contacts`` holds (customer_id, created_at) of every touch and qualifying call.
    Contacts from ``as_of`` on don't count; a customer never contacted is stale."""
    end = F.lit(str(as_of)).cast("date").cast("timestamp_ntz")
    begin = F.date_sub(F.lit(str(as_of)).cast("date"), days).cast("timestamp_ntz")
    recent = contacts.where((F.col("created_at") >= begin) & (F.col("created_at") < end)) \
        .select("customer_id").distinct().withColumn("_recent", F.lit(True))
    rows = segments.select("customer_id", "RFMScore_cat").join(recent, "customer_id", "left")
    stale = F.col("_recent").isNull()
    return rows.groupBy("RFMScore_cat").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if(stale).cast("long").alias("stale_listings")) \
        .withColumn("stale_share", F.col("stale_listings") / F.col("listings"))


def customer_arrears(payment: DataFrame, as_of) -> DataFrame:
    """Per customer with overdue invoices: their number, the amount owed, the earliest due date
    and the days since. An invoice is overdue if it was due before ``as_of``, has no payment date
    and is neither paid, cancelled nor refunded; one without a status counts as unpaid."""
    day = F.lit(str(as_of)).cast("date")
    settled = F.coalesce(F.lower("payment_status_id").isin("paid", "cancelled", "refunded"), F.lit(False))
    overdue = payment.where((F.col("payment_due_date") < day) & F.col("payment_date").isNull() & ~settled)
    return overdue.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("overdue_payments"),
        F.sum("amount").alias("overdue_amount"),
        F.min("payment_due_date").alias("oldest_due_date")) \
        .withColumn("days_overdue", F.datediff(day, "oldest_due_date"))


def nearby_listing_pairs(providers: DataFrame, radius: float = 1000.0) -> DataFrame:
    """Listings under different ids at most ``radius`` metres apart: venues that may be listed twice.

    Soft-deleted rows and unknown positions (null, or both coordinates 0) are left out.
    same_customer and same_category tell whether the remaining rows of both ids share one.
    """
    placed = providers.where("deleted_at is null and map_lat is not null and map_lng is not null"
                             " and not (map_lat = 0 and map_lng = 0)")
    pairs = close_pairs(placed, "provider_id", "map_lat", "map_lng", radius)
    shared = placed.groupBy("provider_id").agg(F.collect_set("customer_id").alias("customers"),
                                               F.collect_set("category_id").alias("categories"))
    a, b = ([F.col(c).alias(f"{side}_{c}") for c in shared.columns] for side in "ab")
    return pairs.join(shared.select(*a), F.col("a") == F.col("a_provider_id")) \
        .join(shared.select(*b), F.col("b") == F.col("b_provider_id")) \
        .select(F.col("a").alias("provider_a"), F.col("b").alias("provider_b"), "distance_m",
                F.arrays_overlap("a_customers", "b_customers").alias("same_customer"),
                F.arrays_overlap("a_categories", "b_categories").alias("same_category"))
