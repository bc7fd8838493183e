"""Reports over the dated segment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.config import TIERS
from segmentkit.functions import date_lit
from segmentkit.operators.asof import latest_as_of


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Every row of the greatest date present, unchanged (repeated rows included).

    The date is looked up first, which reads no data columns, so that the plan names it and
    only that partition of a date-partitioned history is read.
    """
    newest = history.agg(F.max("date")).first()[0]
    return history.where(F.col("date") == F.lit(newest).cast("date"))


def tier_trend(history: DataFrame) -> DataFrame:
    """Listings per (date, tier) and their share of the date's rows."""
    counted = history.groupBy("date", "RFMScore_cat").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    day_total = F.sum("listings").over(Window.partitionBy("date"))
    return counted.select("date", "RFMScore_cat", "listings",
                          (F.col("listings") / day_total).alias("share"))


def tier_transitions(history: DataFrame, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Listings moving from each tier to each tier between two dates.

    Only (provider_id, customer_id) pairs with exactly one row on each date take part.
    """
    d0, d1 = date_lit(from_date), date_lit(to_date)
    two = history.where(F.col("date").isin(d0, d1))
    pairs = two.groupBy("provider_id", "customer_id").agg(
        F.count_if(F.col("date") == d0).alias("_n0"),
        F.count_if(F.col("date") == d1).alias("_n1"),
        F.max(F.when(F.col("date") == d0, F.col("RFMScore_cat"))).alias("from_tier"),
        F.max(F.when(F.col("date") == d1, F.col("RFMScore_cat"))).alias("to_tier"))
    return (pairs.where((F.col("_n0") == 1) & (F.col("_n1") == 1))
            .groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).cast("long").alias("listings")))


def customer_tier_changes(history: DataFrame, from_date: dt.date | str, to_date: dt.date | str,
                          tiers: tuple = TIERS) -> DataFrame:
    """(customer_id, from_tier, to_tier) of customers whose best tier fell between two dates.

    A customer's best tier on a date is the highest among all its listings then. Customers
    without rows on either date are left out; swapping the dates gives those that rose.
    """
    names = F.array(*[F.lit(name) for _, _, name in sorted(tiers)])
    d0, d1 = date_lit(from_date), date_lit(to_date)
    rank = F.nullif(F.array_position(names, F.col("RFMScore_cat")), F.lit(0))
    best = history.where(F.col("date").isin(d0, d1) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(F.col("date") == d0, rank)).alias("_from"), F.max(F.when(F.col("date") == d1, rank)).alias("_to"))
    return best.where("_to < _from").select(
        "customer_id", F.element_at(names, F.col("_from").cast("int")).alias("from_tier"),
        F.element_at(names, F.col("_to").cast("int")).alias("to_tier"))


def payment_tier_at_due_date(payment: DataFrame, history: DataFrame, tiers: tuple = TIERS) -> DataFrame:
    """Each payment with the tier that its customer had when it fell due.

    The latest snapshot on or before the due date that has the customer counts, and there the
    customer's best tier; tier_date and tier are null if there is none.
    """
    names = F.array(*[F.lit(name) for _, _, name in sorted(tiers)])
    best = history.groupBy("customer_id", F.col("date").alias("tier_date")) \
        .agg(F.max(F.nullif(F.array_position(names, F.col("RFMScore_cat")), F.lit(0))).cast("int").alias("_best")) \
        .select("customer_id", "tier_date", F.element_at(names, F.col("_best")).alias("tier"))
    payments = payment.select("payment_id", "customer_id", "payment_due_date", "payment_delay")
    return latest_as_of(payments, best, "customer_id", "payment_due_date", "tier_date")
