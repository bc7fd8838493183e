"""How well customers stay: cohorts by first month under contract, and monthly changes of value."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.plans.contracts import contract_spans


def retention_cohorts(terms: DataFrame, last_month: dt.date) -> DataFrame:
    """For customers who first came under contract in one month, how many are in each later month.

    A customer counts in a month with at least one covered day, also after a lapse. Every cohort
    has a row for each month up to ``last_month``. Stretches of months add one where they start
    and take one off behind their end, so no row is made per customer and month.
    """
    last = F.lit(last_month).cast("date")
    months = contract_spans(terms.where("ends_on >= starts_on").select(
        "customer_id", F.trunc("starts_on", "month").alias("starts_on"), F.last_day("ends_on").alias("ends_on")))
    since = F.months_between  # whole months between first days
    steps = months.select(
        "starts_on", "ends_on", F.min("starts_on").over(Window.partitionBy("customer_id")).alias("cohort_month")) \
        .where(F.col("starts_on") <= last).select("cohort_month", F.inline(F.array(
            F.struct(since("starts_on", "cohort_month").cast("int").alias("months_since"), F.lit(1).alias("step")),
            F.struct(since(F.date_add("ends_on", 1), "cohort_month").cast("int").alias("months_since"), F.lit(-1).alias("step"))))) \
        .groupBy("cohort_month", "months_since").agg(F.sum("step").alias("step"))
    grid = steps.select("cohort_month").distinct().select("cohort_month", F.explode(
        F.sequence(F.lit(0), since(last, "cohort_month").cast("int"))).alias("months_since"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    retained = F.sum(F.coalesce("step", F.lit(0))).over(so_far)
    return (grid.join(steps, ["cohort_month", "months_since"], "left").withColumn("retained", retained)
            .withColumn("customers", F.first("retained").over(so_far))
            .select("cohort_month", "months_since", "customers", "retained",
                    (F.col("retained") / F.col("customers")).alias("share")))


def value_movements(terms: DataFrame, agreements: DataFrame, first_month: dt.date, last_month: dt.date,
                    excluded: Iterable[int] = ()) -> DataFrame:
    """Per month, how new, returning, raised, lowered and lost customers moved the value under contract.

    Compares each customer's agreements in force on the last day of the month with those on the
    last day of the month before. Deleted agreements and ``excluded`` customers are left out. A
    customer without agreements before, but with one in force at some earlier time, returns.
    """
    first, last = (F.lit(m).cast("date") for m in (first_month, last_month))
    kept = agreements.where(F.col("deleted_at").isNull() & F.col("customer_id").isNotNull()
                            & ~F.col("customer_id").isin(*excluded))
    # Stretches are kept apart by agreement, so that overlapping terms count its price once.
    spans = contract_spans(terms.select(F.col("customer_agreement_id").alias("customer_id"), "starts_on", "ends_on")) \
        .withColumnRenamed("customer_id", "id").join(kept.select("id", "customer_id", "price"), "id")
    since = spans.groupBy("customer_id").agg(F.min("starts_on").alias("since"))

    low = F.greatest(F.trunc("starts_on", "month"), first)
    high = F.least(F.add_months(F.trunc("ends_on", "month"), 1), last)
    monthly = spans.where(low <= high).withColumn("month", F.explode(F.sequence(low, high, F.expr("interval 1 month"))))
    price = F.coalesce("price", F.lit(0.0))
    sums = []
    for name, day in (("opening", F.date_sub("month", 1)), ("closing", F.last_day("month"))):
        inside = day.between(F.col("starts_on"), F.col("ends_on"))
        sums += [F.sum(F.when(inside, price)).alias(name)]  # NULL where nothing is in force
    held = monthly.groupBy("customer_id", "month").agg(*sums).join(since, "customer_id")

    before, after = F.col("opening"), F.col("closing")
    came, both = before.isNull() & after.isNotNull(), before.isNotNull() & after.isNotNull()
    known = F.col("since") < F.col("month")
    movements = {
        "opening_value": before,
        "new_value": F.when(came & ~known, after),
        "returned_value": F.when(came & known, after),
        "raised_value": F.when(both & (after > before), after - before),
        "lowered_value": F.when(both & (after < before), before - after),
        "lost_value": F.when(after.isNull(), before),
        "closing_value": after,
    }
    totals = held.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in movements.items()],
                                       F.count("closing").alias("customers"))
    calendar = terms.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    return calendar.join(totals, "month", "left").select(
        "month", *[F.round(F.coalesce(name, F.lit(0.0)), 2).alias(name) for name in movements],
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
