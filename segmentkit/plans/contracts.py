"""Customers' time under contract: unbroken stretches, and a forecast of who will fall out."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAPSE_SIGNALS = ["days_covered", "run_days", "run_terms", "earlier_runs", "longest_gap", "last_term_days",
                 "recent_contacts", "contacts", "days_since_contact"]

NEVER_CONTACTED = 10_000  # days, longer than any history


def contract_spans(terms: DataFrame, *more_keys: str) -> DataFrame:
    """Each customer's longest runs of consecutive days covered by a term, both ends inclusive.

    Terms that overlap or follow on the next day share a run. ``terms`` counts the terms inside
    it, ``gap_days`` the uncovered days since the run before, NULL for the first. Terms that end
    before they start cover nothing. Terms of one start date are merged first, so the window
    over a customer holds at most one row a day. With ``more_keys`` runs are kept apart by them too.
    """
    keys = ["customer_id", *more_keys]
    starts = (terms.where(F.col("customer_id").isNotNull() & (F.col("ends_on") >= F.col("starts_on")))
              .groupBy(*keys, "starts_on")
              .agg(F.max("ends_on").alias("ends_on"), F.count(F.lit(1)).alias("terms")))
    in_order = Window.partitionBy(*keys).orderBy("starts_on")
    covered_to = F.max("ends_on").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gaps = starts.withColumn("_gap", F.datediff("starts_on", covered_to) - 1)
    first = F.col("_gap").isNull() | (F.col("_gap") > 0)
    runs = gaps.withColumn("_run", F.count_if(first).over(in_order))
    return runs.groupBy(*keys, "_run").agg(
        F.min("starts_on").alias("starts_on"), F.max("ends_on").alias("ends_on"),
        F.sum("terms").cast("long").alias("terms"),
        F.max(F.when(F.col("_gap") > 0, F.col("_gap"))).alias("gap_days")).drop("_run")


def lapses_after(terms: DataFrame, dates: DataFrame, horizon: int) -> DataFrame:
    """(customer_id, as_of, lapsed) for customers under contract on a date of ``dates`` (as_of):
    whether one of the ``horizon`` days after it is covered by no term."""
    return (contract_spans(terms).join(F.broadcast(dates), F.col("as_of").between(F.col("starts_on"), F.col("ends_on")))
            .select("customer_id", "as_of", (F.datediff("ends_on", "as_of") < horizon).alias("lapsed")))


def lapse_signals(terms: DataFrame, contacts: DataFrame, dates: DataFrame, horizon: int) -> DataFrame:
    """What was known of each customer under contract on each date of ``dates``.

    Only terms that had started and contacts (customer_id, created_at) made by the end of that
    day count. A customer never contacted counts as last contacted NEVER_CONTACTED days ago.
    """
    dates = F.broadcast(dates)
    known = terms.join(dates, F.col("starts_on") <= F.col("as_of"))
    runs = contract_spans(known, "as_of").groupBy("customer_id", "as_of").agg(
        F.max(F.struct("ends_on", "starts_on", "terms")).alias("now"),
        (F.count(F.lit(1)) - 1).alias("earlier_runs"),
        F.coalesce(F.max("gap_days"), F.lit(0)).alias("longest_gap")).where("now.ends_on >= as_of")
    last = known.where("ends_on >= starts_on").groupBy("customer_id", "as_of").agg(
        F.max(F.struct("starts_on", "ends_on")).alias("last"))
    touched = (contacts.groupBy("customer_id", F.col("created_at").cast("date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"))
               .join(dates, F.col("day") <= F.col("as_of")).groupBy("customer_id", "as_of")
               .agg(F.sum("n").alias("contacts"), F.max("day").alias("last_day"),
                    F.sum(F.when(F.datediff("as_of", "day") < horizon, F.col("n"))).alias("recent_contacts")))
    signals = {
        "days_covered": F.least(F.datediff("now.ends_on", "as_of"), F.lit(horizon)),
        "run_days": F.datediff("as_of", "now.starts_on"),
        "run_terms": F.col("now.terms"),
        "earlier_runs": F.col("earlier_runs"),
        "longest_gap": F.col("longest_gap"),
        "last_term_days": F.datediff("last.ends_on", "last.starts_on"),
        "recent_contacts": F.coalesce("recent_contacts", F.lit(0)),
        "contacts": F.coalesce("contacts", F.lit(0)),
        "days_since_contact": F.coalesce(F.datediff("as_of", "last_day"), F.lit(NEVER_CONTACTED)),
    }
    return (runs.join(last, ["customer_id", "as_of"]).join(touched, ["customer_id", "as_of"], "left")
            .select("customer_id", "as_of", *[c.cast("double").alias(name) for name, c in signals.items()]))


def earlier_dates(cutoff: dt.date, horizon: int, periods: int) -> list[dt.date]:
    """The ``periods`` dates before ``cutoff`` whose horizons had passed by then, one horizon apart."""
    return [cutoff - dt.timedelta(days=horizon * k) for k in range(1, periods + 1)]


def train_lapse_forecast(signals: DataFrame, lapses: DataFrame) -> PipelineModel:
    """Boosted trees that learn from past dates which customers lapsed within the horizon."""
    examples = signals.join(lapses, ["customer_id", "as_of"]).withColumn("label", F.col("lapsed").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=LAPSE_SIGNALS, outputCol="features"),
        GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=5),
    ]).fit(examples)


def forecast_lapses(signals: DataFrame, model: PipelineModel) -> DataFrame:
    """(customer_id, as_of, lapse_probability) by a trained model."""
    return model.transform(signals).select(
        "customer_id", "as_of", vector_to_array("probability")[1].alias("lapse_probability"))
